import numpy as np
import pytest
from pyspark.sql import functions as F

from brickledger.llm import neighbours, queries
from brickledger.llm.cross_polytope import CrossPolytopeTables, hadamard
from brickledger.llm.neighbours import SearchOptions
from tests.llm.support import with_clashing_columns
from tests.support.compare import assert_same_rows, read_table


def embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return with_clashing_columns(df)


def recall(result, vectors, query_ids, k=20):
    """Validate scores and ordering, then return recall@k against the exact nearest neighbours."""
    hits = 0
    for query_id in query_ids:
        dot_products = (vectors * vectors[query_id]).sum(axis=1)
        query_rows = sorted(row[1:] for row in result if row.query_id == query_id)
        ranks, ids, scores = zip(*query_rows)
        assert (
            ranks == tuple(range(1, k + 1))
            and query_id not in ids
            and len(set(ids)) == k
        )
        assert scores == pytest.approx(dot_products[list(ids)], rel=1e-12)
        assert query_rows == sorted(query_rows, key=lambda row: (-row[2], row[1]))
        exact_top_k = [
            i for i in np.argsort(-dot_products, kind="stable") if i != query_id
        ][:k]
        hits += len(set(exact_top_k) & set(ids))
    assert len(result) == k * len(query_ids)
    return hits / len(result)


def test_fast_transform_matches_hadamard_matrix():
    matrix = (
        np.array([[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)])
        / 4
    )
    columns = np.random.default_rng(0).normal(size=(16, 3))
    assert hadamard(columns) == pytest.approx(matrix @ columns)


def test_multi_probe_starts_at_query_bucket_and_covers_all_buckets():
    tables = CrossPolytopeTables.with_buckets(
        dimensions=6, tables=2, buckets=64, seed=0
    )
    vectors = np.random.default_rng(0).normal(size=(50, 6))
    probed = tables.nearest_buckets(vectors, 64)
    assert (
        tables.polytopes == 2
        and (probed[..., :1] == tables.nearest_buckets(4 * vectors)).all()
    )
    assert (np.sort(probed.reshape(50, -1)) == np.arange(128)).all()


def test_recall_with_varying_norms_duplicates_and_hot_bucket(spark, as_if_large):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 6)) * rng.uniform(0.5, 2, (900, 1))
    vectors[:300:2] = vectors[0]
    vectors[300:600] = vectors[300] + rng.normal(size=(300, 6)) / 100
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    options = SearchOptions(tables=4, bucket_rows=16, tile_rows=12, tuning_queries=30)
    result = neighbours.nearest_neighbours(
        df, F.col("vec_id") % 15 == 0, options
    ).collect()
    assert recall(result, vectors, range(0, 900, 15)) >= 0.9


def test_small_input_returns_all_candidates_and_ignores_invalid_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (3, [2.0]),
        (2, [2.0, 5.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    df = embeddings(
        spark, [*valid_rows, *zip(range(10, 70, 10), invalid), (None, [1.0, 1.0])]
    )
    options = SearchOptions(tables=2, recall=0.1)
    result = neighbours.nearest_neighbours(df, F.col("vec_id") % 10 == 0, options)
    assert_same_rows(result, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert neighbours.nearest_neighbours(
        embeddings(spark, rows), F.col("vec_id") == 0
    ).isEmpty()


def test_query_meets_recall_target(spark, ordinary_dir):
    table = read_table(ordinary_dir, "embeddings").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    result = queries.nearest_embeddings(spark, ordinary_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert recall(result.collect(), vectors, range(0, len(vectors), 20)) >= 0.9
