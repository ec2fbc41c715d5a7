"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH.

Each row is hashed to one bucket per table, and each query probes several. A shuffle by bucket
co-locates queries with their candidates, which are ranked by exact inner product. The probe count
is tuned on the data: a bounded sample of queries is answered by brute force, and the smallest count
that reaches the target recall on that sample is used for all queries.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brickledger.llm.arrays import to_list_array, concat_ranges
from brickledger.llm.cross_polytope import CrossPolytopeTables
from brickledger.operators.joins import join_lookup
from brickledger.workspace import staged

log = logging.getLogger(__name__)

_BLOCK_ROWS = 1024
_TRUE_NEIGHBOUR_SCHEMA = "vec_id long, buckets array<long>, query long, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class SearchOptions:
    """The probe count is tuned so that ``tuning_queries`` sampled queries reach ``recall``.

    Tables are sized for about ``bucket_rows`` rows per bucket. A bucket with more than
    ``tile_rows`` rows or queries is split into tiles of that size, all of which are searched.
    """

    neighbours: int = 20
    recall: float = 0.96
    tables: int = 16
    tuning_queries: int = 200
    bucket_rows: int = 512
    tile_rows: int = 1024
    seed: int = 0


def nearest_neighbours(
    embeddings: DataFrame, is_query: Column, options: SearchOptions = SearchOptions()
) -> DataFrame:
    """Return the approximate top-k other rows by inner product for each row matching ``is_query``.

    The input has ``vec_id`` and ``embedding``. The result has ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``, the double-precision inner product of the original vectors. Ties go to
    the smaller id. A query gets fewer than ``neighbours`` rows only if the table has too few.

    Rows with a null id are excluded, as are vectors that are null, all zero or contain a null or
    non-finite component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the
    minimum vector. Other columns are ignored, and the result is empty if there are no queries.
    """
    vectors = staged(_filter_valid_embeddings(embeddings, is_query))
    row_count, dimensions, queries = vectors.select(
        F.count("*"), F.max(F.size("vector")), F.count_if("is_query")
    ).first()
    if row_count < 2 or not queries:
        return vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    bucket_count = row_count / options.bucket_rows
    tables = CrossPolytopeTables.with_buckets(
        dimensions, options.tables, bucket_count, options.seed
    )
    candidates = _drop_excess_duplicates(vectors, options.neighbours)
    queries = vectors.filter("is_query")
    indexed = staged(
        candidates.withColumn("buckets", _buckets_column(tables, probes=1))
    )
    probes = _tune_probe_count(queries, indexed, tables, options)
    bucketed_queries = queries.withColumn("buckets", _buckets_column(tables, probes))
    results = staged(_search(staged(bucketed_queries), indexed, tables, options))
    # Queries with too few candidates fall back to an exhaustive search over a single shared bucket.
    complete_ids = results.filter(
        F.col("rank") == min(options.neighbours, row_count - 1)
    ).select("query_id")
    incomplete_queries = staged(
        queries.join(complete_ids.toDF("vec_id"), "vec_id", "anti")
    )
    if incomplete_queries.isEmpty():
        return results
    fallback_inputs = (
        df.withColumn("buckets", F.lit([0])) for df in (incomplete_queries, indexed)
    )
    return results.join(complete_ids, "query_id", "semi").union(
        _search(*fallback_inputs, tables, options)
    )


def _filter_valid_embeddings(embeddings: DataFrame, is_query: Column) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return (
        embeddings.filter(
            F.isnotnull("vec_id") & is_finite & F.exists(vector, lambda x: x != 0)
        )
        .select(
            F.col("vec_id").cast("long"),
            vector.alias("vector"),
            is_query.alias("is_query"),
        )
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"), F.max("is_query").alias("is_query"))
    )


def _drop_excess_duplicates(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per vector, since later duplicates never reach the top k."""
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    return vectors.withColumn("copy", duplicate_rank).filter(F.col("copy") <= k + 1)


def _buckets_column(tables: CrossPolytopeTables, probes: int) -> Column:
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        block_size = max(_BLOCK_ROWS // probes, 1)
        bucket_ids = [
            tables.nearest_buckets(
                _to_matrix(vectors[start : start + block_size], tables), probes
            ).ravel()
            for start in range(0, len(vectors), block_size)
        ]
        return to_list_array(
            np.concatenate(bucket_ids),
            np.arange(len(vectors) + 1) * tables.tables * probes,
        )

    return F.arrow_udf(compute_buckets, "array<long>")("vector")


def _tune_probe_count(
    queries: DataFrame,
    indexed: DataFrame,
    tables: CrossPolytopeTables,
    options: SearchOptions,
) -> int:
    """Find the smallest per-table probe count that reaches the target recall on sampled queries."""
    sample = (
        queries.orderBy(F.xxhash64("vec_id")).limit(options.tuning_queries).toArrow()
    )
    ids = sample["vec_id"].to_numpy()
    matrix = _to_matrix(sample["vector"].combine_chunks(), tables)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = batch["vec_id"].to_numpy(), _to_matrix(batch["vector"], tables)
            query_idx, candidate_idx, scores = _top_k_pairs(
                ids, matrix, *candidates, options.neighbours
            )
            columns = {
                name: batch[name].take(candidate_idx) for name in ("vec_id", "buckets")
            }
            yield pa.record_batch(columns | {"query": query_idx, "score": scores})

    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    ranked = indexed.mapInArrow(brute_force_search, _TRUE_NEIGHBOUR_SCHEMA).withColumn(
        "place", rank
    )
    ground_truth = ranked.filter(F.col("place") <= options.neighbours).toArrow()
    true_buckets = (
        ground_truth["buckets"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, tables.tables)
    )
    true_buckets_by_query = [
        true_buckets[ground_truth["query"].to_numpy() == query_idx]
        for query_idx in range(len(ids))
    ]
    probes = 1
    while True:
        blocks = np.array_split(matrix, min(probes, len(matrix)) // 8 + 1)
        probed_buckets = (
            buckets
            for block in blocks
            for buckets in tables.nearest_buckets(block, probes)
        )
        hits = sum(
            np.isin(*pair).any(axis=1).sum()
            for pair in zip(true_buckets_by_query, probed_buckets)
        )
        if (
            hits >= options.recall * len(true_buckets)
            or probes == tables.buckets_per_table
        ):
            log.info(
                "%d probes per table give a recall of %.3f",
                probes,
                hits / len(true_buckets),
            )
            return probes
        probes = min(probes + 1 + probes // 4, tables.buckets_per_table)


def _search(
    queries: DataFrame,
    indexed: DataFrame,
    tables: CrossPolytopeTables,
    options: SearchOptions,
) -> DataFrame:
    """Return each query's top-k neighbours among the rows that share one of its ``buckets``."""

    def explode_buckets(df: DataFrame, is_query: bool) -> DataFrame:
        bucket = F.explode("buckets").alias("bucket")
        return df.select("vec_id", "vector", F.lit(is_query).alias("is_query"), bucket)

    def assign_tiles(tile_count_col: str, is_partitioned_side: Column) -> Column:
        hashed_tile = F.array(
            F.pmod(F.xxhash64("vec_id"), F.coalesce(tile_count_col, F.lit(1)))
        )
        all_tiles = F.sequence(F.lit(0), F.coalesce(tile_count_col, F.lit(1)) - 1)
        return F.explode(F.when(is_partitioned_side, hashed_tile).otherwise(all_tiles))

    def search_tile(tile: pa.Table) -> pa.Table:
        ids = tile["vec_id"].to_numpy()
        matrix = _to_matrix(tile["vector"].combine_chunks(), tables)
        query_mask = tile["is_query"].to_numpy()
        query_idx, candidate_idx, scores = _top_k_pairs(
            ids[query_mask],
            matrix[query_mask],
            ids[~query_mask],
            matrix[~query_mask],
            options.neighbours,
        )
        return pa.table(
            {
                "query_id": ids[query_mask][query_idx],
                "vec_id": ids[~query_mask][candidate_idx],
                "score": scores,
            }
        )

    entries = explode_buckets(queries, True).union(explode_buckets(indexed, False))
    is_query = F.col("is_query")
    tile_counts = entries.groupBy("bucket").agg(
        (F.floor(F.count_if(is_query) / options.tile_rows) + 1).alias("query_tiles"),
        (F.floor(F.count_if(~is_query) / options.tile_rows) + 1).alias("row_tiles"),
    )
    # A pair found in several tables gets one dense rank, and Spark prunes by rank before shuffling.
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        join_lookup(
            entries, tile_counts.filter("query_tiles * row_tiles > 1"), ["bucket"]
        )
        .withColumn("query_tile", assign_tiles("query_tiles", is_query))
        .withColumn("row_tile", assign_tiles("row_tiles", ~is_query))
        .drop("query_tiles", "row_tiles")
        .groupBy("bucket", "query_tile", "row_tile")
        .applyInArrow(search_tile, "query_id long, vec_id long, score double")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= options.neighbours)
        .distinct()
    )


def _top_k_pairs(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidate_ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, candidate indices and scores for each query's top ``k``, in rank order.

    Self-matches are excluded. A matrix product selects the shortlist. Its rounding depends on the
    matrix shapes, so the shortlist is rescored pairwise to give a pair the same score in all tiles.
    """
    products = np.where(
        query_ids[:, None] == candidate_ids, -np.inf, queries @ candidates.T
    )
    kth_score = (
        np.partition(products, -k, axis=1)[:, -k, None]
        if len(candidate_ids) > k
        else -np.inf
    )
    tolerance = (
        1e-12
        * np.abs(queries).sum(axis=1, keepdims=True)
        * np.abs(candidates).max(initial=0)
    )
    query_idx, candidate_idx = np.nonzero(
        (products >= kth_score - tolerance) & (query_ids[:, None] != candidate_ids)
    )
    scores = np.zeros(len(query_idx))
    for query_coords, candidate_coords in zip(queries.T, candidates.T):
        scores += query_coords[query_idx] * candidate_coords[candidate_idx]
    order = np.lexsort((candidate_ids[candidate_idx], -scores, query_idx))
    order = order[concat_ranges(0, np.bincount(query_idx)) < k]
    return query_idx[order], candidate_idx[order], scores[order]


def _to_matrix(vectors: pa.Array, tables: CrossPolytopeTables) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), tables.dimensions))
    matrix[np.arange(tables.dimensions) < lengths[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix
