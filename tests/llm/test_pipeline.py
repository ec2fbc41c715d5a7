from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from brickledger.llm.corpus import read_table
from brickledger.workspace import staged
from tests.llm.support import run_reference_sql, documents, edge_case_rows
from tests.llm.test_near_duplicates import exact_clusters
from tests.support import compare


def test_each_stage_transforms_full_output_of_previous_stage(spark, ordinary_dir):
    dfs = [read_table(spark, ordinary_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        dfs.append(staged(stage(spark, dfs[-1], ordinary_dir)))
    assert all(df.dtypes == dfs[0].dtypes for df in dfs[:-1])
    raw, non_toxic, deduped, clean, mixed, encoded = [df.collect() for df in dfs]

    def doc_ids(rows):
        return {row.doc_id for row in rows}

    labels = compare.read_table(ordinary_dir, "labels").to_pylist()
    num_errors = sum(
        (label["doc_id"] in doc_ids(non_toxic)) == label["toxic"] for label in labels
    )
    assert num_errors < 0.01 * len(labels)
    clusters = exact_clusters((row.doc_id, row.text) for row in non_toxic)
    assert (
        doc_ids(deduped)
        == {cluster_id for _, cluster_id, *_ in clusters}
        != doc_ids(non_toxic)
    )
    overlap = run_reference_sql("benchmark_overlap", ordinary_dir).to_pylist()
    leaked = {row["doc_id"] for row in overlap if row["contaminated"]}
    assert doc_ids(clean) == doc_ids(deduped) - leaked != doc_ids(deduped) and set(
        clean
    ) <= set(raw)

    word_counts = Counter()
    for row in mixed:
        word_counts[row.source] += len(row.text.split())
        assert row.n_chars == len(row.text) and row.doc_id in doc_ids(clean)
    per_weight = [
        word_counts[source] / (i % 3 + 1)
        for i, source in enumerate(sorted(word_counts))
    ]
    assert max(per_weight) - min(per_weight) <= 1
    assert word_counts.total() == pytest.approx(
        sum(len(row.text.split()) for row in clean), abs=10
    )
    assert sorted(row.doc_id for row in encoded) == sorted(row.doc_id for row in mixed)


def test_empty_tables_produce_no_tokens(spark, ordinary_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            compare.read_table(ordinary_dir, name)[:0], tmp_path / f"{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_all_stages_handle_edge_case_rows(spark, ordinary_dir, tmp_path):
    documents(spark, edge_case_rows(first_id=-10)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for name in ("labels", "benchmark"):
        pq.write_table(
            compare.read_table(ordinary_dir, name), tmp_path / f"{name}.parquet"
        )
    encoded_df = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id")
    compare.assert_same_rows(encoded_df, [(-7,), (-7,), (-6,), (-5,), (None,)])
