import random
from collections import defaultdict

import pytest

from brickledger.llm import line_dedup, queries
from tests.llm.support import run_reference_sql, documents, edge_case_rows
from tests.support.compare import assert_same_rows, assert_same_table
from tests.support.sessions import settings


def brute_force(rows, min_documents, keep_first):
    docs = [(doc_id, text or "") for doc_id, text in rows]
    occurrences_by_line = defaultdict(list)
    for document in sorted(set(docs), key=lambda row: -1 if row[0] is None else row[0]):
        for position, line in enumerate(document[1].split("\n")):
            occurrences_by_line[line.encode().strip().lower()].append(
                (document, position)
            )
    dropped = set()
    for key, occurrences in occurrences_by_line.items():
        if key and len({document for document, _ in occurrences}) >= min_documents:
            dropped.update(occurrences[keep_first:])
    for document in docs:
        lines = document[1].split("\n")
        kept_lines = [
            line for i, line in enumerate(lines) if (document, i) not in dropped
        ]
        yield document[0], len(lines), len(lines) - len(kept_lines), "\n".join(
            kept_lines
        )


@pytest.mark.parametrize(
    ("min_documents", "keep_first"), [(1, True), (10, False), (4, True)]
)
def test_matches_brute_force_across_arrow_batches(
    spark, as_if_large, min_documents, keep_first
):
    rng = random.Random(min_documents)
    lines = ["Menu", " menu\r", "", " ", "É", "é"] * 8 + [
        f"line {n}" for n in range(70)
    ]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(1, 20)))) for n in range(100)
    ]
    rows += [*edge_case_rows(), (100, "again\nonce\n" * 500)]
    docs_df = documents(spark, rows)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        bitmaps_df = line_dedup.compute_keep_bitmaps(docs_df, min_documents, keep_first)
        deduplicated_df = line_dedup.apply_bitmaps(docs_df, bitmaps_df)
        assert_same_rows(
            deduplicated_df, list(brute_force(rows, min_documents, keep_first))
        )


def test_bitmaps_are_run_length_encoded(spark):
    docs_df = documents(spark, [(1, "a\nb\nc"), (2, "A\nb\nnew\nnewer\nc"), (3, None)])
    bitmaps_df = line_dedup.compute_keep_bitmaps(docs_df).select("doc_id", "keep_runs")
    assert_same_rows(bitmaps_df, [(1, [3]), (2, [0, 2, 2, 1, 0]), (3, [1])])


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert line_dedup.apply_bitmaps(
        docs_df, line_dedup.compute_keep_bitmaps(docs_df)
    ).isEmpty()


def test_query_matches_reference_sql(spark, ordinary_dir):
    expected = run_reference_sql("boilerplate_lines", ordinary_dir)
    assert_same_table(queries.boilerplate_lines(spark, ordinary_dir), expected)
