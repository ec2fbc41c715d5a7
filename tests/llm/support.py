"""Helpers for building small test corpora. All text is synthetic."""

import random

import duckdb
import pyarrow as pa

from brickledger.llm.queries import expected_sql
from tests.support.compare import read_table

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that the operators use internally.
CLASHING_COLUMNS = """row found text_hash size offset block key position score spans keep node lines
    n_words document entry words label turn mentions origin vector is_query rank""".split()


def documents(spark, rows, partitions=3):
    """Build a DataFrame of (id, text[, source]) rows, with extra columns to test name clashes."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return with_clashing_columns(spark.createDataFrame(table).repartition(partitions))


def with_clashing_columns(df):
    return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in CLASHING_COLUMNS])


def random_text(rng: random.Random, num_words: int) -> str:
    syllables = ["ka", "lo", "mi", "ren", "tu", "sé", "vor", "an", "ñi", "de"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_rows(first_id=9000):
    """Return rows covering nulls, empty, blank and very long texts, and duplicate rows and IDs."""
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "﻿😀\x00 Ж\r\nж",
        random_text(random.Random(0), 60_000),
    ]
    rows = [(first_id + i, text) for i, text in enumerate(texts)]
    return [*rows, rows[3], (rows[3][0], "another text"), (None, "no id"), (None, None)]


def run_reference_sql(query_name, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.register(table_name, read_table(data_dir, table_name))
        return pa.table(connection.sql(expected_sql(query_name)))
