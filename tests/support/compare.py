"""Helpers for comparing query results as multisets of rows, ignoring order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from brickledger.crosscheck import expected_sql

TABLES = (
    "register_rows",
    "export_lines",
    "stored_houses",
    "register_changes",
    "resent_rows",
)


def read_table(data_dir, name) -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{name}.parquet")


def run_sql(sql, data_dir, **table_overrides) -> pa.Table:
    with duckdb.connect() as connection:
        for name in {*TABLES, *table_overrides}:
            table = (
                table_overrides[name]
                if name in table_overrides
                else read_table(data_dir, name)
            )
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def expected(name, data_dir, **table_overrides) -> pa.Table:
    return run_sql(expected_sql(name), data_dir, **table_overrides)


def collect_rows(result) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or list as tuples."""
    if isinstance(result, list):
        return [tuple(row) for row in result]
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, reference, tolerance=0.0):
    """Assert that rows match in any order; doubles may differ by the relative ``tolerance``."""
    actual, reference = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, reference)
    )
    for a, b in zip(actual, reference):
        rows_match = len(a) == len(b) and all(
            map(_make_tolerance_comparator(tolerance), a, b)
        )
        assert (
            rows_match
        ), f"got {a}\nwanted {b}\n({len(actual)} and {len(reference)} rows)"
    assert len(actual) == len(reference)


def assert_same_table(df, reference: pa.Table):
    """Assert that column names, types and rows match, allowing rounding error in double sums."""
    actual = df.toArrow()
    assert _get_schema_signature(actual) == _get_schema_signature(reference)
    assert_same_rows(actual, reference, tolerance=1e-11)


def _get_schema_signature(table):
    return [(field.name, str(field.type).split(",")[0]) for field in table.schema]


def _sort_key(row):
    """Sort by non-float values first so that rounding errors cannot misalign the rows."""
    fields = [(isinstance(value, float), value is not None, value) for value in row]
    exact_key = [
        (not_null, None if is_float else value) for is_float, not_null, value in fields
    ]
    return repr(exact_key), [value for is_float, _, value in fields if is_float]


def _make_tolerance_comparator(tolerance):
    def is_close(actual, reference):
        if isinstance(actual, float) and isinstance(reference, float):
            return math.isclose(actual, reference, rel_tol=tolerance, abs_tol=tolerance)
        return actual == reference

    return is_close
