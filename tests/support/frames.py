"""Builders for small inline test inputs. Columns omitted from a row default to null."""

from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from brickledger.schema import COLUMNS, HOUSE_SCHEMA, RAW_SCHEMA
from brickledger.sources.datasets import CHANGE_SCHEMA

HEADER = ",".join(COLUMNS)


def make_arrow_table(schema, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def houses(spark, *rows):
    return spark.createDataFrame(make_arrow_table(HOUSE_SCHEMA, rows))


def raw_rows(spark, *rows):
    return spark.createDataFrame(make_arrow_table(RAW_SCHEMA, rows))


def feed(spark, *changes):
    return spark.createDataFrame(make_arrow_table(CHANGE_SCHEMA, changes))


def make_change(change_id, house_id, kind="upsert", **fields):
    """Build a change record whose timestamps increase with ``change_id``."""
    timestamp = datetime(2025, 1, 1, tzinfo=UTC) + timedelta(minutes=change_id)
    timestamps = {"changed_at": timestamp, "received_at": timestamp}
    return (
        {"change_id": change_id, "change_kind": kind, "house_id": house_id}
        | timestamps
        | fields
    )


def make_csv_record(**fields) -> str:
    return ",".join(fields.get(name, "") for name in COLUMNS)


def make_export_line(**fields) -> str:
    return "\t".join(fields.get(name, "\\N") for name in COLUMNS)


def ids(df) -> list:
    return sorted(row.house_id for row in df.select("house_id").collect())
