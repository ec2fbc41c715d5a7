"""Readers for the Parquet tables in a data directory. Explicit schemas avoid an inference job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from brickledger.schema import HOUSE_SCHEMA, RAW_SCHEMA

FILE_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("file_bytes", BinaryType()),
    ]
)
LINE_SCHEMA = StructType(
    [StructField("line_id", LongType()), StructField("line_text", StringType())]
)
CHANGE_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("changed_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("change_kind", StringType()),
        *RAW_SCHEMA,
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def register_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current register as raw CSV values. It has no key, and all columns are nullable."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, "register_rows"))


def register_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered CSV files, one row per file with its full content."""
    return spark.read.schema(FILE_SCHEMA).parquet(
        table_path(data_dir, "register_files")
    )


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an escaped TSV export, one row per line. ``line_id`` orders lines and may have gaps."""
    return spark.read.schema(LINE_SCHEMA).parquet(table_path(data_dir, "export_lines"))


def stored_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed table from a previous load, including its duplicate rows and NaN values."""
    return spark.read.schema(HOUSE_SCHEMA).parquet(
        table_path(data_dir, "stored_houses")
    )


def register_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored table's change feed. Rows with the same ``change_id`` are duplicates."""
    return spark.read.schema(CHANGE_SCHEMA).parquet(
        table_path(data_dir, "register_changes")
    )


def new_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw entries submitted under new IDs, many of which duplicate a registered building."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, "new_entries"))


def resent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored table's raw source rows, as resent by the regions for reconciliation."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, "resent_rows"))
