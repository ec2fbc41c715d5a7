"""Ingest delivered CSV files and report unusable files and malformed records to data providers."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickledger.schema import COLUMNS
from brickledger.sources import datasets, deliveries
from brickledger.sources.tables import publish, publish_and_read
from brickledger.workspace import scratch_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Delivery:
    """The staged records from a delivery's usable files, and the count of unusable files."""

    rows: DataFrame
    unusable_files: int


class UnusableDeliveryError(ValueError):
    """Raised when a delivery contains no usable files."""


def parse_delivery(
    spark: SparkSession, source: str, skip_padding: bool = False
) -> DataFrame:
    """Parse the records in ``source`` into raw fields; see ``deliveries.read_records``."""
    return deliveries.with_cells(
        deliveries.read_records(spark, source, skip_padding), skip_padding
    )


def ingest_delivery(
    spark: SparkSession,
    source: str,
    output: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    skip_padding: bool = False,
    allow_empty: bool = False,
) -> Delivery:
    """Parse, ``convert`` and store a delivery in one pass, and publish ``output/unusable_files``.

    A delivery without any usable file raises ``UnusableDelivery``, unless ``allow_empty``: loading
    it would empty the table. A file that holds only a header is usable.
    """
    store = deliveries.make_cell_store(transform, skip_padding)
    parsed_df = deliveries.read_records(spark, source, skip_padding, store=store)
    report_path = f"{output}/unusable_files"
    unusable_count = publish(deliveries.unusable_files(parsed_df), report_path)
    if unusable_count:
        log.warning(
            "%d files are unusable and give no rows; see %s",
            unusable_count,
            report_path,
        )
    if not allow_empty and parsed_df.filter("missing_columns = ''").isEmpty():
        raise UnusableDeliveryError(
            f"None of the {unusable_count} files in {source} is usable; see {report_path}"
        )
    return Delivery(deliveries.register_rows(parsed_df), unusable_count)


def read_delivery(
    spark: SparkSession, source: str, output: str, allow_empty: bool = False
) -> DataFrame:
    """Return ``file_id`` and the twelve raw columns for every record; see ``ingest_delivery``."""
    delivery = ingest_delivery(spark, source, output, allow_empty=allow_empty)
    return delivery.rows.select("file_id", *COLUMNS)


def quarantine_ragged_records(
    spark: SparkSession, source: str, output: str
) -> DataFrame:
    """Publish records with too few or too many fields and return them with their raw text."""
    error_type = F.when(
        F.col("record_fields") < F.col("header_fields"), "short"
    ).otherwise("long")
    records_df = deliveries.register_rows(parse_delivery(spark, source))
    ragged_df = records_df.filter("ragged").select(
        "file_id",
        "house_id",
        "header_fields",
        "record_fields",
        error_type.alias("damage"),
        "file_name",
        "record",
    )
    return publish_and_read(ragged_df, f"{output}/ragged_records")


def read_register_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the UTF-16 and UTF-8 source files as raw rows, mapping columns by each file's header."""
    source = datasets.table_path(data_dir, "register_files")
    return read_delivery(
        spark, source, scratch_folder(spark, "intake"), allow_empty=True
    )


def ragged_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose field count differs from the header's, for data providers to correct."""
    source = datasets.table_path(data_dir, "register_files")
    ragged_df = quarantine_ragged_records(
        spark, source, scratch_folder(spark, "intake")
    )
    return ragged_df.drop("file_name", "record")


def repair_padded_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the files leniently, recovering records with a tab or space before an opening quote."""
    source = datasets.table_path(data_dir, "register_files")
    records_df = deliveries.register_rows(
        parse_delivery(spark, source, skip_padding=True)
    )
    return records_df.select(
        "file_id", "house_id", "locality_name", "description", "ragged"
    )
