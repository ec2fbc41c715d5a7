"""Export the register as escaped TSV and validate the output."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickledger.functions import tsv
from brickledger.functions.cells import to_double
from brickledger.plans.reports import clean_houses
from brickledger.schema import COLUMNS, DOUBLE_COLUMNS, TEXT_COLUMNS
from brickledger.sources import datasets, exports
from brickledger.workspace import scratch_folder

log = logging.getLogger(__name__)


def export_houses(houses_df: DataFrame, path: str) -> exports.ExportSize:
    """Overwrite the export at ``path`` with the twelve columns of ``houses_df``, in table order."""
    size = exports.write_export(houses_df.select(*COLUMNS), path)
    log.info("Exported %d rows, %d bytes, to %s", size.rows, size.bytes, path)
    return size


def parse_escaped_fields(lines_df: DataFrame) -> DataFrame:
    """Split each line into fields, without unescaping them, and add ``field_count``.

    Only double columns are parsed as numbers, because their formatting can vary for the same value.
    """
    fields = {name: F.get("fields", position) for position, name in enumerate(COLUMNS)}
    output_columns = fields | {name: to_double(fields[name]) for name in DOUBLE_COLUMNS}
    return _with_split_fields(lines_df).select(
        *[field.alias(name) for name, field in output_columns.items()],
        F.array_size("fields").alias("field_count"),
    )


def compute_export_metrics(lines_df: DataFrame) -> DataFrame:
    """Return one row counting written rows, loadable rows, nulls, text bytes and total bytes."""
    text_fields = [F.get("fields", COLUMNS.index(name)) for name in TEXT_COLUMNS]
    field_count = F.array_size("fields")
    line_metrics = {
        "rows_written": F.lit(1),
        "rows_loadable": (field_count == len(COLUMNS)).cast("int"),
        "null_fields": field_count
        - F.array_size(F.array_remove("fields", tsv.NULL_MARKER)),
        "text_bytes": F.octet_length(F.concat(*text_fields)),
        "bytes_written": F.octet_length("line_text") + 1,
    }
    return _with_split_fields(lines_df).agg(
        *[
            F.zeroifnull(F.sum(metric)).alias(name)
            for name, metric in line_metrics.items()
        ]
    )


def export_escaped_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned register and return the written lines split into fields."""
    return parse_escaped_fields(_export_and_reread(clean_houses(spark, data_dir)))


def export_write_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned register and compute metrics from the files a load would read."""
    return compute_export_metrics(_export_and_reread(clean_houses(spark, data_dir)))


def export_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and decode the stored table. Lossless, except that NaN and infinities become null."""
    return exports.decode_lines(
        _export_and_reread(datasets.stored_houses(spark, data_dir))
    )


def _export_and_reread(houses_df: DataFrame) -> DataFrame:
    path = scratch_folder(houses_df.sparkSession, "export")
    export_houses(houses_df, path)
    return exports.read_export(houses_df.sparkSession, path)


def _with_split_fields(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("fields", tsv.split_fields(F.col("line_text")))
