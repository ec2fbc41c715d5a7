"""Streaming ingestion of register files and export lines, exactly once across restarts."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from brickledger.functions.calendar import is_invalid_year
from brickledger.operators.cleaning import clean
from brickledger.operators.grouping import row_count
from brickledger.schema import COLUMNS, HOUSE_SCHEMA
from brickledger.session import run_concurrently
from brickledger.sources import datasets, deliveries, exports, folders
from brickledger.sources.tables import Table
from brickledger.streaming import runtime
from brickledger.workspace import scratch_folder

log = logging.getLogger(__name__)

_FILE_HOUSE_SCHEMA = StructType([datasets.FILE_SCHEMA["file_id"], *HOUSE_SCHEMA])
_UNUSABLE_SCHEMA = StructType(
    [
        datasets.FILE_SCHEMA["file_id"],
        *[
            StructField(name, StringType())
            for name in ("file_name", "missing_columns", "reason")
        ],
    ]
)
_LINE_HOUSE_SCHEMA = StructType([datasets.LINE_SCHEMA["line_id"], *HOUSE_SCHEMA])


def delivered_houses(spark: SparkSession, output_dir: str) -> Table:
    """Return the target table of a file load: ``file_id`` and the twelve cleaned columns."""
    return Table(
        spark, f"{output_dir}/houses", _FILE_HOUSE_SCHEMA, keep=runtime.KEPT_VERSIONS
    )


def start_folder_load(
    spark: SparkSession, source_dir: str, output_dir: str
) -> list[StreamingQuery]:
    """Like ``start_file_load``, but ingest CSV files of any size moved into ``source_dir``.

    Empty and hidden files are also recorded as unusable. Hidden files do not trigger a
    micro-batch, so they are recorded with the next one.
    """

    def parse_batch(
        listing_df: DataFrame, store: deliveries.Store, recorded_df: DataFrame
    ) -> DataFrame:
        skipped_df = folders.list_skipped_files(listing_df.sparkSession, source_dir)
        new_skipped_df = skipped_df.join(
            recorded_df.selectExpr("file_name AS path"), "path", "anti"
        )
        return deliveries.read_listed_files(
            listing_df.unionByName(new_skipped_df), store=store
        )

    return _start_load(folders.watch_files(spark, source_dir), output_dir, parse_batch)


def start_file_load(files_df: DataFrame, output_dir: str) -> list[StreamingQuery]:
    """Append the files' cleaned rows to ``delivered_houses`` and record any ``unusable_files``."""
    return _start_load(
        files_df,
        output_dir,
        lambda batch_df, store, _: deliveries.parse_file_table(batch_df, store=store),
    )


def start_export_load(lines_df: DataFrame, output_dir: str) -> list[StreamingQuery]:
    """Append decoded lines to ``output_dir/houses`` and malformed ones to ``rejected_lines``.

    Both outputs retain the input columns other than ``line_text``, which identify a line's source.
    """
    metadata_cols = lines_df.drop("line_text").columns
    return [
        runtime.start_appending(
            exports.decode_lines(lines_df, keep=metadata_cols), output_dir, "houses"
        ),
        runtime.start_appending(
            exports.rejected_lines(lines_df), output_dir, "rejected_lines"
        ),
    ]


def stream_register_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the register files into a table and aggregate it by file and region."""
    output_dir = scratch_folder(spark, "stream")
    files_df = datasets.register_files(spark, data_dir)
    runtime.replay(files_df, lambda stream_df: start_file_load(stream_df, output_dir))
    houses_df = delivered_houses(spark, output_dir).read()
    return houses_df.groupBy("file_id", "region").agg(
        row_count(),
        F.count_if(is_invalid_year(F.col("maintenance_year"))).alias("invalid_years"),
        F.sum("square").alias("total_square"),
    )


def stream_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export as a stream and return each line's outcome, loaded or rejected."""
    output_dir = scratch_folder(spark, "stream")
    lines_df = datasets.export_lines(spark, data_dir)
    runtime.replay(lines_df, lambda stream_df: start_export_load(stream_df, output_dir))
    loaded_df = runtime.read_appended(
        spark, output_dir, "houses", _LINE_HOUSE_SCHEMA
    ).select(
        "line_id",
        F.lit("loaded").alias("outcome"),
        F.lit(len(COLUMNS)).alias("field_count"),
        "house_id",
        "region",
        "square",
        "description",
    )
    malformed_df = runtime.read_appended(
        spark, output_dir, "rejected_lines", loaded_df.schema
    )
    rejected_df = malformed_df.withColumn("outcome", F.lit("rejected"))
    return loaded_df.unionByName(rejected_df, allowMissingColumns=True)


def _start_load(
    files_df: DataFrame,
    output_dir: str,
    parse_batch: Callable[[DataFrame, deliveries.Store, DataFrame], DataFrame],
) -> list[StreamingQuery]:
    """Start a load. ``parse_batch`` takes a batch, a store and the unusable files so far."""
    spark = files_df.sparkSession
    houses_table = delivered_houses(spark, output_dir).create_if_absent()
    unusable_table = Table(
        spark,
        f"{output_dir}/unusable_files",
        _UNUSABLE_SCHEMA,
        (),
        runtime.KEPT_VERSIONS,
    )
    unusable_table.create_if_absent()

    def load_batch(batch_df: DataFrame, step: int) -> None:
        parsed_df = parse_batch(
            batch_df, deliveries.make_cell_store(clean), unusable_table.read(step - 1)
        )
        counts = run_concurrently(
            batch_df.sparkSession,
            lambda: houses_table.append(deliveries.register_rows(parsed_df), step),
            lambda: unusable_table.append(deliveries.unusable_files(parsed_df), step),
        )
        log.info("Batch %d loaded %d rows and had %d unusable files", step, *counts)

    return [runtime.start_foreach_batch(files_df, load_batch, output_dir, "houses")]
