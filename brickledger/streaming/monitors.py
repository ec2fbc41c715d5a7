"""Cumulative streaming reports, published after each micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from brickledger.functions.calendar import is_invalid_year, utc_day
from brickledger.operators.changes import clean_changes
from brickledger.operators.cleaning import clean
from brickledger.operators.grouping import row_count, sum_columns
from brickledger.operators.ranking import first_by, desc_with_tiebreaks, nulls_last
from brickledger.operators.running import with_row_number
from brickledger.sources import datasets
from brickledger.sources.tables import Table
from brickledger.streaming.runtime import KEPT_VERSIONS, replay, start_foreach_batch
from brickledger.workspace import scratch_folder, staged

_DAILY_QUALITY_COLUMNS = """
    changed_day date, upserts long, deletes long, no_house_id long, invalid_years long, no_area long
"""
_REGION_REPORT_COLUMNS = """
    region string, row_count long, place int, avg_year double,
    max_square double, largest_house_id string, min_square double, smallest_house_id string
"""


def daily_quality(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of change counts and data quality metrics by UTC change date."""
    schema = StructType.fromDDL(_DAILY_QUALITY_COLUMNS)
    return Table(spark, f"{output_dir}/daily_quality", schema, keep=KEPT_VERSIONS)


def region_reports(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of each region's rank, mean year, and largest and smallest building."""
    schema = StructType.fromDDL(_REGION_REPORT_COLUMNS)
    return Table(spark, f"{output_dir}/region_reports", schema, keep=KEPT_VERSIONS)


def start_daily_quality(feed_df: DataFrame, output_dir: str) -> list[StreamingQuery]:
    """Start a query that updates ``daily_quality`` from a change feed.

    Each change is counted once, on its event date, however late its duplicates arrive. The state
    therefore holds every change ID ever seen.
    """
    is_upsert = ~F.col("is_delete")
    metrics = {
        "upserts": is_upsert,
        "deletes": ~is_upsert,
        "no_house_id": F.isnull("house_id"),
        "invalid_years": is_upsert & is_invalid_year(F.col("maintenance_year")),
        "no_area": is_upsert & F.isnull("square"),
    }
    events_df = clean_changes(feed_df).select(
        "change_id",
        utc_day(F.col("changed_at")).alias("changed_day"),
        *[condition.cast("long").alias(name) for name, condition in metrics.items()],
        F.current_timestamp().alias("batch_time"),
    )
    # Unlike dropDuplicates, an aggregation deduplicates before the shuffle. In a stream,
    # current_timestamp() is the batch timestamp, so a change is new if its min and max are equal.
    deduplicated_df = events_df.groupBy("change_id", "changed_day", *metrics).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    table = daily_quality(feed_df.sparkSession, output_dir).create_if_absent()

    def update_daily_totals(batch_df: DataFrame, step: int) -> None:
        combined_df = (
            batch_df.filter("is_new")
            .select("changed_day", *metrics)
            .union(table.read(step - 1))
        )
        table.replace(
            combined_df.groupBy("changed_day").agg(*sum_columns(*metrics)), step
        )

    return [
        start_foreach_batch(
            deduplicated_df, update_daily_totals, output_dir, "daily_quality"
        )
    ]


def start_region_reports(raw_df: DataFrame, output_dir: str) -> list[StreamingQuery]:
    """Start a query that updates ``region_reports`` from raw rows. State is one row per region."""
    id_if_has_area = F.when(F.isnotnull("square"), F.col("house_id"))
    largest_first = [F.isnull("square"), *desc_with_tiebreaks("square", "house_id")]
    houses_df = clean(raw_df)
    region_stats_df = houses_df.groupBy("region").agg(
        row_count(),
        F.avg("maintenance_year").alias("avg_year"),
        F.max("square").alias("max_square"),
        first_by(id_if_has_area, largest_first).alias("largest_house_id"),
        F.min("square").alias("min_square"),
        first_by(id_if_has_area, nulls_last("square", "house_id")).alias(
            "smallest_house_id"
        ),
    )
    table = region_reports(raw_df.sparkSession, output_dir).create_if_absent()

    def rank_and_publish(totals_df: DataFrame, step: int) -> None:
        # Ranking scans its input twice, so materialize it to avoid rereading the state store.
        table.replace(
            with_row_number(
                staged(totals_df), desc_with_tiebreaks("row_count", "region")
            ),
            step,
        )

    return [
        start_foreach_batch(
            region_stats_df, rank_and_publish, output_dir, "region_reports", "complete"
        )
    ]


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full change feed and return the daily data quality metrics."""
    output_dir = scratch_folder(spark, "stream")
    feed_df = datasets.register_changes(spark, data_dir)
    replay(feed_df, lambda stream_df: start_daily_quality(stream_df, output_dir))
    return daily_quality(spark, output_dir).read()


def stream_region_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full register and return the region report."""
    output_dir = scratch_folder(spark, "stream")
    raw_df = datasets.register_rows(spark, data_dir)
    replay(raw_df, lambda stream_df: start_region_reports(stream_df, output_dir))
    return region_reports(spark, output_dir).read()
