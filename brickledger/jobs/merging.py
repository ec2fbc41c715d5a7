"""Batch jobs that merge the change feed into the table and derive building version history."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickledger.jobs.loading import table_of_stored_houses
from brickledger.jobs.summaries import write_job_summary
from brickledger.operators import changes
from brickledger.operators.cleaning import nullify_non_finite
from brickledger.plans.editions import build_version_history
from brickledger.session import run_concurrently
from brickledger.sources import datasets
from brickledger.sources.tables import Table, publish, publish_and_read
from brickledger.workspace import scratch_folder, staged


@dataclass(frozen=True)
class MergeCounts:
    """Operation counts for a merge. Deletes of ids absent from the table are not counted."""

    ids_inserted: int
    ids_replaced: int
    ids_deleted: int
    changes_set_aside: int


def merge_feed(feed_df: DataFrame, table: Table, output: str) -> MergeCounts:
    """Upsert or delete each building according to its latest change. The merge is idempotent.

    Changes without an id are quarantined in ``output/changes_without_id``. The result is written
    as a new table version, so a failed merge leaves the existing rows intact.
    """
    spark = feed_df.sparkSession
    target_df = nullify_non_finite(table.read())
    latest_df, quarantined_count = run_concurrently(
        spark,
        lambda: staged(changes.get_latest_changes(changes.clean_changes(feed_df))),
        lambda: publish(
            changes.filter_missing_house_id(feed_df), f"{output}/changes_without_id"
        ),
    )
    target_ids_df = target_df.select(
        "house_id", F.lit(True).alias("is_stored")
    ).distinct()
    metrics_df = latest_df.join(target_ids_df, "house_id", "left").selectExpr(
        "count_if(NOT is_delete AND is_stored IS NULL)",
        "count_if(NOT is_delete AND is_stored)",
        "count_if(is_delete AND is_stored)",
    )
    metrics_row, _ = run_concurrently(
        spark,
        metrics_df.first,
        lambda: table.replace(changes.apply_changes(target_df, latest_df)),
    )
    counts = MergeCounts(*metrics_row, quarantined_count)
    write_job_summary(spark, output, "merge", asdict(counts))
    return counts


def merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the stored table and return the resulting rows."""
    scratch_dir = scratch_folder(spark, "merge")
    table = table_of_stored_houses(spark, data_dir, scratch_dir)
    merge_feed(datasets.register_changes(spark, data_dir), table, scratch_dir)
    return table.read()


def house_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each building in the change feed, with its validity period."""
    feed_df = datasets.register_changes(spark, data_dir)
    return publish_and_read(
        build_version_history(feed_df), scratch_folder(spark, "history")
    )
