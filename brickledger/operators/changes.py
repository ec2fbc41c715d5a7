"""Change data capture (CDC) logic shared by batch merges and streaming jobs.

A change either upserts a building, replacing all its rows with one, or deletes them. Only the
latest change per building applies, so out-of-order and duplicate deliveries are safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickledger.functions.cells import is_missing
from brickledger.operators.cleaning import clean
from brickledger.operators.joins import join_lookup

# The latest change has the highest values in these columns, regardless of arrival time.
CHANGE_ORDER = ("changed_at", "change_id")


def clean_changes(feed_df: DataFrame) -> DataFrame:
    """Cast the change feed to the typed schema and replace ``change_kind`` with ``is_delete``."""
    is_delete = F.col("change_kind") == "delete"
    return clean(feed_df).withColumn("is_delete", is_delete).drop("change_kind")


def filter_missing_house_id(feed_df: DataFrame) -> DataFrame:
    """Return the raw changes that cannot be applied because ``house_id`` is missing."""
    return feed_df.filter(is_missing(F.col("house_id")))


def get_latest_changes(changes_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest cleaned change per ``house_id`` and any ``extra_keys``.

    Using an aggregate allows partial aggregation before the shuffle and also works on streams.
    """
    keys = ["house_id", *extra_keys]
    value_columns = [name for name in changes_df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*CHANGE_ORDER)).alias("latest")
    grouped = changes_df.filter(F.isnotnull("house_id")).groupBy(*keys)
    return grouped.agg(latest).select(*keys, "latest.*")


def apply_changes(target_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Apply each building's latest upsert or delete to ``target_df``, keeping its columns."""
    unchanged_df = join_lookup(
        target_df, latest_df.select("house_id"), ["house_id"], "anti"
    )
    return (
        latest_df.filter("NOT is_delete")
        .select(*target_df.columns)
        .unionByName(unchanged_df)
    )
