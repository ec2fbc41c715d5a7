"""Group counts and sums, all of which use partial aggregation before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

_MERGE_GROUPS = 1024


def row_count() -> Column:
    """Return a ``count(*)`` aggregate aliased as ``row_count``."""
    return F.count("*").alias("row_count")


def count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the keys and ``row_count`` of every group, including groups with null keys."""
    return df.groupBy(*keys).agg(row_count())


def sum_columns(*columns: str) -> list[Column]:
    """Return sum aggregates that keep their column names, for merging partial totals."""
    return [F.sum(name).alias(name) for name in columns]


def group_for_partial_merge(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` and a partition-based bucket for the first stage of a two-stage merge.

    With a single stage, one task would fetch a group's sketches from every scan task.
    """
    bucketed_df = df.withColumn("_merge_group", F.spark_partition_id() % _MERGE_GROUPS)
    return bucketed_df.groupBy(*keys, "_merge_group")


def row_hash(columns: Sequence[str], seed: str = "") -> Column:
    """Return a 64-bit row hash. Spark's hash skips nulls, so null flags are hashed too."""
    return F.xxhash64(F.lit(seed), *columns, *[F.isnull(name) for name in columns])


def checksum(columns: Sequence[str]) -> Column:
    """Return an order-independent checksum aggregate of a group's rows, including duplicates."""
    return F.sum(row_hash(columns).cast("decimal(28, 0)"))
