"""Helpers for controlling partitioning, file layout and expression evaluation."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SMALL_BYTES_PER_CORE = 2 << 20

# An estimate above this means that Spark does not know the size.
_UNKNOWN_BYTES = 1 << 50
_MAX_TASKS = 20_000


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    return _size_setting(spark, "spark.sql.autoBroadcastJoinThreshold")


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on input file sizes, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_one_task(df: DataFrame) -> bool:
    """Return whether AQE would coalesce any shuffle of ``df`` into a single partition."""
    spark = df.sparkSession
    coalesce_prefix = "spark.sql.adaptive.coalescePartitions"
    enabled_flags = [
        spark.conf.get(f"{feature}.enabled")
        for feature in ("spark.sql.adaptive", coalesce_prefix)
    ]
    min_partition_bytes = _size_setting(spark, f"{coalesce_prefix}.minPartitionSize")
    return (
        enabled_flags == ["true", "true"] and estimated_bytes(df) <= min_partition_bytes
    )


def estimate_task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate the task count for about ``bytes_per_task`` of input each; at least one per core."""
    spark = df.sparkSession
    size_bytes = estimated_bytes(df)
    num_tasks = (
        size_bytes // bytes_per_task + 1
        if size_bytes < _UNKNOWN_BYTES
        else shuffle_partitions(spark)
    )
    return max(min(num_tasks, _MAX_TASKS), spark.sparkContext.defaultParallelism)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Spark already splits larger inputs across cores, so they are returned without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimated_bytes(df) < num_cores * _SMALL_BYTES_PER_CORE
    return df.repartition(num_cores) if is_small else df


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expression is evaluated only once per row.

    The optimizer inlines an ordinary column's expression into the filters and lambdas that use
    it. Generator output is not inlined, so the value is exploded from a single-element array.
    """
    return df.withColumn(name, F.explode_outer(F.array(expr)))


def sort_for_storage(
    df: DataFrame, sort_by: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort rows, so that file statistics allow data skipping on the sort key.

    The source partition id is the last range key. It lets a hot key span several files and,
    unlike a random salt, is stable across task retries.
    """
    range_keys = [*sort_by, "_origin"]
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*([num_partitions] if num_partitions else []), *range_keys)
        .drop("_origin")
        .sortWithinPartitions(*sort_by)
    )


def _size_setting(spark: SparkSession, config_key: str) -> int:
    """Parse a size setting such as ``10MB``, ``1048576b`` or ``-1`` into bytes."""
    setting = spark.conf.get(config_key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
