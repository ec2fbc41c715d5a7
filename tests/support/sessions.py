"""Helpers for overriding Spark session config and inspecting query plans and metrics."""

import uuid
from contextlib import contextmanager

from pyspark.sql import functions as F


@contextmanager
def settings(spark, values):
    """Temporarily override session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_final_plan(df) -> str:
    """Execute a DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_largest_partition_fraction(df) -> float:
    """Return the fraction of a DataFrame's rows that are in its largest partition."""
    counts = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def with_read_counter(df):
    """Return an equivalent DataFrame and a function that reports how many times it was scanned."""
    row_count = df.count()
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / row_count


def count_scanned_rows(spark, action) -> int:
    """Run an action and return the total number of rows or lines its tasks read from files."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = {stage for job in jobs for stage in job.stageIds}
    # In a long-running session, skipped stages are soon evicted from the status store.
    retained = filter(sc.statusTracker().getStageInfo, stages)
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage).inputRecords()
        for stage in retained
    )
