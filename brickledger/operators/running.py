"""Running aggregates and row numbers over groups of any size.

A window processes each group in a single task, which fails for a group holding a third of a large
table. Instead, rows are range-partitioned into slices of roughly equal size, windows run within
each slice, and only groups that cross a slice boundary exchange one total per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brickledger.operators.layout import fits_one_task
from brickledger.operators.ranking import Order
from brickledger.workspace import checkpoint_rows

_SLICE = "_slice"
_GROUP = "_group"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a group's preceding or following rows, excluding the current row.

    ``combine`` merges two partial aggregates, either of which may be null.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    over_later_rows: bool

    def within(
        self, partition_keys: Sequence[str], order: Order, offset: Column
    ) -> Column:
        """Aggregate over a plain window and combine with the ``offset`` from other partitions."""
        # Reverse the sort order to aggregate following rows: a frame that ends at the last row
        # would be recomputed for every row.
        sort_keys = (
            [F.desc(sort_key) for sort_key in order] if self.over_later_rows else order
        )
        window = Window.partitionBy(*partition_keys).orderBy(*sort_keys)
        local_agg = self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return self.combine(local_agg, offset)


def sum_before(value: Column) -> RunningAggregate:
    """Return a running sum over preceding rows; 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b), False
    )


def sum_after(value: Column) -> RunningAggregate:
    """Return a running sum over following rows; 0 for the last row."""
    return replace(sum_before(value), over_later_rows=True)


def min_after(value: Column) -> RunningAggregate:
    """Return a running minimum over following rows; null for the last row."""
    return RunningAggregate(value, F.min, F.least, True)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running ``aggregates`` per group of ``keys``, or over all rows if ``keys`` is empty.

    Rows that tie on keys and order land in one partition, so aggregate duplicates to counts first.
    """
    partitioned_df, num_partitions = _range_partition(df, [*keys, *order])
    offsets = dict.fromkeys(aggregates, F.lit(None))
    if num_partitions > 1:
        partitioned_df = _with_partition_offsets(
            partitioned_df, keys, aggregates
        ).repartitionById(num_partitions, _SLICE)
        offsets = {name: F.col(name) for name in aggregates}
    partition_keys = [_SLICE, *keys]
    results = {
        name: aggregates[name].within(partition_keys, order, offsets[name])
        for name in aggregates
    }
    return partitioned_df.withColumns(results).drop(_SLICE, _GROUP)


def with_row_number(df: DataFrame, order: Order) -> DataFrame:
    """Prepend a 1-based row number column, ``place``. The order must have no ties."""
    counted_df = with_running_aggregates(
        df, [], order, {"_earlier": sum_before(F.lit(1))}
    )
    return counted_df.select(
        (F.col("_earlier") + 1).cast("int").alias("place"), "*"
    ).drop("_earlier")


def _range_partition(df: DataFrame, order: Order) -> tuple[DataFrame, int]:
    """Return the range-partitioned rows with their partition id, and the partition count."""
    if fits_one_task(df):
        return df.coalesce(1).withColumn(_SLICE, F.spark_partition_id()), 1
    partitioned_df = df.repartitionByRange(*order)
    # Checkpoint to pin the sampled range boundaries, which must be the same in every later step.
    checkpointed_df = checkpoint_rows(
        partitioned_df.withColumn(_SLICE, F.spark_partition_id())
    )
    return checkpointed_df, checkpointed_df.rdd.getNumPartitions()


def _with_partition_offsets(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add a column named after each aggregate, holding the group's offset from other partitions."""
    global_group = F.col(_SLICE) >= 0
    keyed_df = partitioned_df.withColumn(
        _GROUP, F.struct(*keys) if keys else global_group
    )
    boundary_df = keyed_df
    if keys:
        bounds_df = keyed_df.groupBy(_SLICE).agg(
            F.array(F.min(_GROUP), F.max(_GROUP)).alias("_ends")
        )
        boundary_df = keyed_df.join(F.broadcast(bounds_df), _SLICE).filter(
            F.array_contains("_ends", F.col(_GROUP))
        )
    totals_df = boundary_df.groupBy(_SLICE, _GROUP).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
    )
    offset_exprs = {
        name: replace(agg, value=F.col(name)).within([_GROUP], [_SLICE], F.lit(None))
        for name, agg in aggregates.items()
    }
    # Both broadcasts stay small: one bounds row and at most two offset rows per partition.
    offsets_df = F.broadcast(totals_df.withColumns(offset_exprs))
    return keyed_df.join(offsets_df, [_SLICE, _GROUP], "left")
