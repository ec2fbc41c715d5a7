"""Helpers for array columns that run in near-linear time in the array length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often a lambda references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array. ``combine`` must be associative.

    Uses O(log n) passes, doubling the offset each time, because appending to an accumulator would
    copy the array for every element.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < offset, x).otherwise(combine(acc[i - offset], x)),
        )

    def run_scan(initial: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(initial) + 1).cast("int"))
        return F.aggregate(steps, initial, scan_step)

    return let(values, run_scan)
