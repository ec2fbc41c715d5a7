"""Exact per-group ranks and quantiles, without sorting or collecting a group in a single task.

Quantiles use the nearest-rank method: the value at position ``ceil(n * fraction)``, ascending.
A ``counts_df`` argument must have one row per group and non-null value, with its ``row_count``.
"""

from collections.abc import Mapping, Sequence
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brickledger.operators.grouping import count_by, row_count
from brickledger.operators.joins import join_lookup
from brickledger.operators.running import sum_after, sum_before, with_running_aggregates

# Accuracy for percentile_approx, giving a rank error of at most 0.5%. A group's sketches are all
# merged in one task, so they have to stay small.
COARSE_ACCURACY = 200


def with_ranks(counts_df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Add the counts of rows ``below`` and ``above`` each value within its group."""
    count = F.col("row_count")
    aggregates = {"below": sum_before(count), "above": sum_after(count)}
    return with_running_aggregates(counts_df, keys, [column], aggregates)


def with_ranks_low_cardinality(
    counts_df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Compute ``with_ranks`` using a plain window, for columns known to have low cardinality."""
    window = Window.partitionBy(*keys)
    cumulative_count = F.sum("row_count").over(window.orderBy(column))
    total = F.sum("row_count").over(window)
    return counts_df.withColumns(
        {
            "below": cumulative_count - F.col("row_count"),
            "above": total - cumulative_count,
        }
    )


def quantile(column: str, fraction: Column | float) -> Column:
    """Return an aggregate that computes a group's quantile from the output of ``with_ranks``."""
    cumulative_count = F.col("below") + F.col("row_count")
    return F.min(
        F.when(
            cumulative_count >= (cumulative_count + F.col("above")) * fraction,
            F.col(column),
        )
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantile_specs: Mapping[str, tuple[str, float]],
    accuracy: int = COARSE_ACCURACY,
) -> DataFrame:
    """Return the keys and one exact quantile column for each ``name: (column, fraction)``.

    Values must be finite doubles. Counting by value barely reduces high-cardinality data, so the
    first pass brackets each quantile with a coarse sketch, and the second collapses the values on
    each side of the bracket into one count. ``df`` is read twice, so it should be materialised.
    Nulls are ignored, and groups without values are omitted.
    """
    margin = 3 / accuracy
    brackets, observations = [], []
    for name, (column, fraction) in quantile_specs.items():
        fraction_bounds = [max(fraction - margin, 0.0), min(fraction + margin, 1.0)]
        brackets.append(
            F.percentile_approx(column, fraction_bounds, accuracy).alias(name)
        )
        observations.append(
            F.struct(
                F.lit(name), F.lit(fraction), _clamp_to_bracket(column, F.col(name))
            )
        )
    unpivot_expr = F.inline(F.array(*observations)).alias("name", "fraction", "value")
    bracketed_df = join_lookup(
        df, df.groupBy(*keys).agg(*brackets, row_count()), keys, "inner", "row_count"
    )
    clamped_df = bracketed_df.select(*keys, unpivot_expr).dropna(subset="value")
    ranked_df = with_ranks(
        count_by(clamped_df, *clamped_df.columns), [*keys, "name"], "value"
    )
    pivoted = ranked_df.groupBy(*keys).pivot("name", list(quantile_specs))
    return pivoted.agg(_assert_within_bracket(quantile("value", F.col("fraction"))))


def _clamp_to_bracket(column: str, bracket: Column) -> Column:
    """Replace values below the bracket with ``-inf`` and values above it with ``inf``."""
    value = F.col(column)
    return (
        F.when(value < bracket[0], -inf).when(value > bracket[1], inf).otherwise(value)
    )


def _assert_within_bracket(value: Column) -> Column:
    error = F.raise_error("The sketch's bracket did not contain the quantile")
    return F.when(F.abs(value) == inf, error).otherwise(value)
