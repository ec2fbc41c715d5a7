"""Top-N selection, overall or per group, without sorting a whole group in a single task.

An *order* is a list of columns or names, each sorted ascending with nulls first. Negate a number to
sort it descending. This form works for sorts, windows and ``min`` of a struct alike.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def nulls_last(*columns: str) -> list[Column | str]:
    """Return sort keys for the given columns, each ascending with nulls last."""
    return [sort_key for name in columns for sort_key in (F.isnull(name), name)]


def desc_with_tiebreaks(column: str, *tiebreaks: str) -> list[Column | str]:
    """Return sort keys: numeric ``column`` descending, then ``tiebreaks`` ascending, nulls last."""
    return [F.negative(column), *nulls_last(*tiebreaks)]


def first_by(value: Column | str, order: Order) -> Column:
    """Return an aggregate for ``value`` in the group's first row. Supports partial aggregation."""
    return F.min_by(value, F.struct(*order))


def top_rows(df: DataFrame, order: Order, limit: int) -> DataFrame:
    """Return the top ``limit`` rows, with a 1-based ``place`` as the first column.

    Each task keeps only its local top rows, and at most ``limit`` rows are collected for ranking.
    """
    entry = F.struct(F.struct(*order).alias("rank"), F.struct("*").alias("row"))
    collected_df = (
        df.orderBy(*order).limit(limit).agg(F.sort_array(F.collect_list(entry)))
    )
    exploded_df = collected_df.toDF("entries").select(F.posexplode("entries.row"))
    return exploded_df.selectExpr("pos + 1 AS place", "col.*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based ``place`` as the first column.

    Spark also applies the limit before the shuffle, so each task sends at most ``limit`` rows
    for even the largest group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.select(row_number.alias("place"), "*").filter(F.col("place") <= limit)
