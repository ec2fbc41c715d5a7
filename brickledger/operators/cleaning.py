"""Casting of raw values to the typed schema, and related row checks. No rows are dropped."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickledger.functions.cells import (
    null_if_not_finite,
    null_if_missing,
    normalize_number_format,
    to_type,
)
from brickledger.functions.text import concat_matching_names
from brickledger.schema import (
    DOUBLE_COLUMNS,
    HOUSE_SCHEMA,
    IDENTIFYING_COLUMNS,
    NUMERIC_COLUMNS,
    REQUIRED_COLUMNS,
    TEXT_COLUMNS,
)
from brickledger.session import built_once


def clean(raw: DataFrame) -> DataFrame:
    """Cast the twelve raw columns to their schema types. Other columns pass through.

    Missing-value markers and unparseable numbers become null. Text is otherwise unchanged, and
    implausible values are left for the data quality checks.
    """
    return raw.withColumn("square", _normalized_square()).withColumns(_typed_columns())


def clean_and_flag_empty(raw: DataFrame) -> DataFrame:
    """Apply ``clean`` and add ``is_empty``, true if the id and both coordinates were missing.

    The flag is computed before casting, so a row with malformed coordinates is not empty.
    """
    return clean(raw.withColumn("is_empty", _is_empty_row()))


def nullify_non_finite(houses: DataFrame) -> DataFrame:
    """Replace NaN and infinite doubles left in a table by earlier loads with nulls."""
    return houses.withColumns(
        {name: null_if_not_finite(F.col(name)) for name in DOUBLE_COLUMNS}
    )


def null_column_names(required_columns: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Return the comma-separated names of a row's null required columns, or an empty string."""
    return concat_matching_names({name: F.isnull(name) for name in required_columns})


@built_once
def _normalized_square() -> Column:
    return normalize_number_format(F.col("square"))


@built_once
def _typed_columns() -> dict[str, Column]:
    text_exprs = {name: null_if_missing(F.col(name)) for name in TEXT_COLUMNS}
    numeric_exprs = {
        name: to_type(F.col(name), HOUSE_SCHEMA[name].dataType)
        for name in NUMERIC_COLUMNS
    }
    return text_exprs | numeric_exprs


@built_once
def _is_empty_row() -> Column:
    return F.coalesce(
        *[null_if_missing(F.col(name)) for name in IDENTIFYING_COLUMNS]
    ).isNull()
