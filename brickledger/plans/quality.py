"""Data quality reports on missing, unparseable and invalid register values. No data is removed."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brickledger.functions.calendar import is_invalid_year
from brickledger.functions.cells import (
    is_missing,
    null_if_missing,
    normalize_number_format,
    to_double,
)
from brickledger.operators.cleaning import (
    clean,
    clean_and_flag_empty,
    null_column_names,
)
from brickledger.operators.grouping import count_by, row_count
from brickledger.operators.layout import spread, estimate_task_count
from brickledger.schema import COLUMNS, FIRST_VALID_YEAR, NUMERIC_COLUMNS, VALID_YEARS
from brickledger.sources import datasets

# On-disk input bytes per distinct-count task. The data is about 50 times larger in memory.
_PROFILE_BYTES_PER_TASK = 4 << 20


def quality_counts(valid_years: tuple[int, int] = VALID_YEARS) -> list[Column]:
    """Build total, empty and invalid-year count aggregates for ``clean_and_flag_empty`` output."""
    return [
        F.count("*").alias("total_rows"),
        F.count_if("is_empty").alias("empty_rows"),
        F.count_if(is_invalid_year(F.col("maintenance_year"), *valid_years)).alias(
            "invalid_years"
        ),
    ]


def score_regions(raw_df: DataFrame) -> DataFrame:
    """Count check failures per region; ``sound_share`` is the fraction of rows with no failures."""
    failure_conditions = {
        "empty_rows": F.col("is_empty"),
        "invalid_years": is_invalid_year(F.col("maintenance_year")),
        "no_area": F.isnull("square"),
        "lacking_required": null_column_names() != "",
    }
    flagged_df = clean_and_flag_empty(raw_df).withColumns(failure_conditions)
    return flagged_df.groupBy("region").agg(
        row_count(),
        *[F.count_if(name).alias(name) for name in failure_conditions],
        (F.count_if(~F.greatest(*failure_conditions)) / F.count("*")).alias(
            "sound_share"
        ),
    )


def find_invalid_years(raw_df: DataFrame) -> DataFrame:
    """Return rows with an invalid year, including the raw value and the ``reason``."""
    year = F.col("maintenance_year")
    reason = (
        F.when(is_missing(F.col("raw_year")), "missing")
        .when(year.isNull(), "unreadable")
        .when(year < FIRST_VALID_YEAR, "too_early")
        .otherwise("too_late")
    )
    invalid_df = clean(raw_df.withColumn("raw_year", year)).filter(
        is_invalid_year(year)
    )
    return invalid_df.select(
        "house_id", "region", "raw_year", year, reason.alias("reason")
    )


def count_missing_markers(raw_df: DataFrame) -> DataFrame:
    """Count missing-value markers per column; nulls and empty strings are (null) and (empty)."""
    cell = F.col("cell")
    marker = F.when(cell.isNull(), "(null)").when(cell == "", "(empty)").otherwise(cell)
    missing_df = raw_df.unpivot([], list(COLUMNS), "column_name", "cell").filter(
        is_missing(cell)
    )
    counts_df = count_by(missing_df, "column_name", marker.alias("marker"))
    return counts_df.withColumnRenamed("row_count", "cell_count")


def audit_area_formats(raw_df: DataFrame) -> DataFrame:
    """Return each distinct raw area string with its row count, parsed value and ``status``."""
    raw_area = F.col("raw_square")
    counts_df = count_by(
        raw_df.select(F.col("square").alias("raw_square")).dropna(), "raw_square"
    )
    status = (
        F.when(is_missing(raw_area), "missing")
        .when(F.isnotnull("square"), "parsed")
        .otherwise("unreadable")
    )
    parsed_df = counts_df.withColumn(
        "square", to_double(normalize_number_format(raw_area))
    )
    return parsed_df.withColumn("status", status)


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Profile all twelve columns in a single scan, returning one row per column.

    Values are hash-partitioned, with a partition count that scales with the input size. Each task
    compares full values rather than hashes, so distinct counts are exact, and per-task memory does
    not grow with the register.
    """
    text = F.when(~F.col("column_name").isin(*NUMERIC_COLUMNS), F.col("cell"))
    value_keys = ["column_name", "text", "number"]
    is_populated = F.isnotnull("length")
    partitioned_df = (
        _count_cells_by_batch(raw_df)
        .withColumns({"text": text, "length": F.length("cell")})
        .select(*value_keys, "length", "cells", F.hash(*value_keys).alias("value_hash"))
        .repartition(estimate_task_count(raw_df, _PROFILE_BYTES_PER_TASK), "value_hash")
    )
    value_stats_df = partitioned_df.groupBy("value_hash", *value_keys).agg(
        F.sum(F.when(~is_populated, F.col("cells"))).alias("missing"),
        F.sum(F.when(is_populated, F.col("cells"))).alias("filled"),
        F.max("length").alias("max_length"),
    )
    # Add a placeholder row per column so that all twelve appear even if the input is empty.
    names_df = raw_df.sparkSession.range(1).select(
        F.explode(F.lit(list(COLUMNS))).alias("column_name")
    )
    has_value = F.isnotnull("text") | F.isnotnull("number")
    return (
        value_stats_df.unionByName(names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.zeroifnull(F.sum("missing")).alias("missing_cells"),
            F.zeroifnull(F.sum(F.when(~has_value, F.col("filled")))).alias(
                "unreadable_cells"
            ),
            F.count_if(has_value).alias("distinct_values"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            F.max("max_length").alias("max_length"),
        )
    )


def register_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows, empty rows and rows with an invalid construction year."""
    return clean_and_flag_empty(datasets.register_rows(spark, data_dir)).agg(
        *quality_counts()
    )


def region_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality metrics by region to identify sources of bad data."""
    return score_regions(datasets.register_rows(spark, data_dir))


def invalid_year_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose construction year is missing, unparseable or out of range."""
    return find_invalid_years(datasets.register_rows(spark, data_dir))


def missing_marker_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency of each missing-value marker per column."""
    return count_missing_markers(datasets.register_rows(spark, data_dir))


def parse_area_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which raw area strings parse as numbers and which fail."""
    return audit_area_formats(datasets.register_rows(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's missing, unparseable and distinct counts, range and maximum length."""
    return profile_columns(spread(datasets.register_rows(spark, data_dir)))


def _count_cells_by_batch(raw_df: DataFrame) -> DataFrame:
    """Count each ``(column_name, cell, number)`` within each Arrow batch, as ``cells``.

    Pre-aggregating prevents skew from frequent values. Spark's partial aggregation would too, but
    it holds every distinct string of the task's input in memory, which is nearly all of that input.
    """
    keys = ["cell", "number"]

    def count_values(batches):
        for batch in batches:
            for name, column in zip(batch.schema.names, batch.columns):
                grouped = pa.Table.from_struct_array(column).group_by(
                    keys, use_threads=False
                )
                counts = grouped.aggregate([([], "count_all")]).select(
                    [*keys, "count_all"]
                )
                result = counts.append_column(
                    "column_name", pa.repeat(name, counts.num_rows)
                )
                yield from result.to_batches()

    def build_value_struct(name: str) -> Column:
        cell = null_if_missing(F.col(f"raw_{name}"))
        number = F.col(name) if name in NUMERIC_COLUMNS else F.lit(None)
        return F.struct(
            cell.alias("cell"), number.cast("double").alias("number")
        ).alias(name)

    with_raw_df = clean(
        raw_df.selectExpr("*", *[f"{name} AS raw_{name}" for name in COLUMNS])
    )
    schema = "cell string, number double, count_all long, column_name string"
    counts_df = with_raw_df.select(*map(build_value_struct, COLUMNS)).mapInArrow(
        count_values, schema
    )
    return counts_df.withColumnRenamed("count_all", "cells")
