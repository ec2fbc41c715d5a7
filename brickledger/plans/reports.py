"""Standard register reports: year statistics, top places, area extremes, decades and the top 25.

Reports use the cleaned register as is: duplicates are counted, outliers are kept, names are
compared exactly, and null names form their own group. Ties are broken deterministically.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brickledger.functions.calendar import decade
from brickledger.operators.cleaning import clean
from brickledger.operators.grouping import count_by
from brickledger.operators.quantiles import quantile, with_ranks
from brickledger.operators.ranking import (
    Order,
    first_by,
    desc_with_tiebreaks,
    nulls_last,
    top_rows,
)
from brickledger.operators.running import with_row_number
from brickledger.schema import HOUSE_SCHEMA, LARGE_AREA_THRESHOLD
from brickledger.session import built_once
from brickledger.sources import datasets

TOP_GROUPS = 10
TOP_HOUSES = 25
PREVIEW_LINES = 20

# Columns of the largest-buildings listing, in output file order.
LISTING_COLUMNS = (
    "house_id",
    "region",
    "locality_name",
    "address",
    "square",
    "maintenance_year",
    "population",
)
LISTING_SCHEMA = StructType([HOUSE_SCHEMA[name] for name in LISTING_COLUMNS])


def year_statistics(houses_df: DataFrame) -> DataFrame:
    """Return one row with ``avg_year`` and ``median_year``, ignoring null years.

    Both are null if there are no years. The mean is rounded to two decimals, half away from zero,
    using integer arithmetic to avoid floating-point error. Years have low cardinality, so counting
    them is cheaper than a quantile sketch and gives the exact lower median.
    """
    total = F.sum(F.col("maintenance_year").cast("decimal(10, 0)") * F.col("row_count"))
    count = F.sum("row_count")
    hundredths = F.call_function("div", 200 * F.abs(total) + count, 2 * count)
    return ranked_years(houses_df).agg(
        (F.when(total < 0, -hundredths).otherwise(hundredths) / 100).alias("avg_year"),
        quantile("maintenance_year", 0.5).alias("median_year"),
    )


def ranked_years(houses_df: DataFrame, *keys: str) -> DataFrame:
    """Count and rank each group's distinct non-null years for use with ``quantile``."""
    counts_df = count_by(houses_df, *keys, "maintenance_year").dropna(
        subset="maintenance_year"
    )
    return with_ranks(counts_df, keys, "maintenance_year")


def top_groups(
    houses_df: DataFrame, keys: Sequence[str], count: int = TOP_GROUPS
) -> DataFrame:
    """Return the largest groups with their rank (``place``), keys and ``row_count``."""
    return top_rows(
        count_by(houses_df, *keys), desc_with_tiebreaks("row_count", *keys), count
    )


def extreme_houses(houses_df: DataFrame) -> DataFrame:
    """Return the ``largest`` and ``smallest`` building of each ``region`` with a non-null area.

    Both are structs of locality, area and year, computed in a single aggregation. Ties are broken
    by house id, then locality, then year.
    """
    details = F.struct("locality_name", "square", "maintenance_year")
    tiebreaks = nulls_last("house_id", "locality_name", "maintenance_year")
    # Sort null areas last instead of filtering them out, which would parse each area twice.
    is_null_area = F.isnull("square")
    extremes_df = houses_df.groupBy("region").agg(
        first_by(details, [is_null_area, F.negative("square"), *tiebreaks]).alias(
            "largest"
        ),
        first_by(details, [is_null_area, "square", *tiebreaks]).alias("smallest"),
        F.count("square").alias("known_areas"),
    )
    return extremes_df.filter("known_areas > 0").drop("known_areas")


def area_report_lines(ranked_df: DataFrame) -> DataFrame:
    """Unpivot ``extreme_houses`` output, ranked by ``place``, to one row per region and report."""
    unpivoted_df = ranked_df.unpivot(
        ["place", "region"], ["largest", "smallest"], "report", "house"
    )
    return unpivoted_df.select("report", "place", "region", "house.*")


def count_decades(houses_df: DataFrame) -> DataFrame:
    """Count rows per ``decade``, omitting empty decades. Null years fall under a null decade."""
    return count_by(houses_df, decade(F.col("maintenance_year")).alias("decade"))


def is_large(threshold: float = LARGE_AREA_THRESHOLD) -> Column:
    """Check whether the area is finite and above the threshold. Spark orders NaN above infinity."""
    area = F.col("square")
    return (area > threshold) & (area < float("inf"))


@built_once
def listing_order() -> Order:
    """Return the sort order: area descending, with the other listing columns as tiebreakers."""
    return desc_with_tiebreaks(
        "square", *[name for name in LISTING_COLUMNS if name != "square"]
    )


def largest_houses(
    houses_df: DataFrame,
    threshold: float = LARGE_AREA_THRESHOLD,
    count: int = TOP_HOUSES,
) -> DataFrame:
    """Return the largest buildings above ``threshold``. Duplicates each get their own ``place``."""
    return top_rows(
        houses_df.filter(is_large(threshold)).select(*LISTING_COLUMNS),
        listing_order(),
        count,
    )


def clean_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed register, converting missing-value markers and unparseable values to null."""
    return clean(datasets.register_rows(spark, data_dir))


def year_mean_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and median construction year."""
    return year_statistics(clean_houses(spark, data_dir))


def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten regions with the most buildings."""
    return top_groups(clean_houses(spark, data_dir), ["region"])


def top_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten locality names with the most buildings, aggregated by name across regions."""
    return top_groups(clean_houses(spark, data_dir), ["locality_name"])


def largest_house_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the building with the largest area in each region."""
    return extreme_houses(clean_houses(spark, data_dir)).select("region", "largest.*")


def smallest_house_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the building with the smallest area in each region, even if zero or negative."""
    return extreme_houses(clean_houses(spark, data_dir)).select("region", "smallest.*")


def area_report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows, ordered by region, of the largest and smallest building reports."""
    extremes_df = extreme_houses(clean_houses(spark, data_dir))
    return area_report_lines(top_rows(extremes_df, ["region"], PREVIEW_LINES))


def decade_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buildings per construction decade, numbering rows in decade order with nulls first."""
    return with_row_number(count_decades(clean_houses(spark, data_dir)), ["decade"])
