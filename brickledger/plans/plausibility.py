"""Detect parseable but implausible values, and impute invalid construction years."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brickledger.functions.calendar import is_invalid_year, valid_year
from brickledger.functions.geo import distance_km, has_coordinates_in_range
from brickledger.functions.text import told_year
from brickledger.operators.grouping import count_by, sum_columns
from brickledger.operators.joins import join_lookup
from brickledger.operators.layout import with_column_evaluated_once
from brickledger.operators.quantiles import (
    exact_quantiles,
    quantile,
    with_ranks_low_cardinality,
)
from brickledger.plans.reports import clean_houses
from brickledger.schema import LOCALITY_KEY
from brickledger.workspace import staged

MAX_DISTANCE_KM = 100.0


def find_area_outliers(houses_df: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Return rows whose area is non-positive or a high outlier for their region.

    ``upper_limit`` is ``Q3 + iqr_multiplier * IQR``, computed from the exact quartiles of the
    region's positive areas.
    """
    area = F.col("square")
    q1 = F.col("q1")
    q3 = F.col("q3")
    areas_df = staged(houses_df.select("house_id", "region", "square"))
    positive_df = areas_df.select("region", F.when(area > 0, area).alias("square"))
    quantile_specs = {"q1": ("square", 0.25), "q3": ("square", 0.75)}
    limits_df = exact_quantiles(positive_df, ["region"], quantile_specs).select(
        "region", (q3 + iqr_multiplier * (q3 - q1)).alias("upper_limit")
    )
    reason = F.when(area <= 0, "not_positive").when(
        area > F.col("upper_limit"), "too_large"
    )
    joined_df = join_lookup(areas_df, limits_df, ["region"])
    return joined_df.withColumn("reason", reason).dropna(subset="reason")


def locality_centres(houses_df: DataFrame) -> DataFrame:
    """Compute ``centre_lat`` and ``centre_lon``, each locality's exact lower median coordinates."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    in_range = has_coordinates_in_range(latitude, longitude)
    points_df = houses_df.dropna(subset=LOCALITY_KEY).withColumns(
        {
            "latitude": F.when(in_range, latitude),
            "longitude": F.when(in_range, longitude),
        }
    )
    quantile_specs = {"centre_lat": ("latitude", 0.5), "centre_lon": ("longitude", 0.5)}
    return exact_quantiles(points_df, LOCALITY_KEY, quantile_specs)


def km_from_centre(latitude: Column, longitude: Column) -> Column:
    """Return the distance in km to the row's locality centre; null for out-of-range coordinates."""
    distance = distance_km(
        latitude, longitude, F.col("centre_lat"), F.col("centre_lon")
    )
    return F.when(has_coordinates_in_range(latitude, longitude), distance)


def find_coordinate_outliers(
    houses_df: DataFrame, max_km: float = MAX_DISTANCE_KM
) -> DataFrame:
    """Return rows whose coordinates are out of range or over ``max_km`` from their locality centre.

    Rows without a region or locality have no centre and are only range-checked.
    """
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    in_range = has_coordinates_in_range(latitude, longitude)
    points_df = staged(
        houses_df.select("house_id", *LOCALITY_KEY, "latitude", "longitude")
    )
    distances_df = join_lookup(
        points_df, locality_centres(points_df), LOCALITY_KEY
    ).withColumn("distance_km", km_from_centre(latitude, longitude))
    has_coordinates = latitude.isNotNull() & longitude.isNotNull()
    is_too_far = F.col("distance_km") > max_km
    reason = F.when(has_coordinates & ~in_range, "out_of_range").when(is_too_far, "far")
    flagged_df = distances_df.select(
        *points_df.columns, reason.alias("reason"), "distance_km"
    )
    return flagged_df.dropna(subset="reason")


def compare_description_years(houses_df: DataFrame) -> DataFrame:
    """Return rows whose description contains a valid year that differs from the year column.

    ``verdict`` is ``fills`` if the year column is invalid, and ``conflicts`` otherwise.
    """
    year = F.col("maintenance_year")
    extracted_year = F.col("told_year")
    years_df = with_column_evaluated_once(
        houses_df, "told_year", told_year(F.col("description"))
    )
    verdict = F.when(is_invalid_year(year), "fills").otherwise("conflicts")
    mismatches_df = years_df.filter(
        ~is_invalid_year(extracted_year) & ~F.equal_null(year, extracted_year)
    )
    return mismatches_df.select(
        "house_id", year, extracted_year, verdict.alias("verdict")
    )


def propose_years(houses_df: DataFrame) -> DataFrame:
    """Impute each invalid year with the median valid year of the most specific group available.

    ``basis`` records the group used: locality, then region, then all rows. Null keys never match.
    """
    year = F.col("maintenance_year")
    counts_df = count_by(
        houses_df, *LOCALITY_KEY, valid_year(year).alias("year")
    ).dropna(subset="year")
    rollup_df = counts_df.rollup("year", *LOCALITY_KEY).agg(
        F.grouping_id().alias("level"), *sum_columns("row_count")
    )
    group_keys = ["level", *LOCALITY_KEY]
    ranked_df = with_ranks_low_cardinality(
        rollup_df.dropna(subset="year"), group_keys, "year"
    )
    medians_df = staged(
        ranked_df.groupBy(*group_keys).agg(quantile("year", 0.5).alias("median"))
    )
    locality_medians_df = medians_df.filter("level = 0").selectExpr(
        *LOCALITY_KEY, "median AS of_locality"
    )
    region_medians_df = medians_df.filter("level = 1").selectExpr(
        "region", "median AS of_region"
    )
    global_median = medians_df.filter("level = 3").select("median").scalar()

    invalid_df = staged(
        houses_df.filter(is_invalid_year(year)).select("house_id", *LOCALITY_KEY)
    )
    joined_df = join_lookup(invalid_df, region_medians_df.dropna(), ["region"])
    joined_df = join_lookup(joined_df, locality_medians_df.dropna(), LOCALITY_KEY)
    medians = {
        "locality": F.col("of_locality"),
        "region": F.col("of_region"),
        "all": global_median,
    }
    basis = F.coalesce(
        *[F.when(median.isNotNull(), level) for level, median in medians.items()]
    )
    return joined_df.select(
        *invalid_df.columns,
        F.coalesce(*medians.values()).alias("filled_year"),
        basis.alias("basis")
    )


def area_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return area outliers, which distort the largest-building and smallest-building reports."""
    return find_area_outliers(clean_houses(spark, data_dir))


def misplaced_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buildings with coordinates out of range or over 100 km from their locality centre."""
    return find_coordinate_outliers(clean_houses(spark, data_dir))


def years_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return construction years extracted from descriptions that differ from the year column."""
    return compare_description_years(clean_houses(spark, data_dir))


def fill_years_from_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an imputed year for every building with an invalid one."""
    return propose_years(clean_houses(spark, data_dir))
