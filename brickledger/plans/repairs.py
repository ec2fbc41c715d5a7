"""Propose corrections for missing or incorrect required values, so that fewer rows are rejected."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brickledger.functions.cells import normalize_number_format, to_double
from brickledger.functions.text import address_key
from brickledger.operators.cleaning import clean
from brickledger.operators.grouping import count_by
from brickledger.operators.joins import join_lookup
from brickledger.operators.layout import with_column_evaluated_once
from brickledger.operators.ranking import first_by, desc_with_tiebreaks
from brickledger.plans.plausibility import (
    MAX_DISTANCE_KM,
    km_from_centre,
    locality_centres,
)
from brickledger.plans.reports import clean_houses
from brickledger.schema import LOCALITY_KEY
from brickledger.sources import datasets
from brickledger.workspace import staged


def propose_points(raw_df: DataFrame, max_km: float = MAX_DISTANCE_KM) -> DataFrame:
    """Propose corrections for coordinates that are unparseable or too far from their locality.

    Coordinates are first reparsed, allowing a decimal comma and a degree sign. ``repair`` is the
    first fix that puts the point within ``max_km`` of the locality centre: reparsing alone
    (``notation``), swapping latitude and longitude (``swapped``), or negating the longitude
    (``longitude_sign``). Rows that cannot be repaired are excluded.
    """
    columns = ["house_id", *LOCALITY_KEY, "latitude", "longitude", "north", "east"]
    points_df = staged(clean_with_lenient_point(raw_df).select(*columns))
    joined_df = join_lookup(
        points_df, locality_centres(points_df), LOCALITY_KEY, "inner"
    )
    proposals_df = with_column_evaluated_once(
        joined_df, "proposal", proposed_point(max_km)
    )
    return proposals_df.select("house_id", *LOCALITY_KEY, "proposal.*").dropna(
        subset="repair"
    )


def clean_with_lenient_point(raw_df: DataFrame) -> DataFrame:
    """Clean the rows and add leniently parsed coordinates as ``north`` and ``east``."""
    coords = {
        "north": _parse_degrees_lenient("latitude"),
        "east": _parse_degrees_lenient("longitude"),
    }
    return clean(raw_df.withColumns(coords))


def proposed_point(max_km: float = MAX_DISTANCE_KM) -> Column:
    """Return the first candidate point within ``max_km`` of the row's locality centre.

    Its ``repair`` field is null if the original coordinates need no correction.
    """
    lenient_lat = F.col("north")
    lenient_lon = F.col("east")
    candidates = {
        None: (F.col("latitude"), F.col("longitude")),
        "notation": (lenient_lat, lenient_lon),
        "swapped": (lenient_lon, lenient_lat),
        "longitude_sign": (lenient_lat, -lenient_lon),
    }
    nearby_candidates = [
        F.when(km_from_centre(*point) <= max_km, _repair_struct(*point, repair))
        for repair, point in candidates.items()
    ]
    return F.coalesce(*nearby_candidates)


def propose_regions(houses_df: DataFrame) -> DataFrame:
    """Infer ``filled_region`` from the first part of the full address, for rows without a region.

    The region must occur in other rows and takes its most frequent spelling; otherwise it is null.
    """
    spellings_df = count_by(houses_df, "region").withColumn(
        "name_key", address_key(F.col("region"))
    )
    canonical_name = first_by(
        "region", desc_with_tiebreaks("row_count", "region")
    ).alias("filled_region")
    lookup_df = spellings_df.groupBy("name_key").agg(canonical_name).dropna()
    first_part = F.substring_index("full_address", ",", 1)
    missing_df = houses_df.filter(F.isnull("region")).withColumn(
        "name_key", address_key(first_part)
    )
    return join_lookup(missing_df, lookup_df, ["name_key"]).select(
        "house_id", "full_address", "filled_region"
    )


def repair_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrections for buildings whose coordinates are swapped, negated or malformed."""
    return propose_points(datasets.register_rows(spark, data_dir))


def fill_regions_from_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a region from the full address for every row with a missing region."""
    return propose_regions(clean_houses(spark, data_dir))


def _parse_degrees_lenient(col_name: str) -> Column:
    return to_double(normalize_number_format(F.replace(col_name, F.lit("°"))))


def _repair_struct(latitude: Column, longitude: Column, repair: str | None) -> Column:
    repair_col = F.lit(repair).cast("string").alias("repair")
    return F.struct(
        latitude.alias("latitude"), longitude.alias("longitude"), repair_col
    )
