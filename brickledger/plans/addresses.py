"""Parsing of free-form addresses into normalized components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickledger.functions import addresses
from brickledger.operators.grouping import count_by
from brickledger.operators.joins import join_lookup
from brickledger.operators.layout import with_column_evaluated_once, spread
from brickledger.operators.ranking import first_by, desc_with_tiebreaks
from brickledger.operators.spelling import correct_spelling
from brickledger.plans.reports import clean_houses
from brickledger.workspace import staged

# Source columns for address parsing.
ADDRESS_COLUMNS = ("region", "locality_name", "address", "full_address")

ADDRESS_PARTS = (
    "district",
    "locality",
    "street_kind",
    "street",
    "house_number",
    "block",
    "structure",
)

# Street names are compared only among rows that share these keys.
PLACE_PARTS = ("region_key", "district", "locality")


def parse_addresses(houses: DataFrame) -> DataFrame:
    """Add the ``ADDRESS_PARTS`` and a ``region_key``, all in lower case and null where absent.

    Parts are parsed from the full address, falling back to the short one if it is incomplete. If
    neither has a locality labelled with its type, the locality comes from ``locality_name``, or
    failing that from its position in the full address.
    """
    text = F.col("_text")
    full, short = [
        addresses.normalize_address(F.col(name)) for name in ("full_address", "address")
    ]
    combined = F.concat_ws(
        ",", addresses.canonicalize_address(text), addresses.canonicalize_address(short)
    )
    canonical = F.when(addresses.is_canonical(text), text).otherwise(combined)
    with_text = with_column_evaluated_once(
        with_column_evaluated_once(spread(houses), "_text", full), "_text", canonical
    )
    locality_name = addresses.normalize_address(F.col("locality_name"))
    column_locality = F.coalesce(
        addresses.locality(locality_name), F.nullif(locality_name, F.lit(""))
    )
    unlabelled_locality = addresses.extract_unlabelled_locality(
        addresses.canonicalize_address(full)
    )
    parts = {
        "region_key": addresses.normalize_address(F.col("region")),
        "district": addresses.district(text),
        "locality": F.coalesce(
            addresses.locality(text), column_locality, unlabelled_locality
        ),
        "street_kind": addresses.street_kind(text),
        "street": addresses.street(text),
        "house_number": addresses.house_number(text),
        "block": addresses.block(text),
        "structure": addresses.structure(text),
    }
    return with_text.withColumns(parts).drop("_text")


def correct_place_names(parts: DataFrame) -> DataFrame:
    """Correct typos in materialized ``parts``: districts by region, then localities by district."""
    corrected = correct_spelling(parts, ["region_key"], "district")
    return correct_spelling(corrected, ["region_key", "district"], "locality")


def normalize_addresses(houses: DataFrame) -> DataFrame:
    """Return each input row's id, raw addresses and standardized address parts.

    Type abbreviations are expanded and names are capitalised. A district, locality or street one
    typo away from a much more frequent name in the same parent area is replaced by it and flagged
    as corrected. A missing ``street_kind`` is filled with that street's most frequent one.
    """
    passthrough_columns = ["house_id", "address", "full_address"]
    name_columns = ["district", "locality", "street"]
    parsed = parse_addresses(houses.select("house_id", *ADDRESS_COLUMNS))
    corrected_places = staged(
        correct_place_names(
            staged(parsed.select(*passthrough_columns, "region_key", *ADDRESS_PARTS))
        )
    )
    corrected_streets = _fill_missing_street_kinds(
        correct_spelling(corrected_places, PLACE_PARTS, "street")
    )
    standardized = corrected_streets.withColumns(
        {name: addresses.capitalize_name(F.col(name)) for name in name_columns}
    )
    return standardized.select(
        *passthrough_columns,
        *ADDRESS_PARTS,
        *[f"{name}_corrected" for name in name_columns],
    )


def standardize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return district, locality, street kind, street, house number, block and structure per row."""
    return normalize_addresses(clean_houses(spark, data_dir))


def _fill_missing_street_kinds(parts: DataFrame) -> DataFrame:
    street_keys = [*PLACE_PARTS, "street"]
    kind_counts = count_by(
        parts.dropna(subset="street_kind"), *street_keys, "street_kind"
    )
    most_frequent_kind = first_by(
        "street_kind", desc_with_tiebreaks("row_count", "street_kind")
    ).alias("usual_kind")
    joined = join_lookup(
        parts, kind_counts.groupBy(*street_keys).agg(most_frequent_kind), street_keys
    )
    return joined.withColumn("street_kind", F.coalesce("street_kind", "usual_kind"))
