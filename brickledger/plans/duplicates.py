"""Duplicate rows, ids and buildings in the register. Ids are compared exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickledger.functions.text import address_key, concat_matching_names
from brickledger.operators.components import (
    connected_components,
    build_edges_by_key,
    assign_group_ids,
)
from brickledger.operators.grouping import count_by, sum_columns
from brickledger.operators.joins import join_lookup
from brickledger.operators.layout import spread
from brickledger.operators.ranking import Order, nulls_last, top_per_group
from brickledger.plans.reports import clean_houses
from brickledger.schema import COLUMNS
from brickledger.workspace import staged

_VALUE_COLUMNS = [name for name in COLUMNS if name != "house_id"]


def find_duplicate_ids(houses: DataFrame) -> DataFrame:
    """Return each duplicate id with its count of distinct ``versions`` and the columns that differ.

    Duplicate ids are found from the id column alone, so that only their rows are compared.
    """
    duplicate_ids = (
        count_by(houses, "house_id").filter("row_count > 1").select("house_id")
    )
    versions = count_by(
        join_lookup(houses, duplicate_ids.dropna(), ["house_id"], "semi"), *COLUMNS
    )
    # Wrap values in a struct so that min and max do not skip nulls.
    diff_flags = {
        name: F.min(F.struct(name)) != F.max(F.struct(name)) for name in _VALUE_COLUMNS
    }
    return versions.groupBy("house_id").agg(
        *sum_columns("row_count"),
        F.count("*").alias("versions"),
        concat_matching_names(diff_flags).alias("differing_columns"),
    )


def completeness_order() -> Order:
    """Return sort keys that order rows by null count, then by the twelve columns."""
    null_count = F.expr(" + ".join(f"int({name} IS NULL)" for name in _VALUE_COLUMNS))
    return [null_count, "house_id", *nulls_last(*_VALUE_COLUMNS)]


def deduplicate_by_completeness(houses: DataFrame) -> DataFrame:
    """Keep the row with the fewest nulls per non-null id, breaking ties by the columns in order."""
    rows_with_id = houses.filter(F.isnotnull("house_id"))
    return top_per_group(rows_with_id, ["house_id"], completeness_order(), 1).drop(
        "place"
    )


def find_shared_addresses(houses: DataFrame) -> DataFrame:
    """Return each ``address_key`` that is registered under two or more ids."""
    per_id = count_by(_select_address_keys(houses), "address_key", "house_id")
    addresses = per_id.groupBy("address_key").agg(
        F.count("address_key").alias("house_ids"),
        *sum_columns("row_count"),
        F.min("house_id").alias("first_house_id"),
    )
    # The null key has an id count of zero, so this drops it without computing each key twice.
    return addresses.filter("house_ids > 1")


def group_by_shared_addresses(
    houses: DataFrame, with_row_count: bool = False
) -> DataFrame:
    """Assign each id to its connected component, linking ids transitively by shared addresses.

    ``with_row_count`` adds each id's ``row_count``, computed in the same pass that lists the ids.
    """
    address_keys = staged(_select_address_keys(houses))
    edges = build_edges_by_key(address_keys.dropna(), "house_id", "address_key")
    labels = connected_components(edges, stars=True)
    groups = assign_group_ids(labels).withColumnRenamed("node", "house_id")
    return (
        count_by(address_keys, "house_id")
        .join(groups, "house_id", "left")
        .select(
            "house_id",
            F.coalesce("group_id", "house_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            *(["row_count"] if with_row_count else []),
        )
    )


def repeated_house_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids, distinguishing exact duplicates from conflicting rows."""
    return find_duplicate_ids(clean_houses(spark, data_dir))


def one_row_per_house(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the register, keeping the most complete row for each building id."""
    return deduplicate_by_completeness(clean_houses(spark, data_dir))


def same_address_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses registered under several ids, ignoring case and punctuation."""
    return find_shared_addresses(clean_houses(spark, data_dir))


def same_building_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids by shared addresses to identify buildings registered more than once."""
    return group_by_shared_addresses(clean_houses(spark, data_dir))


def _select_address_keys(houses: DataFrame) -> DataFrame:
    rows_with_id = spread(
        houses.select("house_id", "full_address").filter(F.isnotnull("house_id"))
    )
    return rows_with_id.select(
        "house_id", address_key(F.col("full_address")).alias("address_key")
    )
