"""Build a master table from the register, with one golden record per building.

A building can appear in the register under several ids and in several versions, with known data
errors. The master table provides a single source of truth, with lineage through the id mapping
and the repair log. The register itself is never modified.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brickledger.functions.calendar import valid_year
from brickledger.functions.text import told_year
from brickledger.jobs.summaries import write_job_summary
from brickledger.operators.grouping import count_by
from brickledger.operators.joins import Lookup, join_lookup, join_on
from brickledger.operators.layout import with_column_evaluated_once
from brickledger.operators.ranking import nulls_last, top_per_group
from brickledger.plans.duplicates import completeness_order, group_by_shared_addresses
from brickledger.plans.names import find_canonical_region_names
from brickledger.plans.plausibility import locality_centres
from brickledger.plans.repairs import clean_with_lenient_point, proposed_point
from brickledger.schema import COLUMNS, LOCALITY_KEY
from brickledger.session import run_concurrently
from brickledger.sources import datasets
from brickledger.sources.tables import Table, publish
from brickledger.workspace import scratch_folder, staged


def publish_master(raw_df: DataFrame, output: str) -> DataFrame:
    """Overwrite the following tables in ``output`` and return ``master``.

    ``master``
        The most complete row for each group of ids linked by shared addresses, with the minimum id
        as ``building_id``, the ``source_rows`` count and the repaired column names in ``mended``.
        Regions get their canonical spelling, misparsed coordinates are repaired, and invalid years
        fall back to the year extracted from the description, or to null.
    ``building_ids``
        The mapping from every ``house_id`` to its ``building_id``.
    ``mends``
        Every repaired field with its ``old_value`` and ``new_value``.
    ``rows_without_id``
        Cleaned rows with a null ``house_id``, which are not assigned to a building.
    """
    spark = raw_df.sparkSession
    houses_df = staged(clean_with_lenient_point(raw_df))
    id_lookup, locality_lookup = run_concurrently(
        spark,
        lambda: Lookup(_resolve_building_ids(houses_df), "row_count"),
        lambda: Lookup(_summarize_localities(houses_df), "row_count"),
    )
    repaired_df = staged(
        _apply_repairs(
            locality_lookup.attach_to(
                _select_survivors(houses_df, id_lookup), LOCALITY_KEY
            )
        )
    )
    canonical_ids_df = repaired_df.selectExpr("building_id AS house_id", "building_id")
    alias_ids_df = id_lookup.figures.filter("house_id <> building_id").select(
        "house_id", "building_id"
    )
    missing_id_df = houses_df.filter(F.isnull("house_id")).select(*COLUMNS)
    counts = run_concurrently(
        spark,
        lambda: publish(canonical_ids_df.union(alias_ids_df), f"{output}/building_ids"),
        lambda: publish(
            repaired_df.select("building_id", F.inline("mends")), f"{output}/mends"
        ),
        lambda: publish(missing_id_df, f"{output}/rows_without_id"),
    )
    master_df = repaired_df.withColumn(
        "mended", F.array_join("mends.column_name", ",")
    ).drop("mends")
    master_table = Table(spark, f"{output}/master", master_df.schema)
    counts.append(master_table.replace(master_df))
    metric_names = ["house_ids", "cells_mended", "rows_without_id", "buildings"]
    write_job_summary(spark, output, "master", dict(zip(metric_names, counts)))
    return master_table.read()


def master_register_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the register's master table, with one golden record per building."""
    return publish_master(
        datasets.register_rows(spark, data_dir), scratch_folder(spark, "master")
    )


def _resolve_building_ids(houses_df: DataFrame) -> DataFrame:
    """Map ``house_id`` to ``building_id``, omitting buildings that have only one row."""
    groups_df = group_by_shared_addresses(houses_df, with_row_count=True)
    duplicates_df = groups_df.filter("group_size > 1 OR row_count > 1")
    return duplicates_df.selectExpr("house_id", "group_id AS building_id", "row_count")


def _summarize_localities(houses_df: DataFrame) -> DataFrame:
    """Return each locality's ``row_count``, ``usual_region`` and centre, if it has one.

    Localities with a null name are included because they can have enough rows to need salting.
    """
    counts_df = staged(count_by(houses_df, *LOCALITY_KEY))
    regions_df = find_canonical_region_names(counts_df, counted=True).select(
        "region", "usual_region"
    )
    localities_df = join_lookup(counts_df, regions_df, ["region"])
    return join_on(localities_df, locality_centres(houses_df), LOCALITY_KEY)


def _select_survivors(houses_df: DataFrame, id_lookup: Lookup) -> DataFrame:
    """Select the most complete row per building, ranking only buildings with multiple rows."""
    joined_df = id_lookup.attach_to(
        houses_df.filter(F.isnotnull("house_id")), ["house_id"]
    )
    singletons_df = joined_df.filter(F.isnull("building_id")).withColumns(
        {"building_id": F.col("house_id"), "source_rows": F.lit(1)}
    )
    sort_order = [*completeness_order(), *nulls_last("north", "east")]
    survivors_df = top_per_group(
        joined_df.filter(F.isnotnull("building_id")), ["building_id"], sort_order, 1
    )
    counts_df = id_lookup.figures.groupBy("building_id").agg(
        F.sum("row_count").alias("source_rows")
    )
    return singletons_df.unionByName(
        survivors_df.drop("place").join(counts_df, "building_id")
    ).drop("row_count")


def _apply_repairs(survivors_df: DataFrame) -> DataFrame:
    point = F.col("point")
    candidate_years = [
        valid_year(F.col("maintenance_year")),
        valid_year(told_year(F.col("description"))),
    ]
    new_values = {
        "latitude": F.when(point.repair.isNull(), F.col("latitude")).otherwise(
            point.latitude
        ),
        "longitude": F.when(point.repair.isNull(), F.col("longitude")).otherwise(
            point.longitude
        ),
        "maintenance_year": F.coalesce(*candidate_years),
        "region": F.col("usual_region"),
    }
    repairs = F.array_compact(
        F.array(*[_describe_repair(name, value) for name, value in new_values.items()])
    )
    return with_column_evaluated_once(survivors_df, "point", proposed_point()).select(
        "building_id",
        "source_rows",
        *[new_values.get(name, F.col(name)).alias(name) for name in COLUMNS],
        repairs.alias("mends"),
    )


def _describe_repair(column_name: str, new_value: Column) -> Column:
    repair = F.struct(
        F.lit(column_name).alias("column_name"),
        F.col(column_name).cast("string").alias("old_value"),
        new_value.cast("string").alias("new_value"),
    )
    return F.when(~F.equal_null(column_name, new_value), repair)
