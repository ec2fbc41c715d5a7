"""Detect ambiguous place names and spelling variants that distort the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickledger.functions.text import spelling_key
from brickledger.operators.grouping import count_by
from brickledger.operators.joins import join_lookup
from brickledger.operators.ranking import first_by, desc_with_tiebreaks
from brickledger.plans.reports import clean_houses
from brickledger.workspace import checkpoint_rows


def find_shared_locality_names(houses_df: DataFrame) -> DataFrame:
    """Return one row per locality name and region, for names that occur in multiple regions."""
    localities_df = checkpoint_rows(
        count_by(houses_df, "locality_name", "region").dropna()
    )
    names_df = localities_df.groupBy("locality_name").agg(
        F.count("*").alias("name_regions"), F.sum("row_count").alias("name_rows")
    )
    return join_lookup(
        localities_df, names_df.filter("name_regions > 1"), ["locality_name"], "inner"
    )


def find_canonical_region_names(
    houses_df: DataFrame, counted: bool = False
) -> DataFrame:
    """Map each region spelling to ``usual_region``, its most frequent equivalent spelling.

    Spellings are equivalent if they differ only in Unicode form, case and whitespace. If
    ``counted`` is true, the input is pre-aggregated and each row is weighted by its ``row_count``.
    """
    count_expr = F.sum("row_count") if counted else F.count("*")
    counts_df = (
        houses_df.dropna(subset="region")
        .groupBy("region")
        .agg(count_expr.alias("row_count"))
    )
    spellings_df = checkpoint_rows(
        counts_df.withColumn("spelling_key", spelling_key(F.col("region")))
    )
    canonical_df = spellings_df.groupBy("spelling_key").agg(
        first_by("region", desc_with_tiebreaks("row_count", "region")).alias(
            "usual_region"
        ),
        F.sum("row_count").alias("unified_count"),
    )
    mapping_df = join_lookup(spellings_df, canonical_df, ["spelling_key"])
    return mapping_df.select("region", "usual_region", "row_count", "unified_count")


def namesake_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-region counts for the locality names that the top-localities report merges."""
    return find_shared_locality_names(clean_houses(spark, data_dir))


def unify_region_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every region spelling to its canonical name, so reports can group variants together."""
    return find_canonical_region_names(clean_houses(spark, data_dir))
