"""One-pass estimates from mergeable sketches. Only sketches are shuffled, never the values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickledger.operators.grouping import group_for_partial_merge, row_count
from brickledger.plans.reports import clean_houses
from brickledger.workspace import staged

MEASURES = ("maintenance_year", "square", "population")
PERCENTS = (5, 25, 50, 75, 95)


def estimate_quantiles(
    houses: DataFrame, percentiles: Sequence[int] = PERCENTS, sketch_size: int = 8192
) -> DataFrame:
    """Return an approximate percentile, an observed value, per region, ``measure`` and ``pct``.

    At the default size, a KLL sketch's rank error rarely exceeds 0.04%.
    """
    partial_sketches = group_for_partial_merge(houses, "region").agg(
        *[
            F.kll_sketch_agg_double(F.col(name).cast("double"), sketch_size).alias(name)
            for name in MEASURES
        ]
    )
    region_sketches = partial_sketches.groupBy("region").agg(
        *[F.kll_merge_agg_double(name, sketch_size).alias(name) for name in MEASURES]
    )
    sketches = region_sketches.unpivot("region", list(MEASURES), "measure", "sketch")
    count = F.kll_sketch_get_n_double("sketch")
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([pct / 100 for pct in percentiles])
    )
    by_percentile = F.when(
        count > 0, F.map_from_arrays(F.lit(list(percentiles)), quantiles)
    )
    estimates = sketches.select(
        "region",
        "measure",
        count.alias("value_count"),
        F.explode(by_percentile).alias("pct", "value"),
    )
    return estimates.selectExpr(
        "region", "measure", "pct", "value_count", "value AS estimate"
    )


def estimate_distinct_counts(houses: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Estimate distinct ids, localities, addresses and companies per region and for their union.

    With 15 bits a HyperLogLog sketch has a standard error of about 0.6%.
    """
    sketch_inputs = {
        "house_ids": F.col("house_id"),
        "localities": F.col("locality_name"),
        "addresses": F.col("full_address"),
        # HLL sketches do not accept doubles. Adding zero normalizes -0.0 to 0.0 before the cast.
        "companies": (F.col("communal_service_id") + 0.0).cast("string"),
    }
    partial_sketches = group_for_partial_merge(houses, "region").agg(
        row_count(),
        *[
            F.hll_sketch_agg(value, precision_bits).alias(name)
            for name, value in sketch_inputs.items()
        ],
    )
    merge_exprs = [
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        *[F.hll_union_agg(name).alias(name) for name in sketch_inputs],
    ]
    region_sketches = staged(partial_sketches.groupBy("region").agg(*merge_exprs))
    total_sketches = region_sketches.agg(F.lit("total").alias("grain"), *merge_exprs)
    combined = region_sketches.select(F.lit("region").alias("grain"), "*").unionByName(
        total_sketches, True
    )
    return combined.withColumns(
        {name: F.zeroifnull(F.hll_sketch_estimate(name)) for name in sketch_inputs}
    )


def estimate_frequent_localities(
    houses: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return locality names that account for at least ``min_share`` of the rows with a name.

    No name below ``min_share - tolerance`` is returned. The frequent-items sketch is sized so that
    its maximum error is below half the tolerance.
    """
    max_items_tracked = int(8 / tolerance)
    threshold = min_share - tolerance / 2
    localities = houses.select("locality_name").dropna()
    sketch = F.expr(
        f"approx_top_k_accumulate(locality_name, {max_items_tracked}) AS sketch"
    )
    partial_sketches = group_for_partial_merge(localities).agg(row_count(), sketch)
    merge_sql = f"approx_top_k_combine(sketch, {max_items_tracked})"
    top_k = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("row_count").alias("named_rows"),
        F.expr(f"approx_top_k_estimate({merge_sql}, {int(2 / threshold)}) AS items"),
    )
    estimates = top_k.select(
        F.inline("items").alias("locality_name", "estimated_rows"), "named_rows"
    )
    return estimates.filter(F.col("estimated_rows") >= threshold * F.col("named_rows"))


def approx_region_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of construction year, area and population for each region."""
    return estimate_quantiles(clean_houses(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct buildings, localities, addresses and companies."""
    return estimate_distinct_counts(clean_houses(spark, data_dir))


def approx_frequent_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which locality names account for at least 0.5% of buildings with a locality."""
    return estimate_frequent_localities(clean_houses(spark, data_dir))
