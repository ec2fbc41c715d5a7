"""Housing stock reports by region and locality: totals, growth and rankings.

Rows are aggregated before any window function is applied, so large regions do not cause skew.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brickledger.functions.calendar import decade, valid_year
from brickledger.operators.grouping import count_by, row_count, sum_columns
from brickledger.operators.joins import join_lookup, join_on
from brickledger.operators.layout import with_column_evaluated_once
from brickledger.operators.quantiles import quantile, with_ranks
from brickledger.operators.ranking import desc_with_tiebreaks, top_per_group
from brickledger.plans.reports import clean_houses, is_large, ranked_years
from brickledger.schema import LOCALITY_KEY


def summarize_regions(houses: DataFrame) -> DataFrame:
    """Compute row and locality counts, mean/exact median year, area range and totals by region."""
    locality_stats = houses.groupBy(*LOCALITY_KEY).agg(
        row_count(),
        F.count("maintenance_year").alias("years"),
        F.min("square").alias("min_square"),
        F.max("square").alias("max_square"),
        *sum_columns("maintenance_year", "square", "population"),
    )
    region_stats = locality_stats.groupBy("region").agg(
        *sum_columns("row_count"),
        F.count("locality_name").alias("localities"),
        F.try_divide(F.sum("maintenance_year"), F.sum("years")).alias("avg_year"),
        F.min("min_square").alias("min_square"),
        F.max("max_square").alias("max_square"),
        F.sum("square").alias("total_square"),
        F.sum("population").alias("total_population"),
    )
    median_year = quantile("maintenance_year", 0.5).alias("median_year")
    region_medians = ranked_years(houses, "region").groupBy("region").agg(median_year)
    return join_on(region_stats, region_medians, ["region"]).select(
        "region",
        "row_count",
        "localities",
        "avg_year",
        "median_year",
        "min_square",
        "max_square",
        "total_square",
        "total_population",
    )


def roll_up_stock(houses: DataFrame) -> DataFrame:
    """Aggregate the housing stock at each ``grain``: locality, region and total.

    The coarser grains are derived from the locality aggregates. ``rollup`` would expand every
    input row into three, and would return no grand total for empty input.
    """
    localities = houses.groupBy(*LOCALITY_KEY).agg(
        row_count(),
        F.count_if(is_large()).alias("large_count"),
        F.sum("square").alias("total_square"),
        F.sum("population").alias("total_population"),
    )
    agg_exprs = [
        *[
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("row_count", "large_count")
        ],
        *sum_columns("total_square", "total_population"),
    ]
    regions = (
        localities.groupBy("region")
        .agg(*agg_exprs)
        .withColumn("grain", F.lit("region"))
    )
    grand_total = localities.agg(*agg_exprs).withColumn("grain", F.lit("total"))
    return (
        localities.select(F.lit("locality").alias("grain"), "*")
        .unionByName(regions, allowMissingColumns=True)
        .unionByName(grand_total, allowMissingColumns=True)
    )


def decade_growth(houses: DataFrame) -> DataFrame:
    """Count buildings with a valid year by region and decade, gap-filled, with running totals."""
    with_decade = with_column_evaluated_once(
        houses, "decade", decade(valid_year(F.col("maintenance_year")))
    )
    decade_totals = with_decade.groupBy("region", "decade").agg(
        row_count(), *sum_columns("square")
    )
    # Valid years span 23 decades, which bounds the size of each window partition.
    decade_window = Window.partitionBy("region").orderBy("decade")
    region_window = decade_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = decade_totals.dropna(subset="decade").withColumns(
        {
            "running_count": F.sum("row_count").over(decade_window),
            "region_count": F.sum("row_count").over(region_window),
            "until": F.coalesce(F.lead("decade").over(decade_window) - 10, "decade"),
        }
    )
    gap_filled = cumulative.withColumn(
        "shown", F.explode(F.sequence("decade", "until", F.lit(10)))
    )
    has_rows = F.col("shown") == F.col("decade")
    return gap_filled.select(
        "region",
        F.col("shown").alias("decade"),
        F.zeroifnull(F.when(has_rows, F.col("row_count"))).alias("row_count"),
        F.zeroifnull(F.when(has_rows, F.col("square"))).alias("built_square"),
        "running_count",
        (F.col("running_count") / F.col("region_count")).alias("running_share"),
    )


def leading_localities(houses: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each region's ``top_n`` localities by row count, with their share of the region."""
    locality_counts = count_by(houses, *LOCALITY_KEY)
    region_counts = locality_counts.groupBy("region").agg(
        F.sum("row_count").alias("region_count")
    )
    top_localities = top_per_group(
        locality_counts,
        ["region"],
        desc_with_tiebreaks("row_count", "locality_name"),
        top_n,
    )
    share = F.col("row_count") / F.col("region_count")
    return join_on(top_localities, region_counts, ["region"]).select(
        "region", "place", "locality_name", "row_count", share.alias("region_share")
    )


def rank_areas(houses: DataFrame) -> DataFrame:
    """Return rows with a non-null area, with their exact rank and cumulative share by region."""
    areas = houses.select("house_id", "region", "square").dropna(subset="square")
    ranks = with_ranks(
        count_by(areas, "region", "square"), ["region"], "square"
    ).selectExpr(
        "region",
        "square",
        "above + 1 AS area_rank",
        "(below + row_count) / (below + row_count + above) AS share_not_larger",
    )
    return join_lookup(areas, ranks, ["region", "square"])


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each region's building count, year statistics, area range and totals."""
    return summarize_regions(clean_houses(spark, data_dir))


def stock_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the housing stock by locality, by region and overall, for drill-down dashboards."""
    return roll_up_stock(clean_houses(spark, data_dir))


def region_decade_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report housing stock growth by region and decade."""
    return decade_growth(clean_houses(spark, data_dir))


def top_localities_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten localities by building count in each region."""
    return leading_localities(clean_houses(spark, data_dir))


def area_rank_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank buildings by area within each region. Ties share a rank and leave a gap."""
    return rank_areas(clean_houses(spark, data_dir))
