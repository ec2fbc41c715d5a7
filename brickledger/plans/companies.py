"""Reports on management companies: names, portfolios and market concentration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickledger.functions.calendar import valid_year
from brickledger.functions.text import extract_company
from brickledger.operators.grouping import count_by, row_count, sum_columns
from brickledger.operators.ranking import first_by, desc_with_tiebreaks
from brickledger.plans.reports import clean_houses
from brickledger.schema import LOCALITY_KEY

COMPANY_COLUMN = "communal_service_id"


def summarize_companies(houses: DataFrame) -> DataFrame:
    """Return each company's row count, region count, main region, totals and mean valid year."""
    with_year = houses.withColumn("year", valid_year(F.col("maintenance_year")))
    by_region = with_year.groupBy(COMPANY_COLUMN, "region").agg(
        row_count(),
        F.count("year").alias("years"),
        *sum_columns("year", "square", "population"),
    )
    region_order = [F.isnull("region"), *desc_with_tiebreaks("row_count", "region")]
    companies = by_region.groupBy(COMPANY_COLUMN).agg(
        *sum_columns("row_count"),
        F.count("region").alias("regions"),
        first_by("region", region_order).alias("main_region"),
        F.sum("square").alias("total_square"),
        F.sum("population").alias("total_population"),
        F.try_divide(F.sum("year"), F.sum("years")).alias("avg_year"),
    )
    return companies.dropna(subset=COMPANY_COLUMN)


def compute_market_concentration(houses: DataFrame) -> DataFrame:
    """Return each locality's leading company and ``concentration`` (HHI, sum of squared shares)."""
    company_counts = count_by(
        houses.select(*LOCALITY_KEY, COMPANY_COLUMN).dropna(),
        *LOCALITY_KEY,
        COMPANY_COLUMN,
    )
    managed_rows = F.sum("row_count")
    return company_counts.groupBy(*LOCALITY_KEY).agg(
        managed_rows.alias("managed_rows"),
        F.count("*").alias("companies"),
        first_by(
            COMPANY_COLUMN, desc_with_tiebreaks("row_count", COMPANY_COLUMN)
        ).alias("leading_company"),
        (F.max("row_count") / managed_rows).alias("leading_share"),
        (F.sum(F.pow("row_count", 2)) / F.pow(managed_rows, 2)).alias("concentration"),
    )


def extract_company_names(houses: DataFrame) -> DataFrame:
    """Return the most frequent ``company_name`` for each company named in the descriptions.

    ``naming_rows`` counts the company's rows with any name, and ``agreeing_rows`` those with the
    selected name. A large gap suggests that several companies share the id.
    """
    name_counts = count_by(
        houses, COMPANY_COLUMN, extract_company(F.col("description")).alias("name")
    )
    # Null out the counts of unnamed rows, because a filter would evaluate the extraction twice.
    masked_counts = name_counts.withColumn(
        "row_count", F.when(F.isnotnull("name"), F.col("row_count"))
    )
    name_order = [F.isnull("name"), *desc_with_tiebreaks("row_count", "name")]
    companies = masked_counts.groupBy(COMPANY_COLUMN).agg(
        first_by("name", name_order).alias("company_name"),
        F.sum("row_count").alias("naming_rows"),
        F.max("row_count").alias("agreeing_rows"),
    )
    return companies.dropna()


def company_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each management company id to a name extracted from its buildings' descriptions."""
    return extract_company_names(clean_houses(spark, data_dir))


def company_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the buildings managed by each company."""
    return summarize_companies(clean_houses(spark, data_dir))


def leading_company_per_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each locality's leading management company and market concentration."""
    return compute_market_concentration(clean_houses(spark, data_dir))
