"""Cluster buildings into types by age, area and population using k-means."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickledger.functions.calendar import is_invalid_year
from brickledger.jobs.summaries import write_query_summary
from brickledger.operators.grouping import row_count
from brickledger.operators.layout import spread
from brickledger.operators.quantiles import COARSE_ACCURACY
from brickledger.plans.reports import clean_houses
from brickledger.workspace import staged

FEATURE_COLUMNS = ("maintenance_year", "square", "population")


@dataclass(frozen=True)
class HouseTypes:
    """Clustered rows and a per-``house_type`` summary of row counts and feature medians."""

    rows: DataFrame
    summary: DataFrame


def cluster_houses(
    houses: DataFrame, n_clusters: int = 8, seed: int = 42
) -> HouseTypes:
    """Assign a ``house_type`` to every row with a valid year and a positive area and population.

    The features are year, log area and log population, each standardized to mean 0 and variance 1
    so that they carry equal weight.
    """
    is_valid = ~is_invalid_year(F.col("maintenance_year")) & F.expr(
        "square > 0 AND population > 0"
    )
    valid_df = staged(
        spread(houses.select("house_id", *FEATURE_COLUMNS).filter(is_valid))
    )
    features = {
        "age": F.col("maintenance_year"),
        "size": F.log("square"),
        "heads": F.log("population"),
    }
    moments = [
        F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features.values()
    ]
    count, *feature_stats = valid_df.agg(row_count(), *moments).first()
    if count == 0:
        clustered_df = valid_df.withColumn("house_type", F.lit(0))
    else:
        scaled_features = {
            name: (feature - mean) / stddev if stddev else F.lit(0.0)
            for (name, feature), (mean, stddev) in zip(features.items(), feature_stats)
        }
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        features_df = assembler.transform(valid_df.withColumns(scaled_features))
        k_means = KMeans(
            k=n_clusters, seed=seed, maxIter=60, tol=0.02, predictionCol="house_type"
        )
        clustered_df = (
            k_means.fit(features_df)
            .transform(features_df)
            .select(*valid_df.columns, "house_type")
        )
    medians = [
        F.percentile_approx(name, 0.5, COARSE_ACCURACY).alias(name)
        for name in FEATURE_COLUMNS
    ]
    return HouseTypes(
        clustered_df, clustered_df.groupBy("house_type").agg(row_count(), *medians)
    )


def house_type_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the register's buildings into eight types and write a summary of counts and medians."""
    house_types = cluster_houses(clean_houses(spark, data_dir))
    cluster_summaries = [row.asDict() for row in sorted(house_types.summary.collect())]
    write_query_summary(
        spark, "house_type_clusters", {"house_types": cluster_summaries}
    )
    return house_types.rows
