"""Imputation of missing construction years and areas.

Both models are linear regressions on the building's other attributes and a target encoding of its
location. Ids ending in 7 form the holdout set: their targets are excluded from training, and their
error is reported alongside a baseline that always predicts the median.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brickledger.functions import addresses
from brickledger.functions.calendar import valid_year
from brickledger.jobs.summaries import write_query_summary
from brickledger.operators.grouping import sum_columns
from brickledger.operators.joins import join_lookup
from brickledger.operators.layout import spread
from brickledger.operators.quantiles import COARSE_ACCURACY
from brickledger.plans.reports import clean_houses
from brickledger.schema import LOCALITY_KEY
from brickledger.workspace import staged

log = logging.getLogger(__name__)

# Location levels from coarsest to finest, each with the smoothing weight (in rows) given to the
# parent level's mean.
_PLACE_PRIORS = {"region_key": 20.0, "locality_key": 3.0, "street_key": 0.5}

# L2 regularisation keeps the regression solvable when a feature is constant or never missing.
_RIDGE = 1e-6


@dataclass(frozen=True)
class ImputationResult:
    """Per-row predictions, with holdout mean absolute errors for the model and median baseline."""

    rows: DataFrame
    model_error: float | None
    median_error: float | None


def estimate_years(houses: DataFrame) -> ImputationResult:
    """Estimate every row's year from its street, locality, region, area and population."""

    def build_features(location_mean: Column) -> list[Column]:
        return [
            location_mean,
            *_value_and_missing_flag("log_square"),
            *_value_and_missing_flag("log_population"),
        ]

    year = valid_year(F.col("maintenance_year")).cast("double")
    result = _fit_and_predict(houses, "maintenance_year", year, build_features)
    predictions_df = result.rows.withColumnRenamed("estimate", "predicted_year")
    return ImputationResult(predictions_df, result.model_error, result.median_error)


def estimate_areas(houses: DataFrame) -> ImputationResult:
    """Estimate every row's area from its population, year and location. Errors are in log space."""

    def build_features(location_mean: Column) -> list[Column]:
        # Interaction term: location is far more predictive when population is missing.
        interaction = F.when(F.isnull("log_population"), location_mean).otherwise(0.0)
        return [
            location_mean,
            interaction,
            *_value_and_missing_flag("log_population"),
            *_value_and_missing_flag("year"),
        ]

    result = _fit_and_predict(houses, "square", F.log("square"), build_features)
    predictions_df = result.rows.withColumn("predicted_square", F.exp("estimate")).drop(
        "estimate"
    )
    return ImputationResult(predictions_df, result.model_error, result.median_error)


def predict_build_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the construction year for every row of the register."""
    return _report_estimates(
        "predict_build_year", estimate_years(clean_houses(spark, data_dir))
    )


def predict_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the area for every row of the register."""
    return _report_estimates(
        "predict_area", estimate_areas(clean_houses(spark, data_dir))
    )


def _report_estimates(query_name: str, result: ImputationResult) -> DataFrame:
    errors = {"model_error": result.model_error, "median_error": result.median_error}
    write_query_summary(result.rows.sparkSession, query_name, errors)
    return result.rows


def _fit_and_predict(
    houses: DataFrame,
    source_column: str,
    target: Column,
    build_features: Callable[[Column], list[Column]],
) -> ImputationResult:
    """Train on non-holdout rows with a known ``target``, and add an ``estimate`` to every row."""
    examples_df = staged(_build_examples(houses, source_column, target))
    output_columns = ["house_id", source_column, "held_out"]
    mean, median, min_label, max_label = examples_df.agg(
        F.avg("label"),
        F.percentile_approx("label", 0.5, COARSE_ACCURACY),
        F.min("label"),
        F.max("label"),
    ).first()
    if mean is None:
        log.warning("There is no %s to learn from", source_column)
        null_estimate = F.lit(None).cast("double").alias("estimate")
        return ImputationResult(
            examples_df.select(*output_columns, null_estimate), None, None
        )

    features = {
        f"input_{i}": feature
        for i, feature in enumerate(build_features(F.col("usual")))
    }
    features_df = _with_target_encoding(examples_df, mean).withColumns(features)
    features_df = staged(
        features_df.select(*output_columns, "truth", "label", *features)
    )
    prediction = _fit_linear(features_df.dropna(subset="label"), list(features))
    clamped_prediction = F.greatest(
        F.least(prediction, F.lit(max_label)), F.lit(min_label)
    )
    predictions_df = features_df.withColumn("estimate", clamped_prediction)

    mae_exprs = [
        F.avg(F.abs(F.col("truth") - estimate))
        for estimate in (F.col("estimate"), median)
    ]
    model_error, median_error = (
        predictions_df.filter("held_out").agg(*mae_exprs).first()
    )
    return ImputationResult(
        predictions_df.select(*output_columns, "estimate"), model_error, median_error
    )


def _build_examples(houses: DataFrame, source_column: str, target: Column) -> DataFrame:
    """Return each row's features, its target as ``truth``, and a ``label`` (null if held out)."""
    input_columns = [
        "maintenance_year",
        "square",
        "population",
        *LOCALITY_KEY,
        "address",
    ]
    is_holdout = F.coalesce(F.col("house_id").endswith("7"), F.lit(False))
    street = addresses.street(addresses.normalize_address(F.col("address")))
    return spread(houses.select("house_id", *input_columns)).select(
        "house_id",
        source_column,
        is_holdout.alias("held_out"),
        target.alias("truth"),
        F.when(~is_holdout, target).alias("label"),
        F.xxhash64("region").alias("region_key"),
        F.xxhash64(*LOCALITY_KEY).alias("locality_key"),
        F.xxhash64(*LOCALITY_KEY, street).alias("street_key"),
        valid_year(F.col("maintenance_year")).cast("double").alias("year"),
        F.log("square").alias("log_square"),
        F.log("population").alias("log_population"),
    )


def _with_target_encoding(examples_df: DataFrame, global_mean: float) -> DataFrame:
    """Add ``usual``: the street's mean label, smoothed toward the locality and region means.

    The means are leave-one-out to avoid target leakage, which would make the regression
    overweight them and generalise poorly to unseen rows.
    """
    location_keys = list(_PLACE_PRIORS)
    street_stats_df = staged(
        examples_df.groupBy(*location_keys).agg(
            F.count("label").alias("known"), *sum_columns("label")
        )
    )
    totals_df = street_stats_df.select(*location_keys)
    smoothed_mean = F.lit(global_mean)
    own_label = F.zeroifnull("label")
    own_count = F.isnotnull("label").cast("int")
    for depth, (key, prior_weight) in enumerate(_PLACE_PRIORS.items(), start=1):
        level_stats_df = street_stats_df.groupBy(*location_keys[:depth]).agg(
            F.zeroifnull(F.sum("label")).alias(f"{key}_sum"),
            F.sum("known").alias(f"{key}_known"),
        )
        totals_df = join_lookup(totals_df, level_stats_df, location_keys[:depth])
        leave_one_out_sum = F.col(f"{key}_sum") - own_label
        smoothed_mean = (leave_one_out_sum + prior_weight * smoothed_mean) / (
            F.col(f"{key}_known") - own_count + prior_weight
        )
    return join_lookup(examples_df, totals_df, location_keys).withColumn(
        "usual", smoothed_mean
    )


def _value_and_missing_flag(column: str) -> list[Column]:
    """Return two features for a nullable column: its zero-filled value and a missing indicator."""
    return [F.zeroifnull(column), F.isnull(column).cast("double")]


def _fit_linear(training_df: DataFrame, feature_columns: Sequence[str]) -> Column:
    """Fit ``label`` by least squares in one pass, and return the model as a column expression."""
    assembled_df = VectorAssembler(
        inputCols=feature_columns, outputCol="features"
    ).transform(training_df)
    model = LinearRegression(solver="normal", regParam=_RIDGE).fit(assembled_df)
    terms = [
        float(weight) * F.col(name)
        for weight, name in zip(model.coefficients, feature_columns)
    ]
    return sum(terms, F.lit(model.intercept))
