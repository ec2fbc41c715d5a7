"""Anomaly scoring for building records, used to prioritise manual review.

Each of four signals is a robust z-score of a row relative to its peer group:

``year``            construction year, compared with buildings in the same locality;
``area``            area, compared with buildings from the same decade;
``area_per_head``   area per resident, compared with buildings from the same decade;
``place``           distance from the locality's centre, normalised by the locality's extent.

Medians and quartiles replace means and standard deviations, so outliers do not distort the
baseline. Invalid values get the maximum score; missing values produce no signal.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brickledger.functions.calendar import decade, valid_year
from brickledger.functions.geo import distance_km, has_coordinates_in_range
from brickledger.operators.grouping import row_count
from brickledger.operators.joins import join_lookup
from brickledger.operators.quantiles import COARSE_ACCURACY
from brickledger.plans.reports import clean_houses
from brickledger.schema import LOCALITY_KEY
from brickledger.session import run_concurrently
from brickledger.workspace import staged

MAX_SCORE = 20.0
# Minimum score for a signal to be reported as the main reason.
NOTABLE_SCORE = 3.0

DISPLAY_COLUMNS = (
    "house_id",
    *LOCALITY_KEY,
    "maintenance_year",
    "square",
    "population",
    "latitude",
    "longitude",
)

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Lower bounds on the deviation, which can be zero for small or uniform peer groups.
_MIN_YEAR_DEVIATION = 15.0
_MIN_LOG_RATIO_DEVIATION = 0.25
_MIN_EXTENT_KM = 5.0


def score_records(houses: DataFrame) -> DataFrame:
    """Return each row with its four signals, their Euclidean norm ``score``, and a main reason."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    has_valid_coordinates = has_coordinates_in_range(latitude, longitude)
    year = valid_year(F.col("maintenance_year"))
    metrics_df = staged(houses.select(*DISPLAY_COLUMNS)).withColumns(
        {
            "year": year,
            "decade": decade(year),
            "log_area": F.log("square"),
            "log_area_per_head": F.log("square") - F.log("population"),
            "north": F.when(has_valid_coordinates, latitude),
            "east": F.when(has_valid_coordinates, longitude),
        }
    )
    locality_stats_df, decade_stats_df = run_concurrently(
        houses.sparkSession,
        lambda: _quartiles(metrics_df, LOCALITY_KEY, ["year", "north", "east"]),
        lambda: _quartiles(metrics_df, ["decade"], ["log_area", "log_area_per_head"]),
    )
    # Rows with a null locality key do not form a peer group.
    known_localities_df = locality_stats_df.dropna(subset=LOCALITY_KEY)
    joined_df = join_lookup(
        metrics_df, known_localities_df, LOCALITY_KEY, row_count="row_count"
    ).drop("row_count")
    joined_df = join_lookup(
        joined_df, decade_stats_df, ["decade"], row_count="row_count"
    )

    is_invalid_year = F.isnotnull("maintenance_year") & F.isnull("year")
    signals = {
        "year": _capped_score(
            _robust_z_score("year", _MIN_YEAR_DEVIATION), is_invalid_year
        ),
        "area": _capped_score(
            _robust_z_score("log_area", _MIN_LOG_RATIO_DEVIATION), F.col("square") <= 0
        ),
        "area_per_head": _capped_score(
            _robust_z_score("log_area_per_head", _MIN_LOG_RATIO_DEVIATION),
            F.col("population") < 0,
        ),
        "place": _capped_score(_normalized_distance(), ~has_valid_coordinates),
    }
    scored_df = joined_df.select(
        *DISPLAY_COLUMNS,
        *[signal.alias(f"{name}_score") for name, signal in signals.items()],
    )
    scores = {name: F.col(f"{name}_score") for name in signals}
    top_score = F.greatest(*scores.values(), F.lit(NOTABLE_SCORE))
    return scored_df.withColumns(
        {
            "score": F.sqrt(
                sum(F.pow(F.zeroifnull(score), 2) for score in scores.values())
            ),
            "main_reason": F.coalesce(
                *[F.when(scores[name] == top_score, name) for name in scores]
            ),
        }
    )


def implausible_record_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row of the register. Higher scores should be reviewed first."""
    return score_records(clean_houses(spark, data_dir))


def _quartiles(df: DataFrame, keys: list[str], metrics: list[str]) -> DataFrame:
    quartile_exprs = [
        F.percentile_approx(name, [0.25, 0.5, 0.75], COARSE_ACCURACY).alias(
            f"{name}_quartiles"
        )
        for name in metrics
    ]
    return staged(df.groupBy(*keys).agg(*quartile_exprs, row_count()))


def _robust_z_score(metric: str, min_deviation: float) -> Column:
    quartiles = F.col(f"{metric}_quartiles")
    deviation = F.greatest(
        (quartiles[2] - quartiles[0]) / _NORMAL_IQR, F.lit(min_deviation)
    )
    return F.abs(F.col(metric) - quartiles[1]) / deviation


def _normalized_distance() -> Column:
    lat_quartiles = F.col("north_quartiles")
    lon_quartiles = F.col("east_quartiles")
    extent = (
        distance_km(
            lat_quartiles[0], lon_quartiles[0], lat_quartiles[2], lon_quartiles[2]
        )
        / _NORMAL_IQR
    )
    distance = distance_km(
        F.col("north"), F.col("east"), lat_quartiles[1], lon_quartiles[1]
    )
    return distance / F.greatest(extent, F.lit(_MIN_EXTENT_KM))


def _capped_score(score: Column, is_invalid: Column) -> Column:
    return F.when(is_invalid | (score > MAX_SCORE), MAX_SCORE).otherwise(score)
