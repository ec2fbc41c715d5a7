"""Tests for imputation (evaluated on held-out rows), clustering and anomaly scoring."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from brickledger.models import house_types, implausibility, imputation
from brickledger.plans.reports import clean_houses
from tests.support.compare import assert_same_rows
from tests.support.frames import houses


@pytest.fixture
def register(spark, data_root):
    return clean_houses(spark, str(data_root / "sf0.01"))


def test_year_model_beats_median_baseline_on_held_out_rows(register):
    estimates = imputation.estimate_years(register)
    rows = estimates.rows.where("maintenance_year BETWEEN 1800 AND 2025").toPandas()
    held_out = rows[rows.held_out]
    mae = (held_out.predicted_year - held_out.maintenance_year).abs().mean()
    train_median = rows[~rows.held_out].maintenance_year.median()
    assert len(held_out) >= 500 and estimates.model_error == pytest.approx(mae)
    assert mae <= 0.85 * (held_out.maintenance_year - train_median).abs().mean()


def test_area_model_beats_median_baseline_on_held_out_rows(register):
    estimates = imputation.estimate_areas(register)
    rows = estimates.rows.where("square > 0").toPandas()
    held_out = rows[rows.held_out]
    log_mae = np.log(held_out.predicted_square / held_out.square).abs().mean()
    train_median = rows[~rows.held_out].square.median()
    assert len(held_out) >= 500 and estimates.model_error == pytest.approx(log_mae)
    assert log_mae <= 0.5 * np.log(held_out.square / train_median).abs().mean()


@pytest.mark.parametrize(
    ("estimate", "column"),
    [
        (imputation.estimate_years, "maintenance_year"),
        (imputation.estimate_areas, "square"),
    ],
)
def test_no_leakage_from_held_out_labels_or_descriptions(register, estimate, column):
    altered_label = F.when(F.col("house_id").endswith("7"), 1801).otherwise(
        F.col(column)
    )
    altered_df = register.withColumn(column, altered_label).drop("description")
    before_df, after_df = [
        estimate(df).rows.drop(column) for df in (register, altered_df)
    ]
    assert_same_rows(after_df, before_df, tolerance=1e-7)


def test_every_row_has_prediction_in_valid_range(spark, data_dir):
    register_df = clean_houses(spark, data_dir)
    years_df = imputation.predict_build_year(spark, data_dir)
    valid_df = years_df.where("predicted_year BETWEEN 1800 AND 2025").select(
        *years_df.columns[:2]
    )
    assert_same_rows(valid_df, register_df.select("house_id", "maintenance_year"))
    areas_df = imputation.predict_area(spark, data_dir)
    valid_df = areas_df.where(
        "predicted_square > 0 AND predicted_square < double('inf')"
    )
    assert_same_rows(
        valid_df.select("house_id", "square"), register_df.select("house_id", "square")
    )


@pytest.mark.parametrize(("known", "wanted"), [(0, None), (1, 1990.0), (3, 1990.0)])
def test_handles_small_or_empty_training_set(spark, known, wanted):
    unusable_rows = [
        {"house_id": "17", "maintenance_year": 1950},
        {"maintenance_year": 5},
    ]
    df = houses(
        spark, *unusable_rows, *[{"house_id": "1", "maintenance_year": 1990}] * known
    )
    predictions = imputation.estimate_years(df).rows.collect()
    assert {row.predicted_year for row in predictions} == {wanted}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_clusters_are_compact_and_rows_match_nearest_centroid(spark, data_root, scale):
    rows = house_types.house_type_clusters(spark, str(data_root / scale)).toPandas()
    features = np.column_stack(
        [rows.maintenance_year, np.log(rows.square), np.log(rows.population)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(rows.house_type) == set(range(8))
    centroids = np.array(
        [features[rows.house_type == label].mean(axis=0) for label in range(8)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == rows.house_type).mean() >= 0.95
    assert (
        distances[np.arange(len(rows)), rows.house_type].sum()
        <= 0.25 * (features**2).sum()
    )


def test_valid_rows_are_clustered_and_identical_features_share_a_cluster(
    spark, data_dir
):
    register_df = clean_houses(spark, data_dir)
    is_valid = (
        "maintenance_year BETWEEN 1800 AND 2025 AND square > 0 AND population > 0"
    )
    clusters = house_types.cluster_houses(register_df)
    expected_df = register_df.where(is_valid).select(
        "house_id", *house_types.FEATURE_COLUMNS
    )
    assert_same_rows(clusters.rows.drop("house_type"), expected_df)
    distinct_count = expected_df.drop("house_id").distinct().count()
    assert clusters.rows.drop("house_id").distinct().count() == distinct_count
    assert (
        sum(row.row_count for row in clusters.summary.collect()) == expected_df.count()
    )


def test_identical_buildings_form_one_cluster(spark):
    df = houses(
        spark, *[{"maintenance_year": 1990, "square": 50.0, "population": 3}] * 4
    )
    assert [
        row.house_type for row in house_types.cluster_houses(df).rows.collect()
    ] == [0] * 4


@pytest.mark.parametrize(
    ("damage", "reasons"),
    [
        ({"square": "square * 100"}, {"area", "area_per_head"}),
        ({"population": "population * 100"}, {"area_per_head"}),
        ({"latitude": "longitude", "longitude": "latitude"}, {"place"}),
        ({"maintenance_year": "maintenance_year - 1000"}, {"year"}),
    ],
    ids=["area", "population", "point", "year"],
)
def test_corrupted_records_score_high_with_expected_reason(register, damage, reasons):
    # The injected anomalies are synthetic.
    predicate = (
        "house_id LIKE '%33' AND population > 0 AND square + latitude + longitude > 0"
    )
    predicate += (
        " AND maintenance_year > 0 AND concat(region, locality_name) IS NOT NULL"
    )
    corrupted_df = register.withColumn(
        "house_id", F.expr(f"if({predicate}, 'damaged', 'other')")
    )
    corrupted_df = corrupted_df.withColumns(
        {
            name: F.expr(f"if(house_id = 'damaged', {expr}, {name})")
            for name, expr in damage.items()
        }
    )
    scores = implausibility.score_records(corrupted_df).toPandas()
    is_detected = (
        scores.score > scores.score.quantile(0.93)
    ) & scores.main_reason.isin(reasons)
    assert is_detected[scores.house_id == "damaged"].mean() > 0.9


def test_every_row_has_a_finite_score(spark, data_dir):
    scores_df = implausibility.implausible_record_scores(spark, data_dir)
    columns = implausibility.DISPLAY_COLUMNS
    valid_df = scores_df.where("score BETWEEN 0 AND 40").select(*columns)
    assert_same_rows(valid_df, clean_houses(spark, data_dir).select(*columns))
