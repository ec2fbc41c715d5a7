"""Tests for the physical plan properties that keep reports efficient on a large register."""

import re

import pytest

from brickledger.jobs import intake
from brickledger.models import implausibility
from brickledger.operators.layout import estimated_bytes
from brickledger.plans import duplicates, plausibility, quality, repairs, reports, stock
from brickledger.sources import datasets, deliveries
from tests.support.frames import raw_rows
from tests.support.sessions import with_read_counter, get_final_plan, settings


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (reports.top_regions, {"region"}),
        (reports.year_mean_median, {"maintenance_year"}),
        (quality.parse_area_text, {"square"}),
        (stock.stock_rollup, {"region", "locality_name", "square", "population"}),
        (
            reports.area_report_preview,
            {"house_id", "region", "locality_name", "square", "maintenance_year"},
        ),
    ],
)
def test_report_uses_single_scan_with_column_pruning(
    spark, ordinary_dir, query, columns
):
    [scanned] = re.findall(
        r"FileScan parquet \[(.*?)]", get_final_plan(query(spark, ordinary_dir))
    )
    assert set(re.findall(r"(\w+)#", scanned)) == columns


def test_cleaning_runs_in_single_codegen_stage(spark, ordinary_dir):
    plan = get_final_plan(reports.clean_houses(spark, ordinary_dir))
    assert (
        plan.startswith("*(1) Project")
        and "Exchange" not in plan
        and "Python" not in plan
    )


def test_deduplication_applies_window_group_limit_before_shuffle(spark, ordinary_dir):
    plan = get_final_plan(duplicates.one_row_per_house(spark, ordinary_dir))
    assert re.search(
        r"(?s)Exchange hashpartitioning.*WindowGroupLimit .* Partial", plan
    )


def test_profile_aggregates_after_shuffle_and_scales_partitions_with_input(
    spark, monkeypatch
):
    areas = ["0", "-0.0", "60", "60,0", "NA", "large"]
    rows = [
        {"description": f"дом {n % 500}", "square": areas[n % 6]} for n in range(600)
    ]
    raw_df = raw_rows(spark, *rows)
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    assert (
        "Aggregate"
        not in get_final_plan(quality.profile_columns(raw_df)).rpartition("Exchange")[2]
    )

    monkeypatch.setattr(
        quality, "_PROFILE_BYTES_PER_TASK", estimated_bytes(raw_df) // num_tasks
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 20}):
        profile_df = quality.profile_columns(raw_df)
        _, value_partitions = re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\)", get_final_plan(profile_df)
        )
        column_stats = {name: tuple(rest) for name, *rest in profile_df.collect()}
    assert int(value_partitions) >= num_tasks
    assert column_stats["description"] == (0, 0, 500, None, None, 7)
    assert column_stats["square"] == (100, 100, 2, 0.0, 60.0, 5)
    assert column_stats["region"] == (600, 0, 0, None, None, None)


def test_files_headers_and_records_are_each_split_once(spark, ordinary_dir):
    parsed = intake.parse_delivery(
        spark, datasets.table_path(ordinary_dir, "register_files")
    )
    plan = get_final_plan(deliveries.register_rows(parsed))
    assert plan.count("regexp_extract_all(") == 3 and "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [
        plausibility.misplaced_coordinates,
        plausibility.area_outliers,
        repairs.repair_coordinates,
        implausibility.implausible_record_scores,
    ],
)
def test_register_is_read_once(spark, ordinary_dir, as_if_large, monkeypatch, query):
    register_df, get_read_count = with_read_counter(
        datasets.register_rows(spark, ordinary_dir)
    )
    monkeypatch.setattr(datasets, "register_rows", lambda *_: register_df)
    assert query(spark, ordinary_dir).collect()
    assert get_read_count() == 1
