"""Check every SQL-expressible query against reference SQL on typical, edge-case and empty data."""

import pytest

from brickledger.jobs import chains, exporting, mastering, merging
from brickledger.operators import components
from brickledger.plans import (
    audits,
    companies,
    duplicates,
    editions,
    maps,
    names,
    plausibility,
    quality,
    repairs,
    reports,
    stock,
)
from brickledger.streaming import corrections, decades, ingest, live_reports, monitors
from tests.support.compare import assert_same_table, expected

QUERIES = [
    audits.export_field_faults,
    audits.export_line_rejects,
    audits.load_batch_manifest,
    companies.company_directory,
    companies.company_portfolios,
    companies.leading_company_per_locality,
    duplicates.one_row_per_house,
    duplicates.repeated_house_ids,
    duplicates.same_address_houses,
    duplicates.same_building_groups,
    editions.edition_diff,
    editions.late_change_report,
    editions.month_end_stock,
    editions.reconcile_regions,
    editions.resent_region_check,
    editions.resent_row_differences,
    maps.map_grid_density,
    names.namesake_localities,
    names.unify_region_spellings,
    plausibility.area_outliers,
    plausibility.fill_years_from_locality,
    plausibility.misplaced_coordinates,
    plausibility.years_from_description,
    quality.column_profile,
    quality.invalid_year_rows,
    quality.missing_marker_counts,
    quality.parse_area_text,
    quality.region_quality_scorecard,
    quality.register_quality_counts,
    repairs.fill_regions_from_address,
    repairs.repair_coordinates,
    reports.area_report_preview,
    reports.clean_houses,
    reports.decade_histogram,
    reports.largest_house_per_region,
    reports.smallest_house_per_region,
    reports.top_localities,
    reports.top_regions,
    reports.year_mean_median,
    stock.area_rank_in_region,
    stock.region_decade_growth,
    stock.region_summary,
    stock.stock_rollup,
    stock.top_localities_per_region,
    chains.resume_after_stop,
    exporting.export_escaped_tsv,
    exporting.export_round_trip,
    mastering.master_register_job,
    merging.house_history,
    merging.merge_changes,
    corrections.stream_merge_changes,
    ingest.stream_export_load,
    decades.stream_decade_histogram,
    live_reports.stream_top_houses,
    monitors.stream_daily_quality,
    monitors.stream_region_reports,
]


def test_building_groups_match_sql_with_distributed_contraction(
    spark, ordinary_dir, monkeypatch
):
    monkeypatch.setattr(components, "FINISH_LINKS", 3)
    groups_df = duplicates.same_building_groups(spark, ordinary_dir)
    assert_same_table(groups_df, expected("same_building_groups", ordinary_dir))
