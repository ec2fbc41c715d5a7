"""Small test cases with hand-computed expected results. Invalid input values are synthetic."""

import pytest

from brickledger.operators.cleaning import clean
from brickledger.plans import audits, companies, editions, repairs, reports
from brickledger.sources.datasets import LINE_SCHEMA
from tests.support.compare import assert_same_rows
from tests.support.frames import make_export_line, houses, raw_rows

CLEANING_CASES = {
    "house_id": {"007": "007", " NA": " NA", "Null": "Null", "NA": None, "": None},
    "square": {
        "1 234,50": 1234.5,
        "1,234": 1.234,
        "1.2e3": 1200.0,
        "1,234.5": None,
        "inf": None,
    },
    "latitude": {
        " 55.5\t": 55.5,
        "55,5": None,
        "12d": None,
        "0x1p3": None,
        "1e999": None,
    },
    "population": {"1961.9": 1961, "-0.9": 0, "1 150": None, "2147483648": None},
}


@pytest.mark.parametrize("column", CLEANING_CASES)
def test_raw_values_are_cleaned(spark, column):
    cases = CLEANING_CASES[column]
    cleaned_df = clean(raw_rows(spark, *[{column: raw_value} for raw_value in cases]))
    assert [row[column] for row in cleaned_df.collect()] == list(cases.values())


@pytest.mark.parametrize(
    ("years", "mean", "median"),
    [
        ([1, 2, 3, 10, None], 4.0, 2),
        ([1974] * 7 + [1975], 1974.13, 1974),
        ([0] * 7 + [-1], -0.13, 0),
        ([None], None, None),
    ],
)
def test_mean_rounds_half_away_from_zero_and_median_is_discrete(
    spark, years, mean, median
):
    df = houses(spark, *[{"maintenance_year": year} for year in years])
    assert_same_rows(reports.year_statistics(df), [(mean, median)])


def test_batch_plan_skips_rejected_lines_and_keeps_final_partial_batch(
    spark, as_if_large
):
    lines = {i * 10: "cut" if i == 2 else make_export_line() for i in range(1, 9)}
    batches_df = audits.plan_batches(
        spark.createDataFrame(lines.items(), LINE_SCHEMA), batch_rows=3
    )
    assert_same_rows(
        batches_df, [(1, 10, 40, 3, 108), (2, 50, 70, 3, 108), (3, 80, 80, 1, 36)]
    )


def test_reconciliation_detects_shifted_values_and_mismatched_duplicate_rows(spark):
    a, b = {"address": "a"}, {"description": "a"}
    cases = {
        "same": ([a, b], [b, a]),
        "moved": ([a], [b]),
        None: ([a, a], [b, b]),
        "new": ([], [a]),
    }
    table_df, source_df = [
        houses(
            spark,
            *[row | {"region": name} for name in cases for row in cases[name][side]]
        )
        for side in (0, 1)
    ]
    assert_same_rows(
        editions.reconcile(table_df, source_df),
        [
            ("same", 2, 2, True),
            ("moved", 1, 1, False),
            (None, 2, 2, False),
            ("new", 0, 1, False),
        ],
    )


def test_coordinates_are_repaired_only_when_result_is_near_locality(spark):
    points = [
        *[("55", "120")] * 9,
        ("55,1", "120°"),
        ("120.2", "55"),
        ("55", "-120.3"),
        ("0", "0"),
    ]
    location = {"region": "Юг", "locality_name": "Озёрск"}
    raw_df = raw_rows(
        spark, *[location | {"latitude": y, "longitude": x} for y, x in points]
    )
    assert_same_rows(
        repairs.propose_points(raw_df).select("latitude", "longitude", "repair"),
        [
            (55.1, 120.0, "notation"),
            (55.0, 120.2, "swapped"),
            (55.0, 120.3, "longitude_sign"),
        ],
    )


def test_only_known_regions_are_proposed(spark):
    rows_with_region = [
        {"region": name} for name in ("Южный край", "Южный край", "ЮЖНЫЙ КРАЙ")
    ]
    rows_without_region = [
        {"full_address": text}
        for text in ("южный  край, г. Тула", "г. Тула, д. 1", None)
    ]
    proposals_df = repairs.propose_regions(
        houses(spark, *rows_with_region, *rows_without_region)
    )
    assert_same_rows(
        proposals_df.select("filled_region"), [("Южный край",), (None,), (None,)]
    )


def test_company_name_is_most_frequent_name_in_descriptions(spark):
    descriptions = [
        "Обслуживает УК «Уют».",
        "УК «Уют», ранее ТСЖ «Дом»",
        "ТСЖ «Дом»",
        *["ЖУК «Х»"] * 3,
    ]
    rows = [{"communal_service_id": 7.0, "description": text} for text in descriptions]
    companies_df = companies.extract_company_names(
        houses(spark, *rows, {"communal_service_id": 8.0})
    )
    assert_same_rows(companies_df, [(7.0, "УК «Уют»", 3, 2)])
