"""Tests that sketch estimates match exact results within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from brickledger.plans import estimates, reports


@pytest.fixture(params=["ordinary_dir", "awkward_dir", "empty_dir", "many_values"])
def houses(request, spark):
    """Return a cleaned register, or synthetic data too large for any sketch to store exactly."""
    if request.param != "many_values":
        return reports.clean_houses(spark, request.getfixturevalue(request.param))
    return spark.range(150_000).selectExpr(
        "string(id) AS house_id",
        "if(id % 5 = 0, NULL, 'large') AS region",
        "string(if(id % 2 = 0, id, int(1e6 / (1 + pmod(hash(id), 1000000))))) AS locality_name",
        "string(id div 3) AS full_address",
        "double(id % 40000) AS communal_service_id",
        "hash(id, 1) AS maintenance_year",
        "exp(id / 1e4) AS square",
        "int(id % 7) AS population",
    )


def compute_rank_error(sorted_values, value, target_rank):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    assert min_rank <= max_rank, f"{value} is not one of the values"
    return max(min_rank - target_rank, target_rank - max_rank, 0)


def test_quantiles_are_input_values_within_rank_error_bound(houses):
    groups = defaultdict(list)
    for row in houses.toArrow().to_pylist():
        for measure in estimates.MEASURES:
            if row[measure] is not None:
                groups[row["region"], measure].append(row[measure])
    results = estimates.estimate_quantiles(houses).collect()
    assert len(results) == len({result[:3] for result in results}) == 5 * len(groups)
    for region, measure, percentile, count, estimate in results:
        values = sorted(groups[region, measure])
        rank_error = compute_rank_error(values, estimate, -(-count * percentile // 100))
        assert count == len(values) and rank_error <= math.ceil(count / 1000)


def test_median_year_is_within_rank_error_bound(houses):
    years = sorted(houses.select("maintenance_year").dropna().toArrow()[0].to_pylist())
    median = reports.year_statistics(houses).first().median_year
    if years:
        rank_error = compute_rank_error(years, median, math.ceil(len(years) / 2))
        assert rank_error <= math.ceil(len(years) / 10_000)
    else:
        assert median is None


def test_distinct_counts_are_within_five_percent(houses):
    groups = defaultdict(list, {("total", None): []})
    for row in houses.toArrow().to_pylist():
        groups["total", None].append(row)
        groups["region", row["region"]].append(row)
    results = estimates.estimate_distinct_counts(houses).collect()
    assert Counter(result[:2] for result in results) == Counter(list(groups))
    columns = ["house_id", "locality_name", "full_address", "communal_service_id"]
    for grain, region, count, *approx_counts in results:
        rows = groups[grain, region]
        assert count == len(rows)
        for name, approx_count in zip(columns, approx_counts, strict=True):
            exact_count = len({row[name] for row in rows} - {None})
            assert abs(approx_count - exact_count) <= (
                max(0.05 * exact_count, 3) if exact_count else 0
            )


def test_frequent_localities_are_found_and_rare_ones_are_excluded(houses):
    counts = Counter(houses.select("locality_name").dropna().toArrow()[0].to_pylist())
    total = counts.total()
    results = estimates.estimate_frequent_localities(houses).collect()
    frequent_localities = {result.locality_name for result in results}
    assert len(frequent_localities) == len(results)
    assert frequent_localities >= {
        name for name, count in counts.items() if count >= 0.005 * total
    }
    for name, estimate, non_null_count in results:
        assert counts[name] >= 0.004 * total and non_null_count == total
        assert abs(estimate - counts[name]) <= 0.001 * total
