"""Tests that compare operators with simple reference implementations on skewed data."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from brickledger.operators import (
    components,
    joins,
    layout,
    quantiles,
    running,
    sampling,
    spelling,
)
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.sessions import (
    get_final_plan,
    get_largest_partition_fraction,
    settings,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame whose key is "hot" in a third of the rows and null in another third."""
    return spark.range(0, 30_000, numPartitions=32).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 1000) END AS key",
        "double(hash(id) % 5000) AS value",
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(skewed, as_if_large, how):
    lookup_df = skewed.groupBy("key").count().filter("key IS NULL OR key > '5'")
    expected_df = joins.join_on(skewed, lookup_df, ["key"], how)
    assert_same_rows(joins.join_lookup(skewed, lookup_df, ["key"], how), expected_df)


def test_salted_join_reduces_partition_skew(skewed, as_if_large):
    lookup_df = skewed.groupBy("key").count()
    assert (
        get_largest_partition_fraction(
            joins.join_on(skewed, lookup_df, ["key"], "inner")
        )
        > 1 / 3
    )
    assert (
        get_largest_partition_fraction(
            joins.join_lookup(skewed, lookup_df, ["key"], "inner")
        )
        < 1 / 4
    )


@pytest.mark.parametrize(
    ("threshold", "is_broadcast"), [("10MB", True), ("100b", False)]
)
def test_lookup_is_broadcast_only_within_threshold(
    spark, skewed, threshold, is_broadcast
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        plan = get_final_plan(
            joins.join_lookup(skewed, skewed.groupBy("key").count(), ["key"])
        )
    assert ("BroadcastHashJoin" in plan) == is_broadcast


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_aggregates_match_window_functions(skewed, as_if_large, keys):
    value = F.col("value")
    aggregates = {
        "before": running.sum_before(value),
        "after": running.min_after(value),
    }
    preceding_window = Window.partitionBy(*keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = skewed.select(
        "*",
        F.zeroifnull(F.sum(value).over(preceding_window.orderBy("id"))),
        F.min(value).over(preceding_window.orderBy(F.desc("id"))),
    )
    assert_same_rows(
        running.with_running_aggregates(skewed, keys, ["id"], aggregates), expected_df
    )


@pytest.mark.parametrize("accuracy", [5, 100, 10_000])
def test_quantiles_are_exact_regardless_of_sketch_accuracy(
    skewed, as_if_large, accuracy
):
    groups = defaultdict(list)
    for _, key, value in collect_rows(skewed):
        groups[key].append(value)
    probabilities = [0.25, 0.5, 0.75, 1.0]
    expected_rows = [
        (key, *[sorted(values)[math.ceil(len(values) * p) - 1] for p in probabilities])
        for key, values in groups.items()
    ]
    specs = {f"q{i}": ("value", p) for i, p in enumerate(probabilities)}
    assert_same_rows(
        quantiles.exact_quantiles(skewed, ["key"], specs, accuracy), expected_rows
    )


@pytest.mark.parametrize(
    ("finish_links", "stars"),
    [(20, False), (20, True), (components.FINISH_LINKS, False)],
)
def test_connected_components_on_path_star_and_random_graphs(
    spark, finish_links, stars
):
    rng = random.Random(3)
    path_nodes = rng.sample(range(600), 600)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *[(1000, leaf) for leaf in range(1001, 1500)],
        *[(rng.randrange(2000, 2500), rng.randrange(2000, 2500)) for _ in range(250)],
        (9999, 9999),
    ]
    labels_df = components.connected_components(
        spark.createDataFrame(edges), finish_links, stars
    )
    groups = [
        group
        for group in brute_force.find_connected_components(edges)
        if len(group) > 1
    ]
    expected_rows = [
        (node, min(group), len(group)) for group in groups for node in group
    ]
    assert_same_rows(components.assign_group_ids(labels_df), expected_rows)


def test_sort_for_storage_distributes_hot_key_and_preserves_sort_order(
    skewed, as_if_large
):
    sorted_df = layout.sort_for_storage(skewed, ["key"])
    keys = [row.key or "" for row in sorted_df.collect()]
    assert keys == sorted(keys)
    assert get_largest_partition_fraction(sorted_df) < 1 / 4


def test_expensive_expression_is_not_inlined_into_filter(spark):
    df = layout.with_column_evaluated_once(
        spark.range(5), "digest", F.sha1(F.col("id").cast("string"))
    )
    assert get_final_plan(df.filter("digest > '5'")).count("sha1(") == 1


def test_sample_has_exact_stratum_sizes_and_ignores_input_order(skewed, as_if_large):
    sample = collect_rows(sampling.stratified_sample(skewed, ["key"], 100, seed=1))
    sizes = Counter(key for _, key, _ in collect_rows(skewed))
    assert Counter(key for _, key, _ in sample) == {
        k: math.ceil(n / 100) for k, n in sizes.items()
    }
    assert len(set(sample)) == len(sample) and set(sample) <= set(collect_rows(skewed))

    reordered_df = skewed.orderBy(F.desc("value"))
    assert_same_rows(
        sampling.stratified_sample(reordered_df, ["key"], 100, seed=1), sample
    )
    assert set(
        collect_rows(sampling.stratified_sample(skewed, ["key"], 100, seed=2))
    ) != set(sample)


def test_sample_includes_duplicates_proportionally_and_is_unbiased(spark):
    df = spark.range(90_000).selectExpr(
        "'all' AS key", "if(id % 3 = 0, -1, id) AS value"
    )
    values = [
        row.value for row in sampling.stratified_sample(df, ["key"], 100, 42).collect()
    ]
    assert len(values) == 900
    assert values.count(-1) == 300
    assert sum(value > 45_000 for value in values) / 900 == pytest.approx(
        1 / 3, abs=0.05
    )


def test_typos_are_corrected_within_scope_and_digits_are_preserved(spark):
    # The misspellings are synthetic.
    typos = ["парковя", "парковаая", "паркавая", "пакровая"]
    names = [
        *["парковая", "1-я лесная"] * 3,
        *typos,
        "пркавая",
        "2-я лесная",
        "мира",
        "мила",
    ]
    rows = [("a", name) for name in names] + [("b", "парковя")]
    df = spark.createDataFrame(rows, "town string, street string")
    corrections_df = spelling.spelling_corrections(df, ["town"], "street")
    assert_same_rows(corrections_df, [("a", typo, "парковая") for typo in typos])
