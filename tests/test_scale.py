"""Test that operators optimized for scale match naive implementations and handle skewed keys."""

import itertools
import random
from collections import Counter

import pytest

from siltworks import Extracts
from siltworks.jobs import get_all_jobs
from siltworks.operators.baskets import find_frequent_pairs
from siltworks.operators.graphs import ancestor_paths, connected_components
from siltworks.operators.joins import lookup_join, left_join_children
from siltworks.operators.profile import profile_columns
from siltworks.operators.versions import get_latest_records
from siltworks.retail import LINE, ORDER
from tests.compare import assert_same_rows
from tests.helpers import june, get_physical_plan


@pytest.fixture
def as_if_huge(settings):
    """Simulate large inputs by disabling auto-broadcast and coalescing and lowering skew limits."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        }
    )


@pytest.fixture
def hot_rows(spark):
    return spark.range(30_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 7, id % 500) AS k"
    )


@pytest.fixture
def deduplicated(spark):
    return get_latest_records(
        spark.range(1_200).selectExpr("id % 600 AS k", "id AS batch_ts"), ["k"]
    )


def test_lookup_join_allows_skew_join_optimization(as_if_huge, hot_rows, deduplicated):
    def aggregate_and_explain(joined_df):
        result_df = joined_df.groupBy("k", "batch_ts").sum("id")
        return result_df.collect(), get_physical_plan(result_df)

    baseline_rows, baseline_plan = aggregate_and_explain(
        hot_rows.join(deduplicated, "k", "left")
    )
    rows, plan = aggregate_and_explain(lookup_join(hot_rows, deduplicated, "k"))
    assert "skew=true" in plan and "skew=true" not in baseline_plan
    assert_same_rows(rows, baseline_rows)


def test_left_join_children_allows_skew_join_optimization(
    as_if_huge, hot_rows, deduplicated
):
    joined_df = left_join_children(deduplicated, hot_rows, "k", "k")
    assert_same_rows(joined_df, deduplicated.join(hot_rows, "k", "left"))
    assert "skew=true" in get_physical_plan(joined_df)


def test_null_join_keys_do_not_match(frame):
    left_df = frame("k int, x string", (None, "a"), (None, "b"), (1, "c"))
    right_df = frame("k int, y string", (None, "d"), (1, "e"), (1, "f"))
    expected = [(None, "a", None), (None, "b", None), (1, "c", "e"), (1, "c", "f")]
    assert_same_rows(lookup_join(left_df, right_df, "k"), expected)
    assert_same_rows(left_join_children(left_df, right_df, "k", "k"), expected)


def test_inner_lookup_join_pushes_down_not_null_filter(spark, sample_dir, deduplicated):
    lines_df = Extracts(spark, sample_dir).batches(LINE)
    joined_df = lookup_join(lines_df, deduplicated, {"product_id": "k"}, "inner")
    assert "IsNotNull(product_id)" in get_physical_plan(joined_df, "formatted")


def test_frequent_pairs_avoids_self_joining_large_baskets(spark):
    """Enumerating every item pair in these baskets would produce five billion rows."""
    items_df = spark.range(200_000)
    basket_items_df = items_df.selectExpr(
        "explode(array(id % 4, -1 - id, 4 + id)) AS basket", "id AS item"
    )
    assert find_frequent_pairs(basket_items_df, 3).isEmpty()


def test_duplicates_are_dropped_before_shuffle(deduplicated):
    after_shuffle, before_shuffle = get_physical_plan(deduplicated).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle and "WindowGroupLimit" in after_shuffle


def test_incremental_extract_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir
):
    extract_df = (
        Extracts(spark, sample_dir).changed_since(LINE, june(20)).select("product_id")
    )
    plan = get_physical_plan(extract_df, "formatted")
    assert "GreaterThanOrEqual(batch_ts,2024-06-2" in plan and "line_total" not in plan


def test_profile_scans_table_once(spark, sample_dir):
    profile_df = profile_columns(
        Extracts(spark, sample_dir).batches(ORDER), by=["batch_ts"]
    )
    assert (
        get_physical_plan(profile_df).count("FileScan")
        == get_physical_plan(profile_df).count("Exchange")
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "margin_at_order_time",
        "peak_concurrent_loads",
        "daily_sales_trend",
        "late_rows_audit",
    ],
)
def test_range_queries_avoid_nested_loop_joins_and_python_udfs(spark, sample_dir, name):
    plan = get_physical_plan(get_all_jobs()[name](spark, sample_dir))
    assert not any(node in plan for node in ("NestedLoop", "Cartesian", "Python"))


def test_connected_components_handles_chain_star_and_ring_graphs(frame):
    nodes = random.Random(5).sample(range(-50, 950), 1_000)
    chain = nodes[:300]
    star = nodes[300:990]
    ring = nodes[990:]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *itertools.pairwise(ring + ring),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(frame("a bigint, b bigint", *edges)), expected
    )


def test_ancestor_paths_handles_deep_trees_and_cycles(frame):
    tree_edges = [(n, n - 1) for n in range(1, 40)]
    cycle_edges = [(100, 101), (101, 102), (102, 103), (103, 101), (200, 200)]
    paths = ancestor_paths(
        frame("id bigint, parent bigint", *tree_edges, *cycle_edges)
    ).collect()
    paths_by_node = {row.node: (row.path, row.loops) for row in paths}
    assert all(paths_by_node[n] == (list(range(n, 0, -1)), False) for n in range(1, 40))
    assert paths_by_node[100] == ([100, 101, 102, 103], True)
    assert paths_by_node[103] == ([103, 101, 102], True)
    assert paths_by_node[200] == ([200], True)


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_match_brute_force_when_sliced_and_salted(frame, min_baskets):
    rng = random.Random(3)
    baskets = [
        range(60),
        range(10, 70),
        range(5, 45),
        *({0, *rng.sample(range(80), 4)} for _ in range(90)),
    ]
    item_counts = Counter(itertools.chain(*baskets))
    pair_counts = Counter(
        pair for items in baskets for pair in itertools.combinations(sorted(items), 2)
    )
    expected = [
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            count * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    ]
    basket_items = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    df = frame(
        "basket bigint, item bigint", *basket_items, *basket_items[:50], (500, None)
    )
    assert_same_rows(
        find_frequent_pairs(df, min_baskets, slice_items=7, partners_per_salt=60),
        expected,
    )
