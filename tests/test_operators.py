"""Test generic operators against brute-force results and under key skew."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dockflow.operators.components import connected_components
from dockflow.operators.groups import latest, top_per_group
from dockflow.operators.intervals import covered_length, merge_intervals
from dockflow.operators.itemsets import frequent_itemsets
from dockflow.operators.joins import lookup, semi_join, add_missing_keys, anti_join
from dockflow.operators.ordered import with_lead, with_running_aggregates
from dockflow.operators.quantiles import describe
from tests.support import get_physical_plan, to_sorted_rows, settings

# Thresholds at which a few thousand rows behave like a table that is too large to broadcast.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_executed_plan(df) -> str:
    df.collect()
    return get_physical_plan(df)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame: 50% one hot key, 10% null keys, and many tied times."""
    return spark.range(20_000, numPartitions=8).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 10 > 1 THEN string(id % 997) END AS key",
        "if(id % 4 = 0, 0, pmod(hash(id), 50)) AS time",
        "id",
        "nullif(pmod(hash(id, 1), 1000) - 500, 7) AS value",
    )


def test_with_lead_matches_native_window(skewed):
    window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = skewed.select(
        "*", F.lead("time").over(window), F.lead("id").over(window)
    )
    assert to_sorted_rows(with_lead(skewed, ["key"], ["time", "id"])) == to_sorted_rows(
        expected_df
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_native_window(skewed, keys):
    value = F.col("value")
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("time", "id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = skewed.select(
        "*",
        F.zeroifnull(F.sum(value).over(preceding_window)),
        F.max(value).over(preceding_window),
        F.sum(value).over(group_window),
    )
    actual_df = with_running_aggregates(
        skewed,
        keys,
        ["time", "id"],
        sums={"a": value},
        maxima={"b": value},
        totals={"c": value},
    )
    assert to_sorted_rows(actual_df) == to_sorted_rows(expected_df)


def test_hot_key_is_spread_across_partitions_despite_tied_times(spark, skewed):
    with settings(spark, {**LARGE_DATA_CONFIG, "spark.sql.shuffle.partitions": 32}):
        lead_df = with_lead(skewed, ["key"], ["time", "id"])
        partition_counts = (
            lead_df.groupBy(F.spark_partition_id()).agg(F.count("next_id")).collect()
        )
    assert max(row_count for _, row_count in partition_counts) < 0.12 * skewed.count()


def test_running_aggregates_handle_many_shuffle_partitions(spark, skewed):
    with settings(spark, {"spark.sql.shuffle.partitions": 50_000}):
        ranked_df = with_running_aggregates(
            skewed, [], ["id"], sums={"before": F.lit(1)}
        )
    assert ranked_df.filter("before != id").isEmpty()


@pytest.mark.parametrize("few_rows", [0, 100_000])
def test_describe_matches_numpy(skewed, monkeypatch, few_rows):
    monkeypatch.setattr("dockflow.operators.ordered.FEW_ROWS", few_rows)
    groups = (
        skewed.dropna(subset="value")
        .groupBy("key")
        .agg(F.collect_list("value"))
        .collect()
    )
    values_by_key = dict(groups)
    actual = describe(skewed, ["key"], "value", {"low": 0.25, "high": 0.9}).collect()
    assert len(actual) == len(values_by_key)
    for key, *stats in actual:
        values = np.array(values_by_key[key])
        summary = [
            len(values),
            values.mean(),
            values.std(ddof=1),
            values.min(),
            values.max(),
        ]
        assert stats == pytest.approx([*summary, *np.quantile(values, [0.25, 0.9])])


def test_interval_operators_match_brute_force_coverage(spark):
    rng = random.Random(4)
    starts = rng.choices(range(3_000), k=600)
    rows = [
        (rng.choice([None, 1, 1]), start, start + rng.randint(1, 9), 1)
        for start in starts
    ]
    intervals_df = spark.createDataFrame(
        rows, "key long, start long, end long, weight long"
    )
    points = {
        (key, point) for key, start, end, _ in rows for point in range(start, end)
    }
    weights = Counter(row[0] for row in rows)
    lengths = Counter(key for key, _ in points)
    expected_totals = [(key, weights[key], lengths[key]) for key in (None, 1)]
    assert (
        to_sorted_rows(covered_length(intervals_df, ["key"], "weight"))
        == expected_totals
    )

    merged = to_sorted_rows(merge_intervals(intervals_df, ["key"], "weight"))
    assert {
        (key, point) for key, start, end, _ in merged for point in range(start, end)
    } == points
    assert not any((key, end) in points for key, _, end, _ in merged)
    assert sum(row[3] for row in merged) == len(rows)


def test_null_keys_match_only_in_null_safe_joins(spark):
    df = spark.sql("SELECT * FROM VALUES (0), (1), (NULL) AS t(key)")
    lookup_df = spark.sql(
        "SELECT * FROM VALUES (1, 'a'), (1, 'b'), (NULL, 'n') AS t(key, name)"
    )
    matched = [(1, "a"), (1, "b")]
    assert to_sorted_rows(lookup(df, lookup_df, "key")) == [
        (None, None),
        (0, None),
        *matched,
    ]
    null_safe = to_sorted_rows(lookup(df, lookup_df, "key", match_nulls=True))
    assert null_safe == [(None, "n"), (0, None), *matched]
    padded_df = add_missing_keys(lookup_df, df, "key")
    assert (
        to_sorted_rows(lookup(df, padded_df, "key", "inner", match_nulls=True))
        == null_safe
    )
    assert to_sorted_rows(semi_join(df, lookup_df, "key")) == [(1,)]
    assert to_sorted_rows(anti_join(df, lookup_df, "key")) == [(None,), (0,)]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark, how):
    df = spark.range(40_000, numPartitions=8).selectExpr(
        "if(id % 4 = 0, id, 1) AS key", "hash(id) AS payload"
    )
    counts_df = df.groupBy("key").count()
    lookup_df = lookup(counts_df, counts_df.select("key"), "key", "inner")
    with settings(spark, LARGE_DATA_CONFIG):
        plan = get_executed_plan(
            lookup(df, lookup_df, "key", how).groupBy("key").agg(F.sum("payload"))
        )
    assert "skew=true" in plan


def test_latest_preserves_nulls_in_latest_record(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1, 1, 'a'), (1, 2, NULL), (NULL, 3, 'b') AS t(k, n, v)"
    )
    assert to_sorted_rows(latest(df, ["k"], "n")) == [(None, 3, "b"), (1, 2, None)]


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    top_df = top_per_group(skewed, ["key"], [F.desc("id")], 2, "place").filter(
        "key = 'hot'"
    )
    assert to_sorted_rows(top_df.select("place", "id")) == [(1, 19_998), (2, 19_996)]
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


@pytest.mark.parametrize("edges_per_chunk", [40, 100_000])
def test_connected_components_handles_long_chains_and_stars(spark, edges_per_chunk):
    nodes = random.Random(3).sample(range(-5_000, 5_000), 500)
    groups = [nodes[:200], sorted(nodes[200:400]), nodes[400:498], nodes[498:]]
    chain, sorted_chain, star, pair = groups
    edges = [
        *pairwise(chain),
        *pairwise(sorted_chain),
        *((star[0], node) for node in star),
        pair,
    ]
    actual_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), edges_per_chunk
    )
    assert to_sorted_rows(actual_df) == sorted(
        (n, min(group), len(group)) for group in groups for n in group
    )


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(5)
    baskets = [
        sorted(rng.sample("abcdefghijkl", rng.choice([1, 2, 3, 6]))) for _ in range(100)
    ]
    pairs = [
        (basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in basket * 2
    ]
    items_df = spark.createDataFrame(
        [*pairs, (None, "a"), (500, None)], "basket long, item string"
    )
    counts = Counter(
        s for b in baskets for size in range(1, 5) for s in combinations(b, size)
    )
    actual = frequent_itemsets(
        items_df, min_support=0.03, min_baskets=2, max_size=4
    ).collect()
    expected = {items: n for items, n in counts.items() if len(items) > 1 and n >= 3}
    assert {tuple(row["items"]): row.baskets for row in actual} == expected
    for items, _, support, lift in actual:
        assert lift == pytest.approx(
            support / math.prod(counts[(item,)] / 100 for item in items)
        )


def test_frequent_itemsets_raises_when_max_items_exceeded(spark, monkeypatch):
    monkeypatch.setattr("dockflow.operators.itemsets.MAX_ITEMS", 2)
    with pytest.raises(ValueError, match="raise the minimum support"):
        frequent_itemsets(spark.range(3).selectExpr("0", "string(id)"), 0.5, 1, 2)
