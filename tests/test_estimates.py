"""Tests that sketches and samples stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from dockflow.plans.scans.selections import filter_scans_by_load, whole_load_sample
from dockflow.plans.scans.sketches import (
    PERCENTS,
    approx_distinct_counts,
    approx_duration_quantiles,
    approx_frequent_products,
)
from dockflow.plans.scans.sql import TIMED_GAPS
from dockflow.sources.tables import read_scans
from tests.support import to_sorted_rows, run_sql


@pytest.fixture(params=["medium_tables", "odd_tables", "empty_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, folder):
    gaps_by_group = defaultdict(list)
    for client, seconds in to_sorted_rows(
        run_sql(f"SELECT bus_un, seconds FROM ({TIMED_GAPS})", folder)
    ):
        gaps_by_group["client", client].append(seconds)
        gaps_by_group["total", None].append(seconds)
    estimates = approx_duration_quantiles(spark, folder).collect()
    assert Counter(row[:3] for row in estimates) == {
        (*g, p): 1 for g in gaps_by_group for p in PERCENTS
    }
    for grain, client, percent, count, estimate in estimates:
        gaps = sorted(gaps_by_group[grain, client])
        min_rank = max(math.floor((percent / 100 - 0.005) * count), 1)
        max_rank = min(math.ceil((percent / 100 + 0.005) * count) + 1, count)
        assert (
            count == len(gaps) and gaps[min_rank - 1] <= estimate <= gaps[max_rank - 1]
        )


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    exact_sql = """
        SELECT grain, period, count(*), count(DISTINCT rec_load_id), count(DISTINCT prod_id)
        FROM (SELECT *, coll_date_time::DATE AS day, unnest(['day', 'month', 'total']) AS grain,
                     unnest([day, date_trunc('month', day)::DATE, NULL]) AS period
              FROM load_verification WHERE coll_date_time IS NOT NULL)
        GROUP BY ALL
    """
    estimates = to_sorted_rows(approx_distinct_counts(spark, folder))
    for actual, expected in zip(
        estimates, to_sorted_rows(run_sql(exact_sql, folder)), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05)


def assert_frequent_products(rows, exact_counts: dict[int, int]) -> None:
    total = sum(exact_counts.values())
    estimates = {
        product_id: estimate
        for product_id, estimate, scan_count in rows
        if scan_count == total
    }
    assert len(estimates) == len(rows)
    assert {
        product_id
        for product_id, count in exact_counts.items()
        if count >= 0.002 * total
    } <= {*estimates}
    for product_id, estimate in estimates.items():
        assert (
            exact_counts[product_id]
            >= 0.001 * total
            >= abs(estimate - exact_counts[product_id])
        )


def test_frequent_products(spark, folder):
    exact_sql = "SELECT prod_id, count(*) FROM load_verification WHERE prod_id IS NOT NULL GROUP BY ALL"
    exact_counts = dict(to_sorted_rows(run_sql(exact_sql, folder)))
    assert_frequent_products(
        approx_frequent_products(spark, folder).collect(), exact_counts
    )


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(
    spark, empty_tables
):
    products_df = spark.range(300_000).selectExpr(
        "if(id % 100 = 0, -(id % 500), id) AS prod_id"
    )
    scans_df = read_scans(spark, empty_tables).unionByName(
        products_df, allowMissingColumns=True
    )
    rows = approx_frequent_products(spark, {"load_verification": scans_df}).collect()
    assert_frequent_products(rows, Counter(products_df.toArrow()[0].to_pylist()))


def test_sample_contains_whole_loads_and_is_stable_when_scans_are_added(
    spark, medium_tables
):
    scans_df = read_scans(spark, medium_tables)
    sample = to_sorted_rows(whole_load_sample(spark, medium_tables))
    sampled_load_ids = {row[1] for row in sample}
    load_count = scans_df.select("rec_load_id").dropna().distinct().count()
    assert abs(len(sampled_load_ids) - load_count / 10) <= 1 + 1.5 * math.sqrt(
        load_count
    )
    assert sample == to_sorted_rows(filter_scans_by_load(scans_df, sampled_load_ids))

    filtered_source = {
        "load_verification": scans_df.filter("qtt_chek > 20").repartition(3)
    }
    assert to_sorted_rows(whole_load_sample(spark, filtered_source)) == [
        r for r in sample if (r[4] or 0) > 20
    ]
    assert to_sorted_rows(whole_load_sample(spark, medium_tables, seed=2)) != sample
