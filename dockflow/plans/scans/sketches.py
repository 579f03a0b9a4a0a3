"""Approximate aggregates from mergeable sketches, for histories too costly to aggregate exactly."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.groups import with_merge_branch
from dockflow.plans.scans.durations import read_gaps
from dockflow.sources.schemas import LOAD_ID
from dockflow.sources.tables import Source, read_scans
from dockflow.storage.scratch import create_scratch_folder
from dockflow.storage.tables import Table

PERCENTS = (25, 50, 75, 90, 99)
# A KLL sketch of this size has a rank error below 0.15% with 99% confidence.
QUANTILE_SKETCH_SIZE = 2_000
# 2**14 registers give distinct counts a standard error of 0.8% in at most 16 KB.
HLL_PRECISION = 14
# Counters per candidate frequent item. Keeps the count error below a quarter of the threshold.
COUNTERS_PER_ITEM = 16


def approx_duration_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate unload-time quantiles per client and overall."""
    probabilities = [percent / 100 for percent in PERCENTS]
    partial_sketches = (
        with_merge_branch(read_gaps(spark, source).select("bus_un", "seconds"))
        .groupBy("bus_un", "branch")
        .agg(F.kll_sketch_agg_double("seconds", QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    merged_sketch = F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    rolled_up = partial_sketches.rollup("bus_un").agg(
        F.when(F.grouping("bus_un") == 1, "total").otherwise("client").alias("grain"),
        F.kll_sketch_get_n_double(merged_sketch).alias("gaps"),
        F.kll_sketch_get_quantile_double(merged_sketch, F.lit(probabilities)).alias(
            "estimates"
        ),
    )
    by_percentile = F.map_from_arrays(F.lit(list(PERCENTS)), "estimates")
    estimates = rolled_up.select("*", F.explode(by_percentile).alias("pct", "seconds"))
    return estimates.select("grain", "bus_un", "pct", "gaps", "seconds")


def build_daily_sketches(scans: DataFrame) -> DataFrame:
    """Return the scan count and bounded-size HLL sketches of loads and products per ``day``."""
    return (
        scans.filter(F.col("coll_date_time").isNotNull())
        .groupBy(F.to_date("coll_date_time").alias("day"))
        .agg(
            F.count("*").alias("scans"),
            F.hll_sketch_agg(LOAD_ID, HLL_PRECISION).alias("loads"),
            F.hll_sketch_agg("prod_id", HLL_PRECISION).alias("products"),
        )
    )


def combine_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Roll up :func:`build_daily_sketches` output into daily, monthly and overall estimates."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("loads", "products")
    ]
    periods = (
        daily_sketches.withColumn("month", F.trunc("day", "month"))
        .rollup("month", "day")
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.sum("scans").alias("scans"),
            *estimates,
        )
    )
    return periods.filter(F.col("scans") > 0).select(
        F.get(F.lit(["day", "month", "total"]), F.bit_count("level")).alias("grain"),
        F.coalesce("day", "month").alias("period_start"),
        "scans",
        "loads",
        "products",
    )


def approx_distinct_counts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate the distinct loads and products per period."""
    table = Table(spark, target or create_scratch_folder(spark, "sketches"))
    return combine_sketches(
        table.replace(build_daily_sketches(read_scans(spark, source))).read()
    )


def approx_frequent_products(
    spark: SparkSession, source: Source, *, share: float = 0.002
) -> DataFrame:
    """Find the products with at least ``share`` of all scans, using a single-pass top-k sketch.

    Products with more than half that share may appear as false positives.
    """
    k = math.ceil(2 / share)
    num_counters = F.lit(k * COUNTERS_PER_ITEM)
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("prod_id"), num_counters
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    top_k = F.call_function("approx_top_k_estimate", merged_sketch, F.lit(k))
    summary = (
        with_merge_branch(
            read_scans(spark, source).select("prod_id").filter(F.isnotnull("prod_id"))
        )
        .groupBy("branch")
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("scans"))
        # Without a grouping key, empty partitions would emit a sketch that cannot be merged.
        .groupBy(F.lit("all"))
        .agg(top_k.alias("top"), F.sum("scans").alias("total_scans"))
    )
    products = summary.select(
        F.inline("top").alias("prod_id", "estimated_scans"), "total_scans"
    )
    return products.filter(
        F.col("estimated_scans") >= 0.75 * share * F.col("total_scans")
    )
