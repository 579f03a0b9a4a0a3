"""Unload times per client. Each gap takes the client, product and date of its earlier scan."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.functions.bands import BAND_EDGES, band_index
from dockflow.functions.times import to_seconds
from dockflow.operators.groups import top_per_group
from dockflow.operators.quantiles import describe
from dockflow.plans.scans.durations import read_gaps, total_micros
from dockflow.sources.schemas import LOAD_ID
from dockflow.sources.tables import Source

TREND_DAYS = 7


def client_month_unload_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up unload time and duration band counts by client and month, by client, and overall."""
    band_cols = [f"band_{index}" for index in range(len(BAND_EDGES))]
    # Pre-aggregate by load so the rollup does not expand every gap into three rows.
    per_load = (
        read_gaps(spark, source)
        .withColumn("band", band_index("seconds"))
        .groupBy(
            "bus_un",
            F.trunc(F.to_date("coll_date_time"), "month").alias("scan_month"),
            LOAD_ID,
        )
        .agg(
            F.count("*").alias("gaps"),
            total_micros().alias("micros"),
            *(
                F.count_if(F.col("band") == index).alias(name)
                for index, name in enumerate(band_cols)
            ),
        )
    )
    grain = F.get(
        F.lit(["client_month", "client", "total"]), F.bit_count(F.grouping_id())
    )
    total_seconds = to_seconds(F.sum("micros"))
    rollup_df = per_load.rollup("bus_un", "scan_month").agg(
        grain.alias("grain"),
        F.sum("gaps").alias("gaps"),
        F.count_distinct(LOAD_ID).alias("loads"),
        total_seconds.alias("total_seconds"),
        (total_seconds / F.sum("gaps")).alias("mean_seconds"),
        F.array(*map(F.sum, band_cols)).alias("band_counts"),
    )
    return rollup_df.filter(F.col("gaps") > 0).select(
        "grain", *rollup_df.drop("grain").columns
    )


def daily_unload_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each client's daily mean unload time and rolling mean over seven calendar days."""
    daily_totals = (
        read_gaps(spark, source)
        .filter(F.col("bus_un").isNotNull())
        .groupBy("bus_un", F.to_date("coll_date_time").alias("scan_date"))
        .agg(F.count("*").alias("gaps"), total_micros().alias("micros"))
    )
    # Window partitions stay small because each client has at most one row per day.
    rolling_window = Window.partitionBy("bus_un").orderBy(F.unix_date("scan_date"))
    rolling_window = rolling_window.rangeBetween(1 - TREND_DAYS, 0)
    rolling_gap_count = F.sum("gaps").over(rolling_window)
    return daily_totals.select(
        "bus_un",
        "scan_date",
        "gaps",
        (to_seconds("micros") / F.col("gaps")).alias("mean_seconds"),
        rolling_gap_count.alias("gaps_7d"),
        (to_seconds(F.sum("micros").over(rolling_window)) / rolling_gap_count).alias(
            "mean_seconds_7d"
        ),
    )


def slowest_products_per_client(
    spark: SparkSession, source: Source, *, top: int = 5, min_gaps: int = 3
) -> DataFrame:
    """Find each client's ``top`` products by median unload time, with at least ``min_gaps`` gaps."""
    group_keys = ["bus_un", "prod_id"]
    gaps = read_gaps(spark, source).dropna(subset=group_keys)
    # Medians of integer microseconds are exact, so floating-point error cannot affect ties.
    medians = describe(gaps, group_keys, "gap_micros", {"median": 0.5}).filter(
        F.col("count") >= min_gaps
    )
    sort_order = [F.desc("median"), F.asc("prod_id")]
    return top_per_group(medians, ["bus_un"], sort_order, top, "position").select(
        "bus_un",
        "position",
        "prod_id",
        F.col("count").alias("gaps"),
        to_seconds("median").alias("median_seconds"),
    )
