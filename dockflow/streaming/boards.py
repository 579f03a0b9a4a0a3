"""Streaming aggregates per load, client and product family."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.groups import union_all
from dockflow.operators.joins import lookup
from dockflow.plans.catalogue.records import get_product_families
from dockflow.plans.scans.durations import load_scans
from dockflow.sources.schemas import LOAD_ID
from dockflow.sources.tables import Source, read_table
from dockflow.storage.scratch import materialize
from dockflow.streaming.distinct import deduplicate_stream
from dockflow.streaming.runs import StreamRun, week_index

WINDOW_DURATION = "24 hours"
SLIDE_DURATION = "6 hours"

_WINDOW_KEYS = ["family_name", "period_start"]
_WINDOW_SCHEMA = (
    "family_name string, period_start timestamp_ntz, scans bigint, quantity bigint"
)


def _sum_quantity() -> Column:
    return F.zeroifnull(F.sum("qtt_chek")).alias("quantity")


def load_progress(scans: DataFrame) -> DataFrame:
    """Return each load's totals, first scan time and latest scan by event time."""
    scan_time = F.col("coll_date_time")
    latest_scan = F.max(
        F.when(scan_time.isNotNull(), F.struct(scan_time, "scan_id", "prod_id"))
    )
    return (
        load_scans(scans)
        .groupBy(LOAD_ID)
        .agg(
            F.count("*").alias("scans"),
            _sum_quantity(),
            F.min(scan_time).alias("first_scan"),
            latest_scan["coll_date_time"].alias("last_scan"),
            latest_scan["scan_id"].alias("last_scan_id"),
            latest_scan["prod_id"].alias("last_prod_id"),
        )
    )


def hourly_throughput(scans: DataFrame) -> DataFrame:
    """Count scans, distinct loads and units per client and clock hour.

    Structured Streaming does not support distinct counts, so loads are deduplicated per client and
    hour, then unioned in as separate rows to be counted.
    """
    hourly_scans = scans.withColumn(
        "hour_start", F.window("coll_date_time", "1 hour")["start"]
    )
    dedup_keys = ["bus_un", "hour_start", LOAD_ID]
    distinct_loads = deduplicate_stream(
        load_scans(hourly_scans).select(*dedup_keys), dedup_keys
    )
    return (
        union_all([hourly_scans.drop(LOAD_ID), distinct_loads])
        .groupBy("bus_un", "hour_start")
        .agg(
            F.count("scan_id").alias("scans"),
            F.count(LOAD_ID).alias("loads"),
            _sum_quantity(),
        )
    )


def period_changes(
    stored: DataFrame, scans: DataFrame, families: DataFrame
) -> DataFrame:
    """Return updated totals for the sliding windows affected by a batch of scans.

    The batch is pre-aggregated by product and slide interval, so frequent products do not skew the
    catalogue join and only the subtotals are expanded into the overlapping windows.
    """
    subtotals = (
        scans.groupBy("prod_id", F.window("coll_date_time", SLIDE_DURATION))
        .agg(F.count("*").alias("scans"), _sum_quantity())
        .select("prod_id", F.col("window.start").alias("step"), "scans", "quantity")
    )
    increments = (
        lookup(subtotals, families, "prod_id")
        .withColumn("period", F.window("step", WINDOW_DURATION, SLIDE_DURATION))
        .select(
            "family_name",
            F.col("period.start").alias("period_start"),
            "scans",
            "quantity",
        )
        .withColumn("is_new", F.lit(True))
    )
    return (
        union_all([stored, increments])
        .groupBy(*_WINDOW_KEYS)
        .agg(
            F.sum("scans").alias("scans"),
            F.sum("quantity").alias("quantity"),
            F.bool_or("is_new").alias("is_new"),
        )
        .filter("is_new")
        .drop("is_new")
    )


def stream_load_progress(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Maintain a status table with each load's totals and latest scan."""
    run = StreamRun(spark, source, target)
    progress = load_progress(run.stream("load_verification"))
    return run.finish(run.upsert("load_progress", progress, [LOAD_ID]))


def stream_hourly_throughput(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Maintain scan, load and unit counts per client and hour."""
    run = StreamRun(spark, source, target)
    throughput = hourly_throughput(run.stream("load_verification"))
    keys = ["bus_un", "hour_start"]
    return run.finish(
        run.upsert("hourly_throughput", throughput, keys, week_index("hour_start"))
    )


def stream_family_receipts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Maintain scan and unit counts per product family in 24-hour windows sliding by six hours."""
    run = StreamRun(spark, source, target)
    families = materialize(
        get_product_families(read_table(spark, source, "product_doc"))
    )
    read_totals = run.merge(
        "family_receipts",
        run.stream("load_verification"),
        partial(period_changes, families=families),
        schema=_WINDOW_SCHEMA,
        keys=_WINDOW_KEYS,
        bucket=week_index("period_start"),
    )
    return run.finish(read_totals)
