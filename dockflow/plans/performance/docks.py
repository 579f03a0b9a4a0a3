"""Delivery and dock metrics derived from the scans of each delivery's linked loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.times import (
    MICROS_PER_DAY,
    epoch_micros,
    micros_between,
    seconds_between,
    to_seconds,
)
from dockflow.operators.intervals import covered_length, merge_intervals
from dockflow.operators.joins import lookup
from dockflow.operators.quantiles import describe
from dockflow.plans.invoices.bundles import BUNDLE_KEYS, LoadBundles
from dockflow.plans.invoices.links import read_delivery_invoice_keys
from dockflow.plans.scans.durations import compute_load_spans, total_micros
from dockflow.sources.schemas import DELIVERY_ID, DOCK_ID, LOAD_ID
from dockflow.sources.tables import Source, read_deliveries, read_tables


def _aggregate_spans(spans: DataFrame, group_key: str) -> DataFrame:
    return spans.groupBy(group_key).agg(
        F.sum(F.coalesce("loads", F.lit(1))).alias("loads"),
        F.min("first_scan").alias("first_scan"),
        F.max("last_scan").alias("last_scan"),
        total_micros("span").alias("span"),
    )


def compute_delivery_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute ``loads``, ``first_scan``, ``last_scan`` and ``unload_seconds`` per linked delivery.

    Unload time is the sum of the delivery's load spans, or null if no load has a timed scan.
    """
    scans, receipts = read_tables(
        spark, source, "load_verification", "inv_received_load"
    )
    bundles = LoadBundles(receipts)
    spans = compute_load_spans(scans).withColumns(
        {"loads": F.lit(1), "span": micros_between("first_scan", "last_scan")}
    )
    spans = bundles.spread(spans, lambda pooled: _aggregate_spans(pooled, "pool"))
    links = bundles.links(read_delivery_invoice_keys(spark, source), DELIVERY_ID)
    totals = _aggregate_spans(
        lookup(links, spans, BUNDLE_KEYS, match_nulls=True), DELIVERY_ID
    )
    return totals.withColumn("unload_seconds", to_seconds("span")).drop("span")


def read_unloaded_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Read the deliveries that have an unload time, adding it as ``unload_seconds``."""
    unload_times = (
        compute_delivery_times(spark, source)
        .select(DELIVERY_ID, "unload_seconds")
        .dropna()
    )
    return read_deliveries(spark, source).join(unload_times, DELIVERY_ID)


def delivery_punctuality(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the delay between each delivery's booked time and its first scan."""
    deliveries = read_deliveries(spark, source).join(
        compute_delivery_times(spark, source), DELIVERY_ID, "left"
    )
    return deliveries.select(
        DELIVERY_ID,
        DOCK_ID,
        "data_agendamento",
        F.zeroifnull("loads").alias("loads"),
        "first_scan",
        "last_scan",
        seconds_between("data_agendamento", "first_scan").alias("delay_seconds"),
    )


def dock_unload_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise delivery unload times per dock and vehicle type, for sizing booking slots."""
    group_keys = [DOCK_ID, "tipo_veiculo"]
    stats = describe(
        read_unloaded_deliveries(spark, source),
        group_keys,
        "unload_seconds",
        {"median": 0.5},
    )
    return stats.select(
        *group_keys,
        F.col("count").alias("deliveries"),
        *(F.col(name).alias(f"{name}_seconds") for name in ("mean", "median", "max")),
    )


def _split_spans_by_day(spans: DataFrame) -> DataFrame:
    """Split each load's span at midnight into non-empty intervals, in epoch microseconds."""
    epoch_days = F.sequence(
        *(F.unix_date(F.to_date(name)) for name in ("first_scan", "last_scan"))
    )
    day_start = F.col("day").cast("bigint") * MICROS_PER_DAY
    return (
        spans.withColumn("day", F.explode(epoch_days))
        .select(
            LOAD_ID,
            F.date_from_unix_date("day").alias("busy_date"),
            F.greatest(epoch_micros("first_scan"), day_start).alias("start"),
            F.least(epoch_micros("last_scan"), day_start + MICROS_PER_DAY).alias("end"),
            F.lit(1).alias("loads"),
        )
        .filter(F.col("start") < F.col("end"))
    )


def dock_occupancy(spark: SparkSession, source: Source) -> DataFrame:
    """Compute occupied seconds per dock and day, counting overlapping intervals once."""
    scans, receipts = read_tables(
        spark, source, "load_verification", "inv_received_load"
    )
    bundles = LoadBundles(receipts)
    intervals = bundles.spread(
        _split_spans_by_day(compute_load_spans(scans)),
        lambda pooled: merge_intervals(pooled.dropna(), ["pool", "busy_date"], "loads"),
    )
    dock_links = bundles.links(
        read_delivery_invoice_keys(spark, source, DOCK_ID), DOCK_ID
    )
    dock_intervals = lookup(
        dock_links, intervals, BUNDLE_KEYS, "inner", match_nulls=True
    )
    daily_occupancy = covered_length(dock_intervals, [DOCK_ID, "busy_date"], "loads")
    return daily_occupancy.withColumn("busy_seconds", to_seconds("length")).drop(
        "length"
    )
