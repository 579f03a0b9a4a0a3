"""Streaming jobs that track received invoices."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.arrays import collect_sorted_structs
from dockflow.operators.groups import cluster_by_range, union_all
from dockflow.operators.joins import lookup, semi_join
from dockflow.plans.invoices.links import read_delivery_invoice_keys
from dockflow.sources.schemas import DELIVERY_ID, LOAD_ID
from dockflow.sources.tables import Source
from dockflow.storage.scratch import materialize, materialize_with_metrics
from dockflow.streaming.distinct import deduplicate_stream
from dockflow.streaming.runs import StreamRun

NUM_KEY_BUCKETS = 1 << 16

_RECEIPT_SCHEMA = """
    entrega_id bigint, expected_keys bigint, received_keys bigint, is_complete boolean
"""


def aggregate_loads_with_invoices(scans: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the scan count and invoice lists for each scanned load.

    Aggregating the union of both streams keeps one state row per load, whereas a stream-stream
    join would keep every scan in state.
    """
    invoices = collect_sorted_structs(
        "doc_id", "nf_key", "nf_id", where=F.isnotnull("doc_id")
    )
    return (
        union_all([scans.select(LOAD_ID, "scan_id"), receipts])
        .filter(F.isnotnull(LOAD_ID))
        .groupBy(LOAD_ID)
        .agg(
            F.count("scan_id").alias("scans"),
            invoices["nf_key"].alias("nf_keys"),
            invoices["nf_id"].alias("nf_ids"),
        )
        .filter(F.col("scans") > 0)
    )


def _key_bucket() -> Column:
    return F.pmod(F.hash("nf_key"), F.lit(NUM_KEY_BUCKETS))


def receipt_changes(
    stored: DataFrame, new_keys: DataFrame, expected: DataFrame
) -> DataFrame:
    """Return updated counts for deliveries that expect any of a batch's new invoice keys.

    A join in the streaming query would shuffle all ``expected`` keys on every batch. Instead, they
    are stored clustered by hash bucket, and each batch reads only the buckets its keys fall in.
    """
    new_keys, metrics = materialize_with_metrics(
        new_keys, parts=F.collect_set(_key_bucket())
    )
    bucket_ids = ", ".join(map(str, metrics["parts"] or [-1]))
    new_counts = (
        semi_join(expected.filter(f"part IN ({bucket_ids})"), new_keys, "nf_key")
        .groupBy(DELIVERY_ID, "expected_keys")
        .agg(F.count("*").alias("new_keys"))
    )
    stored = semi_join(stored, new_counts, DELIVERY_ID)
    total_received = F.zeroifnull("received_keys") + F.col("new_keys")
    return new_counts.join(
        stored.select(DELIVERY_ID, "received_keys"), DELIVERY_ID, "left"
    ).select(
        DELIVERY_ID,
        "expected_keys",
        total_received.alias("received_keys"),
        (total_received == F.col("expected_keys")).alias("is_complete"),
    )


def stream_invoice_backfill(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Attach invoices to loads from the scan and invoice streams, regardless of arrival order."""
    run = StreamRun(spark, source, target)
    loads = aggregate_loads_with_invoices(
        run.stream("load_verification"), run.stream("inv_received_load")
    )
    return run.finish(run.upsert("load_invoices", loads, [LOAD_ID]))


def stream_delivery_receipts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Reconcile each delivery's received invoices against a bookings snapshot taken at startup."""
    run = StreamRun(spark, source, target)
    invoice_keys = read_delivery_invoice_keys(spark, source)
    totals = invoice_keys.groupBy(DELIVERY_ID).agg(F.count("*").alias("expected_keys"))
    expected = lookup(invoice_keys, totals, DELIVERY_ID, "inner").withColumn(
        "part", _key_bucket()
    )
    expected = materialize(cluster_by_range(expected, "part"))
    read_deliveries = run.merge(
        "delivery_receipts",
        deduplicate_stream(
            run.stream("inv_received_load").select("nf_key"), ["nf_key"]
        ),
        partial(receipt_changes, expected=expected),
        schema=_RECEIPT_SCHEMA,
        keys=[DELIVERY_ID],
    )
    return run.finish(read_deliveries)
