"""Mart of unload time per booked delivery, joining scans to delivery bookings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.times import to_seconds
from dockflow.operators.joins import lookup
from dockflow.plans.catalogue.records import get_client_names, with_family
from dockflow.plans.invoices.bundles import BUNDLE_KEYS, LoadBundles
from dockflow.plans.invoices.links import read_delivery_invoice_keys
from dockflow.plans.scans.durations import (
    distinct_scans,
    scan_gaps,
    filter_timed_scans,
    total_micros,
)
from dockflow.sources.schemas import DELIVERY_ID, DOCK_ID, LOAD_ID
from dockflow.sources.tables import Source, read_deliveries, read_tables
from dockflow.storage.scratch import materialize, create_scratch_folder
from dockflow.storage.tables import Table

_GOODS_KEYS = ["bus_un", "family_name"]
_BOOKING_COLUMNS = [
    DOCK_ID,
    "data_agendamento",
    "tipo_veiculo",
    "tipo_carga",
    "tipo_volume",
]
_SUM_COLUMNS = ["gaps", "loads", "quantity", "micros", "shared_seconds"]


def _aggregate_totals(df: DataFrame, group_key: str) -> DataFrame:
    return df.groupBy(group_key, *_GOODS_KEYS).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )


def delivery_unload_mart(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write an additive mart of unload time per delivery, client and product family.

    A load is counted in full for each linked delivery, except in ``shared_seconds``, which splits
    its time evenly across them. Loads without a delivery are aggregated under a null delivery ID.
    """
    scans, products, clients, receipts = read_tables(
        spark,
        source,
        "load_verification",
        "product_doc",
        "business_unit",
        "inv_received_load",
    )
    gaps = with_family(
        scan_gaps(materialize(distinct_scans(filter_timed_scans(scans)))), products
    )
    per_load = gaps.groupBy(LOAD_ID, *_GOODS_KEYS).agg(
        F.count("*").alias("gaps"),
        F.lit(1).alias("loads"),
        F.sum("qtt_chek").alias("quantity"),
        total_micros().alias("micros"),
    )
    bundles = LoadBundles(receipts)
    links = materialize(
        bundles.links(read_delivery_invoice_keys(spark, source), DELIVERY_ID)
    )
    per_load = materialize(
        lookup(per_load, bundles.owner_counts(links), LOAD_ID).withColumn(
            "shared_seconds", to_seconds("micros") / F.coalesce("owners", F.lit(1))
        )
    )
    per_bundle = bundles.spread(
        per_load, lambda pooled: _aggregate_totals(pooled.filter("gaps > 0"), "pool")
    )
    linked = lookup(links, per_bundle, BUNDLE_KEYS, "inner", match_nulls=True)
    unlinked = per_load.filter(F.isnull("owners"))
    mart = _aggregate_totals(
        linked.unionByName(unlinked, allowMissingColumns=True), DELIVERY_ID
    )
    mart = lookup(mart, read_deliveries(spark, source), DELIVERY_ID)
    mart = lookup(mart, get_client_names(clients), "bus_un").select(
        DELIVERY_ID,
        *_GOODS_KEYS,
        "client_name",
        *_BOOKING_COLUMNS,
        "gaps",
        "loads",
        "quantity",
        to_seconds("micros").alias("total_seconds"),
        "shared_seconds",
    )
    return (
        Table(spark, target or create_scratch_folder(spark, "delivery-mart"))
        .replace(mart)
        .read()
    )
