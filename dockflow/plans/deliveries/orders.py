"""Purchase order progress and grouping of deliveries by shared orders or invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.text import is_non_empty
from dockflow.operators.components import connected_components
from dockflow.operators.joins import lookup, semi_join
from dockflow.sources.schemas import DELIVERY_ID, FINISHED, INVOICE_ID
from dockflow.sources.tables import Source, read_deliveries, read_table, read_tables

ORDER_NUMBER = "numero_pedido"


def purchase_order_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the progress of each purchase order across its deliveries.

    The latest delivery is chosen by booking time, with ties broken by the highest id.
    """
    orders = (
        read_table(spark, source, "entrega_pedido")
        .filter(is_non_empty(ORDER_NUMBER))
        .distinct()
    )
    booked_at = F.col("data_agendamento")
    latest_delivery = F.max(F.struct(booked_at, DELIVERY_ID, "status"))
    return (
        lookup(orders, read_deliveries(spark, source), DELIVERY_ID, "inner")
        .groupBy(ORDER_NUMBER)
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(F.col("status") == FINISHED).alias("finished"),
            F.min(booked_at).alias("first_booked"),
            F.max(booked_at).alias("last_booked"),
            latest_delivery[DELIVERY_ID].alias("latest_entrega_id"),
            latest_delivery["status"].alias("latest_status"),
        )
    )


def _build_shared_key_edges(links: DataFrame, key: str) -> DataFrame:
    """Build an edge from each delivery to the lowest delivery id that shares its ``key``.

    This star topology avoids generating an edge for every pair.
    """
    hubs = links.groupBy(key).agg(
        F.min(DELIVERY_ID).alias("hub"), F.max(DELIVERY_ID).alias("last")
    )
    shared_keys = hubs.filter(F.col("hub") < F.col("last"))
    return lookup(links, shared_keys, key, "inner").select(DELIVERY_ID, "hub")


def delivery_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group deliveries into connected components linked by shared orders or invoices.

    Each group is identified by its lowest delivery id and can be settled independently.
    """
    deliveries = read_deliveries(spark, source).select(DELIVERY_ID)
    orders, invoice_links = read_tables(
        spark, source, "entrega_pedido", "entrega_nota_fiscal"
    )
    order_edges = _build_shared_key_edges(
        semi_join(orders.filter(is_non_empty(ORDER_NUMBER)), deliveries, DELIVERY_ID),
        ORDER_NUMBER,
    )
    invoice_edges = _build_shared_key_edges(
        semi_join(invoice_links, deliveries, DELIVERY_ID), INVOICE_ID
    )
    groups = connected_components(order_edges.union(invoice_edges)).withColumnRenamed(
        "node", DELIVERY_ID
    )
    return deliveries.join(groups, DELIVERY_ID, "left").select(
        DELIVERY_ID,
        F.coalesce("component", DELIVERY_ID).alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )
