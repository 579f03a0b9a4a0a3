"""Nested manifest and goods value reports, with one row per delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.arrays import null_to_empty_array, collect_sorted_structs
from dockflow.operators.joins import lookup, semi_join
from dockflow.plans.deliveries.docks import dock_features
from dockflow.plans.deliveries.manifest import MANIFEST_TABLES
from dockflow.plans.invoices.items import (
    ITEM_FIELDS,
    MONEY,
    carried_items,
    invoice_keys,
    line_value,
)
from dockflow.sources.schemas import DELIVERY_ID, DOCK_ID, INVOICE_ID
from dockflow.sources.tables import Source, read_deliveries, read_tables
from dockflow.storage.scratch import create_scratch_folder
from dockflow.storage.tables import Table


def _collect_sorted_set(
    df: DataFrame, key: str, value_column: str, alias: str
) -> DataFrame:
    return (
        df.dropna()
        .groupBy(key)
        .agg(F.sort_array(F.collect_set(value_column)).alias(alias))
    )


def _build_nested_invoices(
    invoice_links: DataFrame, invoices: DataFrame, items: DataFrame
) -> DataFrame:
    lines = collect_sorted_structs("item_id", *ITEM_FIELDS)
    item_lists = (
        carried_items(items, invoice_links)
        .groupBy(INVOICE_ID)
        .agg(
            F.transform(lines, lambda line: line.dropFields("item_id")).alias(
                "item_list"
            )
        )
    )
    invoice_details = invoice_keys(invoices).join(item_lists, INVOICE_ID, "full")
    return (
        lookup(invoice_links.dropna().distinct(), invoice_details, INVOICE_ID)
        .withColumn("item_list", null_to_empty_array("item_list"))
        .groupBy(DELIVERY_ID)
        .agg(collect_sorted_structs(INVOICE_ID, "chave", "item_list").alias("invoices"))
    )


def build_nested_manifest(
    deliveries: DataFrame,
    invoice_links: DataFrame,
    invoices: DataFrame,
    orders: DataFrame,
    dock_attributes: DataFrame,
    items: DataFrame,
) -> DataFrame:
    """Return each delivery with sorted arrays of its distinct orders, dock features and invoices."""
    deliveries = deliveries.withColumnRenamed("id", DELIVERY_ID)
    features = dock_features(dock_attributes)
    feature_lists = _collect_sorted_set(
        features, DOCK_ID, "caracteristica", "dock_features"
    )
    order_lists = _collect_sorted_set(
        orders, DELIVERY_ID, "numero_pedido", "order_numbers"
    )
    invoice_lists = _build_nested_invoices(
        semi_join(invoice_links, deliveries, DELIVERY_ID), invoices, items
    )
    nested = (
        lookup(deliveries, feature_lists, DOCK_ID)
        .join(order_lists, DELIVERY_ID, "left")
        .join(invoice_lists, DELIVERY_ID, "left")
    )
    scalar_columns = [
        DELIVERY_ID,
        DOCK_ID,
        "data_agendamento",
        "tipo_volume",
        "quantidade_volume",
        "status",
    ]
    array_columns = ["order_numbers", "dock_features", "invoices"]
    return nested.select(
        *scalar_columns, *(null_to_empty_array(c).alias(c) for c in array_columns)
    )


def delivery_manifest_nested(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the manifest without fan-out: one typed row per delivery, with nested arrays."""
    nested = build_nested_manifest(*read_tables(spark, source, *MANIFEST_TABLES))
    return (
        Table(spark, target or create_scratch_folder(spark, "nested-manifest"))
        .replace(nested)
        .read()
    )


def delivery_goods_value(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each delivery's total goods value and most frequent packaging type by line count."""
    invoice_links, items = read_tables(
        spark, source, "entrega_nota_fiscal", "nota_fiscal_item"
    )
    invoice_links = invoice_links.dropna().distinct()
    invoice_subtotals = items.groupBy(INVOICE_ID, "tipo_embalagem").agg(
        F.count("*").alias("item_lines"),
        F.count_if(line_value().isNull()).alias("unpriced_lines"),
        F.sum(line_value()).alias("goods_value"),
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("item_lines", "unpriced_lines", "goods_value")
    ]
    packaging = F.col("tipo_embalagem")
    top_packaging = F.min(
        F.when(packaging.isNotNull(), F.struct(-F.col("item_lines"), packaging))
    )
    delivery_totals = (
        lookup(invoice_links, invoice_subtotals, INVOICE_ID, "inner")
        .groupBy(DELIVERY_ID, packaging)
        .agg(*sums)
        .groupBy(DELIVERY_ID)
        .agg(top_packaging["tipo_embalagem"].alias("main_packaging"), *sums)
    )
    return (
        read_deliveries(spark, source)
        .join(
            invoice_links.groupBy(DELIVERY_ID).agg(F.count("*").alias("invoices")),
            DELIVERY_ID,
            "left",
        )
        .join(delivery_totals, DELIVERY_ID, "left")
        .select(
            DELIVERY_ID,
            *(
                F.zeroifnull(c).alias(c)
                for c in ("invoices", "item_lines", "unpriced_lines")
            ),
            F.zeroifnull("goods_value").cast(MONEY).alias("goods_value"),
            "main_packaging",
        )
    )
