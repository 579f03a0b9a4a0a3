"""Link booked deliveries to received loads by invoice key, their only shared join key.

Keys are compared exactly as stored. Both sides are deduplicated before the join, so duplicate
rows never cause fan-out.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.text import is_non_empty
from dockflow.operators.fan_out import FanOut
from dockflow.operators.groups import union_all
from dockflow.operators.joins import lookup
from dockflow.plans.invoices.receipts import get_load_invoice_keys
from dockflow.plans.scans.durations import distinct_scans
from dockflow.sources.schemas import DELIVERY_ID, INVOICE_ID, LOAD_ID
from dockflow.sources.tables import Source, read_table, read_tables
from dockflow.storage.scratch import materialize


def get_registered_invoice_keys(invoices_df: DataFrame) -> DataFrame:
    """Return ``nota_fiscal_id`` and ``nf_key`` for registered invoices with a non-empty key."""
    return (
        invoices_df.filter(is_non_empty("chave"))
        .select("id", "chave")
        .toDF(INVOICE_ID, "nf_key")
    )


def read_delivery_invoice_keys(
    spark: SparkSession, source: Source, owner_column: str = DELIVERY_ID
) -> DataFrame:
    """Return distinct (``owner_column``, ``nf_key``) pairs for booked deliveries or their docks."""
    deliveries_df, delivery_invoices_df, invoices_df = read_tables(
        spark, source, "entrega", "entrega_nota_fiscal", "nota_fiscal"
    )
    booked_df = lookup(
        delivery_invoices_df,
        deliveries_df.withColumnRenamed("id", DELIVERY_ID),
        DELIVERY_ID,
        "inner",
    )
    delivery_keys_df = lookup(
        booked_df, get_registered_invoice_keys(invoices_df), INVOICE_ID, "inner"
    )
    return delivery_keys_df.select(owner_column, "nf_key").dropna().distinct()


def delivery_load_links(spark: SparkSession, source: Source) -> DataFrame:
    """Match received loads to booked deliveries and list the invoice keys each pair shares."""
    load_keys_df = get_load_invoice_keys(read_table(spark, source, "inv_received_load"))
    delivery_keys_df = materialize(read_delivery_invoice_keys(spark, source))
    counts_df = (
        union_all([delivery_keys_df, load_keys_df])
        .groupBy("nf_key")
        .agg(F.count(DELIVERY_ID), F.count(LOAD_ID))
    )
    matched_df = FanOut(counts_df).join(delivery_keys_df, load_keys_df)
    return matched_df.groupBy(DELIVERY_ID, LOAD_ID).agg(
        F.count("*").alias("shared_keys"),
        F.sort_array(F.collect_list("nf_key")).alias("nf_keys"),
    )


def invoice_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each invoice key as registered, received at the dock, or both."""
    invoices_df, receipts_df = read_tables(
        spark, source, "nota_fiscal", "inv_received_load"
    )
    combined_df = union_all(
        [
            get_registered_invoice_keys(invoices_df),
            receipts_df.filter(is_non_empty("nf_key")),
        ]
    )
    key_counts_df = combined_df.groupBy("nf_key").agg(
        F.count(INVOICE_ID).alias("registrations"),
        F.count("doc_id").alias("receipts"),
        F.count_distinct(LOAD_ID).alias("loads"),
    )
    outcome = (
        F.when(F.col("receipts") == 0, "registered_only")
        .when(F.col("registrations") == 0, "received_only")
        .otherwise("matched")
    )
    return key_counts_df.withColumn("outcome", outcome)


def quantity_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the counted and invoiced quantities of each load.

    Scans are deduplicated first. An invoice shared by several loads counts in full for each.
    """
    scans_df, receipts_df, invoices_df, items_df = read_tables(
        spark,
        source,
        "load_verification",
        "inv_received_load",
        "nota_fiscal",
        "nota_fiscal_item",
    )
    counted_df = (
        distinct_scans(scans_df)
        .groupBy(LOAD_ID)
        .agg(F.sum("qtt_chek").alias("counted"))
    )

    invoice_totals_df = items_df.groupBy(INVOICE_ID).agg(
        F.sum("quantidade_vendida_embalagem").alias("units")
    )
    key_totals_df = (
        get_registered_invoice_keys(invoices_df)
        .join(invoice_totals_df, INVOICE_ID, "left")
        .groupBy("nf_key")
        .agg(F.count("*").alias("invoices"), F.sum("units").alias("units"))
    )
    invoiced_df = (
        lookup(get_load_invoice_keys(receipts_df), key_totals_df, "nf_key", "inner")
        .groupBy(LOAD_ID)
        .agg(F.sum("invoices").alias("invoices"), F.sum("units").alias("invoiced"))
    )
    return counted_df.join(invoiced_df, LOAD_ID, "left").select(
        LOAD_ID,
        F.zeroifnull("invoices").alias("invoices"),
        "counted",
        "invoiced",
        (F.col("counted") - F.col("invoiced")).alias("difference"),
    )
