"""Transformations over the invoices received with each load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.arrays import collect_sorted_structs
from dockflow.functions.text import is_non_empty
from dockflow.operators.joins import semi_join
from dockflow.plans.scans.profiles import is_repeated_load, count_scans_per_load
from dockflow.sources.schemas import LOAD_ID
from dockflow.sources.tables import Source, read_tables


def invoice_lists(receipts_df: DataFrame) -> DataFrame:
    """Collect parallel ``nf_keys`` and ``nf_ids`` arrays per load, in arrival order, keeping nulls."""
    return (
        receipts_df.groupBy(LOAD_ID)
        .agg(collect_sorted_structs("doc_id", "nf_key", "nf_id").alias("invoices"))
        .select(LOAD_ID, "invoices.nf_key", "invoices.nf_id")
        .toDF(LOAD_ID, "nf_keys", "nf_ids")
    )


def count_invoice_rows(receipts_df: DataFrame) -> DataFrame:
    """Count ``invoice_rows`` per load, including duplicates and null keys."""
    return receipts_df.groupBy(LOAD_ID).agg(F.count("*").alias("invoice_rows"))


def get_load_invoice_keys(receipts_df: DataFrame) -> DataFrame:
    """Return the distinct pairs of non-null load id and non-empty ``nf_key``."""
    valid_df = receipts_df.filter(F.col(LOAD_ID).isNotNull() & is_non_empty("nf_key"))
    return valid_df.select(LOAD_ID, "nf_key").distinct()


def find_multi_load_keys(receipts_df: DataFrame) -> DataFrame:
    """Return the non-empty ``nf_key`` values received with more than one load."""
    by_key = receipts_df.filter(is_non_empty("nf_key")).groupBy("nf_key")
    return (
        by_key.agg((F.min(LOAD_ID) < F.max(LOAD_ID)).alias("differ"))
        .filter("differ")
        .drop("differ")
    )


def load_invoice_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Collect the invoice keys and ids of every load in the mart, one row per load."""
    scans_df, receipts_df = read_tables(
        spark, source, "load_verification", "inv_received_load"
    )
    return invoice_lists(
        semi_join(
            receipts_df,
            count_scans_per_load(scans_df).filter(is_repeated_load()),
            LOAD_ID,
        )
    )
