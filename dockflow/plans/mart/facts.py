"""An additive fact table version of the mart, partitioned by scan date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.arrays import null_to_empty_array
from dockflow.operators.joins import lookup, semi_join
from dockflow.plans.catalogue.records import (
    get_client_names,
    get_latest_records,
    with_supplier_names,
)
from dockflow.plans.invoices.receipts import get_load_invoice_keys
from dockflow.plans.mart.build import MART_TABLES
from dockflow.plans.scans.durations import distinct_scans, scan_gaps, filter_timed_scans
from dockflow.sources.schemas import LOAD_ID
from dockflow.sources.tables import Source, read_tables
from dockflow.storage.scratch import materialize, create_scratch_folder
from dockflow.storage.tables import PartitionedTable


def build_facts(
    scans: DataFrame,
    products: DataFrame,
    clients: DataFrame,
    suppliers: DataFrame,
    receipts: DataFrame,
) -> DataFrame:
    """Build exactly one row per gap between deduplicated timed scans, with current master data."""
    deduplicated_scans = materialize(distinct_scans(filter_timed_scans(scans)))
    invoice_counts = (
        get_load_invoice_keys(receipts)
        .groupBy(LOAD_ID)
        .agg(F.count("*").alias("invoices"))
    )
    product_details = with_supplier_names(
        get_latest_records(products, "prod_id"), suppliers
    )
    facts = lookup(scan_gaps(deduplicated_scans), invoice_counts, LOAD_ID)
    facts = lookup(
        lookup(facts, product_details, "prod_id"), get_client_names(clients), "bus_un"
    )
    return facts.select(
        "scan_id",
        F.to_date("coll_date_time").alias("scan_date"),
        LOAD_ID,
        "prod_id",
        "bus_un",
        "qtt_chek",
        "seconds",
        "family_name",
        "client_name",
        null_to_empty_array("supplier_names").alias("supplier_names"),
        F.zeroifnull("invoices").alias("invoices"),
    )


def _select_scans_for_dates(scans: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Select the scans needed to rebuild ``dates``, allowing for gaps that end on any later day."""
    scan_date = F.to_date("coll_date_time")
    candidate_scans = scans.filter(scan_date >= F.lit(min(dates)))
    return semi_join(
        candidate_scans, candidate_scans.filter(scan_date.isin(*dates)), LOAD_ID
    )


def unload_fact_table(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    dates: Sequence[date] = ()
) -> DataFrame:
    """Write unload times partitioned by date, without duplicate scans or master data fan-out.

    If ``dates`` is given, only those partitions are rebuilt and overwritten. Returns the full table.
    """
    scans, *lookup_tables = read_tables(spark, source, *MART_TABLES)
    facts = build_facts(
        _select_scans_for_dates(scans, dates) if dates else scans, *lookup_tables
    )
    # Rebalance to avoid small files and to split skewed dates across several tasks.
    facts = facts.hint("rebalance", "scan_date")
    table = PartitionedTable(
        spark, target or create_scratch_folder(spark, "facts"), "scan_date"
    )
    return (
        table.replace_partitions(facts, dates) if dates else table.replace(facts)
    ).read()
