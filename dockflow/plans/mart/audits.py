"""Row count and invoice coverage audits for the mart."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.fan_out import repeated
from dockflow.operators.groups import row_counts
from dockflow.operators.joins import lookup
from dockflow.plans.invoices.receipts import invoice_lists, count_invoice_rows
from dockflow.plans.mart.build import INVOICE_COLUMNS, MART_TABLES
from dockflow.plans.scans.durations import SCAN_ORDER, with_scan_order
from dockflow.plans.scans.profiles import is_repeated_load
from dockflow.sources.schemas import LOAD_ID
from dockflow.sources.tables import Source, read_tables

LOOKUP_STAGES = ["with_product", "with_client", "with_suppliers"]

_COVERAGE_TABLES = (
    "load_verification",
    "product_doc",
    "business_unit",
    "inv_received_load",
)


def _with_record_count(
    df: DataFrame, lookup_keys: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Add each row's fan-out from a left join to ``lookup_keys``, joining only duplicate keys."""
    duplicates = (
        lookup_keys.toDF(key)
        .groupBy(key)
        .agg(F.count("*").alias(count_col))
        .filter(F.col(count_col) > 1)
    )
    joined = lookup(df, duplicates, key, match_nulls=True)
    return joined.withColumn(count_col, F.coalesce(count_col, F.lit(1)))


def with_join_fanout(
    scans: DataFrame, products: DataFrame, clients: DataFrame
) -> DataFrame:
    """Add each scan's cumulative join fan-out after each of :data:`LOOKUP_STAGES`."""
    with_counts = _with_record_count(
        scans, products.select("prod_id"), "prod_id", "products"
    )
    with_counts = _with_record_count(
        with_counts, clients.select("bus_un_id"), "bus_un", "clients"
    )
    n_products = F.col("products")
    n_clients = F.col("clients")
    factors = [n_products, n_products * n_clients, n_products * n_clients * n_products]
    return with_counts.withColumns(dict(zip(LOOKUP_STAGES, factors)))


def count_rows_by_stage(
    scans: DataFrame, products: DataFrame, clients: DataFrame
) -> DataFrame:
    """Count each load's ``scans`` and its rows at each mart stage, without building the mart.

    Each lookup multiplies a scan's rows by the number of matching records. A load's row count is
    the sum of these fan-out factors over its scans, excluding the last scan, which has no gap.
    """
    with_fanout = with_join_fanout(scans, products, clients)
    factors = {
        "durations": F.lit(1),
        **{stage: F.col(stage) for stage in LOOKUP_STAGES},
    }
    last_scan = F.max(
        F.struct(
            *SCAN_ORDER, *(factor.alias(stage) for stage, factor in factors.items())
        )
    )
    stage_counts = [
        F.when(F.col(LOAD_ID).isNotNull(), F.sum(factor) - last_scan[stage])
        .otherwise(0)
        .alias(stage)
        for stage, factor in factors.items()
    ]
    return (
        with_scan_order(with_fanout)
        .groupBy(LOAD_ID)
        .agg(F.count("*").alias("scans"), *stage_counts)
    )


def row_count_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Trace row counts from the inputs through every stage of the mart."""
    tables = read_tables(spark, source, *MART_TABLES)
    stage_counts = count_rows_by_stage(*tables[:3])

    def sum_or_zero(column: Column | str, stage: str) -> Column:
        return F.zeroifnull(F.sum(column)).alias(stage)

    totals = stage_counts.agg(
        F.count(LOAD_ID).alias("distinct_loads"),
        sum_or_zero(F.when(is_repeated_load(), F.col("scans")), "repeated_load_scans"),
        sum_or_zero(F.when(~is_repeated_load(), F.col("scans")), "removed_scans"),
        *(
            sum_or_zero(stage, stage)
            for stage in stage_counts.drop(LOAD_ID, "scans").columns
        ),
    )
    input_counts = row_counts(dict(zip(MART_TABLES, tables))).toDF("stage", "row_count")
    return input_counts.unionByName(
        totals.unpivot([], totals.columns, "stage", "row_count")
    )


def invoice_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report the number of mart rows with an invoice, and the mean and max invoices per row."""
    scans, products, clients, receipts = read_tables(spark, source, *_COVERAGE_TABLES)
    row_count = F.col("with_suppliers")
    invoice_count = F.zeroifnull("invoice_rows")
    loads = count_rows_by_stage(scans, products, clients).filter(row_count > 0)
    total_invoices = F.sum(row_count.cast("decimal(19,0)") * invoice_count)
    # Round half up with integer math: decimal division loses precision and can misround near ties.
    mean_hundredths = F.call_function(
        "div", 200 * total_invoices + F.sum(row_count), 2 * F.sum(row_count)
    )
    return loads.join(count_invoice_rows(receipts), LOAD_ID, "left").agg(
        F.zeroifnull(F.sum(row_count)).alias("mart_rows"),
        F.zeroifnull(F.sum(F.when(invoice_count > 0, row_count))).alias(
            "rows_with_invoice"
        ),
        (mean_hundredths.cast("decimal(19,0)") / 100)
        .cast("decimal(18,2)")
        .alias("mean_invoices"),
        F.max(invoice_count).alias("max_invoices"),
    )


def multi_invoice_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mart rows whose load has more than one invoice.

    The selected columns are constant within a load, so one row per load is replicated to match its
    mart row count instead of building the mart.
    """
    scans, products, clients, receipts = read_tables(spark, source, *_COVERAGE_TABLES)
    multi_invoice_loads = invoice_lists(receipts).filter(F.size("nf_keys") > 1)
    mart_counts = count_rows_by_stage(scans, products, clients).select(
        LOAD_ID, "with_suppliers"
    )
    replicated = repeated(
        multi_invoice_loads.join(mart_counts, LOAD_ID),
        LOAD_ID,
        "with_suppliers",
        F.size("nf_keys"),
    )
    return replicated.toDF("recLoadId", *INVOICE_COLUMNS)
