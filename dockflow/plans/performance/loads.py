"""Load-level metrics: durations and peak concurrency."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.times import epoch_micros, from_epoch_micros, seconds_between
from dockflow.operators.ordered import with_running_aggregates
from dockflow.plans.invoices.receipts import count_invoice_rows
from dockflow.plans.scans.durations import compute_load_spans, with_gaps
from dockflow.sources.schemas import LOAD_ID
from dockflow.sources.tables import Source, read_scans, read_tables
from dockflow.storage.scratch import materialize


def load_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise each load in one row: size, wait time, unload time, longest gap, invoice count."""
    scans, receipts = read_tables(
        spark, source, "load_verification", "inv_received_load"
    )
    created_at = F.min("load_cr_date_time")
    first_scan = F.min("coll_date_time")
    last_scan = F.max("coll_date_time")
    load_stats = (
        with_gaps(scans)
        .groupBy(LOAD_ID)
        .agg(
            F.sum("qtt_chek").alias("quantity"),
            created_at.alias("created_at"),
            first_scan.alias("first_scan"),
            last_scan.alias("last_scan"),
            seconds_between(created_at, first_scan).alias("wait_seconds"),
            seconds_between(first_scan, last_scan).alias("unload_seconds"),
            F.max("seconds").alias("longest_gap_seconds"),
        )
    )
    # Run the distinct count separately to avoid shuffling the other aggregates per load and product.
    sizes = scans.groupBy(LOAD_ID).agg(
        F.count("*").alias("scans"), F.count_distinct("prod_id").alias("products")
    )
    summary = sizes.join(load_stats, LOAD_ID).join(
        count_invoice_rows(receipts), LOAD_ID, "left"
    )
    return summary.fillna(0, "invoice_rows")


def peak_open_loads(spark: SparkSession, source: Source) -> DataFrame:
    """Find the daily peak of concurrently open loads, for dock and crew capacity planning.

    A load is open from its first to its last scan, inclusive. The count can only rise when a load
    opens, so a single sweep-line pass over open and close events finds every peak.
    """

    def build_event(timestamp_col: str, opened: int, closed: int) -> Column:
        return F.struct(
            epoch_micros(timestamp_col).alias("instant"),
            F.lit(opened).alias("opened"),
            F.lit(closed).alias("closed"),
        )

    event_counts = materialize(
        compute_load_spans(read_scans(spark, source))
        .select(
            F.inline(
                F.array(build_event("first_scan", 1, 0), build_event("last_scan", 0, 1))
            )
        )
        .groupBy("instant")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    net_change = F.col("opened") - F.col("closed")
    running_counts = with_running_aggregates(
        event_counts, [], ["instant"], sums={"already_open": net_change}
    )
    open_loads = F.col("already_open") + F.col("opened")
    event_time = from_epoch_micros("instant")
    return (
        running_counts.filter(F.col("opened") > 0)
        .groupBy(F.to_date(event_time).alias("scan_date"))
        .agg(
            F.sum("opened").alias("loads_opened"),
            F.max(open_loads).alias("peak_open"),
            F.min_by(event_time, F.struct(-open_loads, "instant")).alias("peak_at"),
        )
    )
