"""Unload times, measured from each scan to the next scan of the same load.

A load's scans are ordered by timestamp, nulls last, then by ``scan_id``. A long-running load can
hold a large share of all scans, so every window here is computed in slices to handle the skew.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.bands import duration_band
from dockflow.functions.times import epoch_micros, seconds_between, to_seconds
from dockflow.operators.ordered import with_lead, with_running_aggregates
from dockflow.sources.schemas import LOAD_ID, SCAN_VALUE_COLUMNS
from dockflow.sources.tables import Source, read_scans
from dockflow.storage.scratch import create_scratch_folder
from dockflow.storage.tables import Table, read_stored_table

# Optional source key that points to the output of an earlier ``scan_gap_table`` job.
GAPS_TABLE = "scan_gaps"
SCAN_ORDER = ["scanned_at", "scan_id"]
DURATION_COLUMNS = [
    "scan_id",
    "rec_load_id",
    "prod_id",
    "bus_un",
    "qtt_chek",
    "load_cr_date_time",
    "seconds",
]

_NULL_TIME_SENTINEL = 2**63 - 1


def with_scan_order(scans: DataFrame) -> DataFrame:
    """Add ``scanned_at``, which with ``scan_id`` forms the ascending sort key within a load."""
    micros = F.coalesce(epoch_micros("coll_date_time"), F.lit(_NULL_TIME_SENTINEL))
    return scans.withColumn("scanned_at", micros)


def load_scans(scans: DataFrame) -> DataFrame:
    """Return the scans with a non-null load id."""
    return scans.filter(F.col(LOAD_ID).isNotNull())


def filter_timed_scans(scans: DataFrame) -> DataFrame:
    """Return the scans with a non-null load id and timestamp."""
    return load_scans(scans).filter(F.col("coll_date_time").isNotNull())


def distinct_scans(scans: DataFrame) -> DataFrame:
    """Deduplicate the scans that have a load id, keeping the first to arrive (lowest id)."""
    return (
        load_scans(scans)
        .groupBy(*SCAN_VALUE_COLUMNS)
        .agg(F.min("scan_id").alias("scan_id"))
    )


def with_gaps(
    scans: DataFrame, timed_only: bool = False, size: int | None = None
) -> DataFrame:
    """Return each load's scans with ``next_scan_id`` and the ``gap_micros`` and ``seconds`` to it.

    All three are null for a load's last scan. The last two are also null if either timestamp is.
    ``size`` is the number of scans, if the caller has counted them already.
    """
    filtered = filter_timed_scans(scans) if timed_only else load_scans(scans)
    # Unfiltered Parquet is counted from its footers, without reading a column.
    paired = with_lead(
        with_scan_order(filtered), [LOAD_ID], SCAN_ORDER, size=size or scans.count()
    )
    next_scanned_at = F.col("next_scanned_at")
    gap = F.when(
        next_scanned_at != _NULL_TIME_SENTINEL, next_scanned_at - F.col("scanned_at")
    )
    gaps = paired.withColumns({"gap_micros": gap, "seconds": to_seconds(gap)})
    return gaps.drop("scanned_at", "next_scanned_at")


def scan_gaps(
    scans: DataFrame, timed_only: bool = False, size: int | None = None
) -> DataFrame:
    """Apply :func:`with_gaps` and drop each load's last scan."""
    return with_gaps(scans, timed_only, size).filter(F.col("next_scan_id").isNotNull())


def compute_timed_gaps(scans: DataFrame) -> DataFrame:
    """Compute the gaps between timestamped scans; these gaps are never null."""
    return scan_gaps(scans, timed_only=True)


def read_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Read the source's :data:`GAPS_TABLE` entry, falling back to :func:`compute_timed_gaps`."""
    if isinstance(source, Mapping) and GAPS_TABLE in source:
        return read_stored_table(spark, source[GAPS_TABLE])
    return compute_timed_gaps(read_scans(spark, source))


def total_micros(column: str = "gap_micros") -> Column:
    """Sum microseconds as exact decimals; years of a large fleet's data would overflow 64 bits."""
    return F.sum(F.col(column).cast("decimal(28,0)"))


def compute_load_spans(scans: DataFrame) -> DataFrame:
    """Return ``first_scan`` and ``last_scan`` for every load that has a timestamped scan."""
    time_column = "coll_date_time"
    by_load = filter_timed_scans(scans).groupBy(LOAD_ID)
    return by_load.agg(
        F.min(time_column).alias("first_scan"), F.max(time_column).alias("last_scan")
    )


def scan_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the unload time and duration band of every scan except the last of each load."""
    gaps = scan_gaps(read_scans(spark, source))
    return gaps.select(*DURATION_COLUMNS, duration_band("seconds").alias("time_range"))


def scan_gap_table(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the gaps between timestamped scans, so that reports share one sort of the scans."""
    gaps = compute_timed_gaps(read_scans(spark, source))
    return (
        Table(spark, target or create_scratch_folder(spark, "gaps"))
        .replace(gaps)
        .read()
    )


def scan_sequence(spark: SparkSession, source: Source) -> DataFrame:
    """Number each load's scans from 0 in time order, to replay how it was unloaded."""
    scans = with_scan_order(load_scans(read_scans(spark, source)))
    numbered = with_running_aggregates(
        scans, [LOAD_ID], SCAN_ORDER, sums={"position": F.lit(1)}
    )
    return numbered.select("scan_id", LOAD_ID, "prod_id", "coll_date_time", "position")


def late_scans(spark: SparkSession, source: Source) -> DataFrame:
    """Find scans that arrived out of event-time order within their load, and how late they were.

    Scans arrive in ``scan_id`` order. The delays show how long a day's results can still change.
    """
    time = F.col("coll_date_time")
    scans = filter_timed_scans(read_scans(spark, source)).select(
        "scan_id", LOAD_ID, time
    )
    running = with_running_aggregates(
        scans, [LOAD_ID], ["scan_id"], maxima={"latest_seen": time}
    )
    late_arrivals = running.filter(time < F.col("latest_seen"))
    return late_arrivals.withColumn(
        "late_seconds", seconds_between(time, "latest_seen")
    )
