"""Incrementally update stored scans and unload times from an export of new and corrected scans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.groups import latest, union_all
from dockflow.operators.joins import lookup, semi_join, anti_join
from dockflow.plans.ingest.export import (
    select_valid_scans,
    validate_lines,
    rejected_lines,
)
from dockflow.plans.scans.durations import scan_gaps
from dockflow.reporting import report
from dockflow.sources.schemas import LOAD_ID, SCAN_COLUMNS, SCAN_VALUE_COLUMNS
from dockflow.sources.tables import Source, read_scans, read_table
from dockflow.storage.scratch import (
    cached,
    materialize_with_metrics,
    create_scratch_folder,
)
from dockflow.storage.tables import Table
from dockflow.storage.upserts import UpsertTable

UNLOAD_TIME_COLUMNS = [
    "scan_id",
    "rec_load_id",
    "prod_id",
    "qtt_chek",
    "next_scan_id",
    "seconds",
]


def get_or_create_scan_table(
    spark: SparkSession, source: Source, target: str
) -> UpsertTable:
    """Return the ``scans`` table under ``target``, initializing it from the source if missing."""
    table = UpsertTable(spark, f"{target}/scans", ["scan_id"])
    return table if table.stored.exists else table.replace(read_scans(spark, source))


def detect_scan_changes(scans: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest ``incoming`` version of each scan if it is new or has changed.

    ``outcome`` is 'inserted' or 'updated', and ``former_load`` is the scan's previous load id.
    """
    latest_incoming = latest(incoming, ["scan_id"], "line_no")
    # Filter the stored scans first so a small export can be merged without shuffling them all.
    existing = semi_join(scans, incoming, "scan_id")
    existing = existing.select("scan_id", F.struct(*SCAN_VALUE_COLUMNS).alias("former"))
    joined = latest_incoming.join(existing, "scan_id", "left")
    return joined.filter(
        ~F.struct(*SCAN_VALUE_COLUMNS).eqNullSafe(F.col("former"))
    ).select(
        *SCAN_COLUMNS,
        F.when(F.isnull("former"), "inserted").otherwise("updated").alias("outcome"),
        F.col("former")[LOAD_ID].alias("former_load"),
    )


def _prepare_pending_changes(
    spark: SparkSession, source: Source, scans: DataFrame, target: str
) -> DataFrame:
    """Quarantine invalid export lines idempotently and return the changes from the valid ones."""
    quarantine = Table(spark, f"{target}/quarantine")
    with cached(validate_lines(read_table(spark, source, "scan_export"))) as validated:
        rejected = rejected_lines(validated)
        quarantine.append(
            rejected.exceptAll(quarantine.read()) if quarantine.exists else rejected
        )
        changes, metrics = materialize_with_metrics(
            detect_scan_changes(scans, select_valid_scans(validated)),
            inserted=F.count_if(F.col("outcome") == "inserted"),
        )
    report(
        "scan changes",
        inserted=metrics["inserted"],
        updated=metrics["rows"] - metrics["inserted"],
        quarantined=quarantine.rows_written,
    )
    return changes


def get_affected_loads(changes: DataFrame) -> DataFrame:
    """Return the distinct current and previous load ids of the changed scans."""
    return (
        changes.select(F.explode(F.array(LOAD_ID, "former_load")).alias(LOAD_ID))
        .dropna()
        .distinct()
    )


def refresh_unload_times(
    times_table: UpsertTable, scans: DataFrame, changes: DataFrame
) -> None:
    """Recompute unload times for the affected loads from ``scans`` with ``changes`` applied."""
    affected_loads = get_affected_loads(changes)
    unchanged = anti_join(semi_join(scans, affected_loads, LOAD_ID), changes, "scan_id")
    merged, metrics = materialize_with_metrics(
        unchanged.unionByName(changes.select(*SCAN_COLUMNS))
    )
    report("scans of touched loads", **metrics)
    gaps = scan_gaps(merged, size=metrics["rows"]).select(*UNLOAD_TIME_COLUMNS)
    # Add a delete marker per affected load so stale rows are removed even if it has no gaps left.
    times_table.upsert(
        union_all([gaps, affected_loads]), delete_when=F.isnull("scan_id")
    )


def scan_upsert(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert an export into the scan table; each scan's latest valid line replaces the whole row.

    Returns all stored scans with an ``outcome`` of 'inserted', 'updated' or 'unchanged'.
    """
    target = target or create_scratch_folder(spark, "scans")
    scan_table = get_or_create_scan_table(spark, source, target)
    changes = _prepare_pending_changes(spark, source, scan_table.read(), target)
    merged = scan_table.upsert(changes.select(*SCAN_COLUMNS)).read()
    outcomes = merged.join(changes.select("scan_id", "outcome"), "scan_id", "left")
    return outcomes.fillna("unchanged", "outcome")


def unload_times_incremental(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert an export into the scan table and refresh unload times for the affected loads.

    Unload times are committed before the scans. If a run fails between the two commits, the retry
    detects the same changes, and reapplying them is idempotent.
    """
    target = target or create_scratch_folder(spark, "unload-times")
    scan_table = get_or_create_scan_table(spark, source, target)
    times_table = UpsertTable(spark, f"{target}/unload_times", [LOAD_ID])
    if not times_table.stored.exists:
        times_table.replace(scan_gaps(scan_table.read()).select(*UNLOAD_TIME_COLUMNS))
    changes = _prepare_pending_changes(spark, source, scan_table.read(), target)
    refresh_unload_times(times_table, scan_table.read(), changes)
    scan_table.upsert(changes.select(*SCAN_COLUMNS))
    refreshed_loads = get_affected_loads(changes).withColumn("refreshed", F.lit(True))
    return lookup(times_table.read(), refreshed_loads, LOAD_ID).fillna(
        False, "refreshed"
    )
