"""Test crash recovery and idempotency of jobs that persist their output."""

import json

import pytest

from dockflow.plans.catalogue.records import upsert_suppliers
from dockflow.plans.catalogue.sql import SUPPLIER_DIRECTORY
from dockflow.plans.ingest.batches import unload_times_in_batches
from dockflow.plans.ingest.corrections import scan_upsert, unload_times_incremental
from dockflow.plans.ingest.export import parse_scan_times, scan_export_ingest
from dockflow.plans.ingest.snapshot import relational_snapshot
from dockflow.plans.ingest.sql import SCAN_EXPORT_INGEST, SCAN_UPSERT
from dockflow.plans.quality.scans import validate_split, scan_validation
from dockflow.plans.scans.sql import SCAN_DURATIONS
from dockflow.sources.schemas import BOOKING_TABLES, SCAN_COLUMNS
from dockflow.sources.tables import read_scans, read_table
from dockflow.storage.tables import Table
from dockflow.storage.upserts import UpsertTable
from tests.support import (
    assert_results_equal,
    at,
    to_sorted_rows,
    run_sql,
    scan,
    stopping_at_commit,
)


def test_restart_retries_partial_batch_and_skips_completed_batches(
    spark, odd_tables, empty_tables, target, reported
):
    with stopping_at_commit("unload_times", 2):
        unload_times_in_batches(spark, odd_tables, target, batches=3)
    durations_df = unload_times_in_batches(spark, empty_tables, target, batches=9)

    assert [metrics["batch_no"] for metrics in reported("unload-time batch")] == [
        0,
        1,
        2,
    ]
    expected = run_sql(SCAN_DURATIONS, odd_tables).drop_columns("time_range")
    assert_results_equal(durations_df.drop("batch_no"), expected)
    load_batch_pairs = set(
        to_sorted_rows(durations_df.select("rec_load_id", "batch_no"))
    )
    assert len(load_batch_pairs) == len(dict(load_batch_pairs))


def test_interrupted_snapshot_preserves_all_previous_tables(
    spark, odd_tables, empty_tables, target
):
    relational_snapshot(spark, odd_tables, target)
    with stopping_at_commit("target"):
        relational_snapshot(spark, empty_tables, target)
    for table in BOOKING_TABLES:
        snapshot_df = read_table(spark, target, table)
        assert_results_equal(snapshot_df, run_sql(f"FROM {table}", odd_tables))


def test_ingest_retry_creates_no_duplicates(spark, odd_tables, target):
    with stopping_at_commit("accepted"):
        scan_export_ingest(spark, odd_tables, target)
    lines_df = scan_export_ingest(spark, odd_tables, target)
    assert_results_equal(lines_df, run_sql(SCAN_EXPORT_INGEST, odd_tables))
    rejected_sql = f"""
        SELECT line_no, raw_line, verdict
        FROM scan_export JOIN ({SCAN_EXPORT_INGEST}) USING (line_no) WHERE verdict <> 'ok'
    """
    assert_results_equal(
        Table(spark, f"{target}/quarantine").read(), run_sql(rejected_sql, odd_tables)
    )
    with pytest.raises(Exception, match="Malformed time"):
        parse_scan_times(spark, odd_tables, strict=True).collect()


def test_scan_upsert_preserves_data_on_crash_and_is_idempotent(
    spark, odd_tables, target
):
    with stopping_at_commit("scans", 2):
        scan_upsert(spark, odd_tables, target)
    stored_df = spark.read.parquet(f"{target}/scans").drop("bucket")
    assert_results_equal(stored_df, run_sql("FROM load_verification", odd_tables))
    assert_results_equal(
        scan_upsert(spark, odd_tables, target), run_sql(SCAN_UPSERT, odd_tables)
    )
    unchanged_sql = f"SELECT * REPLACE ('unchanged' AS outcome) FROM ({SCAN_UPSERT})"
    assert_results_equal(
        scan_upsert(spark, odd_tables, target), run_sql(unchanged_sql, odd_tables)
    )


def test_refresh_rewrites_only_affected_loads_after_crash(
    spark, tables, target, reported
):
    def make_export_line(scan_id: int, load_id: int | None, seconds: int) -> str:
        return json.dumps(
            {"_id": scan_id, "recLoadId": load_id, "collDateTime": str(at(seconds))}
        )

    scans = [
        scan(10 * load_id + i, load_id, 100 * i)
        for load_id in range(1, 6)
        for i in (0, 1)
    ]
    late = make_export_line(12, 1, 40)
    moved = make_export_line(21, 3, 130)
    detached = make_export_line(40, None, 0)
    source = tables(
        load_verification=scans, scan_export=enumerate([late, moved, detached])
    )
    with stopping_at_commit("scans", 2):
        unload_times_incremental(spark, source, target)

    durations_df = unload_times_incremental(spark, source, target)
    assert to_sorted_rows(
        durations_df.select("scan_id", "next_scan_id", "seconds", "refreshed")
    ) == [
        (10, 12, 40, True),
        (12, 11, 60, True),
        (30, 31, 100, True),
        (31, 21, 30, True),
        (50, 51, 100, False),
    ]
    # Only the eight scans of loads 1-4 and the late scan are re-sorted; load 5 is skipped.
    assert reported("scans of touched loads") == [{"rows": 9}] * 2
    rerun_df = unload_times_incremental(spark, source, target)
    assert to_sorted_rows(rerun_df.drop("refreshed")) == to_sorted_rows(
        durations_df.drop("refreshed")
    )


def test_supplier_upsert_handles_out_of_order_and_replayed_batches(
    spark, odd_tables, target
):
    suppliers_df = read_table(spark, odd_tables, "supplier_doc")
    supplier_table = UpsertTable(spark, target, ["supp_id"])
    for batch_filter in ("doc_id >= 15", "doc_id < 15", "doc_id < 20"):
        upsert_suppliers(supplier_table, suppliers_df.filter(batch_filter))
    assert_results_equal(supplier_table.read(), run_sql(SUPPLIER_DIRECTORY, odd_tables))


def test_validation_keeps_every_scan_exactly_once(spark, odd_tables, target):
    scan_validation(spark, odd_tables, target)
    scans_df = read_scans(spark, odd_tables)
    valid_df, invalid_df = (
        Table(spark, f"{target}/{name}").read() for name in ("clean", "quarantine")
    )
    assert invalid_df.columns == [*SCAN_COLUMNS, "problems"]
    assert to_sorted_rows(
        valid_df.union(invalid_df.drop("problems"))
    ) == to_sorted_rows(scans_df)
    for splits in ([valid_df], [scans_df, invalid_df]):
        with pytest.raises(RuntimeError, match="lost, doubled"):
            validate_split(scans_df, *splits)


def test_completed_backfill_reruns_only_when_source_changes(
    spark, tables, target, reported
):
    scans = [scan(scan_id, 1, 10 * scan_id) for scan_id in range(4)]
    for size in (2, 2, 4):
        durations_df = unload_times_in_batches(
            spark, tables(load_verification=scans[:size]), target
        )
        assert to_sorted_rows(durations_df.select("scan_id")) == [
            (scan_id,) for scan_id in range(size - 1)
        ]
    assert len(reported("unload-time batch")) == 4


def test_quarantine_accumulates_across_dumps_without_duplicates(spark, tables, target):
    for line in ("first", None, None):
        scan_upsert(spark, tables(scan_export=[(1, line)]), target)
    quarantine_df = Table(spark, f"{target}/quarantine").read()
    assert to_sorted_rows(quarantine_df.select("raw_line")) == [(None,), ("first",)]
