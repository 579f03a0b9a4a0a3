"""Test that streaming jobs match batch results despite out-of-order data, crashes and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dockflow.sources.schemas import SCAN_VALUE_COLUMNS
from dockflow.sources.tables import read_scans
from dockflow.streaming import boards, ingest, invoices, sql, timelines
from dockflow.streaming.runs import Landing
from tests.odd_rows import generate_edge_case_rows
from tests.support import (
    assert_results_equal,
    at,
    to_sorted_rows,
    run_sql,
    scan,
    stopping_at_commit,
    write_rows,
)

STREAMED_TABLES = ("load_verification", "scan_export", "inv_received_load")
# Maps each output table to its streaming job and the SQL query for its expected final result.
CASES = {
    "scan_links": (timelines.stream_unload_times, sql.STREAM_UNLOAD_TIMES),
    "work_sessions": (timelines.stream_work_sessions, sql.STREAM_WORK_SESSIONS),
    "latest_scans": (ingest.stream_export_upsert, sql.STREAM_EXPORT_UPSERT),
    "load_progress": (boards.stream_load_progress, sql.STREAM_LOAD_PROGRESS),
    "hourly_throughput": (
        boards.stream_hourly_throughput,
        sql.STREAM_HOURLY_THROUGHPUT,
    ),
    "family_receipts": (boards.stream_family_receipts, sql.STREAM_FAMILY_RECEIPTS),
    "load_invoices": (invoices.stream_invoice_backfill, sql.STREAM_INVOICE_BACKFILL),
    "delivery_receipts": (
        invoices.stream_delivery_receipts,
        sql.STREAM_DELIVERY_RECEIPTS,
    ),
}


def run_with_crash_recovery(spark, job, table: str, landing_dir: Path, target: str):
    """Ingest half the rows, crash between table and checkpoint commits, then ingest the rest."""
    rows_by_table = generate_edge_case_rows(seed=11)
    for name, rows in rows_by_table.items():
        random.Random(1).shuffle(rows)
        first_batch = rows[::2] if name in STREAMED_TABLES else rows
        write_rows(landing_dir / f"{name}.parquet" / "first.parquet", name, first_batch)
    if table in CASES:
        with stopping_at_commit(table, 2, after=True):
            job(spark, Landing(str(landing_dir)), target)
    else:
        # Spark's file sink cannot be interrupted at that point, so delete the checkpoint commit.
        job(spark, Landing(str(landing_dir)), target)
        for name in ("0", ".0.crc", "0.crc", ".0.crc.crc"):
            Path(target, table, "_progress", "commits", name).unlink(
                missing_ok=name != "0"
            )
    for name in STREAMED_TABLES:
        write_rows(
            landing_dir / f"{name}.parquet" / "second.parquet",
            name,
            rows_by_table[name][1::2],
        )
    return job(spark, Landing(str(landing_dir)), target)


@pytest.mark.parametrize("table", CASES)
def test_crash_recovery_does_not_lose_or_duplicate_rows(spark, tmp_path, target, table):
    job, expected_sql = CASES[table]
    actual_df = run_with_crash_recovery(spark, job, table, tmp_path, target)
    assert_results_equal(actual_df, run_sql(expected_sql, str(tmp_path)))


def test_scans_are_deduplicated_across_crash(spark, tmp_path, target):
    deduped_df = run_with_crash_recovery(
        spark, ingest.stream_scan_dedup, "distinct_scans", tmp_path, target
    )
    distinct_sql = "SELECT DISTINCT * EXCLUDE (scan_id) FROM load_verification"
    assert_results_equal(
        deduped_df.select(*SCAN_VALUE_COLUMNS), run_sql(distinct_sql, str(tmp_path))
    )
    assert set(to_sorted_rows(deduped_df)) <= set(
        to_sorted_rows(run_sql("FROM load_verification", str(tmp_path)))
    )


def test_invalid_lines_are_quarantined_exactly_once_across_crash(
    spark, tmp_path, target
):
    scans_df = run_with_crash_recovery(
        spark, ingest.stream_export_upsert, "rejected_lines", tmp_path, target
    )
    rejected_lines = [
        row.line_no for row in spark.read.parquet(f"{target}/rejected_lines").collect()
    ]
    accepted_count = sum(row.versions for row in scans_df.select("versions").collect())
    line_count = run_sql("FROM scan_export", str(tmp_path)).num_rows
    assert (
        len(rejected_lines) == len(set(rejected_lines)) == line_count - accepted_count
    )


def write_scan_batches(folder: Path, *batches: list[int]) -> Landing:
    """Write one file per batch of scan times for a single load, using each time as the scan ID."""
    for batch_id, scan_times in enumerate(batches):
        file = folder / "load_verification.parquet" / f"{batch_id}.parquet"
        write_rows(
            file,
            "load_verification",
            [scan(second, 1, second) for second in scan_times],
        )
        os.utime(file, (batch_id + 1, batch_id + 1))
    return Landing(str(folder), files_per_batch=1)


def test_late_scans_split_gaps(spark, tmp_path):
    gaps_df = timelines.stream_unload_times(
        spark, write_scan_batches(tmp_path, [10, 20, 100], [60], [5])
    )
    assert to_sorted_rows(gaps_df.select("scan_id", "seconds")) == [
        (5, 5),
        (10, 10),
        (20, 40),
        (60, 40),
    ]


def test_late_scans_merge_sessions(spark, tmp_path):
    landing_zone = write_scan_batches(tmp_path, [100, 6000, 9600], [3000], [0])
    assert to_sorted_rows(timelines.stream_work_sessions(spark, landing_zone)) == [
        (1, at(0), at(6000), 4, 4),
        (1, at(9600), at(9600), 1, 1),
    ]


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path, target):
    write_rows(
        tmp_path / "load_verification.parquet" / "new.parquet",
        STREAMED_TABLES[0],
        [scan(9, 1, 9)],
    )
    boards.stream_load_progress(spark, Landing(str(tmp_path)), target)
    progress_df = boards.stream_load_progress(
        spark, write_scan_batches(tmp_path, [1, 2]), target
    )
    assert progress_df.select("scans", "last_scan_id").first() == (3, 9)


def test_polling_job_ingests_new_files_while_running(spark, tmp_path, target):
    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 60
        while not Path(
            target, "load_progress", "_progress", "commits", str(batch_id)
        ).exists():
            assert time.monotonic() < deadline
            time.sleep(0.1)

    landing_zone = replace(
        write_scan_batches(tmp_path, [1]), interval="100 milliseconds"
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(boards.stream_load_progress, spark, landing_zone, target)
        try:
            wait_for_batch(0)
            write_rows(tmp_path / "draft", STREAMED_TABLES[0], [scan(2, 1, 2)])
            (tmp_path / "draft").rename(
                tmp_path / "load_verification.parquet" / "later.parquet"
            )
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().first().scans == 2
    assert list(
        Path(target).rglob("*.changelog")
    ), "the state should be kept in RocksDB"


def test_rerun_on_batch_source_accepts_only_appended_rows(spark, tables, target):
    scans = [scan(scan_id, 1, scan_id) for scan_id in range(5)]
    for size in (2, 5, 5):
        progress_df = boards.stream_load_progress(
            spark, tables(load_verification=scans[:size]), target
        )
        assert progress_df.first().scans == size
    with pytest.raises(ValueError, match="changed or left"):
        boards.stream_load_progress(spark, tables(load_verification=scans[1:]), target)


def test_very_late_scan_reprocesses_only_its_own_load(
    spark, tmp_path, target, reported
):
    timelines.stream_unload_times(
        spark, write_scan_batches(tmp_path, list(range(10, 60))), target
    )
    late_scans = [scan(100, 2, -90 * 86_400), scan(101, 1, 60)]
    write_rows(
        tmp_path / "load_verification.parquet" / "late.parquet",
        STREAMED_TABLES[0],
        late_scans,
    )
    assert (
        timelines.stream_unload_times(spark, Landing(str(tmp_path)), target).count()
        == 50
    )
    assert reported("scans sorted for a batch") == [{"rows": 50}, {"rows": 3}]


def test_micro_batch_rewrites_only_affected_weekly_partitions(spark, tmp_path, target):
    def list_data_files() -> set[Path]:
        return set(Path(target, "scan_links").glob("bucket=*/*.parquet"))

    week_seconds = 7 * 86_400
    timelines.stream_unload_times(
        spark, write_scan_batches(tmp_path, [0, week_seconds, 2 * week_seconds]), target
    )
    before = list_data_files()
    late_scans = [scan(1, 1, 2 * week_seconds + 5)]
    write_rows(
        tmp_path / "load_verification.parquet" / "late.parquet",
        STREAMED_TABLES[0],
        late_scans,
    )
    timelines.stream_unload_times(spark, Landing(str(tmp_path)), target)
    assert (
        len(before) == len(list_data_files()) == 3
        and len(before & list_data_files()) == 2
    )
    assert spark.read.parquet(f"{target}/scan_links").count() == 4


def test_landing_zone_supports_string_ids(spark, tables, tmp_path):
    scans_df = read_scans(
        spark, tables(load_verification=[scan(n, n % 2, n) for n in range(3)])
    )
    scans_df = scans_df.withColumn(
        "rec_load_id", F.expr("if(rec_load_id = 0, '7', '007')")
    )
    scans_df.write.parquet(f"{tmp_path}/load_verification.parquet")
    progress_df = boards.stream_load_progress(spark, Landing(str(tmp_path)))
    assert to_sorted_rows(progress_df.select("rec_load_id", "scans")) == [
        ("007", 1),
        ("7", 2),
    ]


def test_multi_file_table_is_streamed_without_copying(spark, tmp_path, target):
    for batches in ([[1], [2]], [[1], [2], [3, 4]]):
        progress_df = boards.stream_load_progress(
            spark, write_scan_batches(tmp_path, *batches).path, target
        )
        assert progress_df.first().scans == sum(map(len, batches))
    assert not Path(target, "_replay").exists()
    with pytest.raises(ValueError, match="changed or left"):
        boards.stream_load_progress(
            spark, write_scan_batches(tmp_path / "other", [1]).path, target
        )
