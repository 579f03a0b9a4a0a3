"""Streaming scan gaps and work sessions, where a late scan can split a gap or merge sessions.

Keying streaming state by load would put a long-lived load's entire history in one task. Instead,
the target table acts as the state, and each batch updates only the rows its scans can affect.
"""

from collections.abc import Callable
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.functions.bands import duration_band
from dockflow.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    floor_to,
    from_epoch_micros,
    micros_between,
    to_seconds,
)
from dockflow.operators.groups import union_all
from dockflow.operators.joins import lookup
from dockflow.operators.ordered import with_lead
from dockflow.plans.scans.durations import (
    SCAN_ORDER,
    filter_timed_scans,
    with_scan_order,
)
from dockflow.reporting import report
from dockflow.sources.schemas import LOAD_ID
from dockflow.sources.tables import Source
from dockflow.storage.scratch import ZSTD_OPTIONS, materialize_with_metrics
from dockflow.streaming.runs import StreamRun, week_index

# Within each weekly partition, rows are sorted by the hash bucket of their load, then by time.
NUM_LOAD_BUCKETS = 32

_LINK_SCHEMA = """
    scan_id bigint, rec_load_id bigint, prod_id bigint, scanned_at bigint,
    next_scanned_at bigint, next_scan_id bigint, seconds double, time_range string, part int
"""
_SESSION_SCHEMA = """
    rec_load_id bigint, session_start timestamp_ntz, session_end timestamp_ntz,
    scans bigint, quantity bigint, part int
"""


def _load_bucket() -> Column:
    return F.pmod(F.hash(LOAD_ID), F.lit(NUM_LOAD_BUCKETS)).alias("part")


def _filter_affected_rows(
    stored: DataFrame, scans: DataFrame, is_affected: Callable[[Column], Column]
) -> DataFrame:
    """Return stored rows where ``is_affected`` holds for their load's earliest time in the batch.

    The same predicate is pushed down with each bucket's earliest time as a literal, so the reader
    can skip files. A very late scan therefore reads the history of only one bucket and reprocesses
    only its own load.
    """
    earliest = epoch_micros(F.min("coll_date_time")).alias("earliest")
    per_bucket = scans.groupBy(_load_bucket()).agg(earliest).collect()
    predicates = [
        (F.col("part") == bucket) & is_affected(F.lit(time))
        for bucket, time in per_bucket
    ]
    per_load = scans.groupBy(LOAD_ID).agg(earliest)
    candidates = lookup(
        stored.filter(reduce(or_, predicates, F.lit(False))), per_load, LOAD_ID, "inner"
    )
    return candidates.filter(is_affected(F.col("earliest"))).drop("earliest")


def link_changes(stored: DataFrame, scans: DataFrame) -> DataFrame:
    """Return next-scan links for new timestamped scans and stored scans whose successor changed."""
    scan_columns = ["scan_id", LOAD_ID, "prod_id", "scanned_at"]
    scans = filter_timed_scans(scans)
    next_time = F.col("next_scanned_at")
    affected = _filter_affected_rows(
        stored, scans, lambda time: next_time.isNull() | (next_time >= time)
    )
    affected = affected.select(
        *scan_columns, F.struct("next_scan_id").alias("stored_link")
    )
    new_scans = with_scan_order(scans).select(*scan_columns)
    combined, metrics = materialize_with_metrics(
        union_all([affected, new_scans]), ZSTD_OPTIONS
    )
    report("scans sorted for a batch", **metrics)
    linked = with_lead(combined, [LOAD_ID], SCAN_ORDER, size=metrics["rows"])
    is_unchanged = F.struct("next_scan_id").eqNullSafe(F.col("stored_link"))
    seconds = to_seconds(next_time - F.col("scanned_at"))
    changed = linked.filter(~is_unchanged).drop("stored_link")
    derived_columns = {
        "seconds": seconds,
        "time_range": duration_band(seconds),
        "part": _load_bucket(),
    }
    return changed.withColumns(derived_columns)


def session_changes(
    stored: DataFrame, scans: DataFrame, pause_micros: int
) -> DataFrame:
    """Return new and extended sessions, plus delete markers (null ``scans``) for superseded ones.

    A load's scans in the same ``pause_micros`` tumbling window always share a session, so they are
    pre-aggregated. This bounds each load's window partition by its time span, not its scan count.
    """
    scan_time = F.col("coll_date_time")
    start = F.col("session_start")
    end = F.col("session_end")
    scans = filter_timed_scans(scans)
    affected = _filter_affected_rows(
        stored, scans, lambda time: end > from_epoch_micros(time - pause_micros)
    )
    partial_sessions = scans.groupBy(
        LOAD_ID, floor_to(epoch_micros(scan_time), pause_micros).alias("period")
    ).agg(
        F.min(scan_time).alias("session_start"),
        F.max(scan_time).alias("session_end"),
        F.count("*").alias("scans"),
        F.zeroifnull(F.sum("qtt_chek")).alias("quantity"),
    )
    is_stored = F.isnull("period")
    load_window = Window.partitionBy(LOAD_ID).orderBy(start)
    previous_end = F.max(end).over(
        load_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = previous_end.isNull() | (
        micros_between(previous_end, start) >= pause_micros
    )
    sessions = (
        union_all([affected, partial_sessions])
        .withColumn("opening", F.when(is_session_start, start))
        .withColumn("opening", F.max("opening").over(load_window))
        .groupBy(LOAD_ID, "opening")
        .agg(
            F.max(end).alias("session_end"),
            F.sum("scans").alias("scans"),
            F.sum("quantity").alias("quantity"),
            F.bool_and(is_stored).alias("is_as_stored"),
            F.collect_set(F.when(is_stored | (start == F.col("opening")), start)).alias(
                "starts"
            ),
        )
    )
    return (
        sessions.filter(~F.col("is_as_stored"))
        .withColumn("session_start", F.explode("starts"))
        .withColumn("scans", F.when(start == F.col("opening"), F.col("scans")))
        .withColumn("part", _load_bucket())
        .select(*stored.columns)
    )


def stream_unload_times(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Maintain unload times, recomputing a gap when a late scan falls inside it.

    The stored table also holds each load's latest scan, whose gap is still null.
    """
    run = StreamRun(spark, source, target)
    read_links = run.merge(
        "scan_links",
        run.stream("load_verification"),
        link_changes,
        schema=_LINK_SCHEMA,
        keys=[LOAD_ID, "scan_id"],
        bucket=week_index(from_epoch_micros("scanned_at")),
        sort_by=["part", "next_scanned_at"],
    )
    gaps = run.finish(read_links).filter(F.isnotnull("next_scan_id"))
    return gaps.drop("scanned_at", "next_scanned_at", "part")


def stream_work_sessions(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    pause_seconds: int = 3600
) -> DataFrame:
    """Sessionize each load's scans, ending a session after ``pause_seconds`` of inactivity."""
    run = StreamRun(spark, source, target)
    read_sessions = run.merge(
        "work_sessions",
        run.stream("load_verification"),
        partial(session_changes, pause_micros=pause_seconds * MICROS_PER_SECOND),
        schema=_SESSION_SCHEMA,
        delete_when=F.isnull("scans"),
        keys=[LOAD_ID, "session_start"],
        bucket=week_index("session_start"),
        sort_by=["part", "session_end"],
    )
    return run.finish(read_sessions).drop("part")
