"""Backfill historical unload times in resumable batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.groups import have_same_rows
from dockflow.plans.scans.durations import DURATION_COLUMNS, load_scans, scan_gaps
from dockflow.reporting import report
from dockflow.sources.schemas import LOAD_ID
from dockflow.sources.tables import Source, read_scans
from dockflow.storage.scratch import create_scratch_folder
from dockflow.storage.tables import PartitionedTable, Table


def _staged(spark: SparkSession, target: str) -> PartitionedTable:
    return PartitionedTable(spark, f"{target}/staged_scans", "batch_no")


def _get_committed_batches(staging: PartitionedTable, output: Table) -> list[int]:
    """Return the batch numbers committed to ``output`` for the current staging version."""
    return (
        output.notes["finished"]
        if output.notes.get("staging") == staging.version
        else []
    )


def stage_scans(spark: SparkSession, source: Source, target: str, batches: int) -> None:
    """Stage the scans partitioned by batch, so that each batch reads only its own partition.

    An incomplete backfill keeps its staged scans and batch count, even if the source or ``batches``
    has changed. Once it completes, a change in the source starts a new backfill.
    """
    staging = _staged(spark, target)
    output = Table(spark, f"{target}/unload_times")
    if (
        staging.exists
        and len(_get_committed_batches(staging, output)) < staging.notes["batches"]
    ):
        return
    scans = load_scans(read_scans(spark, source))
    if not staging.exists or not have_same_rows(scans, staging.read().drop("batch_no")):
        batch_no = F.pmod(F.xxhash64(LOAD_ID), F.lit(batches)).cast("int")
        staging.replace(scans.withColumn("batch_no", batch_no), {"batches": batches})


def run_batches(spark: SparkSession, target: str, at_most: int | None = None) -> int:
    """Append up to ``at_most`` staged batches to ``unload_times`` and return the number remaining.

    The first batch overwrites any earlier backfill. Each batch's rows and batch number are
    committed atomically, so a partially written batch is simply rerun.
    """
    staging = _staged(spark, target)
    output = Table(spark, f"{target}/unload_times")
    committed = _get_committed_batches(staging, output)
    pending = [
        batch for batch in range(staging.notes["batches"]) if batch not in committed
    ]
    for batch in pending[:at_most]:
        gaps = scan_gaps(staging.read().filter(F.col("batch_no") == batch))
        write, committed = output.append if committed else output.replace, [
            *committed,
            batch,
        ]
        commit_metadata = {"staging": staging.version, "finished": committed}
        write(gaps.select(*DURATION_COLUMNS, "batch_no"), commit_metadata)
        report("unload-time batch", batch_no=batch, rows=output.rows_written)
    return staging.notes["batches"] - len(committed)


def unload_times_in_batches(
    spark: SparkSession, source: Source, target: str | None = None, *, batches: int = 2
) -> DataFrame:
    """Backfill unload times in batches of whole loads, resuming from the last commit in ``target``.

    Each batch runs independently and relies only on the persisted progress.
    """
    if batches < 1:
        raise ValueError(f"batches must be positive, not {batches}")
    target = target or create_scratch_folder(spark, "batches")
    stage_scans(spark, source, target, batches)
    while run_batches(spark, target, at_most=1):
        continue
    return Table(spark, f"{target}/unload_times").read()
