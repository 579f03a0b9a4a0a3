"""Copy large tables by key range so that an interrupted copy can resume."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.groups import union_all
from dockflow.reporting import report
from dockflow.session import map_concurrently
from dockflow.sources.database import Database, RangedRelation
from dockflow.sources.ranges import RangedSource, RangedFrame
from dockflow.sources.schemas import LOAD_ID
from dockflow.sources.tables import Source, resolve_table_source, load_table
from dockflow.storage.files import Folder
from dockflow.storage.outputs import OutputFolder
from dockflow.storage.scratch import create_scratch_folder
from dockflow.storage.tables import PartitionedTable

RANGE_KEYS = {
    "nota_fiscal": "chave",
    "nota_fiscal_item": "valor_embalagem",
    "load_verification": LOAD_ID,
}


def _open_ranged_source(
    spark: SparkSession, source: Source, table_name: str
) -> RangedSource:
    connector = resolve_table_source(source, table_name)
    if isinstance(connector, Database):
        return RangedRelation(spark, connector, table_name)
    return RangedFrame(load_table(spark, source, table_name))


def _open_copy_table(spark: SparkSession, path: str) -> PartitionedTable:
    target_table = PartitionedTable(spark, path, "range_no")
    if not target_table.exists and Folder(spark, path).data_files():
        raise FileExistsError(f"{path} holds a table that was not written by dockflow")
    return target_table


def copy_ranges(
    source_table: RangedSource,
    target_table: PartitionedTable,
    predicates: list[str],
    run_id: int,
    at_once: int,
) -> None:
    """Copy the ranges still pending for ``run_id``. A run's first batch overwrites any earlier copy."""
    finished = (
        target_table.notes["finished"]
        if target_table.notes.get("run") == run_id
        else []
    )
    pending = [
        range_no for range_no in range(len(predicates)) if range_no not in finished
    ]
    for offset in range(0, len(pending), at_once):
        batch = pending[offset : offset + at_once]
        write, finished = target_table.append if finished else target_table.replace, [
            *finished,
            *batch,
        ]
        batch_df = source_table.fetch(
            {range_no: predicates[range_no] for range_no in batch}
        )
        write(batch_df, {"run": run_id, "conditions": predicates, "finished": finished})
        report(
            "ranges copied",
            location=target_table.path,
            ranges=batch,
            rows=target_table.rows_written,
        )


def _compute_range_stats(table_name: str, key_column: str, df: DataFrame) -> DataFrame:
    by_range = df.groupBy(F.lit(table_name).alias("table_name"), "range_no")
    return by_range.agg(
        F.min(f"`{key_column}`").cast("string").alias("lowest_key"),
        F.max(f"`{key_column}`").cast("string").alias("highest_key"),
        F.count("*").alias("row_count"),
    )


def ranged_table_extract(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    keys: Mapping[str, str] | None = None,
    ranges: int = 16,
    at_once: int = 9,
) -> DataFrame:
    """Copy full tables in balanced key ranges and return per-range statistics of the copies.

    ``keys`` maps each table to a column of any sortable type; by default the invoices, line items
    and scans are copied. Null keys go to range 0, and equal keys share a range. Each table is
    written to ``<table>.parquet``, partitioned by ``range_no``, so ``target`` is a valid source.

    The range predicates are first saved to ``_plan``. Each batch of ``at_once`` ranges is fetched in
    parallel and committed together. An interrupted run resumes from its saved plan; rerunning a
    completed one starts from scratch.
    """
    if ranges < 1 or at_once < 1:
        raise ValueError("ranges and at_once must be positive")
    target, keys = target or create_scratch_folder(spark, "ranges"), dict(
        keys or RANGE_KEYS
    )
    source_tables = {name: _open_ranged_source(spark, source, name) for name in keys}
    target_tables = {
        name: _open_copy_table(spark, f"{target}/{name}.parquet") for name in keys
    }
    plan = OutputFolder(spark, f"{target}/_plan")
    if plan.notes.get("status") != "started" or plan.notes["keys"] != keys:
        predicates = {
            name: source_tables[name].conditions(key, ranges)
            for name, key in keys.items()
        }
        run_metadata = {"run": plan.version + 1, "keys": keys, "conditions": predicates}
        plan.commit(notes={**run_metadata, "status": "started"})

    def copy_table(name: str) -> DataFrame:
        predicates = plan.notes["conditions"][name]
        copy_ranges(
            source_tables[name],
            target_tables[name],
            predicates,
            plan.notes["run"],
            at_once,
        )
        return _compute_range_stats(name, keys[name], target_tables[name].read())

    range_stats = map_concurrently(spark, copy_table, list(keys))
    plan.commit(notes={"status": "finished"})
    return union_all(range_stats)
