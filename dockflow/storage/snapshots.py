"""Multi-table snapshots, stored in a folder that any job can use as its source."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators.groups import checksum
from dockflow.reporting import report
from dockflow.session import map_concurrently
from dockflow.storage.outputs import OutputFolder
from dockflow.storage.scratch import observe_metrics


def _copy_and_verify(rows: DataFrame, path: str) -> int:
    """Copy rows in one source scan, verify per-column checksums and return the row count."""
    checksums = {name: checksum(name) for name in rows.columns}
    observed_df, source_metrics = observe_metrics(rows, **checksums)
    observed_df.write.parquet(path)
    target_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    target_metrics = target_df.agg(
        *(expr.alias(name) for name, expr in checksums.items())
    ).first()
    mismatched = [
        name
        for name in rows.columns
        if target_metrics[name] != source_metrics.get[name]
    ]
    if mismatched:
        raise RuntimeError(
            f"The copy at {path} differs from its source in {', '.join(mismatched)}"
        )
    return source_metrics.get["rows"]


def write_snapshot(
    spark: SparkSession, target: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Atomically replace the snapshot at ``target`` and return the stored tables."""
    snapshot = OutputFolder(spark, target)
    with snapshot.staging() as staged:
        paths = [f"{staged.path}/{name}.parquet" for name in tables]
        row_counts = map_concurrently(
            spark, _copy_and_verify, list(tables.values()), paths
        )
        snapshot.commit(staged)
    report("snapshot", location=snapshot.path, rows=dict(zip(tables, row_counts)))
    return {
        name: spark.read.schema(rows.schema).parquet(f"{snapshot.path}/{name}.parquet")
        for name, rows in tables.items()
    }
