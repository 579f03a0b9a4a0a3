"""Republish the manifest and report changed deliveries to downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.groups import union_all
from dockflow.plans.deliveries.manifest import (
    HEADERS,
    MANIFEST_TABLES,
    build_manifest,
    publish_manifest,
)
from dockflow.reporting import report
from dockflow.sources.csv_files import read_csv
from dockflow.sources.schemas import DELIVERY_ID, to_ddl
from dockflow.sources.tables import Source, read_tables
from dockflow.storage.outputs import OutputFolder
from dockflow.storage.scratch import create_scratch_folder
from dockflow.storage.tables import Table

_RAW_MANIFEST_SCHEMA = to_ddl(dict.fromkeys(HEADERS.values(), "string"))


def read_manifest_digests(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest at ``path`` and count rows (``times``) per delivery and row ``digest``."""
    exists = OutputFolder(spark, path).exists
    raw_df = (
        read_csv(spark, path, _RAW_MANIFEST_SCHEMA)
        if exists
        else spark.createDataFrame([], _RAW_MANIFEST_SCHEMA)
    )
    digest = F.unhex(F.md5(F.to_json(F.array(*HEADERS)))).alias("digest")
    return (
        raw_df.toDF(*HEADERS)
        .groupBy(DELIVERY_ID, digest)
        .agg(F.count("*").alias("times"))
    )


def diff_records(before: DataFrame, after: DataFrame) -> DataFrame:
    """Summarize the multiset difference per delivery of two :func:`read_manifest_digests` results."""
    snapshots = [
        before.withColumnRenamed("times", "old"),
        after.withColumnRenamed("times", "new"),
    ]
    old_count, new_count = F.col("old"), F.col("new")
    change_type = (
        F.when(F.col("rows_before") == 0, "added")
        .when(F.col("rows_after") == 0, "removed")
        .when(F.col("rows_removed") + F.col("rows_added") == 0, "unchanged")
        .otherwise("changed")
    )
    return (
        union_all(snapshots)
        .groupBy(DELIVERY_ID, "digest")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in ("old", "new")))
        .groupBy(DELIVERY_ID)
        .agg(
            F.sum(old_count).alias("rows_before"),
            F.sum(new_count).alias("rows_after"),
            F.sum(old_count - F.least(old_count, new_count)).alias("rows_removed"),
            F.sum(new_count - F.least(old_count, new_count)).alias("rows_added"),
        )
        .withColumn("change", change_type)
    )


def republish_manifest(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    changes: str | None = None,
) -> DataFrame:
    """Overwrite the published manifest and store a per-delivery diff against the previous version.

    Both versions are read from the published files. The diff is written to ``changes``, which
    defaults to ``<target>-changes``. The previous digests are saved before the overwrite, so if a
    run fails after publishing, the retry still compares against them.
    """
    manifest = build_manifest(*read_tables(spark, source, *MANIFEST_TABLES))
    target = str(
        target or f"{create_scratch_folder(spark, 'republished')}/manifest"
    ).rstrip("/")
    diff_table = Table(spark, changes or f"{target}-changes")
    baseline_table = Table(spark, f"{diff_table.path}/_previous")
    if baseline_table.version == diff_table.notes.get("compared_with", 0):
        baseline_table.replace(read_manifest_digests(spark, target))
    publish_manifest(manifest, target)
    diff = diff_records(baseline_table.read(), read_manifest_digests(spark, target))
    typed_diff = diff.withColumn(
        DELIVERY_ID, F.col(DELIVERY_ID).cast(manifest.schema[DELIVERY_ID].dataType)
    )
    diff_table.replace(typed_diff, {"compared_with": baseline_table.version})
    report(
        "manifest changes", deliveries=diff_table.rows_written, location=diff_table.path
    )
    return diff_table.read()
