"""Validation and deduplication of scans during streaming ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.plans.ingest.export import (
    select_valid_scans,
    validate_lines,
    rejected_lines,
)
from dockflow.sources.schemas import SCAN_VALUE_COLUMNS
from dockflow.sources.tables import Source
from dockflow.streaming.distinct import deduplicate_stream
from dockflow.streaming.runs import StreamRun


def get_latest_scan_versions(valid_scans: DataFrame) -> DataFrame:
    """Return each scan's latest version by line number, with its count of valid versions."""
    latest_version = F.max_by(F.struct(*SCAN_VALUE_COLUMNS, "line_no"), "line_no")
    scans = valid_scans.groupBy("scan_id").agg(
        latest_version.alias("newest"), F.count("*").alias("versions")
    )
    return scans.select("scan_id", "newest.*", "versions")


def stream_scan_dedup(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Deduplicate and store streamed scans, no matter how late a scanner resends them."""
    run = StreamRun(spark, source, target)
    distinct_scans = deduplicate_stream(
        run.stream("load_verification"), SCAN_VALUE_COLUMNS
    )
    return run.finish(run.append("distinct_scans", distinct_scans))


def stream_export_upsert(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert each scan's latest valid version from streamed JSON lines; quarantine invalid ones."""
    run = StreamRun(spark, source, target)
    validated_lines = validate_lines(run.stream("scan_export"))
    run.append("rejected_lines", rejected_lines(validated_lines))
    scans = get_latest_scan_versions(select_valid_scans(validated_lines))
    return run.finish(run.upsert("latest_scans", scans, ["scan_id"]))
