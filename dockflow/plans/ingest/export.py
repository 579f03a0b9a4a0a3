"""Parse and validate a scan export with one JSON document per line, any of which may be malformed."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.times import parse_iso_time
from dockflow.functions.variants import (
    json_field,
    json_integer,
    json_is_not_null,
    json_type,
    json_string,
)
from dockflow.operators.parsing import with_computed_once, with_parsed_json
from dockflow.reporting import report
from dockflow.sources.schemas import COLLECTIONS, SCAN_COLUMNS, TABLES
from dockflow.sources.tables import Source, read_table
from dockflow.storage.scratch import (
    cached,
    materialize_with_metrics,
    create_scratch_folder,
)
from dockflow.storage.tables import Table

OK = "ok"

_SOURCE_FIELDS = dict(zip(SCAN_COLUMNS, COLLECTIONS["load_verification"][1]))
_INTEGER_COLUMNS = [
    name for name, dtype in TABLES["load_verification"].items() if dtype == "bigint"
]
_TIMESTAMP_COLUMNS = [name for name in SCAN_COLUMNS if name not in _INTEGER_COLUMNS]


def with_document(lines_df: DataFrame) -> DataFrame:
    """Parse ``raw_line`` into a ``document`` variant, null unless the line is a single JSON object."""
    starts_with_brace = F.col("raw_line").rlike(r"\A\s*\{")
    parsed_df = with_parsed_json(lines_df, "raw_line", "document")
    return parsed_df.withColumn(
        "document", F.when(starts_with_brace, F.col("document"))
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Add a ``verdict`` column and the seven typed scan columns, populated only for 'ok' lines.

    Failure verdicts, in order of precedence, are 'not_object', 'no_id', 'bad_number' and
    'bad_time'. Types are not coerced, so a quoted number is invalid. Supports streaming DataFrames.
    """
    field_exprs = {
        f"_{name}": json_field("document", field)
        for name, field in _SOURCE_FIELDS.items()
    }
    value_exprs = {name: json_integer(f"_{name}") for name in _INTEGER_COLUMNS}
    value_exprs |= {
        f"_{name}_text": json_string(f"_{name}") for name in _TIMESTAMP_COLUMNS
    }
    timestamp_exprs = {
        name: parse_iso_time(f"_{name}_text") for name in _TIMESTAMP_COLUMNS
    }
    typed_df = with_document(lines_df)
    for exprs in (field_exprs, value_exprs, timestamp_exprs):
        typed_df = with_computed_once(typed_df, **exprs)

    def has_parse_error(columns: list[str]) -> Column:
        return reduce(
            or_, (json_is_not_null(f"_{name}") & F.isnull(name) for name in columns)
        )

    verdict = (
        F.when(F.isnull("document"), "not_object")
        .when(~json_is_not_null("_scan_id"), "no_id")
        .when(has_parse_error(_INTEGER_COLUMNS), "bad_number")
        .when(has_parse_error(_TIMESTAMP_COLUMNS), "bad_time")
        .otherwise(OK)
    )
    scan_exprs = [
        F.when(F.col("verdict") == OK, F.col(name)).alias(name) for name in SCAN_COLUMNS
    ]
    return typed_df.withColumn("verdict", verdict).select(
        *lines_df.columns, "verdict", *scan_exprs
    )


def select_valid_scans(validated_df: DataFrame) -> DataFrame:
    """Return the scan columns and ``line_no`` of the lines that passed validation."""
    return validated_df.filter(F.col("verdict") == OK).select(*SCAN_COLUMNS, "line_no")


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw text and verdict."""
    return validated_df.filter(F.col("verdict") != OK).select(
        "line_no", "raw_line", "verdict"
    )


def scan_export_ingest(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write an export's valid scans to ``accepted`` and its invalid lines to ``quarantine``.

    Returns the verdict and parsed values of every line, read back from the two tables.
    """
    target = target or create_scratch_folder(spark, "ingest")
    accepted_table = Table(spark, f"{target}/accepted")
    quarantine_table = Table(spark, f"{target}/quarantine")
    with cached(
        validate_lines(read_table(spark, source, "scan_export"))
    ) as validated_df:
        quarantine_table.replace(rejected_lines(validated_df))
        accepted_table.replace(select_valid_scans(validated_df))
    report(
        "scan dump",
        accepted=accepted_table.rows_written,
        quarantined=quarantine_table.rows_written,
    )
    valid_df = accepted_table.read().withColumn("verdict", F.lit(OK))
    lines_df = valid_df.unionByName(quarantine_table.read(), allowMissingColumns=True)
    return lines_df.select("line_no", "verdict", *SCAN_COLUMNS)


def parse_scan_times(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Parse an export's timestamps to UTC. Malformed values become null, or raise if ``strict``."""
    timestamp_strings = {
        _SOURCE_FIELDS[name]: json_string(json_field("document", _SOURCE_FIELDS[name]))
        for name in _TIMESTAMP_COLUMNS
    }
    return (
        with_document(read_table(spark, source, "scan_export"))
        .withColumns(timestamp_strings)
        .unpivot("line_no", list(timestamp_strings), "field", "raw_text")
        .filter(F.col("raw_text").isNotNull())
        .withColumn("parsed", parse_iso_time("raw_text", strict))
    )


def scan_export_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Profile an export's top-level fields by JSON type and frequency."""
    documents_df = with_document(read_table(spark, source, "scan_export"))
    entries = F.map_entries(F.try_variant_get("document", "$", "map<string, variant>"))
    # Append a null sentinel entry to count all documents, including empty ones, in the same pass.
    entries = F.concat(entries, F.array(F.lit(None)))
    counts_df = (
        documents_df.select("line_no", F.explode(entries).alias("entry"))
        .groupBy(
            F.col("entry.key").alias("field"), json_type("entry.value").alias("kind")
        )
        .agg(F.count("*").alias("documents"), F.min("line_no").alias("first_line_no"))
    )
    total_documents = F.sum(F.when(F.isnull("field"), F.col("documents")))
    counts_df, metrics = materialize_with_metrics(counts_df, total=total_documents)
    share = F.col("documents") / F.lit(metrics["total"])
    return counts_df.filter(F.isnotnull("field")).select(
        "field", "kind", "documents", share.alias("share"), "first_line_no"
    )
