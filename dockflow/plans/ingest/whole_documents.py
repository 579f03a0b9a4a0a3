"""Ingest collections of complete JSON documents, preserving fields not yet declared in a schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.groups import union_all
from dockflow.operators.nested_values import flatten_nested_values
from dockflow.reporting import report
from dockflow.session import map_concurrently
from dockflow.sources.collections import read_documents
from dockflow.sources.tables import Source
from dockflow.storage.scratch import materialize, create_scratch_folder
from dockflow.storage.tables import Table

UNREADABLE = "unreadable"


def store_documents(documents_df: DataFrame, target: str) -> tuple[Table, Table]:
    """Split the output of ``read_documents`` into the ``documents`` and ``quarantine`` tables."""
    spark = documents_df.sparkSession
    is_invalid = F.isnull("document")
    # Materialize so a live source is read only once and each document lands in exactly one table.
    df = materialize(documents_df.withColumn("text", F.when(is_invalid, F.col("text"))))
    valid_df = df.filter(~is_invalid).drop("text")
    invalid_df = df.filter(is_invalid).select("row_id", "text")
    quarantine_table = Table(spark, f"{target}/quarantine").replace(invalid_df)
    return Table(spark, f"{target}/documents").replace(valid_df), quarantine_table


def whole_document_import(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    collections: Sequence[str] = ("scan_export:raw_line", "product_doc:supp"),
) -> DataFrame:
    """Ingest collections of complete JSON documents and return every stored value with its path.

    Each entry in ``collections`` is a collection name, or ``table:column`` for a column of JSON
    strings, and is written to a subfolder of ``target``. A string that is not a single JSON value
    goes to that collection's quarantine table and is returned as one 'unreadable' row.
    """
    target = target or create_scratch_folder(spark, "whole-documents")
    json_columns = dict(collection.partition(":")[::2] for collection in collections)
    if not json_columns or len(json_columns) < len(collections):
        raise ValueError("collections must name one or more collections, each once")

    def import_collection(name: str) -> list[DataFrame]:
        parsed_df = read_documents(spark, source, name, json_columns[name])
        tables = store_documents(parsed_df, f"{target}/{name}")
        document_count, quarantined_count = (table.rows_written for table in tables)
        report(
            "collection",
            name=name,
            documents=document_count,
            quarantined=quarantined_count,
        )
        return [
            table.read().select(F.lit(name).alias("table_name"), "*")
            for table in tables
        ]

    documents_df, quarantined_df = map(
        union_all, zip(*map_concurrently(spark, import_collection, list(json_columns)))
    )
    unreadable_df = quarantined_df.withColumns(
        {"path": F.lit(""), "kind": F.lit(UNREADABLE)}
    )
    return union_all([flatten_nested_values(documents_df), unreadable_df.drop("text")])
