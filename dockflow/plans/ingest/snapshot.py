"""Snapshots of the two source systems, which downstream jobs can read in place of the live systems."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.groups import union_all
from dockflow.plans.catalogue.records import with_supplier_ids
from dockflow.plans.mart.build import MART_TABLES
from dockflow.session import map_concurrently
from dockflow.sources.documents import OBJECT_ID, DocumentDump
from dockflow.sources.schemas import BOOKING_TABLES
from dockflow.sources.tables import Source, resolve_table_path, read_tables
from dockflow.storage.scratch import create_scratch_folder
from dockflow.storage.snapshots import write_snapshot


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Return the row count, null count and exact distinct count of each column."""
    profiles = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(column)).alias("null_count"),
            F.count_distinct(column).alias("distinct_count"),
        )
        for column in df.columns
    ]
    return df.agg(F.array(*profiles).alias("columns")).select(F.inline("columns"))


def relational_snapshot(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Copy the six booking tables into a verified snapshot, and profile its columns.

    The previous snapshot is replaced atomically across all tables.
    """
    tables = dict(zip(BOOKING_TABLES, read_tables(spark, source, *BOOKING_TABLES)))
    snapshot = write_snapshot(
        spark, target or create_scratch_folder(spark, "snapshot"), tables
    )
    return union_all(
        profile_columns(table_name, df) for table_name, df in snapshot.items()
    )


def document_snapshot(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    collections: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load the five collection exports in the ``source`` folder into a snapshot for the mart.

    ``collections`` overrides the collection name for a table. Documents are numbered in object id
    order. Returns every written document, tagged with its ``table_name``.
    """
    export_path = resolve_table_path(source, "load_verification")
    dump = DocumentDump(export_path, renumber=True, collections=collections or {})
    tables = map_concurrently(
        spark, lambda table_name: dump.load(spark, table_name), MART_TABLES
    )
    target = target or create_scratch_folder(spark, "documents")
    snapshot = write_snapshot(spark, target, dict(zip(MART_TABLES, tables)))
    snapshot["product_doc"] = with_supplier_ids(snapshot["product_doc"])
    return union_all(
        df.select(
            F.lit(table_name).alias("table_name"),
            OBJECT_ID,
            *df.drop(OBJECT_ID).columns[1:],
        )
        for table_name, df in snapshot.items()
    )
