"""Convert inputs with source-specific schemas into the tables that downstream jobs read."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.groups import union_all
from dockflow.operators.ordered import with_running_aggregates
from dockflow.plans.scans.durations import with_gaps
from dockflow.session import map_concurrently
from dockflow.sources.csv_files import CsvFeed
from dockflow.sources.schemas import (
    CARGO_TYPE,
    DOCK_ID,
    FEATURE,
    INVOICE_ID,
    LOAD_ID,
    SCAN_COLUMNS,
    TABLES,
    VEHICLE_TYPE,
)
from dockflow.sources.tables import Source, resolve_table_path, read_scans, read_table
from dockflow.storage.scratch import create_scratch_folder
from dockflow.storage.snapshots import write_snapshot
from dockflow.storage.tables import Table

# Source tables in the booking database: one per dock attribute, plus the invoice line items.
DOCK_TABLES = {
    f"doca_{attribute}": attribute for attribute in (VEHICLE_TYPE, CARGO_TYPE, FEATURE)
}
ITEM_TABLE = "item"
ITEM_COLUMNS = dict(list(TABLES["nota_fiscal_item"].items())[1:])


def _read_with_row_numbers(
    spark: SparkSession,
    source: Source,
    table_name: str,
    schema: Mapping[str, str],
    order: str | None,
) -> DataFrame:
    """Read a table and add a zero-based row ``number``, sorted by ``order``, then by content hash."""
    df = read_table(
        spark, source, table_name, {**({order: None} if order else {}), **schema}
    )
    df = df.withColumn("content", F.md5(F.to_json(F.struct(*schema))))
    sort_columns = [order, "content"] if order else ["content"]
    return with_running_aggregates(df, [], sort_columns, sums={"number": F.lit(1)})


def import_booking_layout(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    tables: Mapping[str, str] | None = None,
    order_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Union the three dock tables, assign item ids, and write both results for the manifest.

    For any of ``doca_tipo_veiculo``, ``doca_tipo_carga``, ``doca_caracteristica`` and ``item``,
    ``tables`` can override the table name and ``order_columns`` can set a sort column. Without a
    sort column the order is arbitrary but deterministic. Returns the written rows with their
    ``position`` within each source table and dock or invoice.
    """

    def read_with_ids(table_name: str) -> DataFrame:
        source_name = (tables or {}).get(table_name, table_name)
        order = (order_columns or {}).get(table_name)
        if table_name == ITEM_TABLE:
            items_df = _read_with_row_numbers(
                spark, source, source_name, ITEM_COLUMNS, order
            )
            return items_df.select(F.col("number").alias("item_id"), *ITEM_COLUMNS)
        attribute = DOCK_TABLES[table_name]
        row_id = F.col("number") * len(DOCK_TABLES) + list(DOCK_TABLES).index(
            table_name
        )
        df = _read_with_row_numbers(
            spark, source, source_name, {DOCK_ID: "bigint", attribute: "string"}, order
        )
        return df.select(row_id, DOCK_ID, F.lit(attribute), attribute).toDF(
            *TABLES["doca_atributo"]
        )

    *dock_attributes, items_df = map_concurrently(
        spark, read_with_ids, [*DOCK_TABLES, ITEM_TABLE]
    )
    dock_attributes, items_df = write_snapshot(
        spark,
        target or create_scratch_folder(spark, "booking-layout"),
        {"doca_atributo": union_all(dock_attributes), "nota_fiscal_item": items_df},
    ).values()
    source_table = F.coalesce(F.concat(F.lit("doca_"), "atributo"), F.lit(ITEM_TABLE))
    df = union_all([dock_attributes, items_df.withColumnRenamed("item_id", "row_id")])
    df = df.withColumn("source_table", source_table)
    ranked_df = with_running_aggregates(
        df, ["source_table", DOCK_ID, INVOICE_ID], ["row_id"], sums={"n": F.lit(1)}
    )
    position = (F.col("n") + 1).alias("position")
    return ranked_df.select("source_table", DOCK_ID, "valor", *ITEM_COLUMNS, position)


def import_scan_feed(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    time_format: str | None = None,
) -> DataFrame:
    """Ingest scans from the CSV file or folder ``source``, adding unload times in ``seconds``.

    Load, product and client ids remain strings. Timestamps are parsed as ISO 8601, or with the
    Spark pattern ``time_format``; a malformed timestamp fails the job.
    """
    scans_df = read_scans(
        spark, CsvFeed(resolve_table_path(source, "load_verification"), time_format)
    )
    durations_df = union_all([with_gaps(scans_df), scans_df.filter(F.isnull(LOAD_ID))])
    table = Table(spark, target or create_scratch_folder(spark, "scan-feed"))
    return table.replace(durations_df.select(*SCAN_COLUMNS, "seconds")).read()
