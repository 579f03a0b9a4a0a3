"""Extract a subset of loads and all their related records from both source systems."""

from collections.abc import Sequence
from datetime import date
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.groups import union_all
from dockflow.plans.catalogue.records import with_supplier_ids
from dockflow.plans.invoices.receipts import get_load_invoice_keys
from dockflow.session import map_concurrently
from dockflow.sources.schemas import DELIVERY_ID, DOCK_ID, INVOICE_ID, LOAD_ID
from dockflow.sources.selection import WantedKeys
from dockflow.sources.tables import Source, read_table
from dockflow.storage.scratch import materialize, create_scratch_folder
from dockflow.storage.snapshots import write_snapshot


def read_load_ids_in_period(
    spark: SparkSession, source: Source, start: date, end: date
) -> DataFrame:
    """Return the ``rec_load_id`` of each scan in the interval ``[start, end)``, excluding nulls."""
    scan_time, (lower, upper) = F.col("coll_date_time"), (
        F.lit(day.isoformat()) for day in (start, end)
    )
    in_period = (scan_time >= lower.cast("timestamp_ntz")) & (
        scan_time < upper.cast("timestamp_ntz")
    )
    scans_df = read_table(
        spark, source, "load_verification", narrow=lambda df: df.filter(in_period)
    )
    return scans_df.select(LOAD_ID).dropna()


class _LoadExtractor:
    """Follows foreign keys from the selected loads, reading only referenced rows from the source."""

    def __init__(self, spark: SparkSession, source: Source, loads: DataFrame) -> None:
        self._spark = spark
        self._source = source
        self._loads = WantedKeys(loads.toDF(LOAD_ID))

    def _read(self, table_name: str, wanted: WantedKeys | DataFrame) -> DataFrame:
        wanted = WantedKeys(wanted) if isinstance(wanted, DataFrame) else wanted
        return wanted.read(self._spark, self._source, table_name)

    def counted(self) -> dict[str, DataFrame]:
        """Extract the scans and their master data. Id matching is null-safe, as in the mart."""
        scans_df = materialize(self._read("load_verification", self._loads))
        products_df = self._read("product_doc", scans_df.select("prod_id"))
        empty_suppliers_df = read_table(
            self._spark, self._source, "supplier_doc", narrow=lambda df: df.limit(0)
        )
        product_suppliers_df = with_supplier_ids(
            products_df, dict(empty_suppliers_df.dtypes)["supp_id"]
        )
        supplier_ids_df = product_suppliers_df.select(
            F.explode("supplier_ids").alias("supp_id")
        )
        return {
            "load_verification": scans_df,
            "product_doc": products_df,
            "business_unit": self._read(
                "business_unit", scans_df.select("bus_un").toDF("bus_un_id")
            ),
            "supplier_doc": self._read("supplier_doc", supplier_ids_df),
        }

    def booked(self) -> dict[str, DataFrame]:
        """Extract the receipts and the deliveries linked by invoice key, each with all its invoices."""
        receipts_df = self._read("inv_received_load", self._loads)
        invoices_df = self._read(
            "nota_fiscal",
            get_load_invoice_keys(receipts_df).select("nf_key").toDF("chave"),
        )
        links_df = self._read(
            "entrega_nota_fiscal", invoices_df.select("id").toDF(INVOICE_ID)
        )
        deliveries_df = self._read(
            "entrega", links_df.select(DELIVERY_ID).dropna().toDF("id")
        )
        delivery_ids = WantedKeys(deliveries_df.select("id").toDF(DELIVERY_ID))
        delivery_invoices_df = self._read("entrega_nota_fiscal", delivery_ids)
        invoice_ids = WantedKeys(delivery_invoices_df.select(INVOICE_ID).dropna())
        return {
            "inv_received_load": receipts_df,
            "entrega": deliveries_df,
            "entrega_nota_fiscal": delivery_invoices_df,
            "entrega_pedido": self._read("entrega_pedido", delivery_ids),
            "doca_atributo": self._read("doca_atributo", deliveries_df.select(DOCK_ID)),
            "nota_fiscal": self._read(
                "nota_fiscal",
                delivery_invoices_df.select(INVOICE_ID).dropna().toDF("id"),
            ),
            "nota_fiscal_item": self._read("nota_fiscal_item", invoice_ids),
        }


def extract_loads(
    spark: SparkSession, source: Source, loads: DataFrame
) -> dict[str, DataFrame]:
    """Return the mart and manifest inputs by table name, given a single-column DataFrame of load ids."""
    extractor = _LoadExtractor(spark, source, loads.dropna())
    scan_tables, booking_tables = map_concurrently(
        spark, call, [extractor.counted, extractor.booked]
    )
    return scan_tables | booking_tables


def period_load_extract(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    start: date = date(2024, 3, 1),
    end: date = date(2024, 4, 1),
    loads: Sequence[str] = (),
) -> DataFrame:
    """Snapshot the loads scanned in a period, or the given ``loads``, as a standalone source.

    ``start`` is inclusive and ``end`` is exclusive. Running the mart and the manifest on the extract
    yields exactly the rows of a full run for those loads and their deliveries. Returns row counts
    for each written table, grouped by its first column.
    """
    if loads:
        load_ids_df = spark.createDataFrame(
            [(str(load_id),) for load_id in loads], f"{LOAD_ID} string"
        )
    else:
        load_ids_df = read_load_ids_in_period(spark, source, start, end)
    target = target or create_scratch_folder(spark, "extract")
    snapshot = write_snapshot(spark, target, extract_loads(spark, source, load_ids_df))
    id_types = {df.dtypes[0][1] for df in snapshot.values()}
    common_type = "string" if "string" in id_types else "bigint"
    ids_df = union_all(
        df.select(
            F.lit(table_name).alias("table_name"),
            df[0].cast(common_type).alias("first_id"),
        )
        for table_name, df in snapshot.items()
    )
    return ids_df.groupBy("table_name", "first_id").agg(F.count("*").alias("row_count"))
