"""Master data lookups. When an id has multiple records, the highest ``doc_id`` is current."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.arrays import null_to_empty_array, collect_sorted_structs
from dockflow.functions.variants import last_json_field
from dockflow.operators.groups import latest
from dockflow.operators.joins import lookup
from dockflow.operators.parsing import with_parsed_json
from dockflow.sources.tables import Source, read_table, read_tables
from dockflow.storage.scratch import create_scratch_folder
from dockflow.storage.upserts import UpsertTable


def get_latest_records(records: DataFrame, key: str) -> DataFrame:
    """Return the latest record per key, even if an earlier one is more complete.

    Null keys are treated as a single group.
    """
    return latest(records, [key], "doc_id")


def supplier_names(suppliers: DataFrame) -> DataFrame:
    """Return the current ``supplier_name`` for each ``supp_id``."""
    name = F.col("supp_leg_ent_name").alias("supplier_name")
    return get_latest_records(suppliers, "supp_id").select("supp_id", name)


def get_client_names(clients: DataFrame) -> DataFrame:
    """Return the current ``client_name`` for each ``bus_un``."""
    latest_clients = get_latest_records(clients, "bus_un_id")
    return latest_clients.select("bus_un_id", "bus_un_leg_ent_name").toDF(
        "bus_un", "client_name"
    )


def get_product_families(products: DataFrame) -> DataFrame:
    """Return the current ``family_name`` for each ``prod_id``."""
    records = products.select("doc_id", "prod_id", "family_name")
    return get_latest_records(records, "prod_id").drop("doc_id")


def with_family(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product's current ``family_name``; null for a null or unknown ``prod_id``."""
    return lookup(df, get_product_families(products), "prod_id")


def with_supplier_ids(products: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Replace the JSON string ``supp`` with a ``supplier_ids`` array, keeping order and duplicates.

    An element is included if its top-level ``suppId`` is an integer, an explicit null or, when
    ``id_type`` is 'string', a string. Input that is not a JSON array yields an empty array.
    """
    allowed_types = ["BIGINT", "VOID", id_type.upper()]
    elements = F.try_variant_get("_supp", "$", "array<variant>")
    fields = F.transform(elements, lambda element: last_json_field(element, "suppId"))
    valid_fields = F.filter(
        fields, lambda field: F.schema_of_variant(field).isin(allowed_types)
    )
    ids = F.transform(valid_fields, lambda field: field.cast(id_type))
    parsed = with_parsed_json(products, "supp", "_supp", number_repeated_keys=True)
    return parsed.withColumn("supplier_ids", null_to_empty_array(ids)).drop(
        "supp", "_supp"
    )


def with_supplier_names(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Replace ``supp`` with ``supplier_ids`` and the ``supplier_names`` of the matched ids.

    Names follow the order of the ids. A matched supplier with no name yields a null element.
    """
    product_columns = [name for name in products.columns if name != "supp"]
    exploded = with_supplier_ids(products, dict(suppliers.dtypes)["supp_id"]).select(
        *product_columns, F.posexplode_outer("supplier_ids").alias("place", "supp_id")
    )
    supplier_lookup = supplier_names(suppliers).withColumn("is_known", F.lit(True))
    joined = lookup(exploded, supplier_lookup, "supp_id", match_nulls=True)
    supplier_structs = collect_sorted_structs(
        "place",
        "supp_id",
        "supplier_name",
        "is_known",
        where=F.col("place").isNotNull(),
    )
    aggregated = joined.groupBy(*product_columns).agg(supplier_structs.alias("listed"))
    return aggregated.select(
        *product_columns,
        F.col("listed.supp_id").alias("supplier_ids"),
        F.filter("listed", lambda x: x["is_known"])["supplier_name"].alias(
            "supplier_names"
        ),
    )


def upsert_suppliers(table: UpsertTable, records: DataFrame) -> None:
    """Upsert supplier records in any order; an older record never overwrites a newer one."""
    table.upsert(
        records.select("supp_id", "doc_id", "supp_leg_ent_name"), newest_by="doc_id"
    )


def supplier_directory(
    spark: SparkSession, source: Source, target: str | None = None, *, batches: int = 2
) -> DataFrame:
    """Maintain a table of each supplier's current name by upserting records in batches."""
    records = read_table(spark, source, "supplier_doc")
    table = UpsertTable(
        spark, target or create_scratch_folder(spark, "suppliers"), ["supp_id"]
    )
    batch_no = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    for batch in range(batches):
        upsert_suppliers(table, records.filter(batch_no == batch))
    return table.read()


def product_supplier_names(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the supplier ids nested in every product record and resolve them to names."""
    products, suppliers = read_tables(spark, source, "product_doc", "supplier_doc")
    return with_supplier_names(products.drop("family_name"), suppliers)
