"""Master data checks for duplicate ids and duplicate supplier names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.arrays import collect_sorted_structs
from dockflow.functions.text import canonical_spelling, is_non_empty
from dockflow.operators.groups import union_all
from dockflow.operators.joins import lookup
from dockflow.plans.catalogue.records import supplier_names
from dockflow.sources.tables import Source, read_scans, read_table
from dockflow.storage.scratch import materialize

# Maps each entity to its (table, id column, name column).
ENTITIES = {
    "product": ("product_doc", "prod_id", "family_name"),
    "client": ("business_unit", "bus_un_id", "bus_un_leg_ent_name"),
    "supplier": ("supplier_doc", "supp_id", "supp_leg_ent_name"),
}


def master_data_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """List product, client and supplier ids with multiple records, and count the affected scans.

    Duplicate ids cause join fan-out in the mart or overwrite names. Scans have no supplier id, so
    the scan count is null for suppliers.
    """
    keys = ["entity", "entity_id"]
    records = union_all(
        read_table(spark, source, table)
        .select(F.lit(entity), id_column, "doc_id", name_column)
        .toDF(*keys, "doc_id", "name")
        for entity, (table, id_column, name_column) in ENTITIES.items()
    )
    names = collect_sorted_structs("doc_id", "name")["name"]
    conflicts = (
        records.groupBy(*keys)
        .agg(F.count("*").alias("records"), names.alias("names"))
        .filter(F.col("records") > 1)
        .withColumn("names_differ", F.size(F.array_distinct("names")) > 1)
    )
    scans_per_entity = (
        read_scans(spark, source)
        .select(F.col("prod_id").alias("product"), F.col("bus_un").alias("client"))
        .unpivot([], ["product", "client"], *keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("scans"))
    )
    scans = F.when(F.col("entity") != "supplier", F.zeroifnull("scans"))
    return lookup(conflicts, scans_per_entity, keys, match_nulls=True).withColumn(
        "scans", scans
    )


def supplier_name_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Find suppliers whose current names differ only in case, whitespace or Unicode form."""
    suppliers = read_table(spark, source, "supplier_doc").filter(
        F.col("supp_id").isNotNull()
    )
    normalized = materialize(
        supplier_names(suppliers).withColumn(
            "spelling", canonical_spelling("supplier_name")
        )
    )
    duplicate_names = (
        normalized.filter(is_non_empty("spelling"))
        .groupBy("spelling")
        .agg(F.min("supp_id").alias("lowest_supp_id"), F.count("*").alias("suppliers"))
        .filter(F.col("suppliers") > 1)
    )
    return lookup(normalized, duplicate_names, "spelling", "inner").drop("spelling")
