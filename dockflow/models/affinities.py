"""Market basket analysis of product families that are frequently received together."""

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators.itemsets import frequent_itemsets
from dockflow.plans.catalogue.records import with_family
from dockflow.sources.schemas import LOAD_ID
from dockflow.sources.tables import Source, read_tables


def co_received_families(
    spark: SparkSession,
    source: Source,
    *,
    min_support: float = 0.01,
    min_loads: int = 2
) -> DataFrame:
    """Find pairs and triples of families that often share a load, to store them close together."""
    scans, products = read_tables(spark, source, "load_verification", "product_doc")
    load_families = with_family(scans, products).select(LOAD_ID, "family_name")
    itemsets = frequent_itemsets(load_families, min_support, min_loads, max_size=3)
    return itemsets.withColumnsRenamed({"items": "families", "baskets": "loads"})
