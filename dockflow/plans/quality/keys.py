"""Referential integrity checks and invoice key validation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.invoice_keys import key_problem
from dockflow.operators.groups import union_all
from dockflow.operators.parsing import with_computed_once
from dockflow.sources.tables import Source, read_table

# Maps each foreign key column to the parent column it references.
FOREIGN_KEYS = {
    "load_verification.prod_id": "product_doc.prod_id",
    "load_verification.bus_un": "business_unit.bus_un_id",
    "inv_received_load.rec_load_id": "load_verification.rec_load_id",
    "entrega.doca_id": "doca_atributo.doca_id",
    "entrega_nota_fiscal.entrega_id": "entrega.id",
    "entrega_pedido.entrega_id": "entrega.id",
    "entrega_nota_fiscal.nota_fiscal_id": "nota_fiscal.id",
    "nota_fiscal_item.nota_fiscal_id": "nota_fiscal.id",
}
# Maps each table that holds invoice keys to its row id and key columns.
KEY_COLUMNS = {
    "nota_fiscal": ("id", "chave"),
    "inv_received_load": ("doc_id", "nf_key"),
}


def reference_integrity(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and orphaned ids per foreign key, which other jobs drop or leave empty.

    The child and parent columns of all foreign keys are unioned and aggregated by value, which
    avoids joins.
    """
    table_names = {
        ref.partition(".")[0] for pair in FOREIGN_KEYS.items() for ref in pair
    }
    tables = {name: read_table(spark, source, name) for name in table_names}

    def select_key_values(index: int, ref: str, is_child: bool) -> DataFrame:
        table, column = ref.split(".")
        tagged = tables[table].select(F.lit(index), column, F.lit(is_child))
        return tagged.toDF("index", "value", "is_child")

    # Placeholder rows do not affect the counts, but ensure that empty tables get a result row.
    placeholders = spark.range(len(FOREIGN_KEYS), numPartitions=1).toDF("index")
    key_dfs = [placeholders]
    for index, (child, parent) in enumerate(FOREIGN_KEYS.items()):
        key_dfs += [
            select_key_values(index, child, True),
            select_key_values(index, parent, False),
        ]
    value_counts = (
        union_all(key_dfs)
        .groupBy("index", "value")
        .agg(
            F.count_if("is_child").alias("rows"),
            F.bool_and("is_child").alias("is_unmatched"),
        )
    )

    def count_rows_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("rows"))))

    is_orphan = F.col("value").isNotNull() & F.col("is_unmatched")
    child = F.get(F.lit(list(FOREIGN_KEYS)), F.col("index").cast("int"))
    return value_counts.groupBy(child.alias("child")).agg(
        F.sum("rows").alias("child_rows"),
        count_rows_where(F.col("value").isNull()).alias("null_rows"),
        count_rows_where(is_orphan).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_ids"),
    )


def validate_invoice_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return every row's ``nf_key`` from both systems, with its ``problem`` (null if valid)."""
    keys = union_all(
        read_table(spark, source, table)
        .select(F.lit(table), *columns)
        .toDF("source_table", "row_id", "nf_key")
        for table, columns in KEY_COLUMNS.items()
    )
    return with_computed_once(keys, problem=key_problem("nf_key"))


def invoice_key_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Find invoice keys in both systems that are missing, malformed or fail the check digit."""
    return validate_invoice_keys(spark, source).filter(F.isnotnull("problem"))
