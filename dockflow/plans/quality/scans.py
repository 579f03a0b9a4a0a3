"""Validate scans and quarantine those that the mart would drop or that would distort it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.groups import checksum, union_all
from dockflow.operators.joins import lookup
from dockflow.reporting import report
from dockflow.sources.schemas import LOAD_ID, SCAN_VALUE_COLUMNS
from dockflow.sources.tables import Source, read_tables
from dockflow.storage.scratch import materialize, create_scratch_folder
from dockflow.storage.tables import Table


def _validation_rules() -> dict[str, Column]:
    """Map each rule name to its violation condition, in reporting order."""
    return {
        "no_load": F.isnull(LOAD_ID),
        "no_time": F.isnull("coll_date_time"),
        "before_creation": F.col("coll_date_time") < F.col("load_cr_date_time"),
        "bad_quantity": F.zeroifnull("qtt_chek") <= 0,
        "unknown_product": F.isnull("known_prod_id"),
        "unknown_client": F.isnull("known_bus_un"),
        "repeat": F.isnull("original_id"),
    }


def with_rule_violations(
    scans: DataFrame, products: DataFrame, clients: DataFrame
) -> DataFrame:
    """Add ``problems``, the names of all rules that a scan violates."""
    originals = scans.groupBy(*SCAN_VALUE_COLUMNS).agg(
        F.min("scan_id").alias("original_id")
    )
    enriched = scans.join(
        originals.select("original_id"), F.expr("scan_id = original_id"), "left"
    )
    reference_ids = {
        "prod_id": products.select("prod_id"),
        "bus_un": clients.select("bus_un_id"),
    }
    for key, ids in reference_ids.items():
        known_ids = ids.toDF(key).distinct().withColumn(f"known_{key}", F.lit(True))
        enriched = lookup(enriched, known_ids, key)
    violations = F.array(
        *(F.when(rule, name) for name, rule in _validation_rules().items())
    )
    return enriched.select(
        *scans.columns, F.array_compact(violations).alias("problems")
    )


def validate_split(scans: DataFrame, *splits: DataFrame) -> None:
    """Raise unless the splits together contain each scan exactly once, by count and id checksum."""
    metrics = [F.count("*"), checksum("scan_id")]
    before, after = (df.agg(*metrics).first() for df in (scans, union_all(splits)))
    if before != after:
        raise RuntimeError(
            f"Scans were lost, doubled or invented: {before[0]} in, {after[0]} out"
        )


def scan_validation(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Split scans into the ``clean`` and ``quarantine`` tables, and return the quarantined rows."""
    scans, products, clients = read_tables(
        spark, source, "load_verification", "product_doc", "business_unit"
    )
    target = target or create_scratch_folder(spark, "validation")
    clean = Table(spark, f"{target}/clean")
    quarantine = Table(spark, f"{target}/quarantine")
    is_clean = F.size("problems") == 0
    validated = materialize(with_rule_violations(scans, products, clients))
    quarantine.replace(validated.filter(~is_clean))
    clean.replace(validated.filter(is_clean).drop("problems"))
    validate_split(scans, clean.read(), quarantine.read())
    report(
        "scan validation", clean=clean.rows_written, quarantined=quarantine.rows_written
    )
    return quarantine.read().select("scan_id", LOAD_ID, "problems")
