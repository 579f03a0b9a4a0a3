"""Unload times per product, product family and supplier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.times import to_seconds
from dockflow.operators.joins import lookup, semi_join
from dockflow.operators.ordered import with_running_aggregates
from dockflow.operators.quantiles import describe
from dockflow.plans.catalogue.records import (
    get_latest_records,
    supplier_names,
    with_family,
    with_supplier_ids,
)
from dockflow.plans.scans.durations import read_gaps, total_micros
from dockflow.sources.schemas import LOAD_ID
from dockflow.sources.tables import Source, read_table, read_tables
from dockflow.storage.scratch import materialize

FAMILY = "family_name"


def read_family_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Read one row per gap between timed scans, with the product's current family."""
    return with_family(
        read_gaps(spark, source), read_table(spark, source, "product_doc")
    )


def family_unload_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute handling benchmarks per product family: mean, median, p90 and seconds per unit."""
    has_quantity = F.col("qtt_chek") > 0
    sum_exprs = {
        "units": F.when(has_quantity, F.col("qtt_chek").cast("double")),
        "counted_seconds": F.when(has_quantity, F.col("seconds")),
    }
    quantiles = {"median_seconds": 0.5, "p90_seconds": 0.9}
    return describe(
        read_family_gaps(spark, source), [FAMILY], "seconds", quantiles, sum_exprs
    ).select(
        FAMILY,
        F.col("count").alias("gaps"),
        F.col("mean").alias("mean_seconds"),
        *quantiles,
        (F.col("counted_seconds") / F.col("units")).alias("seconds_per_unit"),
    )


def duration_outliers(
    spark: SparkSession, source: Source, *, reach: float = 1.5
) -> DataFrame:
    """Return gaps more than ``reach`` interquartile ranges above their family's third quartile."""
    gaps = materialize(
        read_family_gaps(spark, source).select(
            "scan_id", LOAD_ID, "prod_id", FAMILY, "seconds"
        )
    )
    threshold = F.col("q3") + reach * (F.col("q3") - F.col("q1"))
    quartiles = describe(gaps, [FAMILY], "seconds", {"q1": 0.25, "q3": 0.75})
    # Materialize so Spark sees the thresholds are small enough to broadcast, avoiding a shuffle.
    thresholds = materialize(quartiles.select(FAMILY, threshold.alias("limit_seconds")))
    joined = lookup(gaps, thresholds, FAMILY, "inner", match_nulls=True)
    return joined.filter(F.col("seconds") > F.col("limit_seconds"))


def product_time_pareto(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all products by total unload time, descending, with their cumulative share of it."""
    totals = materialize(
        read_gaps(spark, source)
        .filter(F.col("prod_id").isNotNull())
        .groupBy("prod_id")
        .agg(F.count("*").alias("gaps"), total_micros().alias("micros"))
    )
    micros = F.col("micros")
    ranked = with_running_aggregates(
        totals.withColumn("swiftness", -micros),
        [],
        ["swiftness", "prod_id"],
        sums={"products_ahead": F.lit(1), "micros_ahead": micros},
        totals={"all_micros": micros},
    )
    cumulative_share = F.try_divide(
        to_seconds(F.col("micros_ahead") + micros), to_seconds("all_micros")
    )
    return ranked.select(
        "prod_id",
        "gaps",
        to_seconds(micros).alias("total_seconds"),
        (F.col("products_ahead") + 1).alias("position"),
        cumulative_share.alias("cumulative_share"),
    )


def supplier_unload_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute unload time to the known suppliers in each product's current record.

    ``total_seconds`` counts a gap in full for each supplier; ``shared_seconds`` splits it evenly.
    """
    products, suppliers = read_tables(spark, source, "product_doc", "supplier_doc")
    supplier_refs = with_supplier_ids(get_latest_records(products, "prod_id")).select(
        "prod_id", F.explode(F.array_distinct("supplier_ids")).alias("supp_id")
    )
    product_suppliers = materialize(semi_join(supplier_refs, suppliers, "supp_id"))
    per_product_load = materialize(
        read_gaps(spark, source)
        .groupBy("prod_id", LOAD_ID)
        .agg(F.count("*").alias("gaps"), F.sum("gap_micros").alias("gap_micros"))
    )
    per_product = (
        per_product_load.groupBy("prod_id")
        .agg(F.sum("gaps").alias("gaps"), total_micros().alias("micros"))
        .join(
            product_suppliers.groupBy("prod_id").agg(F.count("*").alias("suppliers")),
            "prod_id",
        )
    )
    totals = (
        lookup(product_suppliers, per_product, "prod_id", "inner")
        .groupBy("supp_id")
        .agg(
            F.sum("gaps").alias("gaps"),
            F.count("*").alias("products"),
            to_seconds(F.sum("micros")).alias("total_seconds"),
            F.sum(to_seconds("micros") / F.col("suppliers")).alias("shared_seconds"),
        )
    )
    load_counts = (
        lookup(per_product_load, product_suppliers, "prod_id", "inner")
        .groupBy("supp_id")
        .agg(F.count_distinct(LOAD_ID).alias("loads"))
    )
    scorecard = totals.join(load_counts, "supp_id").join(
        supplier_names(suppliers), "supp_id"
    )
    return scorecard.select(
        "supp_id",
        "supplier_name",
        "gaps",
        "loads",
        "products",
        "total_seconds",
        "shared_seconds",
    )
