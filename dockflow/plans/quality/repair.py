"""Repair invalid invoice keys so that more bookings can be joined to their loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.invoice_keys import KEY_DIGITS, key_problem
from dockflow.operators.joins import lookup
from dockflow.plans.quality.keys import KEY_COLUMNS, validate_invoice_keys
from dockflow.sources.tables import Source, read_tables
from dockflow.storage.scratch import (
    materialize,
    materialize_with_metrics,
    create_scratch_folder,
)
from dockflow.storage.snapshots import write_snapshot


def _compute_key_repairs(
    keys: DataFrame, min_digits: int
) -> tuple[DataFrame, DataFrame]:
    """Return the valid and invalid rows, each with its ``repaired_key`` (null if unrepairable)."""
    digits = F.regexp_replace("nf_key", "[^0-9]", "")
    has_valid_digits = F.isnull("problem") | F.isnull(key_problem(digits))
    has_recoverable_length = F.length(digits).between(min_digits, KEY_DIGITS)
    prefix = F.when(has_recoverable_length, F.substring(digits, 1, KEY_DIGITS - 1))
    keys, metrics = materialize_with_metrics(
        keys.withColumn("sound", F.when(has_valid_digits, digits)).withColumn(
            "stem", F.when(F.isnull("sound"), prefix)
        ),
        lengths=F.collect_set(F.length("stem")),
    )
    prefixes = F.array(
        *(F.substring("sound", 1, n) for n in metrics["lengths"] or [KEY_DIGITS])
    )
    candidates = (
        keys.filter(F.isnotnull("sound"))
        .select("sound", F.explode(prefixes).alias("stem"))
        .groupBy("stem")
        .agg(
            F.min("sound").alias("first"),
            (F.min("sound") == F.max("sound")).alias("is_sole"),
        )
    )
    outcome = (
        F.when(F.isnotnull("sound"), "cleaned")
        .when(F.col("is_sole"), "recovered")
        .when(~F.col("is_sole"), "ambiguous")
        .otherwise("unresolved")
    )
    repaired_key = F.coalesce("sound", F.when(F.col("is_sole"), F.col("first")))
    invalid_keys = lookup(
        keys.filter(F.isnotnull("problem")), candidates, "stem"
    ).select(
        "source_table",
        "row_id",
        "nf_key",
        repaired_key.alias("repaired_key"),
        outcome.alias("outcome"),
    )
    valid_keys = keys.filter(F.isnull("problem")).withColumnRenamed(
        "sound", "repaired_key"
    )
    return valid_keys, materialize(invalid_keys)


def invoice_key_repair(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    min_digits: int = 40
) -> DataFrame:
    """Write copies of both invoice tables with repaired keys, and return the invalid rows.

    A key is 'cleaned' if it is valid once non-digits are stripped. With at least ``min_digits``
    digits, it is 'recovered' if they are a prefix of exactly one valid key in either table,
    ignoring the check digit, and 'ambiguous' if several match. ``counterparts`` counts the rows
    of the other table that have the same key after repair.
    """
    tables = dict(zip(KEY_COLUMNS, read_tables(spark, source, *KEY_COLUMNS)))
    valid_keys, repairs = _compute_key_repairs(
        validate_invoice_keys(spark, tables), min_digits
    )

    def apply_repairs(table: str) -> DataFrame:
        row_id, key = KEY_COLUMNS[table]
        updates = repairs.filter(F.col("source_table") == table).withColumnRenamed(
            "row_id", row_id
        )
        joined = tables[table].join(
            updates.select(row_id, "repaired_key"), row_id, "left"
        )
        return joined.withColumn(key, F.coalesce("repaired_key", key)).drop(
            "repaired_key"
        )

    repaired_tables = {table: apply_repairs(table) for table in tables}
    write_snapshot(
        spark, target or create_scratch_folder(spark, "repaired-keys"), repaired_tables
    )

    is_booking = F.col("source_table") == "nota_fiscal"
    key_counts = (
        valid_keys.unionByName(repairs, allowMissingColumns=True)
        .groupBy("repaired_key")
        .agg(
            F.count_if(is_booking).alias("booked"),
            F.count_if(~is_booking).alias("received"),
        )
    )
    counterparts = F.zeroifnull(
        F.when(is_booking, F.col("received")).otherwise(F.col("booked"))
    )
    return lookup(repairs, key_counts, "repaired_key").select(
        *repairs.columns, counterparts.alias("counterparts")
    )
