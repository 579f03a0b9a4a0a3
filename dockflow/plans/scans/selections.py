"""Filter and sample scans by load. Loads are kept whole, so their unload times stay correct."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.joins import lookup, semi_join
from dockflow.plans.invoices.receipts import find_multi_load_keys
from dockflow.plans.scans.durations import load_scans
from dockflow.plans.scans.profiles import is_repeated_load, count_scans_per_load
from dockflow.reporting import report
from dockflow.sources.schemas import LOAD_ID
from dockflow.sources.tables import Source, read_scans, read_table
from dockflow.storage.scratch import materialize_with_metrics

_SAMPLING_BUCKETS = 2**53


def compute_and_report_load_sizes(scans: DataFrame) -> DataFrame:
    """Materialize :func:`count_scans_per_load` and log what the repeated-load filter removes."""
    load_sizes, metrics = materialize_with_metrics(
        count_scans_per_load(scans),
        loads=F.count(LOAD_ID),
        before=F.zeroifnull(F.sum("scans")),
        after=F.zeroifnull(F.sum(F.when(is_repeated_load(), F.col("scans")))),
    )
    report(
        "repeat filter",
        loads=metrics["loads"],
        scans_before=metrics["before"],
        scans_after=metrics["after"],
        scans_removed=metrics["before"] - metrics["after"],
    )
    return load_sizes


def filter_scans_by_load(
    scans: DataFrame, loads: DataFrame | Collection[int]
) -> DataFrame:
    """Filter scans to ``loads``: a few ids, or a DataFrame of any size with ``rec_load_id``."""
    if isinstance(loads, DataFrame):
        return semi_join(scans, loads, LOAD_ID)
    return scans.filter(F.col(LOAD_ID).isin(*loads))


def repeated_load_scans(spark: SparkSession, source: Source) -> DataFrame:
    """Return the scans of loads scanned more than once, each with its load's scan count."""
    scans = read_scans(spark, source)
    repeated = compute_and_report_load_sizes(scans).filter(is_repeated_load())
    return lookup(
        scans,
        repeated.select(LOAD_ID, F.col("scans").alias("load_scans")),
        LOAD_ID,
        "inner",
    )


def listed_load_scans(spark: SparkSession, source: Source) -> DataFrame:
    """Return all scans of loads that share an invoice key with another load, for auditing."""
    receipts = read_table(spark, source, "inv_received_load")
    shared_key_receipts = semi_join(receipts, find_multi_load_keys(receipts), "nf_key")
    return filter_scans_by_load(read_scans(spark, source), shared_key_receipts)


def whole_load_sample(
    spark: SparkSession, source: Source, *, fraction: float = 0.1, seed: int = 1
) -> DataFrame:
    """Return a deterministic, hash-based sample of whole loads.

    A load's hash bucket depends only on its id and the seed, so it stays in the sample as scans
    are added.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    bucket = F.pmod(F.xxhash64(F.lit(seed), LOAD_ID), F.lit(_SAMPLING_BUCKETS))
    return load_scans(read_scans(spark, source)).filter(
        bucket < int(fraction * _SAMPLING_BUCKETS)
    )
