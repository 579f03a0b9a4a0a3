"""A sampled mart for exploratory analysis, with supporting data profiles."""

from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.arrays import null_to_empty_array
from dockflow.functions.bands import LONG_UNIT
from dockflow.operators.groups import lowest
from dockflow.operators.joins import lookup, semi_join
from dockflow.plans.mart.audits import LOOKUP_STAGES, with_join_fanout
from dockflow.plans.mart.build import (
    MART_TABLES,
    client_records,
    family_records,
    mart_rows,
    supplier_records,
)
from dockflow.plans.scans.durations import scan_gaps
from dockflow.plans.scans.profiles import (
    count_duration_bands,
    build_frequency_histogram,
    is_repeated_load,
    count_scans_per_load,
    summarise_durations,
)
from dockflow.plans.scans.selections import (
    compute_and_report_load_sizes,
    filter_scans_by_load,
)
from dockflow.reporting import report
from dockflow.session import map_concurrently
from dockflow.sources.tables import Source, read_scans, read_tables
from dockflow.storage.scratch import materialize_with_metrics

SCAN_SAMPLE_SIZE = 10_000


def get_first_repeated_load_scans(
    scans: DataFrame, sizes: DataFrame, limit: int
) -> DataFrame:
    """Return the first ``limit`` scans, by ``scan_id``, of loads with multiple scans.

    These all belong to the first ``limit`` such loads. If that many loads exist, their highest
    ``first_scan_id`` is an upper bound on ``scan_id``, so later scans need not be read.
    """
    first_loads, metrics = materialize_with_metrics(
        lowest(sizes.filter(is_repeated_load()), "first_scan_id", limit),
        last_arrival=F.max("first_scan_id"),
    )
    if metrics["rows"] == limit:
        scans = scans.filter(F.col("scan_id") <= metrics["last_arrival"])
    return lowest(filter_scans_by_load(scans, first_loads), "scan_id", limit)


def first_rows(
    spark: SparkSession, source: Source, *, limit: int = SCAN_SAMPLE_SIZE
) -> DataFrame:
    """Return the sampled mart's input: the first ``limit`` scans of loads with multiple scans."""
    scans = read_scans(spark, source)
    return get_first_repeated_load_scans(scans, count_scans_per_load(scans), limit)


def _report_profiles(sizes: DataFrame, gaps: DataFrame) -> None:
    profile_builders = [
        lambda: build_frequency_histogram(sizes).drop("position"),
        lambda: summarise_durations(gaps),
        lambda: count_duration_bands(gaps).drop("position"),
    ]
    histogram, summary, bands = map_concurrently(
        gaps.sparkSession,
        lambda build_profile: build_profile().collect(),
        profile_builders,
    )
    report("loads by scans", **dict(histogram))
    report("sample durations", **summary[0].asDict())
    report("sample bands", **dict(bands))


def _build_sample_mart(
    gaps: DataFrame, products: DataFrame, clients: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Build the sampled mart, reporting row counts derived from each lookup's join fan-out."""
    products = semi_join(products, gaps, "prod_id", match_nulls=True)
    lookups = {
        "product lookup": (family_records(products), "prodId"),
        "client lookup": (client_records(clients), "busUn"),
        "supplier lookup": (supplier_records(products, suppliers), "prodId"),
    }
    count_exprs = (F.zeroifnull(F.sum(stage)) for stage in LOOKUP_STAGES)
    stage_counts = with_join_fanout(gaps, products, clients).agg(*count_exprs).first()
    mart = mart_rows(gaps, LONG_UNIT)
    for (stage, (lookup_df, join_key)), row_count in zip(lookups.items(), stage_counts):
        mart = lookup(mart, lookup_df, join_key, match_nulls=True)
        report(stage, rows=row_count, columns=len(mart.columns))
    return mart.withColumn("Fornecedores", null_to_empty_array("Fornecedores"))


def sampled_unload_mart(
    spark: SparkSession, source: Source, *, limit: int = SCAN_SAMPLE_SIZE
) -> DataFrame:
    """Build the ten-column mart from the first ``limit`` scans of loads with multiple scans.

    The limit can truncate a load; use ``whole_load_sample`` to sample complete loads.
    """
    scans, *lookup_tables = read_tables(spark, source, *MART_TABLES[:4])
    sizes = compute_and_report_load_sizes(scans)
    sample, metrics = materialize_with_metrics(
        get_first_repeated_load_scans(scans, sizes, limit)
    )
    gaps = scan_gaps(sample, size=metrics["rows"])
    tasks = [
        partial(_build_sample_mart, gaps, *lookup_tables),
        partial(_report_profiles, sizes, gaps),
    ]
    return map_concurrently(spark, call, tasks)[0]
