"""Distributions of scan counts per load and of unload times."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.bands import LONG_UNIT, band_index, band_label
from dockflow.operators.ordered import with_running_aggregates
from dockflow.operators.quantiles import describe
from dockflow.plans.scans.durations import load_scans, read_gaps, scan_gaps
from dockflow.sources.schemas import LOAD_ID
from dockflow.sources.tables import Source, read_scans
from dockflow.storage.scratch import materialize

# Labels for loads scanned once, twice and so on; the last bucket covers all higher counts.
FREQUENCY_LABELS = [
    "1 vez",
    *(f"{times} vezes" for times in range(2, 11)),
    "Mais de 10 vezes",
]


def count_scans_per_load(scans: DataFrame) -> DataFrame:
    """Return the ``scans`` count and ``first_scan_id`` for each load id, including null."""
    aggregates = [F.count("*").alias("scans"), F.min("scan_id").alias("first_scan_id")]
    return scans.groupBy(LOAD_ID).agg(*aggregates)


def is_repeated_load() -> Column:
    """Match loads in :func:`count_scans_per_load` with multiple scans, which yield unload times."""
    return F.col(LOAD_ID).isNotNull() & (F.col("scans") > 1)


def build_frequency_histogram(load_sizes: DataFrame) -> DataFrame:
    """Count the loads in each :data:`FREQUENCY_LABELS` bucket, including empty buckets."""
    bucket = F.least("scans", F.lit(len(FREQUENCY_LABELS)))
    bins = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(label).alias("label"),
            F.count_if(bucket == position).alias("loads"),
        )
        for position, label in enumerate(FREQUENCY_LABELS, start=1)
    ]
    return (
        load_scans(load_sizes)
        .agg(F.array(*bins).alias("bars"))
        .select(F.inline("bars"))
    )


def summarise_durations(gaps: DataFrame) -> DataFrame:
    """Return one row of exact summary statistics over the non-null ``seconds``."""
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    stats = ["mean", "stddev", "min", *quartiles, "max"]
    return describe(gaps, [], "seconds", quartiles).select(
        F.col("count").alias("gaps"),
        *(F.col(name).alias(f"{name}_seconds") for name in stats),
    )


def count_duration_bands(gaps: DataFrame, unit: str = LONG_UNIT) -> DataFrame:
    """Count the gaps in each non-empty band, numbering the bands in lexicographic label order."""
    counts = gaps.groupBy(band_index("seconds").alias("band")).count()
    row = F.struct(
        band_label("band", unit).alias("time_range"), F.col("count").alias("durations")
    )
    sorted_bands = counts.agg(F.sort_array(F.collect_list(row)).alias("bands"))
    numbered = sorted_bands.select(F.posexplode("bands"))
    return numbered.select("col.*", (F.col("pos") + 1).alias("position"))


def distinct_loads(spark: SparkSession, source: Source) -> DataFrame:
    """Return the scans' distinct load ids, including null, for requesting or auditing loads."""
    return read_scans(spark, source).select(LOAD_ID).distinct()


def scans_per_load(spark: SparkSession, source: Source) -> DataFrame:
    """Count each load's scans and rank the loads by descending count, breaking ties by id."""
    sizes = materialize(
        count_scans_per_load(load_scans(read_scans(spark, source))).drop(
            "first_scan_id"
        )
    )
    sizes = sizes.withColumn("quietness", -F.col("scans"))
    ranked = with_running_aggregates(
        sizes, [], ["quietness", LOAD_ID], sums={"busier": F.lit(1)}
    )
    return ranked.select(LOAD_ID, "scans", (F.col("busier") + 1).alias("position"))


def scan_frequency_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Count loads by number of scans, with buckets for 1 to 10 and for more than 10."""
    return build_frequency_histogram(count_scans_per_load(read_scans(spark, source)))


def duration_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise all unload times: count, mean, standard deviation, min, max and exact quartiles."""
    return summarise_durations(read_gaps(spark, source))


def duration_band_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count unload times per duration band, with a separate band for null durations."""
    return count_duration_bands(scan_gaps(read_scans(spark, source)))
