"""Select loads for a recount by scoring anomalies in scan timing, quantities and invoices.

Each signal is scored by its surprisal: roughly the negative log probability that a normal load of
the same size is at least as extreme. Surprisals are additive across signals, and a large load does
not score higher merely because it has more opportunities for errors.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.invoice_keys import key_problem
from dockflow.operators.joins import lookup
from dockflow.plans.catalogue.records import with_family
from dockflow.plans.invoices.receipts import find_multi_load_keys
from dockflow.plans.scans.durations import with_gaps
from dockflow.sources.schemas import LOAD_ID
from dockflow.sources.tables import Source, read_tables
from dockflow.storage.scratch import materialize, materialize_with_metrics

SIGNALS = {
    "rhythm": ["unusual_pace", "long_pauses", "simultaneous_scans", "untimed_scans"],
    "quantity": ["unusual_quantities", "invalid_quantities"],
    "invoice": [
        "no_invoice",
        "damaged_invoice_keys",
        "shared_invoices",
        "repeated_invoices",
    ],
}
# Maps each count-based signal to its exposure column, the denominator of its rate.
ANOMALY_DENOMINATORS = {
    "long_pauses": "scans",
    "simultaneous_scans": "scans",
    "untimed_scans": "scans",
    "unusual_quantities": "scans",
    "invalid_quantities": "scans",
    "no_invoice": "loads",
    "damaged_invoice_keys": "invoices",
    "shared_invoices": "invoices",
    "repeated_invoices": "invoices",
}
# Outlier threshold for pauses and quantities, as a log-scale z-score within the product family.
OUTLIER_STDDEVS = 3
# Shrinkage prior: a load's mean pace is computed as if it had this many extra average gaps.
PRIOR_GAP_COUNT = 2


def _aggregate_scan_signals(scans: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate each load's ``scans``, anomaly counts and mean ``pace`` standardized by family."""
    log_columns = {
        "pace": F.when(F.col("seconds") > 0, F.log1p("seconds")),
        "amount": F.when(F.col("qtt_chek") > 0, F.log("qtt_chek")),
    }
    gaps = materialize(
        with_family(with_gaps(scans), products)
        .withColumns({**log_columns, "is_untimed": F.isnull("coll_date_time")})
        .select(LOAD_ID, "family_name", "seconds", "is_untimed", *log_columns)
    )
    family_stats = materialize(
        gaps.groupBy("family_name").agg(
            *(F.avg(name).alias(f"{name}_mean") for name in log_columns),
            *(F.stddev(name).alias(f"{name}_stddev") for name in log_columns),
        )
    )
    pace_z, amount_z = (
        F.expr(f"try_divide({name} - {name}_mean, {name}_stddev)")
        for name in log_columns
    )
    return (
        lookup(gaps, family_stats, "family_name", match_nulls=True)
        .groupBy(LOAD_ID)
        .agg(
            F.count("*").alias("scans"),
            (F.sum(pace_z) / (F.count(pace_z) + PRIOR_GAP_COUNT)).alias("pace"),
            F.count_if(pace_z > OUTLIER_STDDEVS).alias("long_pauses"),
            F.count_if(F.col("seconds") == 0).alias("simultaneous_scans"),
            F.count_if("is_untimed").alias("untimed_scans"),
            F.count_if(F.abs(amount_z) > OUTLIER_STDDEVS).alias("unusual_quantities"),
            F.count_if(F.isnull("amount")).alias("invalid_quantities"),
        )
    )


def _aggregate_invoice_signals(receipts: DataFrame) -> DataFrame:
    shared_keys = find_multi_load_keys(receipts).withColumn("is_shared", F.lit(True))
    return (
        lookup(receipts, shared_keys, "nf_key")
        .groupBy(LOAD_ID)
        .agg(
            F.count("*").alias("invoices"),
            F.count(key_problem("nf_key")).alias("damaged_invoice_keys"),
            F.count("is_shared").alias("shared_invoices"),
            (F.count("nf_key") - F.count_distinct("nf_key")).alias("repeated_invoices"),
        )
    )


def _with_deviance_scores(loads: DataFrame) -> DataFrame:
    """Score counts above the baseline rate by Poisson deviance, and pace by Gaussian deviance."""
    rates = {
        name: F.try_divide(F.sum(name), F.sum(exposure))
        for name, exposure in ANOMALY_DENOMINATORS.items()
    }
    loads, baseline = materialize_with_metrics(
        loads, pace_variance=F.avg(F.col("pace") ** 2), **rates
    )

    def compute_deviance(name: str) -> Column:
        observed = F.col(name)
        expected = F.col(ANOMALY_DENOMINATORS[name]) * F.lit(baseline[name]).cast(
            "double"
        )
        deviance = observed * F.log(F.try_divide(observed, expected)) - (
            observed - expected
        )
        return F.when(observed > expected, deviance)

    scores = {name: compute_deviance(name) for name in ANOMALY_DENOMINATORS}
    scores["unusual_pace"] = F.try_divide(
        F.col("pace") ** 2 / 2, F.lit(baseline["pace_variance"])
    )
    return loads.withColumns(
        {name: F.greatest(score, F.lit(0.0)) for name, score in scores.items()}
    )


def load_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each scanned load's anomaly score, with per-category scores and the main reason.

    A signal as extreme as 1 in 100 comparable loads adds roughly 4, and 1 in 1,000 roughly 6.
    """
    scans, products, receipts = read_tables(
        spark, source, "load_verification", "product_doc", "inv_received_load"
    )
    loads = (
        _aggregate_scan_signals(scans, products)
        .join(_aggregate_invoice_signals(receipts), LOAD_ID, "left")
        .withColumns(
            {"loads": F.lit(1), "no_invoice": F.isnull("invoices").cast("int")}
        )
        .fillna(0)
    )
    category_scores = {
        category: sum(map(F.col, names)) for category, names in SIGNALS.items()
    }
    top_signal = F.greatest(
        *(
            F.struct(F.col(name).alias("surprise"), F.lit(name).alias("signal"))
            for names in SIGNALS.values()
            for name in names
        )
    )
    return _with_deviance_scores(loads).select(
        LOAD_ID,
        "scans",
        sum(category_scores.values()).alias("anomaly_score"),
        *(
            score.alias(f"{category}_score")
            for category, score in category_scores.items()
        ),
        F.when(top_signal["surprise"] > 0, top_signal["signal"]).alias("main_reason"),
    )
