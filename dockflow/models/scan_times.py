"""Predict a scan's unload time from its product, client and quantity."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.bands import BAND_EDGES, band_index, band_label, duration_band
from dockflow.models.metrics import compute_duration_errors
from dockflow.models.supervised import (
    FeatureSpec,
    Predictor,
    predicted_seconds,
    split_by_id,
    train_duration_predictor,
)
from dockflow.plans.catalogue.records import with_family
from dockflow.plans.scans.durations import read_gaps
from dockflow.reporting import report
from dockflow.sources.schemas import LOAD_ID
from dockflow.sources.tables import Source, read_table
from dockflow.storage.scratch import materialize, create_scratch_folder

SCAN_FEATURES = FeatureSpec(
    row_id="scan_id",
    numbers=["log_quantity", "lacks_quantity"],
    categories=["family_name", "prod_id", "bus_un"],
)


def with_scan_features(scans: DataFrame, products: DataFrame) -> DataFrame:
    """Add the :data:`SCAN_FEATURES` columns, none of which depends on the scan timestamp."""
    log_quantity = F.when(F.col("qtt_chek") > 0, F.log1p("qtt_chek"))
    return with_family(scans, products).withColumns(
        {
            "log_quantity": F.zeroifnull(log_quantity),
            "lacks_quantity": log_quantity.isNull().cast("double"),
        }
    )


def _build_train_test_sets(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    scan_cols = ["scan_id", LOAD_ID, "prod_id", "bus_un", "qtt_chek", "seconds"]
    gaps = read_gaps(spark, source).select(*scan_cols)
    return split_by_id(
        with_scan_features(gaps, read_table(spark, source, "product_doc")), LOAD_ID
    )


def unload_time_model(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Train and save a model of a scan's unload time, and score the held-out loads with it."""
    train_df, test_df = _build_train_test_sets(spark, source)
    target = target or create_scratch_folder(spark, "model")
    model = train_duration_predictor(train_df, SCAN_FEATURES, "seconds", target)
    predictions = materialize(
        model.apply(test_df).select("scan_id", LOAD_ID, "seconds", predicted_seconds())
    )
    report(
        "unload-time model", **compute_duration_errors(train_df, predictions, "seconds")
    )
    return predictions


def duration_band_model(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Train and save a probabilistic duration-band classifier, and score the held-out loads."""
    train_df, test_df = _build_train_test_sets(spark, source)
    model = Predictor.train(
        train_df.withColumn("label", band_index("seconds")),
        SCAN_FEATURES,
        LogisticRegression(family="multinomial", regParam=1e-4, maxIter=20),
        target or create_scratch_folder(spark, "model"),
        classes=len(BAND_EDGES),
    )
    predictions = materialize(
        model.apply(test_df).select(
            "scan_id",
            duration_band("seconds").alias("time_range"),
            band_label(F.col("prediction").cast("int")).alias("predicted_range"),
            vector_to_array(F.col("probability")).alias("probabilities"),
        )
    )
    confusion_matrix = (
        predictions.groupBy("time_range", "predicted_range").count().collect()
    )
    report(
        "duration-band model",
        confusion=[row.asDict() for row in sorted(confusion_matrix)],
    )
    return predictions
