"""Cluster loads by size and duration as a basis for standard slot lengths."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.times import seconds_between
from dockflow.plans.scans.durations import filter_timed_scans
from dockflow.sources.schemas import LOAD_ID
from dockflow.sources.tables import Source, read_scans
from dockflow.storage.outputs import OutputFolder
from dockflow.storage.scratch import materialize, create_scratch_folder

PROFILE_FEATURES = ["scans", "products", "quantity", "unload_seconds"]


def build_load_profiles(scans: DataFrame) -> DataFrame:
    """Compute :data:`PROFILE_FEATURES` for every load with at least two timed scans."""
    timestamp_col = "coll_date_time"
    return (
        filter_timed_scans(scans)
        .groupBy(LOAD_ID)
        .agg(
            F.count("*").alias("scans"),
            F.count_distinct("prod_id").alias("products"),
            F.sum(F.greatest("qtt_chek", F.lit(0))).alias("quantity"),
            seconds_between(F.min(timestamp_col), F.max(timestamp_col)).alias(
                "unload_seconds"
            ),
        )
        .filter(F.col("scans") > 1)
    )


def _with_feature_vector(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn(
        "point", array_to_vector(F.array(*map(F.log1p, PROFILE_FEATURES)))
    )


def assign_load_types(profiles: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the ``cluster_id`` of the nearest centroid."""
    return model.transform(_with_feature_vector(profiles)).select(
        *profiles.columns, "cluster_id"
    )


def read_load_type_model(spark: SparkSession, target: str) -> PipelineModel:
    """Load the scaling and clustering pipeline last saved at ``target``."""
    return PipelineModel.read().session(spark).load(str(target))


def load_profile_clusters(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    types: int = 5,
    seed: int = 1
) -> DataFrame:
    """Cluster loads with k-means on their standardised log features, and save the model."""
    profiles = materialize(build_load_profiles(read_scans(spark, source)))
    types = len(profiles.select(*PROFILE_FEATURES).distinct().take(types))
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    if types > 1:
        clusterer = KMeans(
            k=types, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster_id"
        )
        train_df = profiles
    else:
        # K-means needs at least two clusters. The scaler stores the single centroid as its mean.
        clusterer = SQLTransformer(statement="SELECT *, 0 AS cluster_id FROM __THIS__")
        train_df = profiles.agg(
            *(F.zeroifnull(F.avg(name)).alias(name) for name in PROFILE_FEATURES)
        )
    model = Pipeline(stages=[scaler, clusterer]).fit(_with_feature_vector(train_df))
    output = OutputFolder(spark, target or create_scratch_folder(spark, "model"))
    with output.staging() as staged:
        model.save(staged.path)
        output.commit(staged)
    return assign_load_types(profiles, model)
