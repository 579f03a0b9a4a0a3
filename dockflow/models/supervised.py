"""Train, save and apply MLlib models with high-cardinality categorical features.

The number of products, vehicles and docks grows with the data, and MLlib's encoders would collect
all distinct values in one process. This module uses smoothed target encoding instead: each category
is replaced by its effect on the label, joined from a lookup table. Training rows use out-of-fold
effects to prevent target leakage.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.joins import lookup
from dockflow.storage.files import Folder
from dockflow.storage.outputs import OutputFolder, read_commit_metadata
from dockflow.storage.scratch import materialize

HOLDOUT_MODULUS = 5
NUM_FOLDS = 4

_MAX_LOG_SECONDS = 25.0


def split_by_id(df: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """Materialize ``df`` and split it into training and test sets, holding out every fifth id."""
    df = materialize(df)
    is_held_out = F.col(id_col) % HOLDOUT_MODULUS == 0
    return df.filter(~is_held_out), df.filter(is_held_out)


@dataclass(frozen=True)
class FeatureSpec:
    """The input columns of a model. ``numbers`` must be non-null; ``categories`` are nullable.

    Each effect is smoothed as if its level had ``shrinkage`` extra rows with the mean label.
    """

    row_id: str
    numbers: Sequence[str]
    categories: Sequence[str]
    shrinkage: float = 10.0

    @property
    def encoded(self) -> list[str]:
        """The names of the numeric and target-encoded columns passed to the model."""
        return [*self.numbers, *(f"{name}_effect" for name in self.categories)]

    def fold(self) -> Column:
        """Return a training row's fold index, derived from the hash of its id."""
        return F.pmod(F.hash(self.row_id), F.lit(NUM_FOLDS))

    def effects(self, train_df: DataFrame) -> DataFrame:
        """Compute each category level's out-of-fold effects, followed by its full-data effect."""
        residual = F.col("label") - F.lit(train_df.agg(F.avg("label")).first()[0])
        grouped_by_level = (
            train_df.select(
                self.fold().alias("fold"),
                residual.alias("residual"),
                *(F.xxhash64(name).alias(name) for name in self.categories),
            )
            .unpivot(["fold", "residual"], list(self.categories), "category", "level")
            .groupBy("category", "level")
        )

        def out_of_fold_effect(fold: int) -> Column:
            out_of_fold_residual = F.when(F.col("fold") != fold, F.col("residual"))
            return F.sum(out_of_fold_residual) / (
                F.count(out_of_fold_residual) + self.shrinkage
            )

        return grouped_by_level.agg(
            F.array(*map(out_of_fold_effect, range(NUM_FOLDS + 1))).alias("effects")
        )

    def encode(self, df: DataFrame, effects_df: DataFrame, fold: Column) -> DataFrame:
        """Add a target-encoded column for each category, using 0 for unseen levels."""
        for name in self.categories:
            levels_df = effects_df.filter(F.col("category") == name).drop("category")
            df = (
                lookup(df.withColumn("level", F.xxhash64(name)), levels_df, "level")
                .withColumn(f"{name}_effect", F.zeroifnull(F.get("effects", fold)))
                .drop("level", "effects")
            )
        return df


@dataclass(frozen=True)
class Predictor:
    """A fitted model, consisting of a target encoding table and an MLlib pipeline."""

    features: FeatureSpec
    effects: DataFrame
    stages: PipelineModel

    @classmethod
    def train(
        cls,
        train_df: DataFrame,
        features: FeatureSpec,
        estimator: Estimator,
        model_path: str,
        classes: int = 1,
    ) -> "Predictor":
        """Fit ``estimator`` to the ``label`` column and save the model to ``model_path``.

        One synthetic row with all-zero features is added per class, so that a class without
        examples gets a non-zero probability and an empty training set still produces a model.
        """
        spark = train_df.sparkSession
        synthetic_df = spark.range(classes, numPartitions=1).select(
            F.col("id").alias("label"),
            *(F.lit(0.0).alias(name) for name in features.encoded),
        )
        assembler = VectorAssembler(inputCols=features.encoded, outputCol="features")
        output = OutputFolder(spark, model_path)
        with output.staging() as staged:
            path = staged.path
            features.effects(train_df).write.partitionBy("category").parquet(
                f"{path}/effects"
            )
            encoded_df = features.encode(
                train_df, cls._read_effects(spark, path), features.fold()
            )
            examples_df = materialize(
                encoded_df.select(*synthetic_df.columns).unionByName(synthetic_df)
            )
            model = estimator.fit(assembler.transform(examples_df))
            PipelineModel([assembler, model]).save(f"{path}/stages")
            output.commit(staged)
        # Reload the saved model to drop the training summary, which cannot be serialized and sent
        # to the executors.
        return cls.load(spark, model_path, features)

    @classmethod
    def load(
        cls, spark: SparkSession, model_path: str, features: FeatureSpec
    ) -> "Predictor":
        """Load the latest model saved at ``model_path``."""
        if not read_commit_metadata(spark, model_path):
            raise FileNotFoundError(f"No model has been saved at {model_path}")
        stages = PipelineModel.load(f"{model_path}/stages")
        return cls(features, cls._read_effects(spark, model_path), stages)

    @staticmethod
    def _read_effects(spark: SparkSession, path: str) -> DataFrame:
        schema = "level bigint, effects array<double>, category string"
        if not Folder(spark, path).holds("effects"):
            return spark.createDataFrame([], schema).limit(0)
        return spark.read.schema(schema).parquet(f"{path}/effects")

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the estimator's output columns, such as ``prediction`` and ``probability``."""
        return self.stages.transform(
            self.features.encode(df, self.effects, F.lit(NUM_FOLDS))
        )


def train_duration_predictor(
    train_df: DataFrame, features: FeatureSpec, seconds_col: str, model_path: str
) -> Predictor:
    """Train a linear regression of ln(1 + seconds), solved in one pass over the training data."""
    labelled_df = train_df.withColumn("label", F.log1p(seconds_col))
    estimator = LinearRegression(solver="normal", regParam=1e-4)
    return Predictor.train(labelled_df, features, estimator, model_path)


def predicted_seconds() -> Column:
    """Convert a log-duration prediction to seconds, clamped to be finite and non-negative."""
    clamped = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(_MAX_LOG_SECONDS))
    return F.expm1(clamped).alias("predicted_seconds")
