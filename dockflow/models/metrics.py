"""Metrics for evaluating models on held-out data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.operators.ordered import with_running_aggregates
from dockflow.storage.scratch import materialize


def compute_duration_errors(
    train_df: DataFrame, predictions: DataFrame, label_col: str
) -> dict:
    """Compute the mean absolute error in ln(1 + seconds) for ``predicted_seconds`` and a baseline.

    The baseline always predicts the training median, approximated with a rank error of 0.01%.
    """
    median = train_df.agg(F.percentile_approx(label_col, 0.5)).first()[0]

    def mean_absolute_log_error(predicted: Column) -> Column:
        return F.avg(F.abs(F.log1p(predicted) - F.log1p(label_col)))

    errors = predictions.agg(
        F.count("*").alias("held_out"),
        mean_absolute_log_error(F.col("predicted_seconds")).alias("error"),
        mean_absolute_log_error(F.lit(median).cast("double")).alias("baseline_error"),
    )
    return errors.first().asDict()


def area_under_curve(
    predictions: DataFrame, label_col: str, score_col: str
) -> float | None:
    """Compute the exact ROC AUC.

    This is the probability that a positive row scores above a negative one, counting ties as half.
    """
    positives = F.col("hits")
    negatives = F.col("misses")
    counts_by_score = materialize(
        predictions.groupBy(score_col).agg(
            F.count_if(label_col).cast("double").alias("hits"),
            F.count_if(~F.col(label_col)).cast("double").alias("misses"),
        )
    )
    ranked = with_running_aggregates(
        counts_by_score, [], [score_col], sums={"misses_below": negatives}
    )
    u_statistic = F.sum(positives * (F.col("misses_below") + negatives / 2))
    return ranked.agg(
        F.try_divide(u_statistic, F.sum(positives) * F.sum(negatives))
    ).first()[0]
