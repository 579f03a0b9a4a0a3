"""Merge and measure half-open intervals, given as the bigint columns ``start`` and ``end``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.operators.ordered import with_running_aggregates
from dockflow.storage.scratch import materialize


def _with_previous_max_end(
    intervals_df: DataFrame, keys: Sequence[str], weight_col: str
) -> DataFrame:
    """Aggregate the maximum ``end`` and total weight per group and ``start``, and add ``reach``.

    ``reach`` is the maximum end of the group's intervals that start earlier, or null if none do.
    """
    starts_df = intervals_df.groupBy(*keys, "start").agg(
        F.max("end").alias("end"), F.sum(weight_col).alias(weight_col)
    )
    return with_running_aggregates(
        materialize(starts_df), keys, ["start"], maxima={"reach": F.col("end")}
    )


def covered_length(
    intervals_df: DataFrame, keys: Sequence[str], weight_col: str
) -> DataFrame:
    """Return each group's total weight and the ``length`` of the union of its intervals."""
    added_length = F.greatest(F.col("end") - F.greatest("start", "reach"), F.lit(0))
    grouped = _with_previous_max_end(intervals_df, keys, weight_col).groupBy(*keys)
    return grouped.agg(
        F.sum(weight_col).alias(weight_col), F.sum(added_length).alias("length")
    )


def merge_intervals(
    intervals_df: DataFrame, keys: Sequence[str], weight_col: str
) -> DataFrame:
    """Merge overlapping or adjacent intervals within each group, summing ``weight_col``."""
    island_start = F.when(
        F.isnull("reach") | (F.col("start") > F.col("reach")), F.col("start")
    )
    previous_end_df = materialize(
        _with_previous_max_end(intervals_df, keys, weight_col)
    )
    return (
        with_running_aggregates(
            previous_end_df, keys, ["start"], maxima={"opened": island_start}
        )
        .groupBy(*keys, F.coalesce(island_start, "opened").alias("start"))
        .agg(F.max("end").alias("end"), F.sum(weight_col).alias(weight_col))
    )
