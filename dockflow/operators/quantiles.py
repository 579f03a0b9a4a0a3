"""Exact distribution statistics without collecting a group's values into a single task."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.operators.ordered import with_running_aggregates


def _quantile(value: Column, fraction: float) -> Column:
    def value_at(rank: Column) -> Column:
        return F.max(F.when(F.col("_below") <= rank, value))

    position = fraction * (F.col("_count") - 1)
    low = value_at(F.floor(position))
    high = value_at(F.ceil(position))
    return low + (high - low) * F.max(position - F.floor(position))


def describe(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute ``count``, ``mean``, ``stddev``, ``min``, ``max`` and named ``quantiles`` per group.

    Rows with a null ``column`` are skipped. Quantiles are linearly interpolated at rank
    ``p*(n-1)``, ``stddev`` is the sample standard deviation, and ``sums`` adds named totals of
    other expressions. If ``keys`` is empty, the result always has one row.

    Spark's ``percentile`` keeps all distinct values of a group in one task's memory. This function
    counts value frequencies first and, for large groups, sorts only the value ranges that contain
    a requested rank.
    """
    sums = sums or {}
    frequencies = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*keys, column)
        .agg(
            F.count("*").alias("_times"),
            *(F.sum(v).alias(name) for name, v in sums.items()),
        )
    )
    value = F.col(column).cast("double")
    frequency = F.col("_times")

    def contains_quantile(
        start: Mapping[str, Column], range_aggs: Mapping[str, Column]
    ) -> Column:
        min_rank = start["_below"] - 1
        max_rank = start["_below"] + range_aggs["_below"]
        ranks = (fraction * (start["_count"] - 1) for fraction in quantiles.values())
        return reduce(
            or_, (rank.between(min_rank, max_rank) for rank in ranks), F.lit(False)
        )

    ranked = with_running_aggregates(
        frequencies,
        keys,
        [column],
        sums={"_below": frequency},
        totals={"_count": frequency, "_sum": value * frequency},
        store=True,
        sorts=contains_quantile,
    )
    deviation = value - F.col("_sum") / F.col("_count")
    variance = F.try_divide(
        F.sum(deviation * deviation * frequency), F.sum(frequency) - 1
    )
    return ranked.groupBy(*keys).agg(
        F.zeroifnull(F.sum(frequency)).alias("count"),
        (F.sum(value * frequency) / F.sum(frequency)).alias("mean"),
        F.sqrt(variance).alias("stddev"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        *(
            _quantile(value, fraction).alias(name)
            for name, fraction in quantiles.items()
        ),
        *(F.sum(name).alias(name) for name in sums),
    )
