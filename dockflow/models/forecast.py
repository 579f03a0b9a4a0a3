"""Forecast each client's daily loads from its recent level and weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.plans.scans.durations import filter_timed_scans
from dockflow.reporting import report
from dockflow.sources.schemas import LOAD_ID
from dockflow.sources.tables import Source, read_scans
from dockflow.storage.scratch import materialize_with_metrics

WEEKDAYS = range(7)
# Half-life of the exponential decay used to weight historical days.
HALF_LIFE_DAYS = 56
# Weight, in days, of the global seasonality prior that smooths each client's weekday average.
SEASONALITY_PRIOR_DAYS = 12.0


def _recency_weight(age_days: int | Column) -> float | Column:
    return 0.5 ** (age_days / HALF_LIFE_DAYS)


def _weekday_weights(start: date, end: date) -> list[float]:
    """Return the total recency weight of each weekday in the date range, Monday first."""
    weights = [0.0 for _ in WEEKDAYS]
    for age in range((end - start).days + 1):
        weights[(end - timedelta(age)).weekday()] += _recency_weight(age)
    return weights


def client_load_forecast(
    spark: SparkSession,
    source: Source,
    *,
    history_start: date = date(2024, 1, 1),
    history_end: date = date(2024, 4, 16),
    horizon_days: int = 14,
) -> DataFrame:
    """Return each client's forecast and actual daily loads over the forecast horizon.

    Only scans in the history window affect the forecast. A day without scans counts as 0 loads.
    """
    if history_end < history_start or horizon_days < 1:
        raise ValueError("The history and the horizon must each cover at least one day")
    day = F.col("day")
    past_loads = F.when(day.between(history_start, history_end), F.col("loads"))
    weighted_loads = past_loads * _recency_weight(F.datediff(F.lit(history_end), day))
    by_weekday = F.array(
        *(
            F.zeroifnull(F.sum(F.when(F.weekday(day) == weekday, weighted_loads)))
            for weekday in WEEKDAYS
        )
    )
    daily_loads, metrics = materialize_with_metrics(
        filter_timed_scans(read_scans(spark, source))
        .withColumn("day", F.to_date("coll_date_time"))
        .filter(day.between(history_start, history_end + timedelta(horizon_days)))
        .filter(F.isnotnull("bus_un"))
        .groupBy("bus_un", day)
        .agg(F.count_distinct(LOAD_ID).alias("loads")),
        by_weekday=by_weekday,
        loads=F.sum(past_loads),
    )

    weights = _weekday_weights(history_start, history_end)
    weighted_total = sum(metrics["by_weekday"])
    # Share of all weighted loads on a single day of each weekday; uniform if there is no history.
    seasonality = [
        (
            loads / weight / weighted_total
            if weight and weighted_total
            else 1 / sum(weights)
        )
        for loads, weight in zip(metrics["by_weekday"], weights)
    ]
    weekday = F.weekday(day)
    prior_loads = F.col("weighted_loads") * F.get(F.lit(seasonality), weekday)
    forecast = (F.get("by_weekday", weekday) + SEASONALITY_PRIOR_DAYS * prior_loads) / (
        F.get(F.lit(weights), weekday) + SEASONALITY_PRIOR_DAYS
    )
    forecast_dates = [
        history_end + timedelta(offset + 1) for offset in range(horizon_days)
    ]
    forecasts = (
        daily_loads.groupBy("bus_un")
        .agg(
            by_weekday.alias("by_weekday"),
            F.sum(weighted_loads).alias("weighted_loads"),
        )
        .filter(F.isnotnull("weighted_loads"))
        .withColumn("day", F.explode(F.lit(forecast_dates)))
        .join(daily_loads, ["bus_un", "day"], "left")
        .select(
            "bus_un",
            day.alias("forecast_date"),
            F.zeroifnull("loads").alias("actual_loads"),
            forecast.alias("forecast_loads"),
        )
    )
    return _report_forecast_error(
        forecasts, (metrics["loads"] or 0) / ((history_end - history_start).days + 1)
    )


def _report_forecast_error(forecasts: DataFrame, mean_daily_loads: float) -> DataFrame:
    """Report the mean squared error of the forecast and of a global constant baseline."""
    actual = F.col("actual_loads")
    baseline = F.try_divide(F.lit(mean_daily_loads), F.count_distinct("bus_un"))
    errors = forecasts.agg(
        F.avg((F.col("forecast_loads") - actual) ** 2).alias("error"),
        (F.var_pop(actual) + (F.avg(actual) - baseline) ** 2).alias("baseline_error"),
    )
    report("load forecast", **errors.first().asDict())
    return forecasts
