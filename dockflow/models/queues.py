"""Estimate booking durations and forecast the resulting dock queues."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.text import normalize_text
from dockflow.functions.times import MICROS_PER_MINUTE, epoch_micros, from_epoch_micros
from dockflow.operators.groups import union_all
from dockflow.operators.joins import lookup
from dockflow.operators.ordered import with_running_aggregates
from dockflow.plans.deliveries.conflicts import filter_active_bookings
from dockflow.plans.performance.docks import read_unloaded_deliveries
from dockflow.sources.schemas import DELIVERY_ID, DOCK_ID
from dockflow.sources.tables import Source, read_deliveries
from dockflow.storage.scratch import materialize_with_metrics

QUEUE_ORDER = ["booked_at", DELIVERY_ID]
# Duration quantiles of similar past deliveries. The last one sets the slot length.
QUARTILES = [0.25, 0.5, 0.75]

_CATEGORY_COLUMNS = ["unit", "size_class"]


def slot_end() -> Column:
    """Return a booking's end time, assuming it starts on schedule."""
    return F.col("booked_at") + F.col("length")


def _with_delivery_category(deliveries: DataFrame) -> DataFrame:
    size_class = F.floor(F.log2("quantidade_volume"))
    return deliveries.withColumns(
        {"unit": normalize_text("tipo_volume"), "size_class": size_class}
    )


def _estimate_slot_quartiles(categories: DataFrame, history: DataFrame) -> DataFrame:
    """Estimate the ``quartiles`` of ``slots`` for each category from all its past deliveries.

    The global quartiles add three pseudo-observations to each handling unit, and a unit's quartiles
    add three to each of its size classes. A category without history therefore falls back to its
    unit. Two long deliveries lengthen its slot, but a single outlier, such as a link to a standing
    load, does not.
    """
    quartiles = F.percentile_approx("slots", QUARTILES)
    history, metrics = materialize_with_metrics(
        history.select(*_CATEGORY_COLUMNS, "slots"), quartiles=quartiles
    )

    def smooth_quartiles(priors: DataFrame, keys: Sequence[str]) -> DataFrame:
        prior_samples = priors.select(*keys, F.explode("quartiles").alias("slots"))
        return (
            union_all([history, prior_samples])
            .groupBy(*keys)
            .agg(quartiles.alias("quartiles"))
        )

    prior = F.lit(list(metrics["quartiles"] or [1]))
    unit_quartiles = smooth_quartiles(
        categories.select("unit").distinct().withColumn("quartiles", prior), ["unit"]
    )
    return smooth_quartiles(
        lookup(categories, unit_quartiles, "unit", match_nulls=True), _CATEGORY_COLUMNS
    )


def read_timed_bookings(
    spark: SparkSession, source: Source, slot_minutes: int
) -> DataFrame:
    """Read timed, uncancelled bookings and add ``booked_at`` and ``length`` in microseconds."""
    if slot_minutes < 1:
        raise ValueError("slot_minutes must be positive")
    bookings = _with_delivery_category(
        filter_active_bookings(read_deliveries(spark, source))
    )
    slots = F.greatest(F.ceil(F.col("unload_seconds") / (60 * slot_minutes)), F.lit(1))
    history = _with_delivery_category(
        read_unloaded_deliveries(spark, source)
    ).withColumn("slots", slots)
    slot_quartiles = _estimate_slot_quartiles(
        bookings.select(*_CATEGORY_COLUMNS).distinct(), history
    )
    return lookup(
        bookings, slot_quartiles, _CATEGORY_COLUMNS, match_nulls=True
    ).withColumns(
        {
            "booked_at": epoch_micros("data_agendamento"),
            "length": F.element_at("quartiles", -1) * slot_minutes * MICROS_PER_MINUTE,
        }
    )


def with_queue_start_times(bookings: DataFrame, dock_col: str) -> DataFrame:
    """Return the bookings that have a dock, with their queued ``start`` time.

    A booking starts at the later of its booked time and the previous booking's end. This recurrence
    unrolls to the total duration of earlier bookings (a running sum) plus the dock's accumulated
    idle time (a running maximum).
    """
    assigned = bookings.dropna(subset=dock_col)
    sums = {"work_ahead": F.col("length")}
    with_workload = with_running_aggregates(
        assigned, [dock_col], QUEUE_ORDER, sums=sums, store=True
    )
    idle_time = F.col("booked_at") - F.col("work_ahead")
    with_idle = with_running_aggregates(
        with_workload, [dock_col], QUEUE_ORDER, maxima={"idle": idle_time}, store=True
    )
    return with_idle.withColumn(
        "start", F.col("work_ahead") + F.greatest("idle", idle_time)
    )


def dock_waiting_forecast(
    spark: SparkSession, source: Source, *, slot_minutes: int = 30
) -> DataFrame:
    """Forecast each truck's queue length and waiting time if no booking changes dock.

    The queue length on arrival is the number of earlier arrivals minus departures up to that time.
    """
    bookings = read_timed_bookings(spark, source, slot_minutes).select(
        DOCK_ID, *QUEUE_ORDER, "length"
    )
    start = F.col("start")
    end = F.col("start") + F.col("length")
    arrival_and_departure = F.stack(F.lit(2), "booked_at", F.lit(1), end, F.lit(-1))
    events = with_queue_start_times(bookings, DOCK_ID).select(
        "*", arrival_and_departure.alias("at", "change")
    )
    queue_lengths = with_running_aggregates(
        events,
        [DOCK_ID],
        ["at", "change", DELIVERY_ID],
        sums={"ahead": F.col("change")},
        store=True,
    )
    return queue_lengths.filter("change = 1").select(
        DELIVERY_ID,
        DOCK_ID,
        from_epoch_micros("booked_at").alias("data_agendamento"),
        F.expr(f"length div {MICROS_PER_MINUTE}").alias("slot_minutes"),
        from_epoch_micros(start).alias("expected_start"),
        from_epoch_micros(end).alias("expected_end"),
        ((start - F.col("booked_at")) / MICROS_PER_MINUTE).alias("wait_minutes"),
        F.col("ahead").alias("deliveries_ahead"),
    )
