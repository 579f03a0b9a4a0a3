"""Point-in-time history of a booking's dock, vehicle and driver, as of its booked time.

Joining every booking with its resource's history would be quadratic for a busy dock. Instead the
finished deliveries and the bookings are sorted into one event timeline per resource. Lookback
totals are the running totals at the booked time minus those at the start of the lookback window.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.times import (
    MICROS_PER_DAY,
    epoch_micros,
    micros_between,
    to_seconds,
)
from dockflow.operators.ordered import with_running_aggregates
from dockflow.plans.performance.docks import compute_delivery_times
from dockflow.sources.schemas import DELIVERY_ID, DOCK_ID
from dockflow.sources.tables import Source, read_deliveries

RESOURCES = {"dock": DOCK_ID, "vehicle": "veiculo_id", "driver": "motorista_id"}

_RESOURCE_KEYS = ["resource", "resource_id"]
# Event types in tie-break order: at equal timestamps, totals are read before a finish is counted.
_PERIOD_STARTS, _BOOKED, _FINISHED = range(3)


def _build_event_timeline(deliveries: DataFrame, recent_micros: int) -> DataFrame:
    usage = deliveries.select(
        DELIVERY_ID,
        epoch_micros("data_agendamento").alias("booked"),
        epoch_micros("last_scan").alias("finished"),
        micros_between("first_scan", "last_scan").alias("unload"),
        micros_between("data_agendamento", "first_scan").alias("delay"),
        *(F.col(column).alias(resource) for resource, column in RESOURCES.items()),
    )
    usage = usage.unpivot(
        usage.drop(*RESOURCES).columns, list(RESOURCES), *_RESOURCE_KEYS
    )
    events = F.posexplode(
        F.array(F.col("booked") - recent_micros, "booked", "finished")
    )
    return usage.select("*", events.alias("event", "at")).dropna(
        subset=["resource_id", "at"]
    )


def compute_track_records(deliveries: DataFrame, recent_days: int) -> DataFrame:
    """Compute :func:`delivery_track_record` from bookings with ``first_scan`` and ``last_scan``."""
    event = F.col("event")
    recent_micros = recent_days * MICROS_PER_DAY
    measures = {
        "count": F.lit(1),
        "delays": F.isnotnull("delay").cast("int"),
        "unload_sum": F.col("unload").cast("decimal(27,0)"),
        "delay_sum": F.zeroifnull("delay").cast("decimal(27,0)"),
    }
    running_totals = with_running_aggregates(
        _build_event_timeline(deliveries, recent_micros),
        _RESOURCE_KEYS,
        ["at", "event", DELIVERY_ID],
        sums={
            name: F.when(event == _FINISHED, measure)
            for name, measure in measures.items()
        },
        maxima={"latest": F.when(event == _FINISHED, F.struct("at", DELIVERY_ID))},
        store=True,
    )

    def value_at(name: str, kind: int) -> Column:
        return F.max(F.when(event == kind, F.col(name)))

    def total_excluding_self(name: str, kind: int) -> Column:
        """Return the running total at an event, minus this delivery if it had already finished."""
        own_contribution = F.when(
            F.col("finished") < F.col("at"), measures[name]
        ).otherwise(0)
        return F.max(F.when(event == kind, F.col(name) - own_contribution))

    def recent_total(name: str) -> Column:
        return total_excluding_self(name, _BOOKED) - total_excluding_self(
            name, _PERIOD_STARTS
        )

    latest_id, prior_id = (
        value_at(f"latest.{DELIVERY_ID}", kind) for kind in (_BOOKED, _FINISHED)
    )
    previous_delivery_id = F.when(latest_id == F.col(DELIVERY_ID), prior_id).otherwise(
        latest_id
    )
    return (
        running_totals.filter(F.isnotnull("booked"))
        .groupBy(DELIVERY_ID, *_RESOURCE_KEYS)
        .agg(
            total_excluding_self("count", _BOOKED).alias("earlier_deliveries"),
            previous_delivery_id.alias("previous_entrega_id"),
            recent_total("count").alias("recent_deliveries"),
            *(
                F.try_divide(
                    to_seconds(recent_total(f"{name}_sum")), recent_total(count)
                ).alias(f"recent_{name}_seconds")
                for name, count in {"unload": "count", "delay": "delays"}.items()
            ),
        )
    )


def delivery_track_record(
    spark: SparkSession, source: Source, *, recent_days: int = 28
) -> DataFrame:
    """Return dock, vehicle and driver history metrics for every booking with a booked time.

    The history covers the resource's other deliveries whose last scan is before the booked time.
    Mean unload time and mean delay use a lookback window of ``recent_days`` from the booked time.
    """
    if recent_days < 0:
        raise ValueError("recent_days must not be negative")
    deliveries = read_deliveries(spark, source).join(
        compute_delivery_times(spark, source), DELIVERY_ID, "left"
    )
    return compute_track_records(deliveries, recent_days)
