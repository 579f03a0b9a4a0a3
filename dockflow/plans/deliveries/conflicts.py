"""Count booking conflicts without a pairwise self-join of deliveries.

Bookings are first aggregated to one row per resource and timestamp, then bucketed into periods as
long as the minimum gap. A timestamp conflicts with all others in its period, with those at a
smaller offset in the next period, and with those at a larger offset in the previous one. Both
directions are running aggregates over the offset, so the work is linear however busy a resource is.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.functions.times import MICROS_PER_MINUTE, epoch_micros, floor_to
from dockflow.operators.groups import top_per_group
from dockflow.operators.joins import lookup
from dockflow.sources.schemas import CANCELLED, DELIVERY_ID
from dockflow.sources.tables import Source, read_deliveries

RESOURCES = {"doca_id": "dock", "veiculo_id": "vehicle", "motorista_id": "driver"}

_INSTANT_KEYS = ["resource", "resource_id", "booked_at"]


def filter_active_bookings(deliveries: DataFrame) -> DataFrame:
    """Return the deliveries that have a booking time and are not cancelled."""
    is_cancelled = F.col("status").eqNullSafe(CANCELLED)
    return deliveries.filter(F.col("data_agendamento").isNotNull() & ~is_cancelled)


def _aggregate_by_instant(bookings: DataFrame) -> DataFrame:
    """Return the booking count and the two lowest delivery ids per resource and timestamp."""
    counts = bookings.groupBy(*_INSTANT_KEYS).agg(
        F.count("*").alias("bookings"), F.min(DELIVERY_ID).alias("lowest")
    )
    ranked = top_per_group(bookings, _INSTANT_KEYS, [F.col(DELIVERY_ID)], 2, "place")
    second_lowest = ranked.filter(F.col("place") == 2).select(
        *_INSTANT_KEYS, F.col(DELIVERY_ID).alias("second")
    )
    return counts.join(second_lowest, _INSTANT_KEYS, "left")


def _with_nearby_bookings(booking_counts: DataFrame, min_gap_micros: int) -> DataFrame:
    """Add the count and lowest id of bookings at other times less than ``min_gap_micros`` away."""
    shift = F.col("shift")
    exploded = booking_counts.withColumn(
        "shift", F.explode(F.lit([-1, 0, 1]))
    ).withColumns(
        {
            "period": floor_to("booked_at", min_gap_micros)
            + shift.cast("bigint") * min_gap_micros,
            "offset": F.pmod("booked_at", F.lit(min_gap_micros)),
        }
    )
    period_window = Window.partitionBy("resource", "resource_id", "period")
    asc_window = period_window.orderBy(F.asc("offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    desc_window = period_window.orderBy(F.desc("offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )

    def aggregate_over_windows(agg_func, column: str) -> list[Column]:
        return [
            agg_func(F.when(shift <= 0, F.col(column))).over(asc_window),
            agg_func(F.when(shift >= 0, F.col(column))).over(desc_window),
        ]

    nearby_columns = {
        "nearby": sum(
            F.zeroifnull(count) for count in aggregate_over_windows(F.sum, "bookings")
        ),
        "lowest_nearby": F.least(*aggregate_over_windows(F.min, "lowest")),
    }
    return exploded.withColumns(nearby_columns).filter(shift == 0)


def booking_conflicts(
    spark: SparkSession, source: Source, *, minutes: int = 60
) -> DataFrame:
    """Find deliveries that share a dock, vehicle or truck driver less than ``minutes`` apart."""
    if minutes <= 0:
        raise ValueError(f"minutes must be positive, not {minutes}")
    resource_bookings = (
        filter_active_bookings(read_deliveries(spark, source))
        .withColumn("booked_at", epoch_micros("data_agendamento"))
        .withColumnsRenamed(RESOURCES)
        .unpivot(
            [DELIVERY_ID, "booked_at"],
            list(RESOURCES.values()),
            "resource",
            "resource_id",
        )
        .filter(F.col("resource_id").isNotNull())
    )
    conflicts = (
        _with_nearby_bookings(
            _aggregate_by_instant(resource_bookings), minutes * MICROS_PER_MINUTE
        )
        .withColumn("conflicts", F.col("bookings") - 1 + F.col("nearby"))
        .filter(F.col("conflicts") > 0)
    )
    is_lowest = F.col(DELIVERY_ID) == F.col("lowest")
    lowest_same_time_id = F.when(is_lowest, F.col("second")).otherwise(F.col("lowest"))
    return lookup(resource_bookings, conflicts, _INSTANT_KEYS, "inner").select(
        DELIVERY_ID,
        "resource",
        "resource_id",
        "conflicts",
        F.least(lowest_same_time_id, "lowest_nearby").alias("lowest_other_id"),
    )
