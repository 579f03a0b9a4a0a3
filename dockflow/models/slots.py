"""Reschedule bookings onto compatible docks, removing overlaps and reducing waiting time.

Bookings whose dock is compatible and free keep their assignment. The others are pending and search
for a compatible dock that is free for their whole slot. The search widens until it covers every
compatible dock. Any booking still pending is then queued, so every booking gets a valid slot.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.text import normalize_text
from dockflow.functions.times import MICROS_PER_MINUTE, from_epoch_micros, to_seconds
from dockflow.models.queues import (
    QUEUE_ORDER,
    with_queue_start_times,
    slot_end,
    read_timed_bookings,
)
from dockflow.operators.groups import union_all
from dockflow.operators.joins import lookup, semi_join
from dockflow.operators.ordered import with_running_aggregates
from dockflow.plans.deliveries.docks import accepted_types, with_compatibility
from dockflow.reporting import report
from dockflow.sources.schemas import CARGO_TYPE, DELIVERY_ID, DOCK_ID, VEHICLE_TYPE
from dockflow.sources.tables import Source, read_table
from dockflow.storage.scratch import materialize, materialize_with_metrics

# Each pass multiplies the number of docks probed per pending booking by this factor.
SEARCH_GROWTH_FACTOR = 16

_REQUIREMENT_COLUMNS = ["vehicle", "cargo"]
# Pending bookings with the same values in these columns are interchangeable.
_REQUEST_COLUMNS = [*_REQUIREMENT_COLUMNS, "booked_at", "length"]
_PRIORITY_ORDER = ["booked_at", "length", DELIVERY_ID]


def _index_compatible_docks(
    attributes: DataFrame, requirements: DataFrame
) -> DataFrame:
    """Index the compatible docks for each (vehicle, cargo) pair in ``requirements``.

    ``number`` is a dock's zero-based index and ``docks`` is the pair's dock count. A null
    requirement means the booking does not specify that type, and matches any dock.
    """

    def get_dock_capabilities(attribute: str, requirement_col: str) -> DataFrame:
        all_docks = attributes.select(DOCK_ID).dropna().distinct()
        return union_all([accepted_types(attributes, attribute), all_docks]).toDF(
            "dock", requirement_col
        )

    compatible = lookup(
        get_dock_capabilities(VEHICLE_TYPE, "vehicle"),
        requirements,
        "vehicle",
        "inner",
        match_nulls=True,
    )
    compatible = semi_join(
        compatible,
        get_dock_capabilities(CARGO_TYPE, "cargo"),
        ["dock", "cargo"],
        match_nulls=True,
    )
    indexed = with_running_aggregates(
        compatible,
        _REQUIREMENT_COLUMNS,
        ["dock"],
        sums={"number": F.lit(1)},
        totals={"docks": F.lit(1)},
        store=True,
    )
    return materialize(indexed)


def _build_dock_requests(bookings: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return each booking's requirements and booked ``dock`` (null if unknown or incompatible)."""
    known_docks = attributes.select(DOCK_ID, F.lit(True).alias("is_known")).distinct()
    is_incompatible = (F.col("vehicle_ok") & F.col("cargo_ok")).eqNullSafe(False)
    return lookup(
        with_compatibility(bookings, attributes), known_docks, DOCK_ID
    ).select(
        DELIVERY_ID,
        DOCK_ID,
        normalize_text(VEHICLE_TYPE).alias("vehicle"),
        normalize_text(CARGO_TYPE).alias("cargo"),
        "booked_at",
        "length",
        F.isnotnull("is_known").alias("is_known"),
        F.when(F.col("is_known") & ~is_incompatible, F.col(DOCK_ID)).alias("dock"),
    )


def _is_free() -> Column:
    return F.coalesce(F.col("busy_until") <= F.col("booked_at"), F.lit(True))


def _with_settled_flag(requests: DataFrame) -> DataFrame:
    """Add ``is_settled``: true if a request has a dock and no earlier request there overlaps it."""
    with_occupancy = with_running_aggregates(
        requests, ["dock"], QUEUE_ORDER, maxima={"busy_until": slot_end()}, store=True
    )
    return with_occupancy.withColumn(
        "is_settled", F.isnotnull("dock") & _is_free()
    ).drop("busy_until")


def _find_free_docks(
    plan: DataFrame, pending: DataFrame, docks: DataFrame, search_width: int
) -> DataFrame:
    """Probe ``search_width`` docks per pending booking and return the free ones per request.

    A dock is free if every settled booking that starts before the slot's end has finished by the
    slot's start.
    """
    probe_count = F.least(F.count("*") * search_width, F.col("docks"))
    offset = F.pmod(F.xxhash64(F.lit(search_width), *_REQUEST_COLUMNS), F.col("docks"))
    probes = (
        pending.groupBy(*_REQUEST_COLUMNS, "docks")
        .agg(F.explode(F.sequence(offset, offset + probe_count - 1)).alias("number"))
        .select(*_REQUEST_COLUMNS, (F.col("number") % F.col("docks")).alias("number"))
    )
    probes = lookup(
        probes,
        docks.drop("docks"),
        [*_REQUIREMENT_COLUMNS, "number"],
        "inner",
        match_nulls=True,
    )
    occupied = plan.filter("is_settled").select("dock", "booked_at", slot_end())
    events = union_all(
        [probes.withColumn("at", slot_end()), occupied.toDF("dock", "at", "until")]
    )
    with_occupancy = with_running_aggregates(
        events,
        ["dock"],
        ["at", "until"],
        maxima={"busy_until": F.col("until")},
        store=True,
    )
    return with_occupancy.filter(F.isnull("until") & _is_free()).select(
        *_REQUEST_COLUMNS, "dock"
    )


def _assign_free_docks(
    pending: DataFrame, free_docks: DataFrame, seed: int
) -> DataFrame:
    """Assign free docks to pending bookings, keeping the earliest booking on conflict.

    Bookings with the same requirements are assigned round-robin in time order, so overlapping
    requests with the same free docks pick different ones.
    """
    one = F.lit(1)
    sort_key = F.xxhash64(F.lit(seed), *_REQUIREMENT_COLUMNS, "dock")
    pending = pending.select(*_REQUEST_COLUMNS, DELIVERY_ID)
    ranked_bookings = with_running_aggregates(
        pending, _REQUIREMENT_COLUMNS, _PRIORITY_ORDER, sums={"turn": one}, store=True
    )
    ranked_docks = with_running_aggregates(
        free_docks.withColumn("draw", sort_key),
        _REQUEST_COLUMNS,
        ["draw"],
        sums={"rank": one},
        totals={"choices": one},
        store=True,
    )
    dock_counts = ranked_docks.filter("rank = 0").select(*_REQUEST_COLUMNS, "choices")
    selections = lookup(
        ranked_bookings, dock_counts, _REQUEST_COLUMNS, "inner", match_nulls=True
    )
    selections = selections.select(*pending.columns, F.expr("turn % choices AS rank"))
    assignments = lookup(
        selections, ranked_docks, [*_REQUEST_COLUMNS, "rank"], "inner", match_nulls=True
    )
    settled = _with_settled_flag(assignments).filter("is_settled")
    return settled.select(DELIVERY_ID, F.col("dock").alias("new_dock"))


def _reassign_bookings(plan: DataFrame, docks: DataFrame) -> DataFrame:
    """Reassign pending bookings until none remain or a search of all docks makes no progress."""
    is_pending = ~F.col("is_settled") & F.isnotnull("docks")
    search_width = 1
    searched_all = False
    prev_pending_count = None
    for seed in count():
        plan, metrics = materialize_with_metrics(
            plan,
            seekers=F.count_if(is_pending),
            docks=F.max(F.when(is_pending, F.col("docks"))),
        )
        if (
            not metrics["seekers"]
            or searched_all
            and metrics["seekers"] == prev_pending_count
        ):
            return plan
        search_width = min(search_width * SEARCH_GROWTH_FACTOR, metrics["docks"])
        prev_pending_count = metrics["seekers"]
        searched_all = search_width == metrics["docks"]
        pending = plan.filter(is_pending)
        reassignments = _assign_free_docks(
            pending, _find_free_docks(plan, pending, docks, search_width), seed
        )
        updates = {
            "dock": F.coalesce("new_dock", "dock"),
            "is_settled": F.col("is_settled") | F.isnotnull("new_dock"),
        }
        plan = (
            plan.join(reassignments, DELIVERY_ID, "left")
            .withColumns(updates)
            .drop("new_dock")
        )


def _with_fallback_dock(plan: DataFrame, docks: DataFrame) -> DataFrame:
    """Fill a null ``dock`` with any compatible dock, or else the booked dock if it is unknown."""
    dock_index = F.when(
        F.isnull("dock"), F.pmod(F.xxhash64(DELIVERY_ID), F.col("docks"))
    )
    fallback_docks = docks.select(
        *_REQUIREMENT_COLUMNS, "number", F.col("dock").alias("other")
    )
    joined = lookup(
        plan.withColumn("number", dock_index),
        fallback_docks,
        [*_REQUIREMENT_COLUMNS, "number"],
        match_nulls=True,
    )
    unknown_dock = F.when(~F.col("is_known"), F.col(DOCK_ID))
    return joined.withColumn("dock", F.coalesce("dock", "other", unknown_dock))


def dock_slot_planning(
    spark: SparkSession, source: Source, *, slot_minutes: int = 30
) -> DataFrame:
    """Assign every timed, uncancelled booking a compatible dock and a non-overlapping slot.

    No slot starts before its booked time. ``action`` is 'kept', 'moved' (to another dock),
    'delayed' or 'moved_and_delayed'. If no known dock accepts the delivery, it is 'no_dock', or
    'unknown_dock' if the booking stays at a dock with no recorded attributes. A booking is queued
    only if no compatible dock is free for its slot.
    """
    attributes = read_table(spark, source, "doca_atributo")
    requests = _with_settled_flag(
        _build_dock_requests(
            read_timed_bookings(spark, source, slot_minutes), attributes
        )
    )
    docks = _index_compatible_docks(
        attributes, requests.select(*_REQUIREMENT_COLUMNS).distinct()
    )
    dock_counts = docks.filter("number = 0").select(*_REQUIREMENT_COLUMNS, "docks")
    plan = lookup(requests, dock_counts, _REQUIREMENT_COLUMNS, match_nulls=True)
    plan = materialize(_with_fallback_dock(_reassign_bookings(plan, docks), docks))

    wait = F.col("start") - F.col("booked_at")
    is_same_dock = F.col("dock").eqNullSafe(F.col(DOCK_ID))
    action = (
        F.when(F.isnull("dock"), "no_dock")
        .when(is_same_dock & ~F.col("is_known"), "unknown_dock")
        .when(wait == 0, F.when(is_same_dock, "kept").otherwise("moved"))
        .otherwise(F.when(is_same_dock, "delayed").otherwise("moved_and_delayed"))
    )
    schedule, metrics = materialize_with_metrics(
        union_all(
            [with_queue_start_times(plan, "dock"), plan.filter(F.isnull("dock"))]
        ).select(
            DELIVERY_ID,
            DOCK_ID,
            from_epoch_micros("booked_at").alias("data_agendamento"),
            F.expr(f"length div {MICROS_PER_MINUTE}").alias("slot_minutes"),
            F.col("dock").alias("planned_doca_id"),
            from_epoch_micros("start").alias("planned_start"),
            from_epoch_micros(F.col("start") + F.col("length")).alias("planned_end"),
            to_seconds(wait).alias("wait_seconds"),
            action.alias("action"),
        ),
        kept=F.count_if(F.col("action") == "kept"),
        without_dock=F.count_if(F.col("action").isin("no_dock", "unknown_dock")),
        mean_wait_seconds=F.avg("wait_seconds"),
    )
    report("slot plan", **metrics)
    return schedule
