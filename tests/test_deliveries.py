"""Tests for the delivery manifest and booking reports with manually computed expected results."""

from datetime import date

from dockflow.plans.deliveries.conflicts import booking_conflicts
from dockflow.plans.deliveries.orders import delivery_groups
from dockflow.plans.mart.deliveries import delivery_unload_mart
from dockflow.plans.mart.sql import DELIVERY_UNLOAD_MART
from dockflow.plans.performance.docks import (
    delivery_punctuality,
    compute_delivery_times,
    dock_occupancy,
)
from dockflow.plans.performance.sql import DELIVERY_PUNCTUALITY, DOCK_OCCUPANCY
from dockflow.plans.quality.repair import invoice_key_repair
from dockflow.sources.tables import read_table
from tests.odd_rows import VALID_INVOICE_KEY
from tests.support import (
    assert_results_equal,
    make_delivery_row,
    make_hot_key_tables,
    to_sorted_rows,
    run_sql,
    scan,
)

SECONDS_PER_HOUR = 3600


def test_booking_conflict_threshold_is_exclusive(spark, tables):
    minutes_by_id = {5: 0, 4: 0, 3: 44, 2: 45, 1: 89, 6: 134}
    bookings = [
        make_delivery_row(delivery_id, seconds=60 * minute)
        for delivery_id, minute in minutes_by_id.items()
    ]
    source = tables(entrega=[*bookings, make_delivery_row(0, status="CANCELADA")])
    conflicts_df = booking_conflicts(spark, source, minutes=45).drop(
        "resource", "resource_id"
    )
    assert to_sorted_rows(conflicts_df) == [
        (1, 1, 2),
        (2, 2, 1),
        (3, 3, 2),
        (4, 2, 3),
        (5, 2, 3),
    ]


def test_delivery_groups_are_transitive_and_ignore_unknown_deliveries(spark, tables):
    source = tables(
        entrega=[make_delivery_row(delivery_id) for delivery_id in range(1, 7)],
        entrega_pedido=[
            (3, "A"),
            (2, "A"),
            (4, "7"),
            (4, "B"),
            (99, "B"),
            (5, ""),
            (6, ""),
        ],
        entrega_nota_fiscal=[(1, 7), (3, 7), (99, 8), (5, 8)],
    )
    expected = [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)]
    assert to_sorted_rows(delivery_groups(spark, source)) == expected


def test_occupancy_merges_overlaps_and_splits_at_midnight(spark, tables):
    hours_by_load = {1: (0, 3), 2: (1, 2), 3: (2.5, 4), 4: (15, 40), 5: (6, 6)}
    scans = [
        (load_id, hour * SECONDS_PER_HOUR)
        for load_id, span in hours_by_load.items()
        for hour in span
    ]
    source = tables(
        load_verification=[
            scan(scan_id, *values) for scan_id, values in enumerate(scans)
        ],
        inv_received_load=[(load_id, load_id, "K", None) for load_id in hours_by_load],
        nota_fiscal=[(1, "K")],
        entrega_nota_fiscal=[(1, 1), (2, 1)],
        entrega=[make_delivery_row(1), make_delivery_row(2)],
    )
    assert to_sorted_rows(dock_occupancy(spark, source)) == [
        (1, date(2024, 3, 4), 4, 5 * SECONDS_PER_HOUR),
        (1, date(2024, 3, 5), 1, 24 * SECONDS_PER_HOUR),
    ]


def test_hot_key_does_not_cause_join_explosion(spark):
    """A naive join on the placeholder key would yield ten billion rows. Each delivery also has a unique key."""
    size = 100_000
    source = make_hot_key_tables(spark, size)
    time_counts_df = (
        compute_delivery_times(spark, source).groupBy("loads", "unload_seconds").count()
    )
    assert to_sorted_rows(time_counts_df) == [(size, 2 * size, size)]
    occupancy_counts_df = (
        dock_occupancy(spark, source).groupBy("loads", "busy_seconds").count()
    )
    assert to_sorted_rows(occupancy_counts_df) == [(size, 1001, size)]


def test_treating_all_shared_keys_as_hot_keys_preserves_results(
    spark, odd_tables, monkeypatch
):
    monkeypatch.setattr("dockflow.plans.invoices.bundles.CROWDED_ABOVE", 1)
    assert_results_equal(
        delivery_punctuality(spark, odd_tables),
        run_sql(DELIVERY_PUNCTUALITY, odd_tables),
    )
    assert_results_equal(
        dock_occupancy(spark, odd_tables), run_sql(DOCK_OCCUPANCY, odd_tables)
    )
    assert_results_equal(
        delivery_unload_mart(spark, odd_tables),
        run_sql(DELIVERY_UNLOAD_MART, odd_tables),
    )


def test_invoice_keys_are_cleaned_recovered_or_left_unchanged(spark, tables, target):
    shared_prefix_key = "0" * 42 + "27"
    unique_key = "1" + "0" * 42 + "7"
    invalid_keys = [
        f"NFe {VALID_INVOICE_KEY}",
        unique_key[:41],
        unique_key[:43] + "0",
        shared_prefix_key[:42],
        unique_key[:39],
        None,
    ]
    source = tables(
        nota_fiscal=enumerate(
            [VALID_INVOICE_KEY, VALID_INVOICE_KEY, shared_prefix_key, unique_key]
        ),
        inv_received_load=[
            (receipt_id, 1, key, None) for receipt_id, key in enumerate(invalid_keys)
        ],
    )
    assert [
        row[3:] for row in to_sorted_rows(invoice_key_repair(spark, source, target))
    ] == [
        (VALID_INVOICE_KEY, "cleaned", 2),
        *[(unique_key, "recovered", 1)] * 2,
        (None, "ambiguous", 0),
        *[(None, "unresolved", 0)] * 2,
    ]
    repaired_df = read_table(spark, target, "inv_received_load")
    assert [row[2] for row in to_sorted_rows(repaired_df)] == [
        VALID_INVOICE_KEY,
        unique_key,
        unique_key,
        *invalid_keys[3:],
    ]
