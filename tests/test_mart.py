"""Tests for unload durations and mart job outputs and metrics, with manually computed expected results."""

import codecs
import json
from datetime import date

import pytest
from dockflow.plans.catalogue.records import product_supplier_names
from dockflow.plans.mart.audits import invoice_coverage
from dockflow.plans.mart.exploration import first_rows, sampled_unload_mart
from dockflow.plans.mart.facts import unload_fact_table
from dockflow.plans.mart.sql import FIRST_ROWS
from dockflow.plans.scans.durations import scan_durations
from dockflow.plans.scans.profiles import duration_summary
from tests.support import (
    assert_results_equal,
    to_sorted_rows,
    run_sql,
    scan,
)

SECONDS_PER_DAY = 86_400
NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": -1}


def test_gap_is_attributed_to_earlier_scan(spark, tables):
    scans = [
        scan(1, load=1, seconds=60),
        scan(2, load=1, seconds=0.25),
        scan(3, load=1, seconds=60),
        scan(4, load=1, seconds=120),
        scan(5, load=1, seconds=3720),
        scan(6, load=2, seconds=0),
        scan(7, load=3, seconds=None),
        scan(8, load=3, seconds=0),
        scan(9, load=None, seconds=0),
        scan(10, load=None, seconds=300),
    ]
    durations_df = scan_durations(spark, tables(load_verification=scans))
    assert to_sorted_rows(durations_df.select("scan_id", "seconds", "time_range")) == [
        (1, 0.0, "0-1 min"),
        (2, 59.75, "0-1 min"),
        (3, 60.0, "1-5 min"),
        (4, 3600.0, "> 1 hora"),
        (8, None, "Indefinido"),
    ]


def test_quartiles_are_interpolated(spark, tables):
    scans = [
        scan(scan_id, 1, seconds) for scan_id, seconds in enumerate([0, 1, 3, 6, 16])
    ]
    summary = duration_summary(spark, tables(load_verification=scans)).first()
    assert tuple(summary) == pytest.approx((4, 4, 4.082483, 1, 1.75, 2.5, 4.75, 10))


def test_supplier_lookup_preserves_order_and_null_names(spark, tables):
    supplier_payloads = [
        '[{"suppId":2},{"suppId":1},{"suppId":2}]',
        '[{"suppId":9},{"note":"x"},{"suppId":3}]',
        '[{"suppId":null},{"suppId":"1"}]',
        '"n/a"',
    ]
    source = tables(
        product_doc=[
            (doc_id, 7, None, payload)
            for doc_id, payload in enumerate(supplier_payloads)
        ],
        supplier_doc=[(1, 1, "A"), (2, 2, "B"), (3, 1, "A2"), (4, 3, None)],
    )
    assert to_sorted_rows(product_supplier_names(spark, source)) == [
        (0, 7, [2, 1, 2], ["B", "A2", "B"]),
        (1, 7, [9, 3], [None]),
        (2, 7, [None], []),
        (3, 7, [], []),
    ]


def test_mean_invoice_count_rounds_half_up(spark, tables):
    scans = [scan(scan_id, 1 if scan_id < 2 else 2, scan_id) for scan_id in range(10)]
    source = tables(load_verification=scans, inv_received_load=[(1, 1, None, None)])
    assert list(map(str, invoice_coverage(spark, source).first())) == [
        "8",
        "1",
        "0.13",
        "1",
    ]


def test_sample_limit_applies_after_multi_scan_filter_and_before_sorting(
    spark, tables, reported
):
    scans = [
        scan(1, 5, 0),
        scan(2, 1, 90),
        scan(3, 2, 0),
        scan(4, 1, 0),
        scan(5, 1, 30),
    ]
    source = tables(
        load_verification=[*scans, scan(6, 2, 9), scan(0, None, 0)],
        product_doc=[(1, 10, "A", None), (2, 10, "A", None)],
    )
    sample_df = sampled_unload_mart(spark, source, limit=3)
    assert (
        to_sorted_rows(sample_df.select("tempo_de_descarga", "time_range"))
        == [(90, "1-5 minutos")] * 4
    )
    assert list(reported("repeat filter")[0].values()) == [3, 7, 5, 2]
    assert list(reported("loads by scans")[0].values()) == [1, 1, 1] + [0] * 8
    assert reported("sample durations")[0]["gaps"] == 1
    assert reported("sample bands") == [{"1-5 minutos": 1}]
    shapes = [
        reported(f"{name} lookup")[0] for name in ("product", "client", "supplier")
    ]
    assert [tuple(shape.values()) for shape in shapes] == [(2, 8), (2, 9), (4, 10)]


@pytest.mark.parametrize("limit", [1, 5, 60])
def test_first_rows_with_limit_below_and_above_load_count(spark, odd_tables, limit):
    expected = run_sql(
        f"FROM ({FIRST_ROWS}) ORDER BY scan_id LIMIT {limit}", odd_tables
    )
    assert_results_equal(first_rows(spark, odd_tables, limit=limit), expected)


def test_rebuilding_one_fact_date_preserves_other_dates(spark, tables, target):
    def make_source(quantity: int) -> str:
        offsets = [
            0,
            0,
            10,
            SECONDS_PER_DAY,
            SECONDS_PER_DAY + 5,
            3 * SECONDS_PER_DAY,
            3 * SECONDS_PER_DAY + 1,
        ]
        rows = [
            scan(scan_id, 1, seconds, quantity=quantity)
            for scan_id, seconds in enumerate(offsets)
        ]
        return tables(load_verification=rows)

    unload_fact_table(spark, make_source(1), target)
    facts_df = unload_fact_table(
        spark, make_source(2), target, dates=[date(2024, 3, 5)]
    )
    assert to_sorted_rows(facts_df.select("scan_id", "qtt_chek", "seconds")) == [
        (0, 1, 10),
        (2, 1, SECONDS_PER_DAY - 10),
        (3, 2, 5),
        (4, 2, 2 * SECONDS_PER_DAY - 5),
        (5, 1, 1),
    ]


def test_supplier_json_parsing_handles_duplicate_keys_and_oversized_numbers(
    spark, tables
):
    cases = {
        '[{"suppId":1},{"suppId":2,"m":{"x":1,"x":2}}]': [1, 2],
        '[{"suppId":1,"suppId" :3},"\\"suppId\\":4",{"a\\"suppId":5},{"suppId":null}]': [
            3,
            None,
        ],
        '[{"suppId":1,"n":%s},{"suppId":%s}]' % ("9" * 1200, "9" * 1200): [1],
        '[{"suppId":1,"suppId":2}': [],
    }
    source = tables(
        product_doc=[(n, n, None, payload) for n, payload in enumerate(cases)]
    )
    rows = to_sorted_rows(product_supplier_names(spark, source))
    assert [supplier_ids for _, _, supplier_ids, _ in rows] == list(cases.values())
