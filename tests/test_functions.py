"""Tests for column expressions with manually computed expected values."""

import math
from datetime import datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F
from dockflow.functions.invoice_keys import key_problem
from dockflow.functions.text import canonical_spelling, listing
from dockflow.functions.times import (
    epoch_micros,
    floor_to,
    from_epoch_micros,
    parse_iso_time,
    seconds_between,
)
from dockflow.functions.variants import json_integer, json_type


def assert_maps_to_expected(spark, column_fn, data_type: str, cases: dict) -> None:
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"value {data_type}"
    )
    results = input_df.select(column_fn("value")).toArrow()[0].to_pylist()
    assert dict(zip(cases, results)) == cases


def test_parse_iso_time_converts_to_utc_and_returns_null_if_malformed(spark):
    malformed = [
        "",
        "2024-02-30T08:00:00",
        "2023-02-29T08:00:00",
        "2024-03-01T24:00:00",
        "2024-03-01T23:59:60",
        "2024-03-01T08:00",
        "2024-03-01T08:00:00.1234567",
        "2024-03-01T08:00:00+0300",
        "2024-03-01T08:00:00\n",
        " 2024-03-01T08:00:00",
        "2024-3-1 08:00:00",
        "01/03/2024 08:00",
        None,
    ]
    cases = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-02-29T23:59:59.5Z": datetime(2024, 2, 29, 23, 59, 59, 500000),
        "2024-03-01T01:00:00.000001+05:30": datetime(2024, 2, 29, 19, 30, 0, 1),
        "2024-03-01T23:45:00-00:30": datetime(2024, 3, 2, 0, 15),
        **dict.fromkeys(malformed),
    }
    assert_maps_to_expected(spark, parse_iso_time, "string", cases)


def test_strict_parsing_accepts_null_but_not_malformed_text(spark):
    parse_strict = partial(parse_iso_time, strict=True)
    assert_maps_to_expected(spark, parse_strict, "string", {None: None})
    with pytest.raises(Exception, match="Malformed time: n/d"):
        assert_maps_to_expected(spark, parse_strict, "string", {"n/d": None})


def test_time_arithmetic_ignores_daylight_saving(spark):
    seconds_since_start = partial(
        seconds_between, F.expr("TIMESTAMP_NTZ '2024-03-10 01:30:00'")
    )
    in_dst_gap = datetime(2024, 3, 10, 2, 30, 0, 250000)
    after_dst_gap = datetime(2024, 3, 10, 3, 30)
    data_type = "timestamp_ntz"
    assert_maps_to_expected(
        spark,
        seconds_since_start,
        data_type,
        {in_dst_gap: 3600.25, after_dst_gap: 7200},
    )
    assert_maps_to_expected(
        spark,
        lambda ts: from_epoch_micros(epoch_micros(ts)),
        data_type,
        {in_dst_gap: in_dst_gap},
    )
    assert_maps_to_expected(
        spark, lambda micros: floor_to(micros, 10), "bigint", {-1: -10, 0: 0, 19: 10}
    )


def test_json_values_are_not_coerced(spark):
    type_cases = {
        "null": "null",
        "true": "boolean",
        "7.5": "number",
        '"7"': "string",
        "[{}]": "array",
    }
    assert_maps_to_expected(
        spark, lambda text: json_type(F.parse_json(text)), "string", type_cases
    )
    integer_cases = {
        "-7": -7,
        str(2**63 - 1): 2**63 - 1,
        **dict.fromkeys([str(2**63), "7.0", '"7"']),
    }
    assert_maps_to_expected(
        spark, lambda text: json_integer(F.parse_json(text)), "string", integer_cases
    )


def test_array_formatting_includes_null_elements(spark):
    cases = {(Decimal("12.5"), None, Decimal("10000000")): "12.50, None, 10000000.00"}
    assert_maps_to_expected(spark, listing, "array<decimal(18,2)>", cases)


def test_canonical_spelling_keeps_accents_and_punctuation(spark):
    cases = {
        "\tCAFE\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE} S.A.\N{EM SPACE}": "café s.a.",
        "Cafe SA": "cafe sa",
        None: None,
    }
    assert_maps_to_expected(spark, canonical_spelling, "string", cases)


def test_invoice_key_validation(spark):
    # Synthetic keys whose weighted sums are 2, 12, 0 and 4.
    valid_keys = ["0" * 42 + "19", "0" * 42 + "60", "0" * 44, "1" + "0" * 42 + "7"]
    cases = {
        **dict.fromkeys(valid_keys),
        "0" * 42 + "18": "check_digit",
        "0" * 43: "format",
        "0" * 44 + "\n": "format",
        "0" * 43 + "\N{FULLWIDTH DIGIT ZERO}": "format",
        "": "missing",
        None: "missing",
    }
    assert_maps_to_expected(spark, key_problem, "string", cases)
