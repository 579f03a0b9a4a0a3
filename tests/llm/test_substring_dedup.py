"""Test suffix arrays and substring deduplication against brute-force references."""

import hashlib
import os
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dockflow.llm.queries import repeated_substrings
from dockflow.llm.steps import store
from dockflow.llm.substring_dedup import remove_repeated_substrings, remove_spans
from dockflow.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.corpus import (
    to_multiset,
    frame,
    make_edge_case_documents,
    generate_text,
    find_consecutive_ranges,
    read_table_rows,
)


def brute_force_substring_dedup(docs, length):
    seen = set()
    sorted_docs = sorted(docs, key=lambda doc: (doc[0] is None, doc[0] or 0))
    for doc_id, group in groupby(sorted_docs, lambda doc: doc[0]):
        group_substrings = set()
        for _, text in group:
            data = (text or "").encode()
            substrings = [data[i : i + length] for i in range(len(data) - length + 1)]
            start_ranges = find_consecutive_ranges(
                i for i, substring in enumerate(substrings) if substring in seen
            )
            removed_offsets = {
                i for start, end in start_ranges for i in range(start, end + length - 1)
            }
            group_substrings.update(substrings)
            deduped_bytes = bytes(
                byte for i, byte in enumerate(data) if i not in removed_offsets
            )
            yield doc_id, len(data), len(removed_offsets), find_consecutive_ranges(
                removed_offsets
            ), deduped_bytes
        seen |= group_substrings


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=80).map(bytes),
    st.integers(1, 90),
)
def test_suffix_array_is_sorted_and_lcp_array_is_correct(data, depth):
    array = np.frombuffer(data, np.uint8)
    suffixes = build_suffix_array(array, depth)
    assert sorted(suffixes) == list(range(len(data)))
    prefixes = [(data + bytes(depth))[offset : offset + depth] for offset in suffixes]
    assert prefixes == sorted(prefixes)
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(array, suffixes, depth).tolist() == expected


def test_default_minimum_match_length_is_50_bytes(spark):
    passage = generate_text("passage", 40)[:50]
    docs = [
        (1, f"<{passage}>{passage}"),
        (2, f"({passage})"),
        (3, passage[:49]),
        (4, passage[49:]),
    ]
    result_df = remove_repeated_substrings(frame(spark, docs))
    expected = [(1, []), (2, [(1, 51)]), (3, []), (4, [])]
    assert to_multiset(result_df, "doc_id", "spans") == to_multiset(expected)


@pytest.mark.parametrize(
    ("length", "division"),
    [
        (50, {}),
        (50, {"block_bytes": 3000, "suffix_array_bytes": 2000, "crowded_above": 8}),
        (
            12,
            {"block_bytes": 20_000, "suffix_array_bytes": 30_000, "crowded_above": 40},
        ),
    ],
)
def test_matches_brute_force_regardless_of_partitioning(
    spark, without_broadcasts, length, division
):
    rng = random.Random(length)
    fragments = [generate_text(("piece", n), n % 12 + 1) for n in range(14)] + [
        "é" * 30,
        "\x00" * 55,
    ]
    random_docs = [
        (rng.randrange(200), "".join(rng.choices(fragments, k=5))) for _ in range(90)
    ]
    docs = make_edge_case_documents() + random_docs
    result_df = remove_repeated_substrings(frame(spark, docs), length, **division)
    assert to_multiset(result_df) == to_multiset(
        brute_force_substring_dedup(docs, length)
    )


def test_sample_corpus(spark, small_tables):
    docs = read_table_rows(small_tables, "documents", "doc_id", "text")
    expected = [
        (doc_id, size, n_removed, len(spans), hashlib.sha256(deduped_bytes).hexdigest())
        for doc_id, size, n_removed, spans, deduped_bytes in brute_force_substring_dedup(
            docs, 50
        )
    ]
    assert to_multiset(repeated_substrings(spark, small_tables)) == to_multiset(
        expected
    )


def test_removes_many_spans_from_long_text_in_one_pass(spark):
    text_df = spark.range(160_000, 160_001).selectExpr(
        "binary(repeat(concat(repeat('k', 40), repeat('-', 60)), int(id))) AS data",
        "transform(sequence(1, int(id)), n -> struct(100 * n - 60 AS start, 100 * n AS end)) spans",
    )
    assert (
        store(text_df).select(remove_spans(F.col("data"))).first()[0]
        == b"k" * 6_400_000
    )


def test_empty_table(spark):
    assert not remove_repeated_substrings(frame(spark, [])).collect()
