"""Test source mixing against the definition of a proportionally fair (Pfair) schedule."""

import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dockflow.llm.mixing import (
    MIX_COLUMNS,
    filter_to_mix,
    mix_sources,
    compute_tempered_weights,
)
from dockflow.llm.pfair import SUMMARY_VALUES, Frames, build_pfair_schedule
from dockflow.llm.queries import source_mix
from tests.llm.corpus import to_multiset, frame, make_edge_case_documents


def assert_proportional_mix(sources, weights):
    """Assert that each source is less than one block from its share in every schedule prefix."""
    block_counts = Counter()
    total_weight = sum(weights.values())
    for prefix_length, source in enumerate(sources, 1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[key] - Fraction(w * prefix_length, total_weight)) < 1
            for key, w in weights.items()
        )


def get_sources_in_slot_order(rows):
    slots = sorted(
        {(row.slot, row.source) for row in rows if row.in_mix}, key=lambda s: s[0]
    )
    assert [slot for slot, _ in slots] == list(range(len(slots)))
    return [source for _, source in slots]


def make_docs_by_source(spark, source_sizes):
    rows = [
        (None, f"{n} of {source}", source)
        for source, size in source_sizes.items()
        for n in range(size)
    ]
    return frame(spark, [(n, *row[1:]) for n, row in enumerate(rows)], "source string")


def brute_force_slot_sources(quotas):
    """Return the source for each slot, scanning all sources for the eligible block due earliest."""
    period = sum(quotas)
    block_counts = [0] * len(quotas)
    schedule = []
    for slot in range(period):
        _, source = min(
            (math.ceil(Fraction((block_counts[i] + 1) * period, quota)), i)
            for i, quota in enumerate(quotas)
            if block_counts[i] * period // quota <= slot
        )
        block_counts[source] += 1
        schedule.append(source)
    return schedule


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(1, 3) | st.integers(1, 40), max_size=12), st.integers(1, 60)
)
def test_schedule_is_fair_for_any_frame_size(quotas, frame_slots):
    frames = Frames(quotas, frame_slots)
    pending = frames.waiting(map(frames.summary, frames.starts))
    schedule = [
        row[1]
        for frame_args in zip(frames.starts, pending)
        for row in frames.serve(*frame_args)
    ]
    assert schedule == brute_force_slot_sources(quotas)
    assert_proportional_mix(schedule, dict(enumerate(quotas)))


def test_parallel_schedule_matches_sequential_schedule(spark):
    quotas = [4001, 1, 2, 997, 3, 1, 450, 450, 17]
    rows = (
        build_pfair_schedule(spark, quotas, frame_slots=100).orderBy("slot").collect()
    )
    assert [(row.slot, row.source) for row in rows] == list(
        enumerate(brute_force_slot_sources(quotas))
    )


def test_summary_size_is_bounded_for_large_corpus():
    assert len(Frames([10**9] * 1024).starts) * 1024 <= SUMMARY_VALUES


def test_large_mix_keeps_all_rows_from_rare_sources(spark):
    source_expr = (
        "CASE WHEN id = 0 THEN 'one' WHEN id < 4 THEN 'three' ELSE string(id % 2) END"
    )
    docs_df = spark.range(300_000).selectExpr(
        "id AS doc_id", "'' AS text", f"{source_expr} AS source"
    )
    source_counts = dict(
        filter_to_mix(docs_df, block_size=1).groupBy("source").count().collect()
    )
    assert (source_counts["one"], source_counts["three"]) == (1, 3) and abs(
        source_counts["0"] - source_counts["1"]
    ) <= 1
    # The mix covers one full period and ends before a fourth block of "three" is due in the next.
    quota = math.sqrt(75_000 * 149_998)
    assert quota <= source_counts["0"] <= quota * 4 / 3


def test_explicit_weights_hold_across_periods_until_a_source_is_exhausted(spark):
    docs_df = make_docs_by_source(
        spark, {"web": 3000, "code": 400, None: 300, "spam": 50}
    )
    weights = {"web": 0.7, "code": 0.2, None: 0.1, "absent": 0.5}
    rows = mix_sources(docs_df, weights, block_size=4).collect()
    assert_proportional_mix(
        get_sources_in_slot_order(rows), {"web": 7, "code": 2, None: 1}
    )
    scheduled_rows = [row for row in rows if row.source != "spam"]
    assert all(row.release <= row.slot < row.deadline for row in scheduled_rows)
    assert len({row.position for row in scheduled_rows}) == 3700 and len(rows) == 3750
    source_counts = Counter(row.source for row in rows if row.in_mix)
    assert source_counts == {"code": 400, "web": pytest.approx(1400, abs=16), None: 200}
    filtered_df = filter_to_mix(docs_df.repartition(5), weights, block_size=4)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df, "doc_id") == to_multiset(
        (row.doc_id,) for row in rows if row.in_mix
    )


@pytest.mark.parametrize(
    "scales", [[1] * 20, [1] + [1e-3] * 100, [1, 1] + [1e-9] * 49 + [1e-30]]
)
def test_mix_matches_arbitrary_weights_within_one_block(spark, scales):
    rng = random.Random(len(scales))
    weights = {f"{n:03}": rng.random() * scale for n, scale in enumerate(scales)}
    shares = {
        source: weight / sum(weights.values()) for source, weight in weights.items()
    }
    source_sizes = [
        (source, int(100_000 * share) + 2) for source, share in shares.items()
    ]
    select_exprs = ["explode(sequence(1, size)) AS doc_id", "'' AS text", "source"]
    docs_df = spark.createDataFrame(source_sizes, "source string, size int").selectExpr(
        *select_exprs
    )
    mixed_pdf = (
        mix_sources(docs_df, weights, block_size=1).toPandas().sort_values("position")
    )
    in_mix_pdf = mixed_pdf[mixed_pdf.in_mix]
    assert len(in_mix_pdf) >= 100_000 and in_mix_pdf.position.tolist() == list(
        range(len(in_mix_pdf))
    )
    assert mixed_pdf.position.nunique() == sum(size for _, size in source_sizes)
    for source, share in shares.items():
        assert (
            np.abs(
                (in_mix_pdf.source == source).cumsum()
                - share * (in_mix_pdf.position + 1)
            ).max()
            < 1
        )


def test_blocks_can_be_measured_in_bytes(spark):
    rows = [
        (n, "x" * (100 if n % 2 else 10), "long" if n % 2 else "short")
        for n in range(400)
    ]
    docs_df = frame(spark, rows, "source string")
    filtered_df = filter_to_mix(
        docs_df, {"long": 1, "short": 1}, block_size=200, size=F.octet_length("text")
    )
    assert to_multiset(filtered_df, "source") == {("long",): 22, ("short",): 200}


def test_default_weights_downweight_only_oversized_sources():
    assert compute_tempered_weights(
        {"hot": 400, "a": 50, "b": 30, "c": 19, "d": 1}
    ) == {
        "hot": 200,
        **{"a": 50, "b": 30, "c": 19, "d": 1},
    }
    smaller_sources = {"a": 10**11, "b": 10**10, "c": 1}
    assert (
        compute_tempered_weights({"hot": 10**12, **smaller_sources}).items()
        > smaller_sources.items()
    )


def test_preserves_columns_of_edge_case_documents(spark, without_broadcasts):
    rows = [
        (*doc, [None, "a", ""][len(doc[1] or "") % 3])
        for doc in make_edge_case_documents()
    ]
    docs_df = frame(spark, rows, "source string")
    mixed_df = mix_sources(docs_df, block_size=2)
    assert (
        mixed_df.columns
        == [name for name in docs_df.columns if name not in MIX_COLUMNS] + MIX_COLUMNS
    )
    assert to_multiset(mixed_df, "doc_id", "text", "source") == to_multiset(rows)
    assert len(to_multiset(mixed_df, "position")) == len(rows)


def test_unselected_text_column_is_pruned_before_shuffle(spark, small_tables):
    plan = source_mix(spark, small_tables)._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Window":
        plan = plan.children().head()
    # The only remaining string columns are the source key and the source output column.
    assert plan.schema().catalogString().count("string") <= 2


def test_sample_corpus_is_mixed_proportionally(spark, medium_tables):
    rows = source_mix(spark, medium_tables).collect()
    assert len({row.doc_id for row in rows}) == len(rows) == 1000
    schedule = get_sources_in_slot_order(rows)
    assert_proportional_mix(
        schedule, {row.source: round(row.weight * len(schedule)) for row in rows}
    )


def test_empty_table_and_invalid_weights(spark):
    assert not mix_sources(make_docs_by_source(spark, {})).collect()
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(make_docs_by_source(spark, {}), {"web": -1})
