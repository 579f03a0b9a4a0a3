"""Test benchmark decontamination against a brute-force sliding-window search."""

import hashlib
import math
import re
from collections import defaultdict
from fractions import Fraction

from dockflow.llm.decontamination import drop_contaminated, find_contamination
from dockflow.llm.queries import benchmark_contamination
from dockflow.llm.sql import BENCHMARK_CONTAMINATION
from tests.llm.corpus import (
    to_multiset,
    replace_words,
    frame,
    make_edge_case_documents,
    generate_text,
    run_corpus_sql,
    find_consecutive_ranges,
    read_table_rows,
)
from tests.support import assert_results_equal

COLUMNS = ("doc_id", "n_words", "n_hit", "spans", "item_ids")


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_contamination(docs, items):
    window_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            window_index[words[start : start + 10]].add(item_id)
    lengths = set(map(len, window_index))
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := window_index.get(words[start : start + length]):
                    hit_positions |= set(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), find_consecutive_ranges(
            hit_positions
        ), sorted(map(str, matched_ids - {None}))


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string").selectExpr(
        "*", "1 AS words"
    )


def test_edge_case_documents_and_items_match_brute_force(spark, without_broadcasts):
    docs = [
        *make_edge_case_documents(),
        (20, "Two, WORDS! two é"),
        (21, "É two_words"),
        (22, "a a a a a a"),
    ]
    items = [
        (10, " ".join(generate_text("first", 120).split()[5:30]).upper()),
        (9, generate_text("first", 12)),
        (9, generate_text("first", 12)),
        (3, "two words"),
        (4, "é"),
        (5, "a a a a"),
        (6, "word and more"),
        (7, None),
        (8, "?!"),
        (None, generate_text("nameless", 11)),
    ]
    result_df = find_contamination(frame(spark, docs), benchmark(spark, items))
    assert to_multiset(result_df, *COLUMNS) == to_multiset(
        brute_force_contamination(docs, items)
    )


def test_sample_corpus_matches_reference_sql(spark, medium_tables):
    expected = run_corpus_sql(BENCHMARK_CONTAMINATION, medium_tables)
    assert any(expected["contaminated"].to_pylist())
    assert_results_equal(benchmark_contamination(spark, medium_tables), expected)


def test_lower_containment_detects_edited_passages_and_preserves_columns(spark):
    item_text = " ".join(f"w{i}" for i in range(20))
    edits = [(), (0,), (7,), (0, 19), (3, 4), (0, 10), (5, 12), (1, 9, 17)]
    docs_df = frame(
        spark,
        [
            (n, f"before {replace_words(item_text, *positions)} after")
            for n, positions in enumerate(edits)
        ],
    )
    clean_df = drop_contaminated(
        docs_df, benchmark(spark, [(1, item_text)]), window=20, containment=0.75
    )

    def count_unchanged_trigrams(edited_positions):
        return sum(not {i, i + 1, i + 2} & set(edited_positions) for i in range(18))

    expected = [
        (n,)
        for n, positions in enumerate(edits)
        if count_unchanged_trigrams(positions) < math.ceil(Fraction(3, 4) * 18)
    ]
    assert clean_df.columns == docs_df.columns and to_multiset(
        clean_df, "doc_id"
    ) == to_multiset(expected) == to_multiset([(6,), (7,)])


def test_sample_corpus_item_counts_and_digests_match_brute_force(spark, small_tables):
    docs = read_table_rows(small_tables, "documents", "doc_id", "text")
    items = read_table_rows(small_tables, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
        )
        for doc_id, *_, ids in brute_force_contamination(docs, items)
    ]
    result_df = benchmark_contamination(spark, small_tables)
    assert any(n_items for _, n_items, _ in expected)
    assert to_multiset(result_df, "doc_id", "n_items", "items_sha256") == to_multiset(
        expected
    )


def test_empty_tables(spark):
    assert not find_contamination(
        frame(spark, []), benchmark(spark, [(1, "a b")])
    ).collect()
    result_df = find_contamination(frame(spark, [(1, "a b")]), benchmark(spark, []))
    assert to_multiset(result_df, *COLUMNS) == to_multiset([(1, 2, 0, [], [])])
