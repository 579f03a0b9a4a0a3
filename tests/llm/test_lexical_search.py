"""Test pruned BM25 search against exhaustive scoring of every query-document pair."""

import math
import re
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dockflow.llm.lexical_search import build_index
from dockflow.llm.max_score import Bm25, Shard
from dockflow.llm.queries import benchmark_search
from dockflow.llm.sql import BENCHMARK_SEARCH
from dockflow.llm.terms import count_terms
from tests.llm.corpus import (
    to_multiset,
    frame,
    make_edge_case_documents,
    generate_text,
    run_corpus_sql,
)
from tests.support import assert_results_equal


def terms(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_search(docs, queries, k):
    doc_term_counts = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    n_docs = len(doc_term_counts)
    n_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_frequencies = Counter(term for _, counts in doc_term_counts for term in counts)

    def score_term(term, counts):
        idf = math.floor(
            1000 * math.log((2 * n_docs + 2) / (2 * doc_frequencies[term] + 1))
        )
        length_norm = 25 + 75 * counts.total() * n_docs // n_terms
        return idf * (10**9 * counts[term] // (1000 * counts[term] + 8 * length_norm))

    for query_id, text in set(queries):
        hits = [
            (doc_id, sum(score_term(term, counts) for term in terms(text)))
            for doc_id, counts in doc_term_counts
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        yield from (
            (query_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1) if hit[1]
        )


def make_queries_df(spark, rows):
    queries_df = spark.createDataFrame(rows, "item_id string, text string")
    return queries_df.selectExpr(
        "*", "1 AS doc_id", "1 AS rank", "1 AS query", "1 AS key"
    )


def build_shard(texts, block):
    counts = count_terms(pa.array(texts), b" ")
    norms = np.array([100 * len(text.split()) for text in texts])
    shard = Shard.build(pa.array(range(len(texts))), norms, [counts], block)
    return Shard.from_row(shard.to_row(), 0)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text("aaaabbcde", min_size=1, max_size=6).map(" ".join),
        min_size=1,
        max_size=40,
    ),
    st.lists(st.sampled_from([1, 2, 9, 500]), min_size=5, max_size=5),
    st.integers(1, 5),
    st.integers(1, 6),
    st.integers(0, 99),
)
def test_pruning_preserves_top_k_and_ties(texts, weights, k, block, threshold_index):
    shard = build_shard(texts, block)
    vocabulary = [term.decode() for term in shard.terms.to_pylist()]
    scores = sum(
        weight
        * Bm25.impacts(np.array([text.count(term) for text in texts]), shard.norms)
        for term, weight in zip(vocabulary, weights)
    )
    threshold = scores[threshold_index] if threshold_index < len(texts) else 1
    top_docs, top_scores = shard.best(
        np.arange(len(vocabulary)), np.array(weights[: len(vocabulary)]), k, threshold
    )
    expected_docs = np.flatnonzero(scores >= max(threshold, sorted(scores)[-k:][0]))
    assert (
        top_docs.tolist() == expected_docs.tolist()
        and top_scores.tolist() == scores[expected_docs].tolist()
    )


def test_block_max_pruning_skips_more_blocks_than_posting_list_bounds():
    # Every posting block for "the" has a candidate, but only the first has a high enough max score.
    texts = ["rare the the the"] + [
        "the x x x" if n % 8 else "rare the x x" for n in range(799)
    ]
    shard = build_shard(texts, 8)
    with mock.patch.object(
        shard, "decompress", wraps=shard.decompress
    ) as decompress_spy:
        top_docs, _ = shard.best(
            np.array([0, 1]), np.array([1000, 10]), 1, 1000 * 714_285 + 8_000_000
        )
    assert top_docs.tolist() == [0]
    assert [len(call.args[0]) for call in decompress_spy.mock_calls] == [13, 1]


@pytest.mark.parametrize(
    ("k", "division", "query_bytes"),
    [(10, {}, 1 << 20), (3, {"shard_bytes": 4000, "block_postings": 2}, 25_000)],
)
def test_edge_cases_match_brute_force_regardless_of_partitioning(
    spark, without_broadcasts, k, division, query_bytes
):
    docs = make_edge_case_documents() + [
        (900 - n, generate_text(n % 70, 5 + n % 70)) for n in range(200)
    ]
    docs += [(doc_id, "Tied-TEXT_É é") for doc_id in [None, *range(40, 28, -1)]] + [
        (None, "word")
    ]
    queries = [(str(n), generate_text(("query", n), 3 * n)) for n in range(12)] + [
        ("null", None),
        (None, "TIED tied É"),
        *[("twice", "word")] * 2,
        ("twice", "z" * 5000),
        ("unknown", "nowhere ..."),
        ("long", generate_text("long", 400) * 12),
    ]
    index = build_index(frame(spark, docs), **division)
    result_df = index.search(
        make_queries_df(spark, queries), k, query_bytes=query_bytes
    )
    assert to_multiset(result_df) == to_multiset(brute_force_search(docs, queries, k))


def test_sample_corpus_matches_reference_sql(spark, medium_tables):
    expected = run_corpus_sql(BENCHMARK_SEARCH, medium_tables)
    assert_results_equal(benchmark_search(spark, medium_tables), expected)


def test_empty_tables(spark):
    for docs in ([], [(1, "?")]):
        assert (
            not build_index(frame(spark, docs))
            .search(make_queries_df(spark, [("a", "b")]))
            .collect()
        )
    index = build_index(frame(spark, [(1, "word")]))
    for queries in ([], [("a", "")]):
        assert not index.search(make_queries_df(spark, queries)).collect()
