"""Test Stupid Backoff scores against a direct implementation of the recursive definition."""

import math
import re
from collections import Counter

import pytest

from dockflow.llm import tallies
from dockflow.llm.lm_scoring import compute_backoff_scores
from dockflow.llm.queries import language_model_scores
from dockflow.llm.sql import LANGUAGE_MODEL_SCORES
from tests.llm.corpus import (
    frame,
    make_edge_case_documents,
    generate_text,
    run_corpus_sql,
)
from tests.support import assert_results_equal


def brute_force_lm_scores(docs, order):
    tokenized_docs = [
        tuple(re.findall(r"[^ \t-\r.,;:]+", (text or "").lower())) for _, text in docs
    ]
    ngram_sizes = range(1, order + 1)
    corpus_counts = Counter()
    counts_per_doc = [
        Counter(
            tokens[i : i + n] for n in ngram_sizes for i in range(len(tokens) - n + 1)
        )
        for tokens in tokenized_docs
    ]
    for doc_counts in counts_per_doc:
        corpus_counts.update(doc_counts)
    total_words = sum(map(len, tokenized_docs))
    for (doc_id, _), words, doc_counts in zip(docs, tokenized_docs, counts_per_doc):
        score = backoffs = 0
        for end in range(1, len(words) + 1):
            ngram = words[max(end - order, 0) : end]
            while len(ngram) > 1 and corpus_counts[ngram] == doc_counts[ngram]:
                ngram, backoffs = ngram[1:], backoffs + 1
            count = corpus_counts[ngram] - doc_counts[ngram]
            context_count = corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]]
            ratio = (
                count / context_count
                if len(ngram) > 1
                else (count + 1) / (total_words - len(words) + 1)
            )
            score += math.log10(ratio)
        yield doc_id, len(words), backoffs, score + backoffs * math.log10(0.4)


def assert_scores_match(actual, expected):
    actual, expected = (
        sorted(map(tuple, rows), key=lambda row: str(row[:3]))
        for rows in (actual, expected)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])


def test_matches_hand_computed_results(spark):
    rows = compute_backoff_scores(
        frame(spark, [(1, "A b, c"), (2, "a b d"), (3, None)])
    ).collect()
    scores = {row.doc_id: (row.log10_score, row.perplexity) for row in rows}
    # In the other documents, "a" is one of three words, "b" always follows it, and "c" is unseen
    # at every n-gram order.
    expected_score = 2 / 4 * 1 * 0.4**2 / 4
    assert scores[1] == pytest.approx(
        (math.log10(expected_score), expected_score ** (-1 / 3))
    )
    assert scores[3] == (0, None)


@pytest.mark.parametrize("packed", [True, False])
@pytest.mark.parametrize("order", [1, 4])
def test_edge_case_documents_match_brute_force_packed_and_unpacked(
    spark, order, packed
):
    docs = make_edge_case_documents() + [
        (100 + n, f"of the {generate_text(n, 40)} of the") for n in range(60)
    ]
    actual = compute_backoff_scores(
        frame(spark, docs), order, block_bytes=100, packed=packed
    ).collect()
    assert_scores_match(actual, brute_force_lm_scores(docs, order))


@pytest.mark.parametrize("level_bits", [3, 1])
def test_multilevel_key_partitioning_preserves_counts(spark, monkeypatch, level_bits):
    monkeypatch.setattr(tallies, "LEVEL_BITS", level_bits)
    docs = make_edge_case_documents() + [
        (100 + n, f"of the {generate_text(n % 40, 40)} of the") for n in range(60)
    ]
    actual = compute_backoff_scores(frame(spark, docs), block_bytes=100).collect()
    assert_scores_match(actual, brute_force_lm_scores(docs, 3))


def test_sample_corpus_matches_reference_sql(spark, small_tables):
    expected = run_corpus_sql(LANGUAGE_MODEL_SCORES, small_tables)
    assert_results_equal(language_model_scores(spark, small_tables), expected)


@pytest.mark.parametrize("packed", [True, False])
def test_empty_table(spark, packed):
    assert not compute_backoff_scores(frame(spark, []), packed=packed).collect()
