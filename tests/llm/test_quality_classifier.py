"""Test the quality classifier's held-out accuracy and calibration."""

import zlib
from collections import defaultdict
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from dockflow.llm.network import fit_temperature, fit_network
from dockflow.llm.quality_classifier import (
    DIMENSIONS,
    SLOTS,
    _index_entries,
    fit_quality_model,
    fit_word_vectors,
)
from dockflow.llm.queries import quality_scores, read_corpus
from dockflow.llm.words import split_words
from tests.llm.corpus import (
    to_multiset,
    frame,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int").selectExpr(
        "*", "1 AS text"
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


def test_hidden_layer_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (features.prod(axis=1) > 0).astype(int)
    network = fit_network(features[:2000], labels[:2000])
    assert (
        np.mean((network.probabilities(features[2000:]) >= 0.5) == labels[2000:]) > 0.95
    )


def test_classifies_held_out_rows_without_label_leakage(spark, medium_tables, tmp_path):
    rows_by_id = {
        row.doc_id: row for row in quality_scores(spark, medium_tables).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in rows_by_id.items()
    )
    labels = read_table_rows(medium_tables, "labels", "doc_id", "quality")
    for expected_label in (0, 1):
        held_out_rows = [
            rows_by_id[doc_id]
            for doc_id, label in labels
            if label == expected_label and rows_by_id[doc_id].held_out
        ]
        assert (
            np.mean([row.predicted == expected_label for row in held_out_rows]) >= 0.9
        )

    relabel_expr = (
        "IF(crc32(binary(string(doc_id))) % 3 = 1, 1 - quality, quality) AS quality"
    )
    relabelled_df = read_corpus(spark, medium_tables, "labels").selectExpr(
        "doc_id", relabel_expr
    )
    relabelled_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = read_corpus(spark, medium_tables).select("doc_id", "text").repartition(3)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(quality_scores(spark, tmp_path)) == to_multiset(
        rows_by_id.values()
    )


def test_word_vectors_use_context_within_each_document(spark):
    vectors = fit_word_vectors(
        frame(spark, [(1, "left one right"), (2, "left two right"), (3, "far")])
    )
    nonzero_vectors = vectors[vectors.any(axis=1)]
    # "one" and "two" share the same context words, as do "left" and "right"; "far" has none.
    assert len(nonzero_vectors) == 4 and len(np.unique(nonzero_vectors, axis=0)) == 2


def test_edge_case_documents_and_labels_with_capped_training_sample(spark):
    synthetic_docs = [
        (100 + n, generate_text(n, 60).replace(" ", " " if n % 2 else "## "))
        for n in range(200)
    ]
    labels = [(100 + n, n % 2) for n in range(150)] * 2 + [
        (None, 1),
        (1, None),
        (2, 7),
        (999, 0),
    ]
    docs_df = frame(spark, make_edge_case_documents() + synthetic_docs)
    scores_df = fit_quality_model(
        docs_df, make_labels_df(spark, labels), max_training_rows=60
    ).score(docs_df)
    assert to_multiset(scores_df, "doc_id") == to_multiset(docs_df, "doc_id")
    scores_by_id = dict(scores_df.collect())
    assert all(0 <= score <= 1 for score in scores_by_id.values())
    assert (
        scores_by_id[2] == scores_by_id[3] == scores_by_id[4] == 0
        and scores_by_id[1] == scores_by_id[5]
    )
    assert all((scores_by_id[100 + n] >= 0.5) == n % 2 for n in range(150, 200))


def test_scores_match_per_word_reference_implementation(spark):
    @cache
    def get_slot_and_index_vector(word):
        tokens = split_words(pa.array([word]))
        index_vector = np.zeros(DIMENSIONS)
        for dimension, sign in _index_entries(tokens, tokens.hashes()):
            index_vector[dimension] += sign
        return int(tokens.hashes()[0] % SLOTS), index_vector

    docs = [
        (n, generate_text(n, 30).replace(" ", " " if n % 2 else "! ", n % 9))
        for n in range(60)
    ]
    encoded_docs = [
        list(map(get_slot_and_index_vector, text.split())) for _, text in docs
    ]
    context_vectors = defaultdict(int)
    for (left_slot, left_vector), (right_slot, right_vector) in (
        pair for doc in encoded_docs for pair in pairwise(doc)
    ):
        context_vectors[left_slot] = context_vectors[left_slot] + right_vector
        context_vectors[right_slot] = context_vectors[right_slot] + left_vector
    unit_vectors = {
        slot: vector / max(np.linalg.norm(vector), 1)
        for slot, vector in context_vectors.items()
    }
    pooled = [
        np.mean(
            [[*unit_vectors[slot], *index_vector] for slot, index_vector in doc], axis=0
        )
        for doc in encoded_docs
    ]

    model = fit_quality_model(
        frame(spark, docs), make_labels_df(spark, [(n, n % 2) for n in range(40)])
    )
    scores = [score for _, score in sorted(model.score(frame(spark, docs)).collect())]
    assert scores == pytest.approx(
        model.network.probabilities(np.array(pooled)), abs=1e-4
    )


def test_empty_tables(spark):
    model = fit_quality_model(frame(spark, []), make_labels_df(spark, []))
    assert not model.score(frame(spark, [])).collect()
    assert to_multiset(model.score(frame(spark, [(1, "some words")]))) == to_multiset(
        [(1, 0.5)]
    )
