"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import re
from itertools import combinations

import pytest

from dockflow.llm.jaccard_join import (
    Banding,
    choose_banding,
    cluster_by_jaccard,
    deduplicate_by_jaccard,
)
from dockflow.llm.queries import near_duplicates
from tests.llm.corpus import (
    to_multiset,
    replace_words,
    frame,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)


def brute_force_jaccard_clusters(docs):
    tokenized_docs = [
        tuple(re.findall(r"[^ \t-\r]+", (text or "").lower())) for _, text in docs
    ]
    shingles = [
        {words[i : i + 5] for i in range(max(len(words) - 4, 1))}
        for words in tokenized_docs
    ]
    degrees = [0] * len(docs)
    clusters = [{i} for i in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        n_shared = len(shingles[a] & shingles[b])
        if 5 * n_shared >= 4 * (len(shingles[a]) + len(shingles[b]) - n_shared):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            merged = clusters[a] | clusters[b]
            for i in merged:
                clusters[i] = merged
    for (doc_id, _), members, degree in zip(docs, clusters, degrees):
        ids = [docs[i][0] for i in members if docs[i][0] is not None]
        yield doc_id, min(ids, default=None), degree


def test_banding_maximizes_rows_per_band_at_target_recall():
    assert choose_banding(0.8, 0.9999) == Banding(bands=24, rows=5)
    assert Banding(23, 5).recall(0.8) < 0.9999 and Banding(21, 6).recall(0.8) < 0.9999
    with pytest.raises(ValueError, match="cannot reach"):
        choose_banding(0.01, 0.9999)


def test_clusters_edge_cases_transitive_matches_and_sliced_group(
    spark, without_broadcasts
):
    base_text = generate_text("group", 100)
    tokens = [f"n{i}" for i in range(200)]
    similar_docs = [
        (100 + n, replace_words(base_text, n, n * n % 100 if n % 3 else n))
        for n in range(70)
    ]
    chained_docs = [(300 - n, " ".join(tokens[4 * n : 4 * n + 50])) for n in range(10)]
    # The longest text has 20 n-grams; the others share 16 (exactly at the threshold) and 12 of them.
    boundary_docs = [
        (400 + n, " ".join(tokens[150 : 150 + n]).upper()) for n in (24, 20, 16)
    ]
    docs = (
        make_edge_case_documents()
        + similar_docs
        + similar_docs[:5]
        + chained_docs
        + boundary_docs
    )
    assert to_multiset(
        cluster_by_jaccard(frame(spark, docs), slice_texts=8)
    ) == to_multiset(brute_force_jaccard_clusters(docs))


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs_df = frame(
        spark,
        make_edge_case_documents()
        + [(1, replace_words(generate_text("first", 120), 3))],
    )
    deduplicated_df = deduplicate_by_jaccard(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [1, 2, 6, 7, 7, None, -9, 2**62, 10, 11, 12]
    assert to_multiset(deduplicated_df, "doc_id") == to_multiset(zip(expected))


def test_skipping_connected_pairs_preserves_clusters(spark):
    base_text = generate_text("group", 100)
    docs = [
        (n, replace_words(base_text, *(n * step % 100 for step in range(1, n % 4 + 2))))
        for n in range(90)
    ]
    deduplicated_df = deduplicate_by_jaccard(frame(spark, docs), slice_texts=4)
    cluster_ids = {
        cluster_id for _, cluster_id, _ in brute_force_jaccard_clusters(docs)
    }
    assert 1 < len(cluster_ids) < 60 and to_multiset(
        deduplicated_df, "doc_id"
    ) == to_multiset(zip(cluster_ids))


def test_sample_corpus_matches_brute_force(spark, small_tables):
    expected = list(
        brute_force_jaccard_clusters(
            read_table_rows(small_tables, "documents", "doc_id", "text")
        )
    )
    assert any(degree for _, _, degree in expected)
    assert to_multiset(near_duplicates(spark, small_tables)) == to_multiset(expected)


def test_empty_table(spark):
    assert not cluster_by_jaccard(frame(spark, [])).collect()
