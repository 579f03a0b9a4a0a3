"""Test line deduplication against a sequential, single-pass reference implementation."""

import random

from dockflow.llm.documents import id_sort_key, select_keyed_documents
from dockflow.llm.line_dedup import remove_repeated_lines
from dockflow.llm.queries import repeated_lines
from tests.llm.corpus import (
    to_multiset,
    frame,
    make_edge_case_documents,
    find_consecutive_ranges,
    read_table_rows,
)


def brute_force_line_dedup(ordered_docs):
    seen, results = set(), {}
    for doc_id, text in ordered_docs:
        if (doc_id, text) not in results:
            lines, removed = text.split("\n") if text else [], set()
            nonblank_indices = [
                i for i, line in enumerate(lines) if line.strip(" \t\r\v\f")
            ]
            for indices in zip(
                nonblank_indices, nonblank_indices[1:], nonblank_indices[2:]
            ):
                window = tuple(lines[i].strip(" \t\r\v\f") for i in indices)
                removed |= (
                    set(range(indices[0], indices[2] + 1)) if window in seen else set()
                )
                seen.add(window)
            deduplicated_text = "\n".join(
                line for i, line in enumerate(lines) if i not in removed
            )
            results[doc_id, text] = (
                doc_id,
                deduplicated_text,
                len(lines),
                len(removed),
                find_consecutive_ranges(removed),
            )
        yield results[doc_id, text]


def test_matches_hand_computed_results(spark):
    docs = [
        (2, "x\na\nb\nc\nd\ny\na\nb"),
        (1, "a\nb\nc\nd"),
        (3, "a\r\n\n  b\nc\n"),
        (4, "k\nk\nk\nk"),
    ]
    assert to_multiset(remove_repeated_lines(frame(spark, docs))) == to_multiset(
        [
            (1, "a\nb\nc\nd", 4, 0, []),
            (2, "x\ny\na\nb", 8, 4, [(1, 5)]),
            (3, "", 5, 4, [(0, 4)]),
            (4, "k", 4, 3, [(1, 4)]),
        ]
    )


def test_edge_case_and_random_documents_match_brute_force(spark, without_broadcasts):
    rng = random.Random(1)
    lines = ["a", "b", "c", "d", "e", "", " a"]
    rows = [(n, "\n".join(rng.choices(lines, k=n % 14))) for n in range(100, 200)]
    docs_df = frame(spark, make_edge_case_documents() + rows)
    ordered_docs = (
        select_keyed_documents(docs_df)
        .orderBy(id_sort_key(), "text_hash")
        .select("doc_id", "text")
        .collect()
    )
    assert to_multiset(remove_repeated_lines(docs_df)) == to_multiset(
        brute_force_line_dedup(ordered_docs)
    )


def test_sample_corpus_matches_brute_force(spark, medium_tables):
    docs = sorted(read_table_rows(medium_tables, "documents", "doc_id", "text"))
    actual = to_multiset(
        repeated_lines(spark, medium_tables), "doc_id", "text", "n_lines", "n_removed"
    )
    assert actual == to_multiset(row[:4] for row in brute_force_line_dedup(docs))


def test_empty_table(spark):
    assert not remove_repeated_lines(frame(spark, [])).collect()
