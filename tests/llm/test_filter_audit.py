"""Test the filter audit against brute force over all filter orders, and its trie against a dict."""

import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dockflow.llm.documents import MAX_DOC_ID, select_keyed_documents
from dockflow.llm.exact_duplicates import (
    flag_duplicates,
    compute_range_bounds,
    assign_ranges,
)
from dockflow.llm.filter_audit import audit_filters
from dockflow.llm.queries import filter_interactions
from dockflow.llm.radix_trie import RadixTrie
from dockflow.llm.sql import FILTER_INTERACTIONS
from tests.llm.corpus import (
    to_multiset,
    frame,
    make_edge_case_documents,
    generate_text,
    run_corpus_sql,
)
from tests.support import assert_results_equal


def make_labels_df(spark, rows):
    labels_df = spark.createDataFrame(rows, "doc_id bigint, quality int, toxic int")
    return labels_df.selectExpr("*", "1 AS mask", "1 AS good")


def is_copy(docs):
    rows = [(MAX_DOC_ID if doc[0] is None else doc[0], doc[1] or "") for doc in docs]
    min_id_by_text = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    return [doc_id > min_id_by_text[text] for doc_id, text in rows]


def get_failed_rules(text, is_duplicate):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    failure_flags = [
        len(words) < 50,
        100 * len(set(words)) < 65 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        any(symbol in text for symbol in "#$%&*|"),
        is_duplicate,
    ]
    return {rule for rule, failed in zip("ABCDE", failure_flags) if failed}


def brute_force_filter_audit(docs, labels):
    rows_by_source = defaultdict(list)
    for (doc_id, text, source), is_duplicate in zip(docs, is_copy(docs)):
        rows_by_source[source or ""].append(
            (doc_id, get_failed_rules(text or "", is_duplicate))
        )
    positive_id_sets = [
        {row[0] for row in labels if row[column] == 1} - {None} for column in (1, 2)
    ]
    for group_key, rows in rows_by_source.items():
        steps, shapley = [], Counter()
        for order in map("".join, permutations("ABCDE")):
            remaining = rows
            for step, rule in enumerate(order, 1):
                removed_ids = [doc_id for doc_id, failed in remaining if rule in failed]
                remaining = [row for row in remaining if rule not in row[1]]
                n_redundant = sum(rule in failed for _, failed in rows) - len(
                    removed_ids
                )
                n_unique = sum(failed == {rule} for _, failed in rows)
                removed_per_label = (
                    sum(doc_id in ids for doc_id in removed_ids)
                    for ids in positive_id_sets
                )
                steps.append(
                    (
                        group_key,
                        order,
                        step,
                        len(remaining),
                        len(removed_ids),
                        n_redundant,
                        n_unique,
                        *removed_per_label,
                    )
                )
                shapley[rule] += len(removed_ids)
        yield from ((*row, shapley[row[1][row[2] - 1]]) for row in steps)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.tuples(st.text("ab\0", max_size=9).map(str.encode), st.integers(-3, 9)))
)
def test_trie_grouping_matches_dict_grouping(rows):
    trie, groups = RadixTrie(), defaultdict(list)
    for row_index, (text, doc_id) in enumerate(rows):
        trie.insert(text, doc_id, row_index)
        groups[text].append(row_index)
    expected = [
        (group, min(rows[row_index][1] for row_index in group))
        for group in groups.values()
    ]
    assert sorted((node.rows, node.lowest_id) for node in trie.terminals()) == expected


def test_hot_key_and_shared_prefix_are_split_across_ranges_and_flagged(spark):
    hot_text = generate_text("hot", 60)
    prefix = generate_text("opening", 60)
    docs = [
        (
            n * 7919 % 3001,
            [hot_text, f"{prefix}{n % 700}", generate_text(n % 800, 60)][n % 3],
        )
        for n in range(3000)
    ]
    keyed_df = select_keyed_documents(frame(spark, docs))
    bounds = compute_range_bounds(keyed_df, range_bytes=40_000)
    assert (
        min(map(len, bounds)) < 20
        and max(to_multiset(assign_ranges(keyed_df, bounds), "range").values()) < 250
    )
    flagged_df = flag_duplicates(keyed_df, range_bytes=40_000, trie_bytes=3000)
    expected = zip((doc_id for doc_id, _ in docs), is_copy(docs))
    assert to_multiset(flagged_df, "doc_id", "is_duplicate") == to_multiset(expected)


def test_edge_case_documents_and_filter_boundaries_match_brute_force(
    spark, without_broadcasts
):
    def make_text(n_distinct, n_words):
        return " ".join(f"w{i % n_distinct}" for i in range(n_words))

    boundary_texts = [
        make_text(49, 49),
        make_text(50, 50),
        make_text(64, 100),
        make_text(65, 100),
        f"{make_text(60, 60)}|",
    ]
    boundary_texts += [
        "A" + "É" * 19,
        "A" + "\N{PACKAGE}" * 18,
        "A B # " * 9,
        "A B # " * 9,
    ]
    docs = make_edge_case_documents() + list(enumerate(boundary_texts, 20))
    docs = [(*doc, [None, "", "web", "book"][i % 4]) for i, doc in enumerate(docs)]
    labels = [(5, 1, 1), (5, 0, 1), (6, 1, None), (20, None, 1), (22, 1, 0)]
    labels += [(None, 1, 1), (99, 1, 1)]
    result_df = audit_filters(
        frame(spark, docs, "source string"), make_labels_df(spark, labels)
    )
    assert to_multiset(result_df) == to_multiset(brute_force_filter_audit(docs, labels))


def test_custom_filters_and_grouping_column(spark):
    docs_df = frame(
        spark, [(1, "a", "en"), (2, "a", "en"), (3, None, "en")], "lang string"
    )
    result_df = audit_filters(
        docs_df, make_labels_df(spark, []), {"S": F.length("text") < 2}, "X", "lang"
    )
    assert to_multiset(
        result_df, "part", "filter_order", "step", "removed", "shapley"
    ) == to_multiset(
        [
            ("en", "SX", 1, 2, 3),
            ("en", "SX", 2, 0, 1),
            ("en", "XS", 1, 1, 1),
            ("en", "XS", 2, 1, 3),
        ]
    )
    with pytest.raises(ValueError, match="letter of its own"):
        audit_filters(docs_df, make_labels_df(spark, []), duplicates="A")


def test_sample_corpus_matches_reference_sql(spark, medium_tables):
    expected = run_corpus_sql(FILTER_INTERACTIONS, medium_tables)
    assert_results_equal(filter_interactions(spark, medium_tables), expected)


def test_empty_table(spark):
    assert not audit_filters(
        frame(spark, [], "source string"), make_labels_df(spark, [])
    ).collect()
