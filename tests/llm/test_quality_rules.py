"""Test Kneser-Ney models and quality rules against pure-Python reference implementations."""

import math
import random
import re
from collections import Counter, defaultdict
from statistics import fmean, median

import numpy as np
import pytest

from dockflow.llm.documents import select_keyed_documents
from dockflow.llm.kneser_ney import compute_cross_entropies, fit_models
from dockflow.llm.quality_rules import evaluate_quality, filter_by_quality_rules
from dockflow.llm.queries import quality_verdicts
from tests.llm.corpus import (
    to_multiset,
    replace_words,
    frame,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)

METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def ngrams(text, order):
    data = b"\xff" * (order - 1) + text.encode()
    return [data[i : i + order] for i in range(len(data) - order + 1)]


class ReferenceNgramModel:
    def __init__(self, counts):
        self.counts = counts
        self.followers = defaultdict(list)
        for gram, count in counts.items():
            self.followers[gram[:-1]].append(count)
        n, self.discounts = Counter(counts.values()), [0]
        for k in (1, 2, 3):
            has_counts = n[k] and n[1]
            estimate = (
                has_counts and k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
            )
            self.discounts.append(estimate if 0 < estimate < k else k / 2)
        continuation_counts = Counter(gram[1:] for gram in counts if len(gram) > 1)
        self.lower = (
            ReferenceNgramModel(continuation_counts) if continuation_counts else None
        )

    def probability(self, gram):
        lower_order_prob = self.lower.probability(gram[1:]) if self.lower else 1 / 256
        if not (follower_counts := self.followers[gram[:-1]]):
            return lower_order_prob
        discount_mass = sum(self.discounts[min(count, 3)] for count in follower_counts)
        count = self.counts[gram]
        return (
            count - self.discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(follower_counts)


def compute_expected_metrics(doc_id, text):
    text = text or ""
    words = tuple(re.findall(r"[^\x20\x09-\x0D]+", text))
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [words[i : i + 8] for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated_positions = {
        i + k
        for i, window in enumerate(windows)
        if counts[window] > 1
        for k in range(8)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


@pytest.mark.parametrize(("order", "terms_per_shard"), [(2, 10_000), (5, 6000)])
def test_models_match_reference_for_any_shard_count(spark, order, terms_per_shard):
    def make_keyed_df(rows):
        docs_df = spark.createDataFrame(
            rows, "doc_id bigint, text string, model bigint"
        )
        return select_keyed_documents(docs_df, "model")

    train_rows = [(n, generate_text(n, 60 * n) + " é", n % 2) for n in range(8)]
    eval_rows = [
        (n, f"{generate_text(-n, 30)} unseen ü", n % 3) for n in range(6)
    ] + train_rows[:2] * 2
    shards = fit_models(
        make_keyed_df(train_rows), order, terms_per_shard=terms_per_shard
    )
    assert (shards.count() > 1) == (order == 5)
    result_df = compute_cross_entropies(
        make_keyed_df([(n, *row[1:]) for n, row in enumerate(eval_rows)]), shards
    )
    entropies = {row.doc_id: row.cross_entropy for row in result_df.collect()}
    medians = {row.doc_id: row.median_entropy for row in result_df.collect()}
    for doc_id, (_, text, model_id) in enumerate(eval_rows):
        train_grams = [
            gram
            for _, train_text, key in train_rows
            if key == model_id
            for gram in ngrams(train_text, order)
        ]
        model, eval_grams = ReferenceNgramModel(Counter(train_grams)), ngrams(
            text, order
        )
        context = eval_grams[-1][:-1]
        total_prob = sum(
            model.probability(context + bytes([byte])) for byte in range(256)
        )
        assert total_prob == pytest.approx(1)
        expected = -sum(math.log(model.probability(gram)) for gram in eval_grams) / len(
            eval_grams
        )
        assert entropies[doc_id] == pytest.approx(expected, abs=1e-5)
        losses = [-math.log(model.probability(gram)) for gram in eval_grams]
        segments = [
            losses[len(losses) * n // 9 : len(losses) * (n + 1) // 9] or losses
            for n in range(9)
        ]
        assert medians[doc_id] == pytest.approx(median(map(fmean, segments)), abs=1e-5)


def test_metrics_for_edge_case_documents(spark, without_broadcasts):
    eight_words = "a b c d e f g h"
    docs = make_edge_case_documents() + [
        (20, f"{eight_words} {generate_text(1, 37)} {eight_words}"),
        (21, f"{eight_words} {generate_text(1, 38)} {eight_words}"),
        (22, "x <#>\n\n \nx <#>\n\n \nx <#> "),
    ]
    rows = [(*doc, [None, "en", "xx"][i % 3]) for i, doc in enumerate(docs)]
    result_df = evaluate_quality(frame(spark, rows, "lang string"))
    assert to_multiset(result_df, *METRIC_COLUMNS) == to_multiset(
        compute_expected_metrics(*doc) for doc in docs
    )
    assert result_df.filter("kept AND base_failed OR kept IS NULL").isEmpty()


def test_perplexity_thresholds_are_per_language_and_keep_duplicates(spark):
    rng = random.Random(0)

    def generate_random_words(alphabet):
        return " ".join("".join(rng.choices(alphabet, k=6)) for _ in range(80))

    footer = " ".join(f"Notice{i}of the publisher" for i in range(8))
    valid_rows = [(n, generate_text(n, 300), "aa") for n in range(80)]
    valid_rows += [(100 + n, generate_text("copied", 300), "aa") for n in range(40)]
    valid_rows += [
        (200 + n, f"{generate_random_words('cjqwxyCJQWXY')} {footer}", "bb")
        for n in range(80)
    ]
    junk_rows = [
        (300, generate_random_words("cjqwxyCJQWXY"), "aa"),
        (301, generate_text(1, 300).replace(" ", " | "), "aa"),
        (302, footer, "bb"),
        (303, "too short", "aa"),
    ]
    docs_df = frame(spark, valid_rows + junk_rows, "lang string")
    reasons = ["high_perplexity", "high_perplexity", "low_perplexity", "too_short"]
    rejected_df = evaluate_quality(docs_df).filter("NOT kept")
    assert to_multiset(rejected_df, "doc_id", "reason") == to_multiset(
        enumerate(reasons, 300)
    )
    filtered_df = filter_by_quality_rules(docs_df)
    assert filtered_df.columns == docs_df.columns and to_multiset(
        filtered_df, "doc_id", "text", "lang"
    ) == to_multiset(valid_rows)


def test_rejects_pipe_delimited_junk_when_prose_contains_table_rows(spark):
    # Synthetic data: prose, some with a table row or quotation, and junk resembling a long row.
    def make_table_row(seed, n_words):
        return generate_text(("row", seed), n_words).replace(" ", " | ")

    quotation = (
        "Why, the quick tawny fox jumped over the sleepy watchdog twice that day"
    )
    valid_rows = [(0, f"{generate_text(0, 80)} {quotation}", "aa")]
    valid_rows += [(n, generate_text(n, 300), "aa") for n in range(1, 190)]
    valid_rows += [
        (n, f"{generate_text(n, 300)}\n{make_table_row(n, 6)}", "aa")
        for n in range(190, 200)
    ]
    junk_rows = [(n, make_table_row(n, 100), "aa") for n in range(200, 220)]
    docs_df = frame(spark, valid_rows + junk_rows, "lang string")
    result_df = evaluate_quality(docs_df)
    assert to_multiset(
        result_df.filter("kept AND perplexity > high"), "doc_id"
    ) == to_multiset([(0,)])
    rejected_df = result_df.filter("NOT kept")
    assert to_multiset(rejected_df, "doc_id", "reason") == to_multiset(
        (n, "high_perplexity") for n, _, _ in junk_rows
    )
    assert to_multiset(
        filter_by_quality_rules(docs_df), "doc_id", "text", "lang"
    ) == to_multiset(valid_rows)


def generate_gibberish(seed, n_words):
    """Generate synthetic words from letters that do not appear in the test prose."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("cjqwxy", k=6)) for _ in range(n_words))


def test_thresholds_and_verdicts_match_reference_models(spark):
    texts = (
        [generate_text(n, 150) for n in range(50)]
        + [generate_gibberish(0, 90)] * 70
        + [generate_text(1, 150)] * 9
    )
    texts += [
        f"{generate_text(-n, 90)} {generate_gibberish(n, 3 * n)}" for n in range(1, 9)
    ] + ["short"]
    docs_df = frame(
        spark, [(n, text, "aa") for n, text in enumerate(texts)], "lang string"
    )
    fold_by_text = {
        row.text: row.text_hash % 2
        for row in select_keyed_documents(docs_df).collect()
        if row.text != "short"
    }
    models = [
        ReferenceNgramModel(
            Counter(
                g
                for text in fold_by_text
                if fold_by_text[text] != fold
                for g in ngrams(text, 4)
            )
        )
        for fold in (0, 1)
    ]
    losses_by_text = {
        t: [-math.log(models[fold_by_text[t]].probability(g)) for g in ngrams(t, 4)]
        for t in fold_by_text
    }
    q1, q3 = np.quantile(
        [round(fmean(losses), 3) for losses in losses_by_text.values()], [0.25, 0.75]
    )
    margin = max(3 * (q3 - q1), math.log(1.5))
    low, high = q1 - margin, q3 + margin

    def passes_thresholds(losses):
        median_entropy = median(
            fmean(losses[len(losses) * n // 9 : len(losses) * (n + 1) // 9])
            for n in range(9)
        )
        return low <= fmean(losses) <= high + math.log(2) * (median_entropy <= high)

    rows = sorted(
        evaluate_quality(docs_df).select("doc_id", "kept", "low", "high").collect()
    )
    assert rows[0][2:] == pytest.approx((math.exp(low), math.exp(high)), rel=0.005)
    assert [row.kept for row in rows] == [
        text in losses_by_text and passes_thresholds(losses_by_text[text])
        for text in texts
    ]


def test_duplicated_junk_does_not_skew_thresholds(spark, medium_tables):
    corpus_rows = read_table_rows(medium_tables, "documents", "doc_id", "text", "lang")
    english_docs = [row[:2] for row in corpus_rows if row[2] == "en"]
    junk = generate_gibberish(0, 120)
    duplicates_by_case = {"none": []}
    for size in (209, 1830):
        duplicates_by_case[f"{size} exact"] = [(-1, junk)] * size
        duplicates_by_case[f"{size} near"] = [
            (-1 - n, f"{replace_words(junk, n % 120)} x{n}") for n in range(size)
        ]
    # Languages are evaluated independently, so each case uses its own language label.
    rows = [
        (*doc, case)
        for case, duplicates in duplicates_by_case.items()
        for doc in english_docs + duplicates
    ]
    accepted_ids = defaultdict(set)
    for row in (
        evaluate_quality(frame(spark, rows, "lang string")).filter("kept").collect()
    ):
        accepted_ids[row.lang].add(row.doc_id)
    assert len(accepted_ids["none"]) > 500 and accepted_ids == dict.fromkeys(
        duplicates_by_case, accepted_ids["none"]
    )


def test_sample_corpus_keeps_prose_and_rejects_junk(spark, medium_tables):
    result_df = quality_verdicts(spark, medium_tables)
    docs = read_table_rows(medium_tables, "documents", "doc_id", "text")
    assert to_multiset(result_df, *METRIC_COLUMNS) == to_multiset(
        compute_expected_metrics(*doc) for doc in docs
    )
    verdicts = dict(
        result_df.filter("NOT base_failed").select("doc_id", "kept").collect()
    )
    labels = read_table_rows(medium_tables, "labels", "doc_id", "quality")
    confusion_matrix = Counter(
        (quality, verdicts[doc_id]) for doc_id, quality in labels if doc_id in verdicts
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_tables_without_prose(spark):
    assert not evaluate_quality(frame(spark, [], "lang string")).collect()
    symbols = " ".join(f"#{i}" for i in range(30))
    (row,) = evaluate_quality(
        frame(spark, [(1, symbols, None)], "lang string")
    ).collect()
    assert (row.kept, row.low, row.perplexity) == (True, None, pytest.approx(256))
