"""Leave-one-out document scoring with a stupid-backoff language model (Brants et al., 2007).

N-grams of every order are exploded, counted in hash-partitioned tables, joined with those counts
and aggregated per document. The model is never collected, broadcast or pruned.

There are two implementations. The plain one has a row per n-gram and document, keyed by the n-gram
text. The packed one uses :mod:`dockflow.llm.tallies` and shuffles a small fraction of the data.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.arrays import (
    distinct,
    from_varints,
    lengths_to_offsets,
    owners,
    ranges,
    sum_segments,
    to_varints,
    hash_windows,
)
from dockflow.llm.documents import select_keyed_documents
from dockflow.llm.steps import store, materialize_with_metrics
from dockflow.llm.tallies import BLOCK_BYTES, Block, map_with_counts
from dockflow.llm.words import WHITESPACE, to_lowercase, split_words
from dockflow.operators.joins import lookup

ORDER = 3
BACKOFF = 0.4
SEPARATORS = WHITESPACE + b".,;:"
# Number of shuffle rounds for the packed keys. This does not affect results.
ROUNDS = 2


def _pack_block(batch: pa.RecordBatch, order: int) -> tuple[Block, int]:
    """Dictionary-encode words by frequency rank within the block, at about two bytes per word."""
    words = split_words(to_lowercase(batch["text"]), SEPARATORS)
    vocabulary, word_ids = distinct(words.hashes())
    frequency_order = np.argsort(-np.bincount(word_ids), kind="stable")
    block = {
        "doc_id": batch["doc_id"],
        "n_words": pa.array(words.counts),
        "vocabulary": pa.array(vocabulary[frequency_order]),
        "ranks": to_varints(
            np.argsort(frequency_order)[word_ids], np.array([0, len(word_ids)])
        ),
    }
    return block, order * len(word_ids)


class _NgramBlock:
    """A block's within-document n-grams, ordered by size and indexed by last-word position."""

    def __init__(self, block: Block, order: int, backoff: float) -> None:
        self._block, self._backoff = block, backoff
        words = block["vocabulary"].to_numpy()[from_varints(block["ranks"])[0]]
        self._offsets = lengths_to_offsets(block["n_words"].to_numpy())
        self._lasts = [
            ranges(
                self._offsets[:-1] + context_len,
                np.maximum(np.diff(self._offsets) - context_len, 0),
            )
            for context_len in range(order)
        ]
        self.hashes = np.concatenate(
            [
                hash_windows(words, n + 1)[end_idx - n]
                for n, end_idx in enumerate(self._lasts)
            ]
        )

    def _elsewhere(
        self, totals: np.ndarray, inverse: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield last-word positions and leave-one-document-out counts for each n-gram size."""
        doc_key_offsets = owners(self._offsets) * len(totals)
        split_points = np.cumsum([len(end_idx) for end_idx in self._lasts])
        for end_idx, keys in zip(self._lasts, np.split(inverse, split_points)):
            _, doc_ngram_ids = distinct(
                (doc_key_offsets[end_idx] + keys).view(np.uint64)
            )
            yield end_idx, totals[keys] - np.bincount(doc_ngram_ids)[doc_ngram_ids]

    def finish(self, totals: np.ndarray, inverse: np.ndarray) -> pa.Table:
        """Sum word log scores per document, leaving unigram scores to be normalized later."""
        (_, unigram_counts), *higher_orders = self._elsewhere(totals, inverse)
        ratio = np.maximum(unigram_counts, 0) + 1.0
        context_counts = unigram_counts
        backoffs = np.zeros(len(ratio), np.int8)
        is_unigram = np.ones(len(ratio), bool)
        for end_idx, counts in higher_orders:
            is_seen = (counts > 0) & (counts <= context_counts[end_idx - 1])
            seen_idx = end_idx[is_seen]
            backoffs[end_idx] += 1
            ratio[seen_idx] = counts[is_seen] / context_counts[seen_idx - 1]
            backoffs[seen_idx], is_unigram[seen_idx], context_counts[end_idx] = (
                0,
                False,
                counts,
            )
        n_backoffs = sum_segments(backoffs, self._offsets)
        scores = sum_segments(np.log10(ratio), self._offsets, np.float64)
        return pa.table(
            {
                "doc_id": self._block["doc_id"],
                "n_words": self._block["n_words"],
                "n_backoffs": n_backoffs,
                "n_unigrams": sum_segments(is_unigram, self._offsets),
                "partial_score": scores + n_backoffs * np.log10(self._backoff),
            }
        )


def _compute_leave_one_out_counts(tokenized: DataFrame, order: int) -> DataFrame:
    """Count each row's n-grams in all other rows, ordered by word position, then n-gram size."""
    # Left-pad with empty words, so any n-gram that includes padding starts with a space.
    padded = F.concat(F.array_repeat(F.lit(""), order - 1), "words")

    def ngrams_ending_at(_: Column, pos: Column) -> Column:
        ngrams = (F.slice("padded", pos + order - n, n + 1) for n in range(order))
        return F.array(*(F.array_join(words, " ") for words in ngrams))

    exploded = F.posexplode(F.flatten(F.transform("words", ngrams_ending_at))).alias(
        "place", "ngram"
    )
    doc_ngrams = store(
        store(tokenized.withColumn("padded", padded))
        .select("row", exploded)
        .groupBy("row", "ngram")
        .agg(F.collect_list("place").alias("places"))
    )
    corpus_counts = doc_ngrams.groupBy("ngram").agg(
        F.sum(F.size("places")).alias("total")
    )
    count = F.expr("if(startswith(ngram, ' '), 0, total - size(places))").alias("count")
    return (
        lookup(doc_ngrams, corpus_counts, "ngram")
        .select("row", F.explode("places").alias("place"), count)
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "count")))["count"].alias(
                "counts"
            )
        )
    )


def _sum_scores_plain(texts: DataFrame, order: int, backoff: float) -> DataFrame:
    """Compute the same output as :meth:`_NgramBlock.finish` from counts keyed by n-gram text."""
    words = F.regexp_extract_all(
        F.lower("text"), F.lit(f"[^{SEPARATORS.decode()}]+"), 0
    )
    indexed_texts = texts.withColumn("row", F.monotonically_increasing_id())
    tokenized = store(indexed_texts.select("row", "doc_id", words.alias("words")))

    def score_word(_: Column, pos: Column) -> Column:
        def get_count(size: int, lag: int = 0) -> Column:
            return F.get("counts", (pos - lag) * order + size - 1)

        longest_match = F.struct(
            F.lit(1).alias("size"), (get_count(1) + 1.0).alias("ratio")
        )
        for size in range(2, order + 1):
            ratio = F.try_divide(get_count(size), get_count(size - 1, lag=1)).alias(
                "ratio"
            )
            candidate = F.struct(F.lit(size).alias("size"), ratio)
            longest_match = F.when(get_count(size) > 0, candidate).otherwise(
                longest_match
            )
        return longest_match

    def sum_over_words(
        value_fn: Callable[[Column, Column], Column], dtype: str
    ) -> Column:
        return F.aggregate(
            F.transform("found", value_fn), F.lit(0).cast(dtype), lambda acc, x: acc + x
        )

    n_backoffs = sum_over_words(
        lambda word, pos: F.least(pos + 1, F.lit(order)) - word["size"], "bigint"
    )
    log_score = sum_over_words(lambda word, _: F.log10(word["ratio"]), "double")
    with_counts = tokenized.join(
        _compute_leave_one_out_counts(tokenized, order), "row", "left"
    )
    return with_counts.withColumn("found", F.transform("words", score_word)).select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        n_backoffs.alias("n_backoffs"),
        sum_over_words(lambda word, _: (word["size"] == 1).cast("int"), "bigint").alias(
            "n_unigrams"
        ),
        (log_score + n_backoffs * math.log10(backoff)).alias("partial_score"),
    )


def _sum_scores_packed(
    texts: DataFrame, order: int, backoff: float, block_bytes: int
) -> DataFrame:
    return map_with_counts(
        texts,
        partial(_pack_block, order=order),
        partial(_NgramBlock, order=order, backoff=backoff),
        "doc_id bigint, n_words bigint, n_backoffs bigint, n_unigrams bigint, partial_score double",
        block_bytes,
        rounds=ROUNDS,
    )


def compute_backoff_scores(
    docs: DataFrame,
    order: int = ORDER,
    backoff: float = BACKOFF,
    block_bytes: int = BLOCK_BYTES,
    packed: bool = True,
) -> DataFrame:
    """Score each row using the n-gram counts of all other rows.

    Text is lowercased and split on whitespace and ``.,;:``. A word's score is the relative
    frequency of the longest n-gram ending in it that occurs in another row, multiplied by
    ``backoff`` for each context word dropped. A unigram scores (count + 1) / (words + 1). A row's
    own counts are excluded because otherwise every n-gram would match and nothing would back off.

    Returns ``doc_id``, ``n_words``, ``n_backoffs``, the summed ``log10_score`` and per-word
    ``perplexity`` for each row. A text that is null, empty or has no words scores 0 with null
    perplexity. Ids pass through unchanged, including nulls. Duplicate rows contribute to each
    other's counts. Other columns are ignored, and empty input returns no rows. Each text is
    processed whole, using tens of times its size in memory.

    With ``packed``, n-grams are keyed by full 64-bit hashes. Otherwise they are keyed by their
    text, which uses only built-in functions but is several times more expensive.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be positive, and backoff above 0 and at most 1")
    sum_scores = (
        partial(_sum_scores_packed, block_bytes=block_bytes)
        if packed
        else _sum_scores_plain
    )
    sums = sum_scores(
        select_keyed_documents(docs).select("doc_id", "text"), order, backoff
    )
    sums, metrics = materialize_with_metrics(sums, words=F.sum("n_words"))
    n_other_words = (metrics["words"] or 0) - F.col("n_words")
    score = F.col("partial_score") - F.col("n_unigrams") * F.log10(n_other_words + 1)
    return sums.select(
        "doc_id",
        "n_words",
        "n_backoffs",
        score.alias("log10_score"),
        F.pow(F.lit(10.0), -F.try_divide(score, "n_words")).alias("perplexity"),
    )
