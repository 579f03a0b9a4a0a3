"""Filter out documents that are short, repetitive, or outside their language's perplexity bounds.

Each language's prose is split into two folds, with a Kneser-Ney model fitted to each. A document is
scored by the other fold's model, so neither it nor its duplicates leak into that model's training
data. Exact and near duplicates count only once when fitting the models and computing the bounds.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.arrays import (
    split_batches_by_size,
    distinct,
    owners,
    to_byte_buffer,
    sum_segments,
    hash_uint64,
)
from dockflow.llm.documents import KEY_COLUMNS, key_columns, select_keyed_documents
from dockflow.llm.kneser_ney import ORDER, compute_cross_entropies, fit_models
from dockflow.llm.originals import find_near_duplicates, sketches
from dockflow.llm.steps import store, materialize_for_join
from dockflow.llm.words import WHITESPACE, WordSpans, byte_mask, split_words
from dockflow.operators.joins import lookup

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = b"#*$%&|<>"
# Texts above this symbol-to-word ratio are scored, but excluded from training as non-prose.
PROSE_SYMBOLS_PER_WORD = 0.1

# The bounds extend beyond the log-perplexity quartiles by this many interquartile ranges, and by at
# least MIN_FACTOR in perplexity, to avoid rejecting prose when the IQR is near zero. Junk made of
# known words has only about twice the per-byte perplexity of prose, so the factor stays below that.
IQR_MULTIPLIER = 3.0
MIN_FACTOR = 1.5
# A foreign-language quotation raises overall perplexity to junk levels but leaves most chunks
# unaffected. A text may exceed the upper bound by this factor if its median chunk does not.
QUOTATION_FACTOR = 2.0

# Leading bytes of non-whitespace UTF-8 characters.
_WORD_CHARACTERS = bytes(set(range(256)) - set(range(0x80, 0xC0)) - set(WHITESPACE))
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, is_prose boolean, sketch array<bigint>"
)
_TEXT_KEY_COLUMNS = ["lang", "text_hash"]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITESPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: WordSpans, word_hashes: np.ndarray) -> np.ndarray:
    """Count the words in each text covered by an n-gram that repeats within that text."""
    window_starts, hashes = words.windows(word_hashes, REPEAT_WINDOW)
    _, window_ids = distinct(
        hashes + hash_uint64(owners(words.offsets)[window_starts].view(np.uint64))
    )
    repeated_starts = window_starts[np.bincount(window_ids)[window_ids] > 1]
    is_covered = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return sum_segments(is_covered, words.offsets)


def _compute_metrics(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
    (data, offsets), words = to_byte_buffer(texts), split_words(texts)
    hashes = words.hashes()
    n_words = words.counts
    n_repeat_words = _count_repeated_words(words, hashes)
    n_symbols = sum_segments(byte_mask(data, SYMBOLS), offsets)
    failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    dup_line_counts = map(
        _count_duplicate_lines, texts.cast(pa.large_binary()).to_pylist()
    )
    return {
        "n_words": n_words,
        "word_chars": sum_segments(byte_mask(data, _WORD_CHARACTERS), offsets),
        "n_symbols": n_symbols,
        "n_dup_lines": np.fromiter(dup_line_counts, np.int64),
        "n_repeat_words": n_repeat_words,
        "base_failed": failed,
        "is_prose": ~failed & (n_symbols <= PROSE_SYMBOLS_PER_WORD * n_words),
        "sketch": sketches(words, hashes),
    }


def _compute_batch_metrics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        passthrough = {
            name: batch[name] for name in batch.schema.names if name != "text"
        }
        yield pa.record_batch(passthrough | _compute_metrics(batch["text"]))


def _compute_perplexity_bounds(scored: DataFrame, iqr_multiplier: float) -> DataFrame:
    """Compute perplexity bounds for each language from its deduplicated prose.

    Rounding limits the number of distinct values the percentile aggregation holds in memory.
    """
    quartiles = F.percentile(F.round("cross_entropy", 3), [0.25, 0.75]).alias(
        "quartiles"
    )
    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[1]
    margin = F.greatest(iqr_multiplier * (q3 - q1), F.lit(math.log(MIN_FACTOR)))
    return (
        scored.filter("learns")
        .select(*_TEXT_KEY_COLUMNS, "cross_entropy")
        .dropDuplicates(_TEXT_KEY_COLUMNS)
        .groupBy("lang")
        .agg(quartiles)
        .select(
            "lang", F.exp(q1 - margin).alias("low"), F.exp(q3 + margin).alias("high")
        )
    )


def _find_non_prose_and_duplicates(metrics: DataFrame) -> DataFrame:
    """Find non-prose texts, exact duplicates (``copies``) and near duplicates (``original``)."""
    first_values = (F.first(name).alias(name) for name in ("is_prose", "sketch"))
    texts = store(
        metrics.groupBy(*_TEXT_KEY_COLUMNS).agg(
            F.count("*").alias("copies"), *first_values
        )
    )
    near_duplicates = find_near_duplicates(texts.filter("is_prose"), "lang")
    flagged = lookup(
        texts.drop("sketch"), near_duplicates, _TEXT_KEY_COLUMNS, match_nulls=True
    )
    return materialize_for_join(
        flagged.filter("NOT is_prose OR copies > 1 OR original IS NOT NULL")
    )


def _assign_models(df: DataFrame, flagged_texts: DataFrame) -> DataFrame:
    """Add the in-fold model (``own``), scoring model (``model``) and training flag (``learns``)."""
    fold = F.pmod(F.coalesce("original", "text_hash"), 2)
    return lookup(df, flagged_texts, _TEXT_KEY_COLUMNS, match_nulls=True).withColumns(
        {
            "own": F.xxhash64("lang", fold),
            "model": F.xxhash64("lang", 1 - fold),
            "learns": F.expr("coalesce(is_prose, true) AND original IS NULL"),
        }
    )


def _apply_quality_rules(
    docs: DataFrame, order: int, iqr_multiplier: float
) -> DataFrame:
    texts = select_keyed_documents(docs, F.col("lang").cast("string"))
    schema = f"doc_id bigint, text_hash bigint, lang string, {_METRICS_SCHEMA}"
    metrics = store(texts.mapInArrow(_compute_batch_metrics, schema))
    flagged_texts = _find_non_prose_and_duplicates(metrics)
    texts = _assign_models(texts, flagged_texts)
    # Deduplicate only texts with known duplicates to avoid shuffling the rest.
    unique_texts = texts.filter("learns AND copies IS NULL").select("own", "text")
    deduplicated = (
        texts.filter("learns AND copies > 1")
        .dropDuplicates(_TEXT_KEY_COLUMNS)
        .select("own", "text")
    )
    models = fit_models(unique_texts.union(deduplicated).toDF("model", "text"), order)
    metrics = _assign_models(metrics.drop("is_prose", "sketch"), flagged_texts)
    entropies = compute_cross_entropies(texts, models)
    scored = store(
        lookup(metrics, entropies, [*KEY_COLUMNS, "model"], match_nulls=True)
    )
    bounds = materialize_for_join(_compute_perplexity_bounds(scored, iqr_multiplier))
    perplexity = F.exp("cross_entropy")
    median = F.exp("median_entropy")
    high = F.col("high")
    max_perplexity = F.when(median <= high, QUOTATION_FACTOR * high).otherwise(high)
    reason = (
        F.when(F.col("n_words") < MIN_WORDS, "too_short")
        .when(F.col("base_failed"), "repetitive")
        .when(perplexity < F.col("low"), "low_perplexity")
        .when(perplexity > max_perplexity, "high_perplexity")
    )
    return (
        lookup(scored, bounds, "lang", match_nulls=True)
        .withColumns(
            {"perplexity": perplexity, "reason": reason, "kept": reason.isNull()}
        )
        .withColumn("median_perplexity", median)
        .drop("is_prose", "copies", "original", "own", "model", "learns")
        .drop("cross_entropy", "median_entropy")
    )


def evaluate_quality(
    docs: DataFrame, order: int = ORDER, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return quality metrics, a ``kept`` flag and a rejection ``reason`` for each input row.

    ``docs`` must have ``doc_id``, ``text`` and ``lang``. Words are split on ASCII whitespace. The
    metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier one) and ``n_repeat_words`` (words in an 8-gram repeated within the text).
    ``base_failed`` is set for texts with under 20 words or over 30% repeated words. Any other text
    is kept if its per-byte ``perplexity`` is between ``low`` and ``high``. To tolerate an isolated
    outlier passage, the upper bound is doubled if the ``median_perplexity`` of the text's nine
    equal chunks is at most ``high``.

    Null text is treated as empty; it fails and has no perplexity. A null language forms its own
    group, and a language with no prose has no bounds, so the perplexity check is skipped. IDs are
    passed through, duplicate rows are preserved, and other columns are ignored. Empty input returns
    no rows. Metrics are computed on the whole text at once, using tens of times its size in memory.
    """
    return _apply_quality_rules(docs, order, iqr_multiplier).drop("text_hash")


def filter_by_quality_rules(
    docs: DataFrame, order: int = ORDER, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality`, with all input columns."""
    join_keys = [*KEY_COLUMNS, "lang"]
    rejected = (
        _apply_quality_rules(docs, order, iqr_multiplier)
        .filter("NOT kept")
        .select(*join_keys)
        .distinct()
    )
    keyed_docs = docs.select(
        *key_columns(), F.col("lang").cast("string"), F.struct("*").alias("row")
    )
    accepted = lookup(
        keyed_docs,
        materialize_for_join(rejected),
        join_keys,
        "left_anti",
        match_nulls=True,
    )
    return accepted.select("row.*")
