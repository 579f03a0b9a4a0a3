"""Language identification using binary n-gram classifiers and error-correcting output codes.

A text's features are the byte n-grams of its distinct lowercased words, hashed to a fixed number
of slots. Each codeword bit splits the languages into two classes, and its naive Bayes classifier
weights each n-gram by its log-likelihood ratio. Spark counts the n-grams of all labelled texts and
derives those weights; :mod:`dockflow.llm.output_codes` then finds the nearest codeword.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.arrays import (
    from_byte_buffer,
    split_batches_by_size,
    read_uint64_windows,
    owners,
    to_byte_buffer,
    sum_segments,
    hash_uint64,
)
from dockflow.llm.documents import select_keyed_documents
from dockflow.llm.output_codes import Decoder, fit_decoder, make_codewords
from dockflow.llm.steps import store, materialize_for_join
from dockflow.llm.terms import count_terms
from dockflow.llm.words import to_lowercase
from dockflow.operators.joins import lookup

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 5
SLOT_BITS = 18
CODE_BITS = 32
MAX_LANGUAGES = 500
MAX_CALIBRATION_ROWS = 10_000
# A prediction is ambiguous if the runner-up exceeds this fraction of the top probability.
AMBIGUOUS_ODDS = 0.25

_NOT_LETTERS = bytes(value for value in range(128) if not chr(value).isalpha())
_SLOTS = 1 << SLOT_BITS
# Added to the relative frequency in both classes so unseen n-grams never have zero probability.
_SMOOTHING = 1 / _SLOTS
# Pseudocount of neutral n-grams added to each text, which shrinks short texts' scores towards zero.
_NEUTRAL_NGRAMS = 20
_LANGUAGES_PER_TASK = 32


def _hash_ngrams_to_slots(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hash slots by n-gram size and byte position in space-padded words, plus word offsets.

    N-grams that cross a word boundary map to the sentinel slot ``_SLOTS``.
    """
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(b" ", vocabulary, b" ", b"")
    )
    windows = read_uint64_windows(data)
    bytes_left = offsets[1:][owners(offsets)] - np.arange(len(data))
    slots = np.empty((MAX_NGRAM_SIZE, len(data)), np.int32)
    for size in range(1, MAX_NGRAM_SIZE + 1):
        hashes = hash_uint64(windows << 64 - 8 * size) >> 64 - SLOT_BITS
        slots[size - 1] = np.where(bytes_left >= size, hashes, _SLOTS)
    return slots, offsets


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(_SLOTS))

    def flush() -> Iterator[pa.RecordBatch]:
        while counts_by_lang:
            lang, counts = counts_by_lang.popitem()
            slots = np.flatnonzero(counts)
            columns = [
                pa.repeat(lang, len(slots)),
                slots,
                counts[slots].astype(np.int64),
            ]
            yield pa.record_batch(columns, ["lang", "slot", "count"])

    for batch in split_batches_by_size(batches):
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            words = count_terms(to_lowercase(texts), _NOT_LETTERS)
            slots, offsets = _hash_ngrams_to_slots(words.vocabulary)
            doc_freqs = np.repeat(
                np.bincount(words.term).astype(float), np.diff(offsets)
            )
            for slot_ids in slots:
                counts_by_lang[lang.as_py()] += np.bincount(
                    slot_ids, doc_freqs, _SLOTS + 1
                )[:_SLOTS]
            if len(counts_by_lang) > _LANGUAGES_PER_TASK:
                yield from flush()
    yield from flush()


def _fit_bit_weights(
    texts: DataFrame, languages: Sequence[str], codewords: np.ndarray
) -> np.ndarray:
    """Compute the log ratio of the two classes' maximum relative frequencies per bit and slot.

    Using the maximum instead of the mean keeps a language from being diluted by its class.
    """
    weights = np.zeros((codewords.shape[1], _SLOTS + 1), np.float32)
    if not len(weights):
        return weights
    partial_counts = texts.mapInArrow(_count, "lang string, slot bigint, count bigint")
    counts = store(
        partial_counts.groupBy("lang", "slot").agg(F.sum("count").alias("count"))
    )
    codes = pa.table({"lang": languages, "code": (codewords > 0).tolist()})
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    totals = totals.join(texts.sparkSession.createDataFrame(codes), "lang")

    def max_freq_sql(condition: str) -> str:
        return f"(max(if({condition}, count / total, 0)) + {_SMOOTHING})"

    log_ratios = (
        F.expr(
            f"float(ln({max_freq_sql(f'code[{bit}]')} / {max_freq_sql(f'NOT code[{bit}]')})) AS bit_{bit}"
        )
        for bit in range(len(weights))
    )
    slots, *bit_columns = (
        lookup(counts, totals, "lang")
        .groupBy("slot")
        .agg(*log_ratios)
        .toArrow()
        .columns
    )
    for bit_weights, log_ratio in zip(weights, bit_columns):
        bit_weights[slots.to_numpy()] = log_ratio.to_numpy()
    return weights


def _compute_classifier_outputs(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Return each text's smoothed mean weight per bit, then its fraction of non-neutral n-grams."""
    words = count_terms(to_lowercase(texts), _NOT_LETTERS)
    slots, offsets = _hash_ngrams_to_slots(words.vocabulary)

    def sum_per_text(ngram_values: np.ndarray) -> np.ndarray:
        word_sums = sum_segments(ngram_values.sum(axis=0), offsets, np.float64)
        return np.bincount(words.text, word_sums[words.term], len(texts))

    bit_sums = [sum_per_text(bit_weights.take(slots)) for bit_weights in weights]
    sums = np.column_stack([*bit_sums, sum_per_text(slots < _SLOTS)])
    return sums / (sums[:, -1:] + _NEUTRAL_NGRAMS)


def _score_batches(
    batches: Iterator[pa.RecordBatch], weights: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        outputs = _compute_classifier_outputs(batch["text"], weights.value)
        packed = from_byte_buffer(
            outputs.ravel(), np.arange(len(batch) + 1) * outputs[0].nbytes
        )
        yield batch.drop_columns("text").append_column("outputs", packed)


def _predict_languages(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, decoder: Decoder
) -> Iterator:
    languages, weights = shared.value
    for batch in split_batches_by_size(batches):
        # Pad with a zero-probability class so a single-language model still has a runner-up.
        probs = decoder.probabilities(
            _compute_classifier_outputs(batch["text"], weights)
        )
        probs = np.pad(probs, ((0, 0), (0, 1)))
        rows = np.arange(len(batch))
        predictions = batch.drop_columns("text")
        for name in ("best", "second"):
            top_class = probs.argmax(axis=1)
            predictions = predictions.append_column(
                name, pa.array([*languages, None]).take(top_class)
            )
            predictions = predictions.append_column(
                f"{name}_chance", pa.array(probs[rows, top_class].round(9))
            )
            probs[rows, top_class] = -1
        yield predictions


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """A picklable language classifier: labels, weights (1 MB per codeword bit) and a decoder."""

    languages: Sequence[str]
    weights: np.ndarray
    decoder: Decoder | None

    def predict(
        self, docs: DataFrame, ambiguous_odds: float = AMBIGUOUS_ODDS
    ) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score``, ``runner_up`` and ``ambiguous`` per row.

        The score is the language's probability given only the full text. Ties break alphabetically.
        If a text is null or has no letters, or the model has no languages, the prediction is 'und'
        with a score of 0 and is marked ambiguous. Ids pass through unchanged, including nulls.
        Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
        Each text is processed whole, using tens of times its size in memory.
        """
        texts = select_keyed_documents(docs).select(
            "doc_id", _has_letter().alias("has_letter"), "text"
        )
        schema = "best string, best_chance double, second string, second_chance double"
        if self.languages:
            model_bc = docs.sparkSession.sparkContext.broadcast(
                (self.languages, self.weights)
            )
            predict_batches = partial(
                _predict_languages, shared=model_bc, decoder=self.decoder
            )
            predictions = texts.mapInArrow(
                predict_batches, f"doc_id bigint, has_letter boolean, {schema}"
            )
        else:
            predictions = texts.select(
                "*", F.inline(F.array(F.lit(None).cast(f"struct<{schema}>")))
            )
        best_lang, best_prob, second_lang, second_prob = (
            F.when(F.col("has_letter"), F.col(name))
            for name in predictions.columns[-4:]
        )
        return predictions.select(
            "doc_id",
            F.coalesce(best_lang, F.lit(UNDETERMINED)).alias("lang_pred"),
            F.zeroifnull(best_prob).alias("score"),
            second_lang.alias("runner_up"),
            F.coalesce(second_prob > ambiguous_odds * best_prob, F.lit(True)).alias(
                "ambiguous"
            ),
        )


def _sample_per_language(
    labelled: DataFrame, doc_keys: DataFrame, n_buckets: int
) -> DataFrame:
    """Sample deterministically, selecting one document key per language and hash bucket."""
    buckets = doc_keys.groupBy("lang", F.pmod("text_hash", n_buckets))
    sampled_keys = buckets.agg(
        F.min(F.struct("text_hash", "doc_id")).alias("one")
    ).select("lang", "one.*")
    return lookup(
        labelled,
        materialize_for_join(sampled_keys),
        sampled_keys.columns,
        "left_semi",
        match_nulls=True,
    )


def fit_language_model(
    docs: DataFrame,
    code_bits: int = CODE_BITS,
    max_calibration_rows: int = MAX_CALIBRATION_ROWS,
) -> LanguageModel:
    """Train on every row with a non-null ``lang`` and at least one letter in ``text``.

    The classifiers use all those rows, including duplicates. Only the decoder is fitted on a
    deterministic sample of at most ``max_calibration_rows`` distinct texts, but at least one per
    language. Codewords have at most ``code_bits`` bits. Raises ``ValueError`` for more than 500
    languages.
    """
    labelled = select_keyed_documents(docs, F.col("lang").cast("string")).filter(
        F.isnotnull("lang") & _has_letter()
    )
    doc_keys = store(labelled.drop("text"))
    languages = sorted(
        lang for (lang,) in doc_keys.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"More than {MAX_LANGUAGES} languages; clean the labels before learning"
        )
    codewords = make_codewords(len(languages), code_bits)
    weights = _fit_bit_weights(labelled.select("lang", "text"), languages, codewords)
    if not languages:
        return LanguageModel(languages, weights, None)

    weights_bc = docs.sparkSession.sparkContext.broadcast(weights)
    sampled_docs = _sample_per_language(
        labelled, doc_keys, max(max_calibration_rows // len(languages), 1)
    )
    scored = sampled_docs.select("lang", "text_hash", "text").mapInArrow(
        partial(_score_batches, weights=weights_bc),
        "lang string, text_hash bigint, outputs binary",
    )
    sample = (
        store(scored.dropDuplicates(["lang", "text_hash"]))
        .toArrow()
        .sort_by("text_hash")
    )
    weights_bc.destroy()
    outputs = (
        to_byte_buffer(sample["outputs"])[0].view(np.float64).reshape(len(sample), -1)
    )
    classes = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
    return LanguageModel(languages, weights, fit_decoder(codewords, outputs, classes))
