"""Interpolated modified Kneser-Ney byte-level language models (Chen and Goodman, 1998).

Byte-level models suit filtering a whole crawl: they need no tokenization, have no out-of-vocabulary
tokens, and have so few distinct n-grams that they can be fitted without sampling or pruning.

Each n-gram is encoded as a big-endian integer. Spark counts the n-grams and derives continuation
counts, discounts and backoff weights. A byte's log probability is then a sum of *terms*, one for
each of its contexts and n-grams found in the model. Terms are stored in arrays sorted by hash.
Because they are additive, a model too large for one task is applied one size-bounded shard at a
time. Shards are filled in model order, so a text is only scored against its own model's shards.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.llm.arrays import (
    split_batches_by_size,
    flag_run_starts,
    distinct,
    read_uint64_windows,
    lookup_sorted,
    lengths_to_offsets,
    ranges,
    to_byte_buffer,
    sum_segments,
    hash_uint64,
)
from dockflow.llm.documents import KEY_COLUMNS
from dockflow.llm.steps import store
from dockflow.operators.groups import union_all
from dockflow.operators.joins import lookup
from dockflow.operators.ordered import with_running_aggregates

ORDER = 4
# Each term takes 12 bytes, which limits a broadcast shard to about 50 MB.
TERMS_PER_SHARD = 1 << 22

# Pad the start of each text with a byte that never occurs in UTF-8.
_START_TOKEN = b"\xff"
_UNIFORM_PROBABILITY = 1 / 256
_COUNTS_PER_TASK = 1 << 21
# Each text is also scored in equal parts. Their count is odd so the median is a single part's score.
_PART_COLUMNS = [f"part_{i}" for i in range(9)]
_SHARD_SCHEMA = (
    "shard bigint, first_model bigint, last_model bigint, hashes binary, terms binary"
)


def _ngrams_by_model(batch: pa.RecordBatch, order: int) -> Iterator[tuple]:
    """Yield each model's ID, row indices, n-grams (one ending at each byte) and per-text offsets."""
    model_ids = batch["model"].to_numpy()
    sort_indices = np.argsort(model_ids, kind="stable")
    for row_indices in np.split(
        sort_indices, np.flatnonzero(flag_run_starts(model_ids[sort_indices]))
    )[1:]:
        texts = batch["text"].take(row_indices).cast(pa.binary())
        data, offsets = to_byte_buffer(
            pc.binary_join_element_wise(_START_TOKEN * (order - 1), texts, b"")
        )
        in_bounds = np.ones(len(data), bool)
        in_bounds[
            ranges(offsets[1:] - order + 1, np.full(len(row_indices), order - 1))
        ] = False
        ngrams = (read_uint64_windows(data, ">") >> 64 - 8 * order)[in_bounds]
        yield int(model_ids[row_indices[0]]), row_indices, ngrams, lengths_to_offsets(
            np.diff(offsets) - order + 1
        )


def _merge_ngram_counts(
    *tables: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted ``(ngrams, counts)`` tables, summing the counts for each n-gram."""
    ngrams, counts = map(np.concatenate, zip(*tables))
    sort_indices = np.argsort(ngrams, kind="stable")
    run_starts = np.flatnonzero(flag_run_starts(ngrams[sort_indices]))
    return ngrams[sort_indices[run_starts]], np.add.reduceat(
        counts[sort_indices], run_starts
    )


def _count(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[pa.RecordBatch]:
    tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while tables:
            model_id, (ngrams, counts) = tables.popitem()
            columns = [np.full(len(ngrams), model_id), ngrams.view(np.int64), counts]
            yield pa.record_batch(columns, ["model", "ngram", "count"])

    for batch in split_batches_by_size(batches):
        for model_id, _, ngrams, _ in _ngrams_by_model(batch, order):
            table = np.unique(ngrams, return_counts=True)
            tables[model_id] = (
                _merge_ngram_counts(tables[model_id], table)
                if model_id in tables
                else table
            )
        if sum(len(ngrams) for ngrams, _ in tables.values()) > _COUNTS_PER_TASK:
            yield from flush()
    yield from flush()


def _suffix(size: str) -> Column:
    return F.expr(f"ngram & (shiftleft(1L, 8 * ({size})) - 1)")


def _add_continuation_counts(counts_df: DataFrame, order: int) -> DataFrame:
    """Add lower-order n-grams with their continuation counts (number of distinct preceding bytes)."""
    left_extensions_df = (
        counts_df.withColumn("size", F.explode(F.lit(list(range(1, order)))))
        .select("model", "size", _suffix("size + 1").alias("ngram"))
        .distinct()
    )
    lower_order_df = left_extensions_df.groupBy(
        "model", "size", _suffix("size").alias("ngram")
    ).count()
    return counts_df.withColumn("size", F.lit(order)).unionByName(lower_order_df)


def _discount_counts(counts_df: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability (``share``) and its context's backoff ``weight``."""
    count_of_counts = {k: F.count_if(F.col("count") == k) for k in (1, 2, 3, 4)}
    base_discount = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )

    def estimate_discount(k: int) -> Column:
        """Return the standard discount for count ``k``, or ``k / 2`` if the data is too sparse."""
        estimate = k - (k + 1) * base_discount * F.try_divide(
            count_of_counts[k + 1], count_of_counts[k]
        )
        return F.when((estimate > 0) & (estimate < k), estimate).otherwise(k / 2)

    discounts_df = counts_df.groupBy("model", "size").agg(
        F.array(*map(estimate_discount, (1, 2, 3))).alias("by")
    )
    discount = F.element_at("by", F.least("count", F.lit(3)).cast("int"))
    context_window = Window.partitionBy("model", "size", "context")
    context_total = F.sum("count").over(context_window)
    return (
        lookup(counts_df, discounts_df, ["model", "size"])
        .withColumn("context", F.shiftright("ngram", 8))
        .withColumn("share", (F.col("count") - discount) / context_total)
        .withColumn("weight", F.sum(discount).over(context_window) / context_total)
        .withColumn("is_first", F.col("ngram") == F.min("ngram").over(context_window))
        .drop("by", "count")
    )


def _compute_model_terms(ngrams_df: DataFrame, order: int) -> DataFrame:
    """Compute each context's log backoff weight and each n-gram's log gain over backing off."""
    level_dfs = [
        ngrams_df.filter("size = 1").withColumn("lower", F.lit(_UNIFORM_PROBABILITY))
    ]
    for size in range(2, order + 1):
        probability = F.col("share") + F.col("weight") * F.col("lower")
        lower_order_df = (
            level_dfs[-1]
            .select("model", "ngram", probability)
            .toDF("model", "suffix", "lower")
        )
        level_df = ngrams_df.filter(F.col("size") == size).withColumn(
            "suffix", _suffix("size - 1")
        )
        level_dfs.append(
            lookup(level_df, lower_order_df, ["model", "suffix"], "inner").drop(
                "suffix"
            )
        )
    log_gain = F.log1p(F.col("share") / (F.col("weight") * F.col("lower")))
    gains_df = union_all(level_dfs).select(
        "model", "size", "ngram", log_gain.alias("term")
    )
    weights_df = ngrams_df.filter("is_first").select(
        "model", -F.col("size"), "context", F.log("weight")
    )
    return gains_df.union(weights_df)


def _hash_terms(
    model_id: np.ndarray | int, size: np.ndarray | int, ngrams: np.ndarray
) -> np.ndarray:
    """Hash (model, size, n-gram) keys. A negative size denotes the context of n-grams of that size."""
    model_id, size = (
        np.atleast_1d(value).astype(np.int64).view(np.uint64)
        for value in (model_id, size)
    )
    return hash_uint64(
        hash_uint64(hash_uint64(model_id) + size) + ngrams.view(np.uint64)
    )


def _build_sorted_shard(terms: pa.Table) -> pa.Table:
    hashes = _hash_terms(
        *(terms[name].to_numpy() for name in ("model", "size", "ngram"))
    )
    sort_indices = np.argsort(hashes)
    return pa.table(
        {
            "shard": terms["shard"][:1],
            "first_model": [pc.min(terms["model"])],
            "last_model": [pc.max(terms["model"])],
            "hashes": [hashes[sort_indices].astype("<u8").tobytes()],
            "terms": [terms["term"].to_numpy()[sort_indices].astype("<f4").tobytes()],
        }
    )


def fit_models(
    texts_df: DataFrame, order: int = ORDER, terms_per_shard: int = TERMS_PER_SHARD
) -> DataFrame:
    """Fit one model per integer ``model`` ID on non-null ``text``; return one row per stored shard."""
    if not 2 <= order <= 7:
        raise ValueError("order must be from 2 to 7")
    counts_df = (
        texts_df.select("model", "text")
        .mapInArrow(
            partial(_count, order=order), "model bigint, ngram bigint, count bigint"
        )
        .groupBy("model", "ngram")
        .agg(F.sum("count").alias("count"))
    )
    ngrams_df = store(
        _discount_counts(store(_add_continuation_counts(store(counts_df), order)))
    )
    terms_df = store(_compute_model_terms(ngrams_df, order))
    model_sizes_df = terms_df.groupBy("model").agg(F.count("*").alias("n"))
    offsets_df = with_running_aggregates(
        model_sizes_df, [], ["model"], sums={"before": F.col("n")}, store=True
    )
    shard_expr = f"(before + pmod(xxhash64(size, ngram), n)) div {terms_per_shard}"
    shards_df = (
        lookup(terms_df, offsets_df, "model")
        .withColumn("shard", F.expr(shard_expr))
        .groupBy("shard")
        .applyInArrow(_build_sorted_shard, _SHARD_SCHEMA)
    )
    return store(shards_df.withColumn("order", F.lit(order)), wide=True)


def _sum_shard_terms(
    shard: tuple, model_id: int, size: int, ngrams: np.ndarray
) -> np.ndarray:
    """For each n-gram, sum the shard's terms for the n-gram, its context and all their suffixes."""
    ngrams, inverse_indices = distinct(ngrams)
    is_new_context = flag_run_starts(ngrams >> 8)
    backoff_weights = lookup_sorted(
        *shard, _hash_terms(model_id, -size, ngrams[is_new_context] >> 8)
    )
    sums = backoff_weights[np.cumsum(is_new_context) - 1].astype(np.float64)
    sums += lookup_sorted(*shard, _hash_terms(model_id, size, ngrams))
    if size > 1:
        sums += _sum_shard_terms(
            shard, model_id, size - 1, ngrams & (1 << 8 * (size - 1)) - 1
        )
    return sums[inverse_indices]


def _compute_term_means(terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's mean term followed by its per-part means. Empty parts use the text's mean."""
    text_lengths = np.diff(offsets).astype(np.int64)[:, None]
    num_parts = len(_PART_COLUMNS)
    part_offsets = np.append(
        offsets[:-1, None] + text_lengths * np.arange(num_parts) // num_parts,
        offsets[-1],
    )
    sums = sum_segments(terms, part_offsets, np.float64).reshape(-1, num_parts)
    text_means = sums.sum(axis=1, keepdims=True) / text_lengths
    part_lengths = np.diff(part_offsets).reshape(-1, num_parts)
    return np.hstack(
        [
            text_means,
            np.where(part_lengths, sums / np.maximum(part_lengths, 1), text_means),
        ]
    )


def _score(batches: Iterator[pa.RecordBatch], shard: Broadcast, order: int) -> Iterator:
    for batch in split_batches_by_size(batches):
        means = np.zeros((1 + len(_PART_COLUMNS), len(batch)))
        for model_id, row_indices, ngrams, offsets in _ngrams_by_model(batch, order):
            terms = _sum_shard_terms(shard.value, model_id, order, ngrams)
            means[:, row_indices] = _compute_term_means(terms, offsets).T
        keys = batch.drop_columns("text")
        yield pa.record_batch(
            [*keys.columns, *means], [*keys.schema.names, "per_byte", *_PART_COLUMNS]
        )


def compute_cross_entropies(texts_df: DataFrame, shards_df: DataFrame) -> DataFrame:
    """Compute ``cross_entropy`` (nats per byte) of non-empty texts, per distinct key and ``model``.

    ``median_entropy`` is the median cross-entropy of the text's nine equal parts. Unfitted models
    fall back to a uniform distribution over bytes.
    """
    texts_df = texts_df.filter("text != ''").select(*KEY_COLUMNS, "model", "text")
    score_dfs = []
    score_columns = ["per_byte", *_PART_COLUMNS]
    score_schema = ", ".join(f"{name} double" for name in score_columns)
    shard_metadata = (
        shards_df.select("shard", "order", "first_model", "last_model")
        .orderBy("shard")
        .collect()
    )
    if len(shard_metadata) > 1:
        texts_df = store(texts_df.sortWithinPartitions("model"))
    # Each shard also covers the unfitted model IDs before its range; the last covers all higher IDs.
    prev_last_model = -(2**63) - 1
    for shard_id, order, first_model, last_model in shard_metadata:
        last_model = 2**63 - 1 if shard_id == shard_metadata[-1].shard else last_model
        shard_texts_df = texts_df.filter(
            F.col("model").between(min(first_model, prev_last_model + 1), last_model)
        )
        prev_last_model = last_model
        shard_row = shards_df.filter(F.col("shard") == shard_id).first()
        shard_arrays = np.frombuffer(shard_row.hashes, "<u8"), np.frombuffer(
            shard_row.terms, "<f4"
        )
        shard_broadcast = texts_df.sparkSession.sparkContext.broadcast(shard_arrays)
        scores_df = shard_texts_df.mapInArrow(
            partial(_score, shard=shard_broadcast, order=order),
            f"doc_id bigint, text_hash bigint, model bigint, {score_schema}",
        )
        score_dfs.append(store(scores_df.dropDuplicates([*KEY_COLUMNS, "model"])))
        shard_broadcast.destroy()
    all_scores_df = union_all(
        score_dfs or [texts_df.withColumns(dict.fromkeys(score_columns, F.lit(0.0)))]
    )
    text_entropy, *part_entropies = (
        -math.log(_UNIFORM_PROBABILITY) - F.sum(name) for name in score_columns
    )
    median = F.sort_array(F.array(*part_entropies))[len(part_entropies) // 2].alias(
        "median_entropy"
    )
    return all_scores_df.groupBy(*KEY_COLUMNS, "model").agg(
        text_entropy.alias("cross_entropy"), median
    )
