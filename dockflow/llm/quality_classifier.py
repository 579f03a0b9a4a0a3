"""A quality classifier based on random-indexing word vectors (Kanerva et al., 2000).

Every word has a sparse random *index vector*, derived from hashes of the word and of its last byte,
so that words with the same ending or trailing punctuation are similar. A word's *context vector* is
the sum of its neighbours' index vectors across the corpus. Both vectors are mean-pooled over a
document's words, and a small neural network maps these features to a probability.

Words are hashed into a fixed number of buckets, so the model size is independent of the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.arrays import (
    from_byte_buffer,
    split_batches_by_size,
    from_varints,
    owners,
    to_byte_buffer,
    hash_uint64,
    to_varints,
)
from dockflow.llm.documents import select_keyed_documents
from dockflow.llm.network import Network, fit_network
from dockflow.llm.steps import store
from dockflow.llm.words import WordSpans, split_words
from dockflow.operators.groups import TREE_MERGE_WIDTH, lowest

SLOTS = 1 << 16
DIMENSIONS = 64
MAX_TRAINING_ROWS = 20_000

# Context vectors are summed across tasks in this many independent chunks.
_NUM_CHUNKS = 128
_WORDS_PER_SUM = 1 << 14


def _index_entries(
    words: WordSpans, hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the dimensions and signs for each of the four entries in the words' index vectors."""
    last_byte_hashes = hash_uint64(np.arange(256, dtype=np.uint64))[
        words.data[words.ends - 1]
    ]
    for hash_values in (hashes, last_byte_hashes):
        for shift in (48, 56):
            hash_bytes = (hash_values >> shift).astype(np.uint8)
            yield hash_bytes % DIMENSIONS, np.where(hash_bytes < 128, 1, -1)


def _pack_sums(sums: np.ndarray, n_chunks: int) -> pa.Array:
    """Encode signed integers as ZigZag varints, with one binary value per chunk."""
    chunks = [
        (chunk << 1 ^ chunk >> 63).view(np.uint64)
        for chunk in sums.reshape(n_chunks, -1)
    ]
    return pa.concat_arrays(
        [to_varints(chunk, np.array([0, len(chunk)])) for chunk in chunks]
    )


def _unpack_sums(packed: pa.ChunkedArray) -> np.ndarray:
    values = from_varints(packed)[0].view(np.int64)
    return values >> 1 ^ -(values & 1)


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(SLOTS * DIMENSIONS, np.int64)
    for batch in split_batches_by_size(batches):
        words = split_words(batch["text"])
        hashes = words.hashes()
        is_same_text = np.diff(owners(words.offsets)) == 0
        row_offsets = (hashes % SLOTS).view(np.int64) * DIMENSIONS
        for dimensions, signs in _index_entries(words, hashes):
            np.add.at(
                sums, row_offsets[1:] + dimensions[:-1], signs[:-1] * is_same_text
            )
            np.add.at(sums, row_offsets[:-1] + dimensions[1:], signs[1:] * is_same_text)
    if sums.any():
        yield pa.record_batch(
            {"slab": np.arange(_NUM_CHUNKS), "sums": _pack_sums(sums, _NUM_CHUNKS)}
        )


def _merge_chunk_sums(rows: pa.Table) -> pa.Table:
    total = sum(_unpack_sums(rows["sums"][row : row + 1]) for row in range(len(rows)))
    return pa.table({"slab": rows["slab"][:1], "sums": _pack_sums(total, 1)})


def fit_word_vectors(docs: DataFrame) -> np.ndarray:
    """Compute each hash bucket's L2-normalised context vector by tree aggregation over ``docs``."""
    schema = "slab bigint, sums binary"
    chunks = store(
        select_keyed_documents(docs)
        .select("text")
        .mapInArrow(_sum_contexts, schema)
        .withColumn("branch", F.floor(F.spark_partition_id() / TREE_MERGE_WIDTH))
        .groupBy("slab", "branch")
        .applyInArrow(_merge_chunk_sums, schema)
        .groupBy("slab")
        .applyInArrow(_merge_chunk_sums, schema)
    ).toArrow()
    if not len(chunks):
        return np.zeros((SLOTS, DIMENSIONS), np.float32)
    packed = chunks.sort_by("slab")["sums"]
    sums = [
        _unpack_sums(packed[i : i + 1]).astype(np.float32) for i in range(_NUM_CHUNKS)
    ]
    vectors = np.concatenate(sums).reshape(SLOTS, DIMENSIONS)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _mean_pool(words: WordSpans, vectors: np.ndarray) -> np.ndarray:
    """Return each text's mean context vector concatenated with its mean index vector."""
    hashes = words.hashes()
    n_texts = len(words.counts)
    buckets = (hashes % SLOTS).view(np.int64)
    context_sums = np.zeros((n_texts, DIMENSIONS))
    for text_idx, (start, end) in enumerate(zip(words.offsets[:-1], words.offsets[1:])):
        for batch_start in range(start, end, _WORDS_PER_SUM):
            batch_buckets = buckets[
                batch_start : min(batch_start + _WORDS_PER_SUM, end)
            ]
            context_sums[text_idx] += vectors.take(batch_buckets, axis=0).sum(axis=0)
    row_offsets = owners(words.offsets) * DIMENSIONS
    index_sums = sum(
        np.bincount(row_offsets + dimensions, signs, n_texts * DIMENSIONS)
        for dimensions, signs in _index_entries(words, hashes)
    )
    sums = np.hstack([context_sums, index_sums.reshape(n_texts, DIMENSIONS)])
    return sums / np.maximum(words.counts, 1)[:, None]


def _featurise(
    batches: Iterator[pa.RecordBatch], vectors: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        features = _mean_pool(split_words(batch["text"]), vectors.value).astype(
            np.float32
        )
        packed = from_byte_buffer(
            features.ravel(), np.arange(len(batch) + 1) * features[0].nbytes
        )
        yield batch.drop_columns("text").append_column("features", packed)


def _score(
    batches: Iterator[pa.RecordBatch], vectors: Broadcast, network: Network
) -> Iterator:
    for batch in split_batches_by_size(batches):
        words = split_words(batch["text"])
        scores = network.probabilities(_mean_pool(words, vectors.value)).round(9)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "score": scores * (words.counts > 0)}
        )


@dataclass(frozen=True)
class QualityModel:
    """Word vectors (16 MB) and a network, stored as plain arrays so the model can be pickled."""

    vectors: np.ndarray
    network: Network

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability of label 1 given its text.

        Null, empty and blank texts score 0. Ids are passed through, including nulls. Duplicate rows
        are preserved, and other columns are ignored. Empty input returns no rows. Each text is
        scored in one piece, using tens of times its size in memory.
        """
        broadcast_vectors = docs.sparkSession.sparkContext.broadcast(self.vectors)
        texts = select_keyed_documents(docs).select("doc_id", "text")
        score_batches = partial(_score, vectors=broadcast_vectors, network=self.network)
        return texts.mapInArrow(score_batches, "doc_id bigint, score double")


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Fit word vectors on all ``docs`` and a network on ``labels`` (``doc_id``, ``quality``).

    The network is trained on a deterministic random sample of at most ``max_training_rows``
    labelled texts. Labels other than 0 and 1, and labels with null or unknown ids, are skipped;
    rows are deduplicated. With no labels, every text containing a word scores 0.5.
    """
    vectors = fit_word_vectors(docs)
    labels = labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
    labels = labels.select("doc_id", F.col("quality").cast("int")).distinct()
    sampled_labels = lowest(
        labels.withColumn("draw", F.xxhash64("*")), "draw", max_training_rows
    )
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)
    examples = (
        select_keyed_documents(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(F.xxhash64("draw", "text_hash").alias("draw"), "quality", "text")
        .mapInArrow(
            partial(_featurise, vectors=broadcast_vectors),
            "draw bigint, quality int, features binary",
        )
        .dropDuplicates(["draw"])
    )
    sample = (
        store(lowest(examples, "draw", max_training_rows)).toArrow().sort_by("draw")
    )
    broadcast_vectors.destroy()
    features = (
        to_byte_buffer(sample["features"])[0]
        .view(np.float32)
        .reshape(-1, 2 * DIMENSIONS)
    )
    return QualityModel(vectors, fit_network(features, sample["quality"].to_numpy()))
