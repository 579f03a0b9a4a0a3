"""Near-duplicate detection, so that no cluster of similar texts dominates a corpus.

A text's *sketch* is a MinHash sample of its word n-grams (shingles), which near-duplicates mostly
share. Each sampled shingle is owned by the first text that contains it, and a text is an original
if it owns most of its sketch. This takes two aggregations regardless of cluster size, and no
pairwise comparisons.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.arrays import lengths_to_offsets, hash_uint64
from dockflow.llm.steps import materialize_for_join
from dockflow.llm.words import WordSpans
from dockflow.operators.joins import lookup

SHINGLE_WORDS = 5
SKETCH_SIZE = 32


def sketches(words: WordSpans, word_hashes: np.ndarray) -> pa.Array:
    """Compute each text's MinHash sketch from ``word_hashes``; empty if it has no shingles."""
    _, shingles = words.windows(word_hashes, SHINGLE_WORDS)
    shingle_counts = np.maximum(words.counts - SHINGLE_WORDS + 1, 0)
    starts = lengths_to_offsets(shingle_counts)[:-1][shingle_counts > 0]
    multipliers = hash_uint64(np.arange(SKETCH_SIZE, dtype=np.uint64)) | 1
    min_hashes = np.column_stack(
        [np.minimum.reduceat(shingles * m, starts) for m in multipliers]
    )
    offsets = lengths_to_offsets(SKETCH_SIZE * (shingle_counts > 0))
    return pa.ListArray.from_arrays(offsets, min_hashes.view(np.int64).ravel())


def find_near_duplicates(texts: DataFrame, group_col: str) -> DataFrame:
    """Return the near-duplicates among distinct texts with ``text_hash`` and ``sketch`` columns.

    ``original`` is the hash of the other text that owns the largest part of the sketch. Texts are
    ordered by hash, and each value of ``group_col`` is processed independently.
    """
    shingles = texts.select(
        group_col, "text_hash", F.explode("sketch").alias("shingle")
    )
    shingles = shingles.withColumn("shingle", F.xxhash64(group_col, "shingle"))
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(F.min("text_hash").alias("owner"), F.count("*").alias("holders"))
        .filter("holders > 1")
        .drop("holders")
    )
    most_frequent_owner = F.min_by("owner", F.struct(-F.col("count"), "owner"))
    return (
        lookup(shingles, materialize_for_join(shared_shingles), "shingle", "inner")
        .filter("owner != text_hash")
        .groupBy(group_col, "text_hash", "owner")
        .count()
        .groupBy(group_col, "text_hash")
        .agg(most_frequent_owner.alias("original"), F.sum("count").alias("borrowed"))
        .filter(2 * F.col("borrowed") >= SKETCH_SIZE)
        .drop("borrowed")
    )
