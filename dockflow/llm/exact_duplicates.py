"""Flag exact duplicates using radix tries over range-partitioned, sorted texts.

Documents are ordered by a three-part key: a text prefix, a hash of the text and a hash of the id.
The keys are sampled to split them into ranges of equal byte size, and each range bound is the
shortest prefix that separates the neighbouring keys. Most bounds are a few characters long. They
extend into the text hash when many texts share a prefix, and into the id hash for a heavily
duplicated text, which spreads that text over many ranges. Each of those ranges passes its lowest
id for the text on to a small second pass.

Hashes only determine partitioning and sort order. Equality is checked on the full text bytes.
"""

import math
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.arrays import ROW_BYTES, split_batches_by_size
from dockflow.llm.documents import MAX_DOC_ID, id_sort_key
from dockflow.llm.radix_trie import RadixTrie
from dockflow.llm.steps import store
from dockflow.session import get_shuffle_parallelism

RANGE_BYTES = 128 << 20
TRIE_BYTES = 2 << 20
# These cap the sample at about 80 MB. Beyond that, ranges grow and Spark's sort spills to disk.
MAX_RANGES = 1 << 16
SAMPLES_PER_RANGE = 12

# Lengths of the key parts, in hexadecimal digits.
_HEAD_DIGITS, _HASH_DIGITS = 64, 16


def _text_key() -> Column:
    prefix = F.hex(F.substring(F.col("text").cast("binary"), 1, _HEAD_DIGITS // 2))
    return F.concat(
        F.rpad(prefix, _HEAD_DIGITS, "0"), F.lpad(F.hex("text_hash"), _HASH_DIGITS, "0")
    )


def _row_key() -> Column:
    return F.concat(_text_key(), F.lpad(F.hex(F.xxhash64("doc_id")), _HASH_DIGITS, "0"))


def compute_range_bounds(docs: DataFrame, range_bytes: int = RANGE_BYTES) -> list[str]:
    """Return sorted key prefixes that split keyed documents into ranges of similar byte size."""
    row_size = F.octet_length("text") + ROW_BYTES
    total_bytes = docs.agg(F.sum(row_size)).first()[0] or 1
    n_ranges = min(
        max(
            math.ceil(total_bytes / range_bytes),
            get_shuffle_parallelism(docs.sparkSession),
        ),
        MAX_RANGES,
    )
    n_samples = SAMPLES_PER_RANGE * n_ranges
    sample_df = docs.filter(
        F.rand(0) * total_bytes < row_size.cast("bigint") * n_samples
    ).select(_row_key())
    sample = sorted(sample_df.toArrow()[0].to_pylist())
    split_indices = {len(sample) * i // n_ranges for i in range(1, n_ranges)} - {0}
    prefix_lengths = {
        i: len(os.path.commonprefix(sample[i - 1 : i + 1])) for i in split_indices
    }
    return sorted({sample[i][: length + 1] for i, length in prefix_lengths.items()})


def _find_range_index(key: Column, bounds: Sequence[str]) -> Column:
    """Count the bounds less than or equal to ``key``, using binary search."""
    bounds_array = F.array_remove(F.split(F.lit(" ".join(bounds)), " "), "")

    def advance(index: Column, stride: Column) -> Column:
        can_advance = F.try_element_at(bounds_array, index + stride) <= key
        return F.when(can_advance, index + stride).otherwise(index)

    strides = [1 << bit for bit in range(len(bounds).bit_length(), -1, -1)]
    return F.aggregate(F.lit(strides), F.lit(0), advance)


def assign_ranges(docs: DataFrame, bounds: Sequence[str]) -> DataFrame:
    """Add each document's ``range``, and ``is_spread`` for texts split across several ranges."""
    key_length = _HEAD_DIGITS + _HASH_DIGITS
    skewed_keys = sorted(
        {bound[:key_length] for bound in bounds if len(bound) > key_length}
    )
    range_cols = {
        "range": _find_range_index(F.col("key"), bounds),
        "is_spread": _text_key().isin(skewed_keys),
    }
    return docs.withColumn("key", _row_key()).withColumns(range_cols).drop("key")


def _flag_sorted_duplicates(
    batches: Iterator[pa.RecordBatch], trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Flag duplicates in rows sorted by text key and then by id, using one trie per batch.

    The last key may continue in the next batch, so its distinct texts are carried over.
    """
    carryover: list[tuple[bytes, int, int]] = []
    for batch in split_batches_by_size(batches, trie_bytes):
        ids = batch["doc_id"].fill_null(MAX_DOC_ID)
        columns = batch["text"].cast("binary"), ids, batch["text_hash"]
        rows = carryover + list(zip(*(column.to_pylist() for column in columns)))
        trie = RadixTrie()
        for row_index, (text, doc_id, _) in enumerate(rows):
            trie.insert(text, doc_id, row_index)
        is_duplicate = np.zeros(len(rows), bool)
        carryover = []
        for node in trie.terminals():
            for row_index in node.rows:
                is_duplicate[row_index] = rows[row_index][1] > node.lowest_id
            text, _, text_hash = rows[node.rows[0]]
            if text_hash == rows[-1][2]:
                carryover.append((text, node.lowest_id, text_hash))
        is_duplicate = pa.array(is_duplicate[-len(batch) :])
        unresolved_texts = pc.if_else(
            pc.and_not(batch["is_spread"], is_duplicate), batch["text"], None
        )
        result_cols = {"text": unresolved_texts, "is_duplicate": is_duplicate}
        yield pa.record_batch(
            {name: batch[name] for name in batch.schema.names} | result_cols
        )


def flag_duplicates(
    docs: DataFrame, range_bytes: int = RANGE_BYTES, trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Replace the ``text`` column of keyed documents with an ``is_duplicate`` flag.

    A row is a duplicate if a row with a smaller id has the same text. Null ids sort last, and rows
    with the same id are not duplicates of each other. ``range_bytes`` and ``trie_bytes`` control
    partition and batch sizes and do not affect the result.
    """

    def flag_within_partitions(df: DataFrame) -> DataFrame:
        schema = df.withColumn("is_duplicate", F.lit(False)).schema.toNullable()
        sorted_df = df.sortWithinPartitions(_text_key(), id_sort_key())
        flags = sorted_df.mapInArrow(
            lambda batches: _flag_sorted_duplicates(batches, trie_bytes), schema
        )
        # Rebalance to avoid small files, since a range holds little data without its texts.
        return store(flags.hint("rebalance", "doc_id"))

    bounds = compute_range_bounds(docs, range_bytes)
    first_pass = flag_within_partitions(
        assign_ranges(docs, bounds)
        .repartitionById(len(bounds) + 1, "range")
        .drop("range")
    )
    second_pass = flag_within_partitions(
        first_pass.filter(F.isnotnull("text")).repartition("text_hash")
    )
    return (
        first_pass.filter(F.isnull("text")).union(second_pass).drop("text", "is_spread")
    )
