"""Count hashed keys across a corpus and join the counts back, using a few bytes per key.

A corpus has several n-grams per word, so one Spark row per n-gram would shuffle many times the size
of the text. Instead, the (block, key, count) relation is shuffled as packed rows:

1. The corpus is stored in *blocks* of a few megabytes. Each block pre-aggregates its keys, so even
   a hot key that makes up a third of the corpus is emitted only once per block.
2. Keys are hash-partitioned into *buckets*. The number of buckets is chosen to bound their size.
3. Summing by bucket gives the count table, which is joined to the blocks' keys bucket by bucket.
4. Counts are returned to each block in its key order, so the keys need not be shuffled again.

The numbers of blocks and buckets both grow with the corpus, so one row per (block, bucket) pair
would soon hold a single key. Each block's fan-out is therefore capped. If that leaves buckets too
large, each is split into *stripes* of blocks. A stripe merges its keys and then acts like a block:
it partitions them by their next bits and passes the counts back. Each level shuffles them again.

Steps 2 to 4 can process the buckets in several rounds, so only a fraction of the keys is on disk.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.arrays import (
    split_batches_by_size,
    flag_run_starts,
    distinct,
    from_fixed_width,
    from_varints,
    lookup_sorted,
    to_fixed_width,
    to_varints,
)
from dockflow.llm.steps import store, materialize_with_metrics
from dockflow.operators.groups import union_all
from dockflow.session import get_shuffle_parallelism

BLOCK_BYTES = 4 << 20
KEYS_PER_BUCKET = 1 << 21
# Maximum key bits to partition by in one shuffle, which keeps a few hundred keys in each row.
LEVEL_BITS = 12

_KEY_ROWS = "bucket bigint, block bigint, keys binary, counts binary"
_REPLIES = "block bigint, bucket bigint, totals binary"

Block = dict[str, pa.Array]


class UnpackedBlock(Protocol):
    """An in-memory block with a uniform 64-bit hash for each key occurrence."""

    hashes: np.ndarray

    def finish(self, totals: np.ndarray, index: np.ndarray) -> pa.Table:
        """Build the result from the global counts of the block's keys and each hash's key index."""


def _serialize_block(block: Block) -> bytes:
    row = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in block.items()
        }
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    options.use_threads = False
    with pa.ipc.new_stream(sink, row.schema, options=options) as writer:
        writer.write_batch(row)
    return sink.getvalue().to_pybytes()


def _deserialize_block(payload: pa.BinaryScalar) -> Block:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    row = pa.ipc.open_stream(payload.as_buffer(), options=options).read_next_batch()
    return {name: row[name].values for name in row.schema.names}


def _delta_encode(keys: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode each run of ascending keys."""
    deltas = np.diff(keys, prepend=np.uint64(0))
    run_starts = offsets[:-1][np.diff(offsets) > 0]
    deltas[run_starts] = keys[run_starts]
    return to_fixed_width(deltas, offsets)


def _delta_decode(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    deltas, offsets = from_fixed_width(packed)
    prefix_sums = np.cumulative_sum(deltas, include_initial=True)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )


class _Keys(NamedTuple):
    """Bit layout of a key: the top ``bucket_bits`` of a hash, followed by the next ``own_bits``."""

    bucket_bits: int
    own_bits: int

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Truncate each hash to its key."""
        return hashes >> 64 - self.bucket_bits - self.own_bits

    def levels(self) -> tuple["_Keys", "_Keys"]:
        """Return the key layouts for the next shuffle and for the remaining levels."""
        bits = min(self.bucket_bits, LEVEL_BITS)
        remaining_bits = self.bucket_bits - bits
        return _Keys(bits, remaining_bits + self.own_bits), _Keys(
            remaining_bits, self.own_bits
        )


def _build_blocks(
    batches: Iterator[pa.RecordBatch], pack: Callable, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, block_bytes):
        block, n_keys = pack(batch)
        yield pa.record_batch(
            {"payload": [_serialize_block(block)], "n_keys": [int(n_keys)]}
        )


def _bucket_key_counts(
    keys: np.ndarray,
    counts: np.ndarray,
    own_bits: int,
    block: pa.Scalar,
    first_bucket: int = 0,
) -> pa.RecordBatch:
    """Pack a block's sorted keys and their counts into one row per non-empty bucket."""
    buckets = (keys >> own_bits).view(np.int64)
    offsets = np.append(np.flatnonzero(flag_run_starts(buckets)), len(buckets))
    return pa.record_batch(
        {
            "bucket": first_bucket + buckets[offsets[:-1]],
            "block": pa.repeat(block, len(offsets) - 1),
            "keys": _delta_encode(keys & (1 << own_bits) - 1, offsets),
            "counts": to_varints(counts, offsets),
        }
    )


def _explode_block_keys(
    batches: Iterator[pa.RecordBatch], unpack: Callable, layout: _Keys, wanted: range
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, payload in zip(batch["block"], batch["payload"]):
            hashes = unpack(_deserialize_block(payload)).hashes
            buckets = hashes >> 64 - layout.bucket_bits
            in_range = (buckets >= wanted.start) & (buckets < wanted.stop)
            keys, counts = np.unique(
                layout.of(hashes.compress(in_range)), return_counts=True
            )
            yield _bucket_key_counts(keys, counts, layout.own_bits, block_id)


class _MergedCounts:
    """Distinct ``keys`` of packed rows, their summed ``counts``, and the inverse ``index``."""

    def __init__(self, rows: pa.Table) -> None:
        all_keys, self.offsets = _delta_decode(rows["keys"])
        self.keys, self.index = distinct(all_keys)
        self.counts = np.bincount(self.index, from_varints(rows["counts"])[0]).astype(
            np.uint64
        )


def _build_count_responses(
    rows: pa.Table, totals: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    return rows.select(["block", "bucket"]).append_column(
        "totals", to_varints(totals, offsets)
    )


def _count_bucket(rows: pa.Table) -> pa.Table:
    """Build one bucket of the count table. Single-block keys are omitted: local counts suffice."""
    merged = _MergedCounts(rows)
    is_shared = np.bincount(merged.index) > 1
    offsets = np.array([0, is_shared.sum()])
    return pa.table(
        {
            "bucket": rows["bucket"][:1],
            "keys": _delta_encode(merged.keys[is_shared], offsets),
            "totals": to_varints(merged.counts[is_shared], offsets),
        }
    )


def _join_bucket(rows: pa.Table, table: pa.Table) -> pa.Table:
    lookup_keys, offsets = _delta_decode(rows["keys"])
    totals = lookup_sorted(
        _delta_decode(table["keys"])[0], from_varints(table["totals"])[0], lookup_keys
    )
    return _build_count_responses(rows, totals, offsets)


def _split_stripe(rows: pa.Table, layout: _Keys) -> pa.Table:
    merged = _MergedCounts(rows)
    first_bucket = rows["bucket"][0].as_py() << layout.bucket_bits
    sub_buckets = _bucket_key_counts(
        merged.keys, merged.counts, layout.own_bits, rows["stripe"][0], first_bucket
    )
    return pa.table(sub_buckets)


def _merge_stripe_responses(rows: pa.Table, replies: pa.Table) -> pa.Table:
    merged, (totals, _) = _MergedCounts(rows), from_varints(
        replies.sort_by("part")["totals"]
    )
    return _build_count_responses(
        rows, np.maximum(merged.counts, totals)[merged.index], merged.offsets
    )


def _compute_global_counts(rows: DataFrame, remaining_layout: _Keys) -> DataFrame:
    """Return each packed row's global key counts, or 0 where the local count is already the total.

    The rows' buckets have yet to be subdivided by the bucket bits of ``remaining_layout``.
    """
    if not remaining_layout.bucket_bits:
        buckets = rows.groupBy("bucket")
        count_table = buckets.applyInArrow(
            _count_bucket, "bucket bigint, keys binary, totals binary"
        )
        return buckets.cogroup(count_table.groupBy("bucket")).applyInArrow(
            _join_bucket, _REPLIES
        )
    layout, next_layout = remaining_layout.levels()
    stripe = F.pmod(F.xxhash64("block"), 1 << remaining_layout.bucket_bits)
    stripes = rows.withColumn("stripe", stripe).groupBy("bucket", "stripe")
    sub_buckets = stripes.applyInArrow(
        lambda stripe: _split_stripe(stripe, layout), _KEY_ROWS
    )
    responses = _compute_global_counts(sub_buckets, next_layout).select(
        F.shiftright("bucket", layout.bucket_bits).alias("bucket"),
        F.col("block").alias("stripe"),
        F.col("bucket").alias("part"),
        "totals",
    )
    cogrouped = stripes.cogroup(responses.groupBy("bucket", "stripe"))
    return cogrouped.applyInArrow(_merge_stripe_responses, _REPLIES)


def _finalize_block(
    block_row: pa.Table, replies: pa.Table, unpack: Callable, layout: _Keys
) -> pa.Table:
    block = unpack(_deserialize_block(block_row["payload"][0]))
    _, index = distinct(layout.of(block.hashes))
    totals, _ = from_varints(replies.sort_by("bucket")["totals"])
    return block.finish(np.maximum(np.bincount(index), totals.view(np.int64)), index)


def map_with_counts(
    docs: DataFrame,
    pack: Callable[[pa.RecordBatch], tuple[Block, int]],
    unpack: Callable[[Block], UnpackedBlock],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
    key_bits: int = 64,
    rounds: int = 1,
) -> DataFrame:
    """Process a corpus block by block, with access to each key's corpus-wide count.

    ``pack`` converts a batch of documents into a block's arrays and an approximate key count.
    ``unpack`` turns those arrays into an :class:`UnpackedBlock`, whose output must match
    ``schema``. Keys are full hashes by default. Callers that tolerate overcounting can compare
    fewer ``key_bits`` within a bucket.
    """
    blocks, metrics = materialize_with_metrics(
        docs.mapInArrow(
            partial(_build_blocks, pack=pack, block_bytes=block_bytes),
            "payload binary, n_keys bigint",
        ).withColumn("block", F.monotonically_increasing_id()),
        wide=True,
        n_keys=F.sum("n_keys"),
    )
    n_buckets = max(
        (metrics["n_keys"] or 0) // KEYS_PER_BUCKET,
        get_shuffle_parallelism(docs.sparkSession),
    )
    bucket_bits = min(n_buckets.bit_length(), 30)
    layout, remaining_layout = _Keys(
        bucket_bits, min(key_bits, 64 - bucket_bits)
    ).levels()

    def count_bucket_range(wanted: range) -> DataFrame:
        explode = partial(
            _explode_block_keys, unpack=unpack, layout=layout, wanted=wanted
        )
        return store(
            _compute_global_counts(
                blocks.mapInArrow(explode, _KEY_ROWS), remaining_layout
            )
        )

    bucket_ranges = pairwise(
        (i << layout.bucket_bits) // rounds for i in range(rounds + 1)
    )
    return (
        blocks.groupBy("block")
        .cogroup(
            union_all(
                count_bucket_range(range(*bounds)) for bounds in bucket_ranges
            ).groupBy("block")
        )
        .applyInArrow(
            lambda block_row, totals: _finalize_block(
                block_row, totals, unpack, layout
            ),
            schema,
        )
    )
