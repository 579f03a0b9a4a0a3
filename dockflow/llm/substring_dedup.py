"""Deduplicate long substrings across documents using partitioned suffix arrays.

A corpus is too large for one suffix array, so the text is partitioned to co-locate equal windows
(substrings of the target length). A window's *anchor* is its minimizer: the minimum hash among its
substrings of about half that length. Equal windows have equal anchors, and adjacent windows usually
share an anchor.

1. Count anchors across the corpus. Windows with a unique anchor cannot be duplicates.
2. Extract each remaining run of windows with the same anchor as a *segment* and shuffle by anchor.
   For skewed anchors, each window becomes its own segment and is partitioned by its own hash.
3. Build suffix arrays over bounded batches of segments. Adjacent suffixes with a long enough common
   prefix start with the same window, which is removed from all but its earliest document.

Hashes only determine where bytes are compared, except that whole-text duplicates are identified by
two 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.arrays import (
    CACHED_VALUES,
    split_batches_by_size,
    flag_run_starts,
    combine_hashes,
    read_uint64_windows,
    owners,
    ranges,
    to_byte_buffer,
    hash_uint64,
    extract_byte_ranges,
    find_true_runs,
)
from dockflow.llm.copies import add_duplicate_stats
from dockflow.llm.documents import (
    KEY_COLUMNS,
    MAX_DOC_ID,
    map_span_gaps,
    id_sort_key,
    select_keyed_documents,
    merge_spans,
    total_span_length,
    join_document_results,
)
from dockflow.llm.suffix_array import build_lcp_array, build_suffix_array
from dockflow.llm.tallies import Block, map_with_counts

MIN_BYTES = 50
BLOCK_BYTES = 2 << 20
SUFFIX_ARRAY_BYTES = 1 << 20
# Skew threshold: the maximum occurrences of an anchor to compare in a single task.
CROWDED_ABOVE = 20_000

# Hash collisions when counting anchors only cause unnecessary comparisons.
_ANCHOR_BITS = 40
_RANGE_COLUMNS = [*KEY_COLUMNS, "start", "end"]


def _anchor_bytes(length: int) -> int:
    return length // 2 + 4


def _word_offsets(length: int) -> list[int]:
    """Return the offsets of the 8-byte words that cover ``length`` bytes."""
    return [*range(0, length - 8, 8), length - 8]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _compute_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Compute the anchor at each byte offset. A weak hash suffices, as bytes are compared later."""
    size = _anchor_bytes(length)
    anchors = np.empty(len(data), np.uint64)
    all_words = read_uint64_windows(data, beyond=length)
    multipliers = hash_uint64(np.arange(size, dtype=np.uint64))
    for start in range(0, len(data), CACHED_VALUES):
        words = all_words[start : start + CACHED_VALUES + length].copy()
        hashes = sum(
            words[offset : offset - size] * (multipliers[offset] | 1)
            for offset in _word_offsets(size)
        )
        anchors[start : start + CACHED_VALUES] = _sliding_minimum(
            hashes, length - size + 1
        )
    return anchors


def _pack_block(batch: pa.RecordBatch, length: int) -> tuple[Block, int]:
    block = {name: batch[name] for name in batch.schema.names}
    return block, 2 * batch["text"].nbytes // (length - _anchor_bytes(length) + 2)


def _min_rank_per_group(group_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the minimum rank per group, given consecutive group IDs."""
    min_ranks = np.full(group_ids.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, group_ids, ranks)
    return min_ranks


class _AnchorRuns:
    """A block's windows, grouped into runs of at most ``length`` keyed by their shared anchor."""

    def __init__(self, block: Block, length: int, crowded_above: int) -> None:
        self._block = block
        self._length = length
        self._crowded_above = crowded_above
        self._data, self._offsets = data, offsets = to_byte_buffer(block["text"])
        anchors = _compute_anchors(data, length)
        ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
        is_boundary = np.append(flag_run_starts(anchors), True)
        is_boundary[offsets] = is_boundary[ends] = True
        boundaries = np.flatnonzero(is_boundary)
        in_bounds = boundaries[:-1] < ends[owners(np.searchsorted(boundaries, offsets))]
        starts = boundaries[:-1][in_bounds]
        sizes = np.diff(boundaries)[in_bounds]
        n_chunks = (sizes - 1) // length + 1
        chunk_offsets = length * ranges(np.zeros_like(n_chunks), n_chunks)
        self._starts = np.repeat(starts, n_chunks) + chunk_offsets
        self._n_strings = np.minimum(np.repeat(sizes, n_chunks) - chunk_offsets, length)
        self.hashes = hash_uint64(anchors[self._starts])

    def _segments(
        self, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, size and partition key of each segment that may contain duplicates."""
        is_skewed = counts > self._crowded_above
        is_shared = (counts > 1) & ~is_skewed
        skewed_starts = ranges(self._starts[is_skewed], self._n_strings[is_skewed])
        words = read_uint64_windows(self._data)
        window_hashes = combine_hashes(
            hash_uint64(words[skewed_starts + offset])
            for offset in _word_offsets(self._length)
        )
        return (
            np.append(self._starts[is_shared], skewed_starts),
            np.append(self._n_strings[is_shared], np.ones_like(skewed_starts))
            + self._length
            - 1,
            np.append(self.hashes[is_shared], window_hashes).view(np.int64),
        )

    def finish(self, totals: np.ndarray, index: np.ndarray) -> pa.Table:
        """Return the block's candidate segments.

        Among equal segments, only those from the block's earliest document keep their bytes. The
        rest are known duplicates and can go to any partition, which avoids skew when a passage
        appears in every document.
        """
        starts, sizes, partition_keys = self._segments(totals[index])
        segments = extract_byte_ranges(self._data, starts, sizes)
        doc_indices = np.searchsorted(self._offsets, starts, "right") - 1
        ranks = self._block["rank"].to_numpy()[doc_indices]
        segment_ids = segments.dictionary_encode().indices.to_numpy()
        is_duplicate = ranks > _min_rank_per_group(segment_ids, ranks)[segment_ids]
        positions = (
            starts
            - self._offsets[doc_indices]
            + self._block["skipped"].to_numpy()[doc_indices]
        )
        return pa.table(
            {
                "route": np.where(is_duplicate, ranks, partition_keys),
                **{name: self._block[name].take(doc_indices) for name in KEY_COLUMNS},
                "start": positions.astype(np.int32),
                "end": (positions + sizes).astype(np.int32),
                "segment": pc.if_else(is_duplicate, b"", segments),
            }
        )


def _find_repeated_runs(
    segments: pa.Array, ranks: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the segment, start and end of each run of windows seen in a lower-ranked segment."""
    data, offsets = to_byte_buffer(segments)
    suffixes = build_suffix_array(data, length)
    segment_ids = owners(offsets)
    window_ids = np.cumsum(build_lcp_array(data, suffixes, length) < length) - 1
    in_bounds = (np.arange(length, len(data) + length) <= offsets[1:][segment_ids])[
        suffixes
    ]
    suffixes = suffixes[in_bounds]
    window_ids = window_ids[in_bounds]
    window_ranks = ranks[segment_ids[suffixes]]
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[
        suffixes[
            window_ranks > _min_rank_per_group(window_ids, window_ranks)[window_ids]
        ]
    ] = True
    starts, ends = find_true_runs(is_duplicate)
    base = offsets[segment_ids[starts]]
    return segment_ids[starts], starts - base, ends - base + length - 1


def _find_repeated_ranges(
    batches: Iterator[pa.RecordBatch], length: int, limit: int
) -> Iterator:
    """Yield duplicate byte ranges from segments sorted by partition key (``route``) and document.

    A key may continue into the next batch, so its distinct segments are carried over.
    """
    carryover, carryover_ranks, carryover_keys = pa.array([], pa.binary()), *np.empty(
        (2, 0), np.int64
    )
    for batch in split_batches_by_size(batches, limit, "segment"):
        segments = batch["segment"].cast(pa.binary())
        encoded = pa.concat_arrays([carryover, segments]).dictionary_encode()
        ranks = np.append(
            carryover_ranks, pc.fill_null(batch["doc_id"], MAX_DOC_ID).to_numpy()
        )
        partition_keys, segment_ids = (
            np.append(carryover_keys, batch["route"]),
            encoded.indices.to_numpy(),
        )
        min_ranks = _min_rank_per_group(segment_ids, ranks)
        matched_ids, starts, ends = _find_repeated_runs(
            encoded.dictionary, min_ranks, length
        )

        batch_slice = slice(len(carryover), None)
        is_full_duplicate = (ranks > min_ranks[segment_ids])[batch_slice] | (
            pc.binary_length(segments).to_numpy() == 0
        )
        yield batch.select(_RANGE_COLUMNS).filter(is_full_duplicate)
        rows = np.flatnonzero(~is_full_duplicate)
        left, right = (
            np.searchsorted(matched_ids, segment_ids[batch_slice][rows], side)
            for side in ("left", "right")
        )
        rows, runs = np.repeat(rows, right - left), ranges(left, right - left)
        base = batch["start"].to_numpy()[rows]
        bounds = [
            pa.array(base + offsets[runs], pa.int32()) for offsets in (starts, ends)
        ]
        yield pa.record_batch(
            [*batch.select(KEY_COLUMNS).take(rows).columns, *bounds], _RANGE_COLUMNS
        )

        carryover_ids = np.unique(segment_ids[partition_keys == partition_keys[-1]])
        carryover = encoded.dictionary.take(carryover_ids)
        carryover_ranks = min_ranks[carryover_ids]
        carryover_keys = np.full(len(carryover_ids), partition_keys[-1])


def _split_overlapping_chunks(
    texts: DataFrame, length: int, chunk_bytes: int
) -> DataFrame:
    """Split texts into overlapping byte chunks to bound block size regardless of text length."""
    chunk_offsets = F.sequence(F.lit(0), F.length("text") - length, F.lit(chunk_bytes))
    return (
        texts.filter(F.octet_length("text") >= length)
        .select(*KEY_COLUMNS, id_sort_key().alias("rank"), F.col("text").cast("binary"))
        .withColumn("skipped", F.explode(chunk_offsets))
        .withColumn(
            "text", F.substring("text", F.col("skipped") + 1, chunk_bytes + length - 1)
        )
    )


def remove_spans(data: Column) -> Column:
    """Remove a row's sorted ``spans`` from ``data``, in time linear in the size of both."""

    def extract_hex_gaps(buffer: Column) -> Column:
        # Hex-encode because Spark can join string arrays in one pass, but not binary arrays.
        return map_span_gaps(
            F.length(buffer),
            lambda start, size: F.hex(F.substring(buffer, start, size)),
        )

    # Bind the bytes to a lambda argument to fetch them once; a column would be copied per span.
    hex_string = F.array_join(F.transform(F.array(data), extract_hex_gaps)[0], "")
    return F.when(F.size("spans") > 0, F.unhex(hex_string)).otherwise(data)


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = MIN_BYTES,
    *,
    block_bytes: int = BLOCK_BYTES,
    suffix_array_bytes: int = SUFFIX_ARRAY_BYTES,
    crowded_above: int = CROWDED_ABOVE,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs in a document with a smaller ID.

    Matches are found in the original input and never cross document boundaries; repeats within a
    document are preserved. The keyword-only arguments tune partitioning and never affect the result.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans``, their total length ``n_removed`` and the
    ``kept`` bytes for each row. Span boundaries may split a multi-byte character. Null text is
    treated as empty. Null IDs sort last, and rows with the same ID are not deduplicated against
    each other, so duplicate rows get the same result. Other columns are ignored, and empty input
    returns no rows. Long texts are searched in bounded chunks; only reassembly needs a few times
    the text's size in memory.
    """
    if length < 8:
        raise ValueError("length must be at least 8 bytes")
    texts = add_duplicate_stats(select_keyed_documents(docs))
    is_duplicate = id_sort_key() > F.col("first_id")
    range_schema = "doc_id bigint, text_hash bigint, start int, end int"
    segments = map_with_counts(
        _split_overlapping_chunks(
            texts.filter(~is_duplicate), length, block_bytes // 2
        ),
        partial(_pack_block, length=length),
        partial(_AnchorRuns, length=length, crowded_above=crowded_above),
        f"route bigint, {range_schema}, segment binary",
        block_bytes,
        _ANCHOR_BITS,
    )
    repeated_ranges = (
        segments.repartition("route")
        .sortWithinPartitions("route", id_sort_key())
        .mapInArrow(
            partial(_find_repeated_ranges, length=length, limit=suffix_array_bytes),
            range_schema,
        )
    )

    size = F.octet_length("text")
    full_span = F.array(F.struct(F.lit(0).alias("start"), size.alias("end")))
    spans = F.coalesce(
        F.when(is_duplicate & (size >= length), full_span), "spans", F.array()
    )
    docs_with_spans = join_document_results(texts, merge_spans(repeated_ranges)).select(
        "doc_id", F.col("text").cast("binary"), spans.alias("spans")
    )
    return docs_with_spans.select(
        "doc_id",
        size.cast("bigint").alias("n_bytes"),
        total_span_length("spans").alias("n_removed"),
        "spans",
        remove_spans(F.col("text")).alias("kept"),
    )
