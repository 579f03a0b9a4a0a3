"""Array helpers for the work inside tasks, on batches of a bounded size."""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

# The text that a task holds at once, unless a single document is longer.
BATCH_BYTES = 2 << 20
# What a row counts for besides its text, so that batches of empty texts are bounded too.
ROW_BYTES = 64
# Several passes over so many 64-bit values stay within the processor's cache.
CACHED_VALUES = 1 << 14

# The multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_A, _MIX_B = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches, each ending where ``column`` reaches ``limit`` bytes."""
    held, room = [], limit
    for batch in batches:
        ends = lengths_to_offsets(
            pc.binary_length(batch[column]).to_numpy() + ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(int(np.searchsorted(ends, ends[start] + room)), len(batch))
            held.append(batch.slice(start, stop - start))
            room = room - (ends[stop] - ends[start])
            start = stop
            if room <= 0:
                yield pa.concat_batches(held)
                held, room = [], limit
    if held:
        yield pa.concat_batches(held)


def to_byte_buffer(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings or binaries end to end, and the offsets that divide them."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`raw_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Short and possibly overlapping ranges of bytes, as binaries."""
    width = max(int(lengths.max(initial=0)), 1)
    rows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    return from_byte_buffer(
        rows[np.arange(width) < lengths[:, None]], lengths_to_offsets(lengths)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of several ranges, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each run, which is 0 for an empty one."""
    sums = np.zeros(len(offsets) - 1, dtype)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return sums


def flag_run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first does."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` of unsigned 64-bit keys, several times faster than NumPy's own.

    NumPy vectorises only the sorting of values, so the indices ride in the keys' low bits. A second
    sort, which finds its input almost in order, puts right what those bits would have decided.
    """
    index_bits = len(keys).bit_length()
    lost_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
    tagged = keys >> lost_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
    tagged.sort()
    order = (tagged & ((1 << index_bits) - 1)).view(np.int64)
    return order[np.argsort(keys[order], kind="stable")] if lost_bits else order


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys, and each key's index among them."""
    order = stable_argsort(keys)
    in_order = keys[order]
    is_new = flag_run_starts(in_order)
    index = np.empty(len(keys), np.int32)
    index[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return in_order[is_new], index


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """The values at the ``wanted`` keys of a sorted array, and 0 for keys that it lacks."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    index = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[index] == wanted, values[index], 0)


def read_uint64_windows(
    data: np.ndarray, byte_order: str = "<", beyond: int = 0
) -> np.ndarray:
    """The 64-bit word that starts at each byte, and at ``beyond`` zero bytes after the last."""
    padded = np.concatenate([data, np.zeros(beyond + 8, np.uint8)])
    return np.ndarray(len(data) + beyond, f"{byte_order}u8", padded, strides=1)


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit values."""
    values = values + _GOLDEN
    for start in range(0, len(values), CACHED_VALUES):
        part = values[start : start + CACHED_VALUES]
        for shift, multiplier in ((30, _MIX_A), (27, _MIX_B)):
            part ^= part >> shift
            part *= multiplier
        part ^= part >> 31
    return values


def combine_hashes(parts: Iterable[np.ndarray]) -> np.ndarray:
    """A hash of several arrays of hashes, element by element; their order matters."""
    return hash_uint64(
        reduce(lambda total, part: (total ^ total >> 29) * _GOLDEN + part, parts)
    )


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` hashes from each index on, for the indices that have so many."""
    count = max(len(hashes) - size + 1, 0)
    return combine_hashes(hashes[step : step + count] for step in range(size))


def to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Each run of non-negative integers as one binary, in seven bits per byte."""
    widths = np.ones(len(values), np.int8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    starts = lengths_to_offsets(widths)
    data = np.empty(starts[-1], np.uint8)
    places = starts[:-1]
    while len(values):
        goes_on = values > 127
        data[places] = values.astype(np.uint8) | goes_on.view(np.uint8) << 7
        values = values[goes_on] >> 7
        places = places[goes_on] + 1
    return from_byte_buffer(data, starts[offsets])


def from_varints(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of :func:`to_varints`."""
    data, offsets = to_byte_buffer(packed)
    ends = np.flatnonzero(data < 128)
    widths = np.diff(ends, prepend=-1)
    values = data[ends].astype(np.uint64)
    longer = np.arange(len(ends))
    for step in range(1, widths.max(initial=0)):
        longer = longer[widths[longer] > step]
        values[longer] = values[longer] << 7 | data[ends[longer] - step] & 127
    return values, np.searchsorted(ends, offsets)


def to_fixed_width(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Each run of unsigned 64-bit values as one binary: a width, then so many bytes per value.

    For large values of similar size this is as short as :func:`to_varints`, and takes one pass.
    """
    width = max(-(-int(values.max(initial=0)).bit_length() // 8), 1)
    low_bytes = np.ndarray(
        len(values), f"V{width}", np.ascontiguousarray(values, "<u8"), strides=8
    )
    data = np.insert(low_bytes.copy().view(np.uint8), width * offsets[:-1], width)
    return from_byte_buffer(data, width * offsets + np.arange(len(offsets)))


def from_fixed_width(
    packed: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of :func:`to_fixed_width`; every binary may have a width of its own."""
    data, bounds = to_byte_buffer(packed)
    widths = data[bounds[:-1]]
    counts = (np.diff(bounds) - 1) // widths
    offsets = lengths_to_offsets(counts)
    steps = np.repeat(widths, counts)
    places = np.arange(offsets[-1])
    places *= steps
    places += np.repeat(bounds[:-1] + 1 - offsets[:-1] * widths, counts)
    values = read_uint64_windows(data)[places]
    unused_bits = 64 - 8 * steps
    values <<= unused_bits
    values >>= unused_bits
    return values, offsets
