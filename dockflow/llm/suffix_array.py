"""Suffix array construction for one task's batch, using two-stage sorting (Itoh and Tanaka, 1999).

Suffixes are sorted by at least their first ``depth`` bytes, which is enough to find repeated
substrings of that length. The data is treated as zero-padded at the end.
"""

import numpy as np

from dockflow.llm.arrays import (
    flag_run_starts,
    read_uint64_windows,
    lengths_to_offsets,
    ranges,
    stable_argsort,
)


def _is_s_type(data: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix) by comparing the next differing byte."""
    starts = np.flatnonzero(flag_run_starts(data))
    values = data[starts]
    return np.repeat(
        np.append(values[:-1] < values[1:], False), np.diff(starts, append=len(data))
    )


def _sort_directly(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by a key packing their current rank and next bytes, re-sorting only ties."""
    windows = read_uint64_windows(data, ">", depth)
    tied = np.arange(len(suffixes))
    rank = np.zeros(len(suffixes), np.uint64)
    prefix_len = 0
    while len(tied) and prefix_len < depth:
        step = (63 - int(rank[-1]).bit_length()) // 8
        tied_suffixes = suffixes[tied]
        keys = rank << 8 * step | windows[tied_suffixes + prefix_len] >> 64 - 8 * step
        order = stable_argsort(keys)
        suffixes[tied] = tied_suffixes[order]
        is_run_start = flag_run_starts(keys[order])
        still_tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        tied = tied[still_tied]
        rank = np.cumsum(is_run_start[still_tied], dtype=np.uint64)
        prefix_len = prefix_len + step
    return suffixes


def _induced_sort(
    data: np.ndarray, is_s_type: np.ndarray, sorted_s_suffixes: np.ndarray
) -> np.ndarray:
    """Scan buckets in ascending order, placing each suffix's L-type predecessor in its bucket."""
    bucket_offsets = lengths_to_offsets(np.bincount(data, minlength=256))
    s_counts = np.bincount(data[sorted_s_suffixes], minlength=256)
    result = np.empty(len(data), np.int64)
    next_free = bucket_offsets[:-1].copy()
    result[ranges(bucket_offsets[1:] - s_counts, s_counts)] = sorted_s_suffixes
    follows_l_type = np.concatenate([[False], ~is_s_type])

    def place_predecessors(suffixes: np.ndarray) -> None:
        predecessors = suffixes[follows_l_type[suffixes]] - 1
        first_bytes = data[predecessors]
        counts = np.bincount(first_bytes, minlength=256)
        result[ranges(next_free, counts)] = predecessors[
            np.argsort(first_bytes, kind="stable")
        ]
        next_free[:] += counts

    place_predecessors(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        cursor = bucket_offsets[byte]
        while cursor < next_free[byte]:
            placed = result[cursor : next_free[byte]]
            cursor = next_free[byte]
            place_predecessors(placed)
        place_predecessors(result[cursor : bucket_offsets[byte + 1]])
    return result


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in ascending suffix order."""
    if not len(data):
        return np.empty(0, np.int64)
    is_s_type = _is_s_type(data)
    return _induced_sort(
        data, is_s_type, _sort_directly(data, np.flatnonzero(is_s_type), depth)
    )


def build_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's common prefix length with the previous one, up to ``depth`` bytes."""
    windows = read_uint64_windows(data, "<", depth)
    lcp = np.zeros(len(suffixes), np.int32)
    matching = np.arange(1, len(suffixes))
    for offset in range(0, depth, 8):
        diff_bits = (
            windows[suffixes[matching] + offset]
            ^ windows[suffixes[matching - 1] + offset]
        )
        lcp[matching] += np.bitwise_count(~diff_bits & diff_bits - 1) // 8
        matching = matching[diff_bits == 0]
    return np.minimum(lcp, depth)
