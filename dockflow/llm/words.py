"""Split a batch of texts into hashed words, without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dockflow.llm.arrays import (
    read_uint64_windows,
    lengths_to_offsets,
    ranges,
    to_byte_buffer,
    hash_uint64,
    hash_windows,
)

WHITESPACE = b" \t\n\v\f\r"


@dataclass(frozen=True)
class WordSpans:
    """The words of a batch as byte ranges in ``data``, with ``offsets`` grouping them by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word by summing the hashes of its eight-byte chunks."""
        windows = read_uint64_windows(self.data)
        lengths = self.ends - self.starts

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            unused_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
            return hash_uint64(
                hash_uint64(windows[starts] << unused_bits) + remaining.view(np.uint64)
            )

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_index = np.repeat(long_words, extra_chunks)
        chunk_offsets = 8 * ranges(np.ones_like(extra_chunks), extra_chunks)
        extra_hashes = hash_chunks(
            self.starts[word_index] + chunk_offsets, lengths[word_index] - chunk_offsets
        )
        hashes[long_words] += np.add.reduceat(
            extra_hashes, lengths_to_offsets(extra_chunks)[:-1]
        )
        return hashes

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of each ``size``-word n-gram within one text."""
        ngram_starts = ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))
        return ngram_starts, hash_windows(hashes, size)[ngram_starts]


def byte_mask(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in ``byte_set``."""
    table = bytes(value in byte_set for value in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def to_lowercase(texts: pa.Array | pa.ChunkedArray) -> pa.Array | pa.ChunkedArray:
    """Lowercase texts, substituting the replacement character for invalid UTF-8 bytes."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        texts = pa.array(
            text.decode(errors="replace") for text in texts.cast("binary").to_pylist()
        )
    return pc.utf8_lower(texts)


def split_words(
    texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITESPACE
) -> WordSpans:
    """Split non-null texts into words: maximal runs of bytes not in ``separators``."""
    data, offsets = to_byte_buffer(texts)
    is_separator = byte_mask(data, separators)
    is_boundary = np.diff(is_separator, prepend=True, append=True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = ~is_separator[boundaries[:-1]]
    starts = boundaries[:-1][is_word]
    return WordSpans(
        data, starts, boundaries[1:][is_word], np.searchsorted(starts, offsets)
    )
