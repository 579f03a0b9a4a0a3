"""Term frequencies for each text in a batch. Terms are compared bytewise."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from dockflow.llm.arrays import from_byte_buffer, lengths_to_offsets, owners
from dockflow.llm.words import byte_mask, split_words


class TermCounts(NamedTuple):
    """The ``count`` of each distinct (``term``, ``text``) pair, sorted by term and then text."""

    vocabulary: pa.Array
    term: np.ndarray
    text: np.ndarray
    count: np.ndarray


def count_terms(texts: pa.Array | pa.ChunkedArray, separators: bytes) -> TermCounts:
    """Split non-null texts on the bytes in ``separators`` and count the terms in each text."""
    words = split_words(texts, separators)
    word_bytes = words.data[~byte_mask(words.data, separators)]
    encoded = from_byte_buffer(
        word_bytes, lengths_to_offsets(words.ends - words.starts)
    ).dictionary_encode()
    pairs = encoded.indices.to_numpy().astype(np.int64) << 32 | owners(words.offsets)
    pairs, counts = np.unique(pairs, return_counts=True)
    columns = (pairs >> 32, pairs & 0xFFFFFFFF, counts)
    return TermCounts(
        encoded.dictionary, *(column.astype(np.int32) for column in columns)
    )
