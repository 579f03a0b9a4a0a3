"""Batch text encoding with the ``tokenizers`` library, caching the ids of each distinct word."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dockflow.llm.arrays import (
    from_byte_buffer,
    lengths_to_offsets,
    ranges,
    to_byte_buffer,
)
from dockflow.llm.words import byte_mask

MAX_KNOWN_PIECES = 1_500_000

_PIECES_PER_CHAIN = 128
# UTF-8 lead bytes of characters that cannot be whitespace: printable ASCII, and multi-byte
# characters outside the ranges that contain Unicode spaces.
_SOLID = bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])


def _word_starts(config: dict) -> bytes:
    """Return the bytes whose preceding space or newline starts an independently encodable piece."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    splits_at_spaces = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        and all(
            "!" <= char <= "~" for token in added_tokens for char in token["content"]
        )
    )
    # Whitespace before an added token belongs to the preceding text.
    excluded_bytes = bytes(token["content"].encode()[0] for token in added_tokens)
    return _SOLID.translate(None, excluded_bytes) if splits_at_spaces else b""


class BatchEncoder:
    """Produces the same ids as tokenizing each full text, without adding special tokens.

    Texts are split into pieces at pre-tokenizer boundaries and each piece's ids are cached, which
    saves most of the encoding time. Tokenizers that do not support this receive unsplit texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_starts = _word_starts(json.loads(tokenizer_json))
        # A byte-level vocabulary represents each byte as one character.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def _forget(self) -> None:
        self._known = pa.array([], pa.binary())
        self._ids, self._offsets = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _is_cut(self, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = byte_mask(data[:-1], b" \n") & byte_mask(
            data[1:], self._word_starts
        )
        return is_boundary

    def _encoded(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
            for text in texts.to_pylist()
        )
        id_arrays = [np.array(ids, np.uint32) for ids in encodings]
        return np.concatenate([np.empty(0, np.uint32), *id_arrays]), lengths_to_offsets(
            list(map(len, id_arrays))
        )

    def _learn(self, pieces: pa.Array) -> None:
        """Cache new pieces, encoding them in chains (twice as fast) and splitting ids by length."""
        data, offsets = to_byte_buffer(pieces)
        is_chain_start = ~self._is_cut(data)[offsets] | (np.diff(offsets, append=0) < 2)
        is_chain_start[::_PIECES_PER_CHAIN] = True
        ids, id_offsets = self._encoded(from_byte_buffer(data, offsets[is_chain_start]))
        if not is_chain_start.all():
            token_byte_offsets = lengths_to_offsets(self._token_bytes[ids])
            id_offsets = np.searchsorted(token_byte_offsets, offsets)
            if token_byte_offsets[-1] != len(data):
                # Invalid UTF-8 bytes were replaced, so fall back to encoding each piece separately.
                ids, id_offsets = self._encoded(pieces)
        self._offsets = np.append(self._offsets, id_offsets[1:] + len(self._ids))
        self._ids = np.append(self._ids, ids)

    def _numbers(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct piece, encoding and caching any misses."""
        # Looking up in this direction builds a hash table of one batch, not of the whole cache.
        cache_indices = np.full(len(pieces) + 1, -1)
        cache_indices[pc.index_in(self._known, pieces).fill_null(-1)] = np.arange(
            len(self._known)
        )
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._known = pa.concat_arrays([self._known, pieces.take(misses)])
        self._learn(self._known[len(self._known) - len(misses) :])
        return cache_indices[:-1]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null texts and the per-text offsets."""
        if (
            len(self._known) > MAX_KNOWN_PIECES
            or self._known.nbytes > 32 * MAX_KNOWN_PIECES
        ):
            self._forget()
        data, offsets = to_byte_buffer(texts)
        is_boundary = self._is_cut(data)
        # The byte after a text's last byte belongs to the next text, so it must not cause a split.
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = from_byte_buffer(data, boundaries).dictionary_encode()
        cache_indices = self._numbers(encoded.dictionary)[encoded.indices]
        starts = self._offsets[cache_indices]
        lengths = self._offsets[cache_indices + 1] - starts
        first_pieces = np.searchsorted(boundaries, offsets)
        return (
            self._ids[ranges(starts, lengths)],
            lengths_to_offsets(lengths)[first_pieces],
        )
