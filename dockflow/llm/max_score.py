"""An inverted index shard with Block-Max MaxScore top-k retrieval (Chakrabarti et al., 2011).

Posting lists are compressed in blocks. Each block is stored with its last document and its maximum
*impact*, where an impact is a posting's score contribution before the term weight is applied.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from dockflow.llm.arrays import from_varints, lengths_to_offsets, ranges, to_varints
from dockflow.llm.terms import TermCounts

BLOCK_POSTINGS = 64
SHARD_SCHEMA = """
    doc_ids array<bigint>, norms array<bigint>,
    terms array<binary>, frequencies array<int>, first_blocks array<int>,
    blocks array<binary>, block_ends array<int>, block_maxima array<int>
"""


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores and ties do not depend on partitioning."""

    k1_tenths: int = 8
    b_percent: int = 75

    def norms(self, doc_lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return each document's length normalisation term for the impact denominator."""
        relative_lengths = (
            self.b_percent * n_docs * doc_lengths.astype(object) // n_terms
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )

    @staticmethod
    def weights(doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
        """Return the IDF weights for the given document frequencies."""
        return np.floor(1000 * np.log((2 * n_docs + 2) / (2 * doc_freqs + 1))).astype(
            np.int64
        )

    @staticmethod
    def impacts(term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the term frequency saturation of each posting, in millionths."""
        term_freqs = term_freqs.astype(np.int64, copy=False)
        return 1_000_000_000 * term_freqs // (1000 * term_freqs + norms)


def _kth_highest(scores: np.ndarray, k: int) -> int:
    return np.partition(scores, -k)[-k] if len(scores) >= k else 0


@dataclass
class Shard:
    """The per-document, per-term and per-block arrays of :data:`SHARD_SCHEMA`."""

    doc_ids: pa.Array
    norms: np.ndarray
    terms: pa.Array
    frequencies: np.ndarray
    first_blocks: np.ndarray
    blocks: pa.Array
    block_ends: np.ndarray
    block_maxima: np.ndarray

    @classmethod
    def build(
        cls,
        doc_ids: pa.Array,
        norms: np.ndarray,
        batches: Sequence[TermCounts],
        block: int,
    ) -> Self:
        """Build a shard from batches of term counts whose text indices refer to ``doc_ids``."""
        terms = pa.concat_arrays(
            [batch.vocabulary for batch in batches]
        ).dictionary_encode()
        vocab_offsets = lengths_to_offsets([len(batch.vocabulary) for batch in batches])
        batch_term_ids = np.split(terms.indices.to_numpy(), vocab_offsets[1:])
        term_ids = np.concatenate(
            [ids[batch.term] for ids, batch in zip(batch_term_ids, batches)]
        )
        term_order = np.argsort(term_ids, kind="stable")
        doc_freqs = np.bincount(term_ids)
        docs = np.concatenate([batch.text for batch in batches])[term_order]
        term_freqs = np.concatenate([batch.count for batch in batches])[term_order]

        n_blocks = (doc_freqs - 1) // block + 1
        starts = np.repeat(lengths_to_offsets(doc_freqs)[:-1], n_blocks)
        starts += block * ranges(np.zeros_like(n_blocks), n_blocks)
        offsets = np.append(starts, len(docs))
        deltas = np.diff(docs, prepend=docs[:1])
        deltas[starts] = docs[starts]
        blocks = to_varints(np.column_stack([deltas, term_freqs]).ravel(), 2 * offsets)
        maxima = np.maximum.reduceat(Bm25.impacts(term_freqs, norms[docs]), starts)
        return cls(
            doc_ids=doc_ids,
            norms=norms,
            terms=terms.dictionary,
            frequencies=doc_freqs.astype(np.int32),
            first_blocks=lengths_to_offsets(n_blocks).astype(np.int32),
            blocks=blocks,
            block_ends=docs[offsets[1:] - 1],
            block_maxima=maxima.astype(np.int32),
        )

    def to_row(self) -> pa.RecordBatch:
        """Serialise the shard to a single row of list columns."""
        arrays = vars(self).items()
        return pa.record_batch(
            {n: pa.ListArray.from_arrays([0, len(a)], a) for n, a in arrays}
        )

    @classmethod
    def from_row(cls, batch: pa.RecordBatch, row: int) -> Self:
        """Deserialise a shard from a row produced by :meth:`to_row`."""
        arrays = {name: batch[name][row].values for name in batch.schema.names}
        numeric = arrays.keys() - {"doc_ids", "terms", "blocks"}
        return cls(
            **arrays
            | {name: arrays[name].to_numpy().astype(np.int64) for name in numeric}
        )

    def decompress(self, block_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode the given blocks into document indices and their impacts."""
        values, offsets = from_varints(self.blocks.take(block_ids))
        deltas, term_freqs = values.view(np.int64).reshape(-1, 2).T
        prefix_sums = np.cumulative_sum(deltas, include_initial=True)
        offsets = offsets // 2
        docs = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
        return docs, Bm25.impacts(term_freqs, self.norms[docs])

    def best(
        self, term_ids: np.ndarray, weights: np.ndarray, k: int, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` documents and scores at or above ``threshold``, including all ties.

        Posting lists are read in full, highest upper bound first, while an unseen document could
        still reach the threshold. These *essential* lists supply the candidates. In the remaining
        lists, a block is decompressed only for a candidate that the block maxima cannot prune.
        """
        spans = list(
            map(slice, self.first_blocks[term_ids], self.first_blocks[term_ids + 1])
        )
        bounds = weights * np.array(
            [self.block_maxima[span].max() for span in spans], np.int64
        )
        remaining_terms = list(np.argsort(bounds))
        scores = np.zeros(len(self.norms), np.int64)
        while remaining_terms and bounds[remaining_terms].sum() >= threshold:
            term = remaining_terms.pop()
            docs, impacts = self.decompress(
                np.arange(spans[term].start, spans[term].stop)
            )
            scores[docs] += weights[term] * impacts
            threshold = max(threshold, _kth_highest(scores[scores >= threshold], k))

        candidates = np.flatnonzero(scores >= threshold - bounds[remaining_terms].sum())
        scores = scores[candidates]
        block_ids, block_bounds = np.zeros(
            (2, len(remaining_terms), len(candidates)), np.int64
        )
        for row, term in enumerate(remaining_terms if len(candidates) else ()):
            span = spans[term]
            block_offsets = np.searchsorted(self.block_ends[span], candidates)
            block_ids[row] = span.start + block_offsets
            block_bounds[row] = (
                weights[term] * np.append(self.block_maxima[span], 0)[block_offsets]
            )

        max_remaining = block_bounds.sum(axis=0)
        for row, term in reversed(list(enumerate(remaining_terms))):
            active = np.flatnonzero(
                (scores + max_remaining >= threshold) & (block_bounds[row] > 0)
            )
            if len(active):
                docs, impacts = self.decompress(np.unique(block_ids[row, active]))
                idx = np.searchsorted(docs, candidates[active])
                scores[active] += (
                    weights[term] * impacts[idx] * (docs[idx] == candidates[active])
                )
                threshold = max(threshold, _kth_highest(scores, k))
            max_remaining -= block_bounds[row]
        return candidates[scores >= threshold], scores[scores >= threshold]
