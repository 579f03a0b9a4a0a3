"""Exact BM25 top-k search of a corpus for many queries.

The index is partitioned by document. Each task builds size-bounded shards from its input, so texts
and postings are never shuffled and frequent terms cause no skew. Length statistics and document
frequencies are still computed over the whole corpus.

Queries are broadcast in size-bounded blocks. Each task keeps a top-k heap per query across its
shards and uses the lowest score to prune the next shard. Spark then merges the per-task results.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.arrays import BATCH_BYTES, ROW_BYTES, split_batches_by_size
from dockflow.llm.documents import MAX_DOC_ID, select_keyed_documents, text_or_empty
from dockflow.llm.max_score import BLOCK_POSTINGS, SHARD_SCHEMA, Bm25, Shard
from dockflow.llm.steps import store, materialize_with_metrics
from dockflow.llm.terms import TermCounts, count_terms
from dockflow.llm.words import split_words
from dockflow.operators.groups import top_per_group, union_all, with_merge_branch
from dockflow.operators.joins import lookup
from dockflow.operators.ordered import with_running_aggregates

# Target bytes of text per shard and per query block. A single long text can exceed these.
SHARD_BYTES = 16 << 20
QUERY_BYTES = 8 << 20
SEPARATORS = bytes(value for value in range(128) if not chr(value).isalnum())

_HITS_SCHEMA = "query bigint, doc_id bigint, score bigint"


class _QueryBlock(NamedTuple):
    """A block of queries, each with an id in ``numbers`` and a slice of weighted ``terms``."""

    numbers: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array
    terms: np.ndarray
    weights: np.ndarray


def _count_lowercase_terms(texts: pa.Array | pa.ChunkedArray) -> TermCounts:
    return count_terms(pc.ascii_lower(texts), SEPARATORS)


def _compute_corpus_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        lengths = split_words(batch["text"], SEPARATORS).counts
        yield pa.record_batch(
            {"n_docs": [np.count_nonzero(lengths)], "n_terms": [lengths.sum()]}
        )


def _iter_shard_inputs(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple]:
    """Yield each shard's document ids and term counts, holding one batch of text at a time."""
    ids, term_counts, n_bytes = [], [], 0
    for batch in split_batches_by_size(batches, min(shard_bytes, BATCH_BYTES)):
        counts = _count_lowercase_terms(batch["text"])
        term_counts.append(counts._replace(text=counts.text + sum(map(len, ids))))
        ids.append(batch["doc_id"])
        n_bytes += batch["text"].nbytes + ROW_BYTES * len(batch)
        if n_bytes >= shard_bytes:
            yield pa.concat_arrays(ids), term_counts
            ids, term_counts, n_bytes = [], [], 0
    if ids:
        yield pa.concat_arrays(ids), term_counts


def _build_shards(
    batches: Iterator[pa.RecordBatch],
    norms: partial,
    shard_bytes: int,
    block_postings: int,
) -> Iterator[pa.RecordBatch]:
    for ids, term_counts in _iter_shard_inputs(batches, shard_bytes):
        lengths = sum(
            np.bincount(c.text, c.count, len(ids)) for c in term_counts
        ).astype(np.int64)
        if lengths.any():
            yield Shard.build(ids, norms(lengths), term_counts, block_postings).to_row()


def _find_term_indices(vocabulary: pa.Array, terms: pa.Array) -> np.ndarray:
    """Return the index of each vocabulary word in a shard's terms, or -1 if absent."""
    matches = pc.index_in(terms, vocabulary)
    indices = np.full(len(vocabulary), -1)
    indices[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
    return indices


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast
) -> Iterator:
    totals = np.zeros(len(vocabulary.value), np.int64)
    for batch in batches:
        for terms, frequencies in zip(batch["terms"], batch["frequencies"]):
            totals += np.append(frequencies.values, 0)[
                _find_term_indices(vocabulary.value, terms.values)
            ]
    yield pa.record_batch(
        {"term": np.flatnonzero(totals), "n_docs": totals[totals > 0]}
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], block: Broadcast, k: int
) -> Iterator:
    queries: _QueryBlock = block.value
    # Min-heap entries are (score, -doc_id, has_id), so the lowest-ranked hit is at the root.
    heaps: list[list[tuple[int, int, bool]]] = [[] for _ in queries.numbers]
    for shard in (
        Shard.from_row(batch, row) for batch in batches for row in range(len(batch))
    ):
        terms = _find_term_indices(queries.vocabulary, shard.terms)[queries.terms]
        ids = shard.doc_ids.fill_null(MAX_DOC_ID).to_numpy()
        has_id = np.array(shard.doc_ids.is_valid())
        for heap, (start, end) in zip(heaps, pairwise(queries.offsets)):
            matched_idx = start + np.flatnonzero(terms[start:end] >= 0)
            threshold = heap[0][0] if len(heap) == k else 1
            docs, scores = shard.best(
                terms[matched_idx], queries.weights[matched_idx], k, threshold
            )
            for i in np.lexsort((ids[docs], -scores))[:k]:
                hit = int(scores[i]), -int(ids[docs[i]]), bool(has_id[docs[i]])
                (heapq.heappushpop if len(heap) == k else heapq.heappush)(heap, hit)
    hits = [
        (query_id, -negated_id if has_id else None, score)
        for query_id, heap in zip(queries.numbers.tolist(), heaps)
        for score, negated_id, has_id in heap
    ]
    if hits:
        columns = [pa.array(column, pa.int64()) for column in zip(*hits)]
        yield pa.record_batch(columns, ["query", "doc_id", "score"])


@dataclass(frozen=True)
class LexicalIndex:
    """Index shards (one per row, writable as Parquet) and the count of documents with terms."""

    shards: DataFrame
    n_docs: int

    def _weights(self, vocabulary: pa.Array) -> np.ndarray:
        """Compute each term's corpus-wide IDF weight, or 0 if it is not in the corpus."""
        vocabulary_bc = self.shards.sparkSession.sparkContext.broadcast(vocabulary)
        counts = self.shards.select("terms", "frequencies").mapInArrow(
            partial(_count_document_frequencies, vocabulary=vocabulary_bc),
            "term bigint, n_docs bigint",
        )
        totals = store(counts.groupBy("term").agg(F.sum("n_docs").alias("n_docs")))
        vocabulary_bc.destroy()
        terms, frequencies = (column.to_numpy() for column in totals.toArrow().columns)
        weights = np.zeros(len(vocabulary), np.int64)
        weights[terms] = Bm25.weights(frequencies, self.n_docs)
        return weights

    def _hits(self, block: pa.Table, k: int) -> DataFrame:
        counts = _count_lowercase_terms(block["text"])
        weights = self._weights(counts.vocabulary)[counts.term] * counts.count
        sort_idx = np.argsort(counts.text, kind="stable")
        positive_idx = sort_idx[weights[sort_idx] > 0]
        offsets = np.searchsorted(counts.text[positive_idx], np.arange(len(block) + 1))
        query_ids = block["query"].to_numpy()
        terms = counts.term[positive_idx]
        queries = _QueryBlock(
            query_ids, offsets, counts.vocabulary, terms, weights[positive_idx]
        )
        queries_bc = self.shards.sparkSession.sparkContext.broadcast(queries)
        hits = with_merge_branch(
            self.shards.mapInArrow(
                partial(_search_shards, block=queries_bc, k=k), _HITS_SCHEMA
            )
        )
        rank_order = [F.desc("score"), F.asc_nulls_last("doc_id")]
        for keys in (["query", "branch"], ["query"]):
            hits = top_per_group(hits, keys, rank_order, k, "rank")
        merged = store(hits.drop("branch"))
        queries_bc.destroy()
        return merged

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        key: str = "item_id",
        query_bytes: int = QUERY_BYTES,
    ) -> DataFrame:
        """Return the top ``k`` hits (``rank``, ``doc_id``, ``score``) per ``key`` and ``text``.

        Every occurrence of a query term counts. Only positive scores are hits, so null or empty
        queries return none. Ties break by ascending id, nulls last. Queries are deduplicated,
        different texts with the same key are ranked separately, and null keys pass through. Other
        columns are ignored. ``query_bytes`` only affects batching: the index is searched once per
        query block.
        """
        if k < 1:
            raise ValueError("k must be positive")
        unique_queries = queries.select(
            F.col(key).alias("key"), text_or_empty().alias("text")
        ).distinct()
        # A query's cumulative byte offset serves as its id and determines its block.
        offset_sums = {"query": F.octet_length("text") + k * ROW_BYTES}
        hashed_queries = unique_queries.withColumn("draw", F.xxhash64("text"))
        indexed_queries, metrics = materialize_with_metrics(
            with_running_aggregates(
                hashed_queries, [], ["draw"], sums=offset_sums, store=True
            ),
            blocks=F.collect_set(F.expr(f"query div {query_bytes}")),
        )
        hits = [
            queries.sparkSession.createDataFrame([], f"{_HITS_SCHEMA}, rank int").limit(
                0
            )
        ]
        for start in (block_id * query_bytes for block_id in metrics["blocks"]):
            block = indexed_queries.filter(
                F.col("query").between(start, start + query_bytes - 1)
            )
            hits.append(self._hits(block.select("query", "text").toArrow(), k))
        keyed_hits = lookup(
            union_all(hits), indexed_queries.select("query", "key"), "query", "inner"
        )
        return keyed_hits.select(F.col("key").alias(key), "rank", "doc_id", "score")


def build_index(
    docs: DataFrame,
    scoring: Bm25 = Bm25(),
    shard_bytes: int = SHARD_BYTES,
    block_postings: int = BLOCK_POSTINGS,
) -> LexicalIndex:
    """Build an inverted index over all rows. Shard and block sizes never affect search results.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with only A to Z lowercased.
    Null or empty texts have no terms and do not count as documents. Ids pass through unchanged,
    including nulls, and duplicate rows are indexed separately. Other columns are ignored. An index
    built from empty input returns no hits. Each text is processed whole, using tens of times its
    size in memory.
    """
    texts = select_keyed_documents(docs).select("doc_id", "text")
    stats = store(
        texts.mapInArrow(_compute_corpus_stats, "n_docs bigint, n_terms bigint")
        .groupBy()
        .sum()
    )
    n_docs, n_terms = (total or 0 for total in stats.first())
    norms = partial(scoring.norms, n_docs=n_docs, n_terms=n_terms)
    build = partial(
        _build_shards,
        norms=norms,
        shard_bytes=shard_bytes,
        block_postings=block_postings,
    )
    return LexicalIndex(store(texts.mapInArrow(build, SHARD_SCHEMA), wide=True), n_docs)
