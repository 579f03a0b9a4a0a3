"""Jaccard similarity self-join on word n-grams, using MinHash LSH and exact verification.

Identical texts are deduplicated first. Texts whose signatures match in a band share a bucket, where
their full n-gram sets are compared. Three optimizations limit the cost of large groups:

- A pair is verified only in its first matching band, so it is counted once without materializing a
  list of pairs. A bucket with the same members as an earlier one is skipped.
- Large buckets are split into slices, and each pair of slices (a tile) is a bounded unit of work.
- Each tile outputs one row per text: its edge count and one text that it is connected to.

When only clusters are needed, comparisons between already connected texts are skipped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.arrays import (
    split_batches_by_size,
    flag_run_starts,
    combine_hashes,
    lengths_to_offsets,
    owners,
    ranges,
    hash_uint64,
    stable_argsort,
    hash_windows,
)
from dockflow.llm.copies import DIGEST, add_duplicate_stats
from dockflow.llm.documents import (
    KEY_COLUMNS,
    MAX_DOC_ID,
    id_sort_key,
    select_keyed_documents,
)
from dockflow.llm.steps import store, materialize_for_join
from dockflow.llm.words import to_lowercase, split_words
from dockflow.operators.components import connected_components
from dockflow.operators.joins import lookup

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9999
MAX_HASHES = 128
# Target size of a bucket slice, in texts or shingles, whichever limit is reached first.
SLICE_TEXTS = 1024
SLICE_SHINGLES = 1 << 19

_BUCKET_COLUMNS = ["band", "bucket"]
_SIGNATURE_BATCH_BYTES = 1 << 19
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Banding:
    """LSH parameters: a signature has ``bands`` bands of ``rows`` MinHash values each."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity match in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(
    threshold: float, recall: float, max_hashes: int = MAX_HASHES
) -> Banding:
    """Choose the most rows per band that still reach ``recall``, to minimize false positives."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).recall(threshold) >= recall:
                return Banding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


def _hash_shingles(
    texts: pa.Array | pa.ChunkedArray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes and per-text offsets, padding short texts to a single n-gram."""
    words = split_words(to_lowercase(texts))
    word_offsets = lengths_to_offsets(np.maximum(words.counts, size))
    padded = np.zeros(word_offsets[-1], np.uint64)
    padded[ranges(word_offsets[:-1], words.counts)] = words.hashes()
    counts = np.diff(word_offsets) - size + 1
    return hash_windows(padded, size)[
        ranges(word_offsets[:-1], counts)
    ], lengths_to_offsets(counts)


def _compute_minhash_signatures(
    batches: Iterator[pa.RecordBatch], size: int, banding: Banding
) -> Iterator:
    seeds = hash_uint64(np.arange(banding.bands * banding.rows, dtype=np.uint64))
    multipliers = (seeds | 1).reshape(banding.bands, banding.rows)
    for batch in split_batches_by_size(batches, _SIGNATURE_BATCH_BYTES):
        shingles, offsets = _hash_shingles(batch["text"], size)
        bands = [
            combine_hashes(
                np.minimum.reduceat(shingles * factor, offsets[:-1]) for factor in band
            )
            for band in multipliers
        ]
        hashes = np.column_stack(bands).view(np.int64).ravel()
        signatures = pa.ListArray.from_arrays(
            np.arange(0, len(hashes) + 1, len(bands)), hashes
        )
        yield (
            batch.drop_columns("text")
            .append_column("n_shingles", pa.array(np.diff(offsets)))
            .append_column("bands", signatures)
        )


def _assign_buckets(signatures: DataFrame, slice_texts: int) -> DataFrame:
    """Return one row per text and LSH bucket in which it must be compared with other texts."""
    entries = signatures.select(
        "node", "n_shingles", F.posexplode("bands").alias("band", "bucket")
    )
    load_factor = F.greatest(
        F.count("*") / slice_texts, F.sum("n_shingles") / SLICE_SHINGLES
    )
    buckets = (
        entries.groupBy("band", "bucket")
        .agg(
            F.count("*").alias("size"),
            F.min("node").alias("first"),
            F.bit_xor(F.xxhash64("node")).alias("members"),
            F.least(F.ceil(load_factor), F.count("*")).alias("slices"),
        )
        .filter("size > 1")
        .groupBy("size", "first", "members")
        .agg(F.min(F.struct("band", "bucket", "slices")).alias("earliest"))
        .select("earliest.*", "first")
    )
    return lookup(
        entries.drop("n_shingles"),
        materialize_for_join(buckets),
        _BUCKET_COLUMNS,
        "inner",
    )


def _hash_to_slice(n_slices_col: str) -> Column:
    return F.pmod(F.xxhash64("node", "bucket"), n_slices_col)


def _plan_all_pairs(members: DataFrame) -> DataFrame:
    """Add each member's ``slice`` and the slices to compare it with, ``lowest`` to ``highest``."""
    slice_bounds = {"lowest": F.lit(0).cast("bigint"), "highest": F.col("slices") - 1}
    return members.withColumns({"slice": _hash_to_slice("slices"), **slice_bounds})


def _plan_pairs_within_slices(members: DataFrame) -> DataFrame:
    """Plan comparisons within each slice only.

    The bucket's first text is replicated to every slice so that it can connect them.
    """
    slice_ids = F.when(
        F.col("node") == F.col("first"), F.sequence(F.lit(0), F.col("slices") - 1)
    )
    sliced = members.withColumn(
        "slice", F.explode(slice_ids.otherwise(F.array(_hash_to_slice("slices"))))
    )
    return sliced.withColumns(dict.fromkeys(["lowest", "highest"], F.col("slice")))


def _plan_unconnected_pairs(members: DataFrame, components: DataFrame) -> DataFrame:
    """Plan all comparisons except those within a bucket's largest connected component.

    That component's slices are numbered after those of the other members.
    """
    members = lookup(members, components, "node")
    members = members.withColumn("component", F.coalesce("component", "node"))
    n_other_slices = F.ceil(
        F.max("slices") * (F.sum("count") - F.max("count")) / F.sum("count")
    )
    buckets = (
        members.groupBy(*_BUCKET_COLUMNS, "slices", "component")
        .count()
        .groupBy(*_BUCKET_COLUMNS)
        .agg(
            F.max_by("component", "count").alias("main"), n_other_slices.alias("others")
        )
        .filter("others > 0")
    )
    is_main = F.col("component") == F.col("main")
    n_other_slices = F.col("others")
    return lookup(
        members, materialize_for_join(buckets), _BUCKET_COLUMNS, "inner"
    ).withColumns(
        {
            "slice": F.when(
                is_main, n_other_slices + _hash_to_slice("slices")
            ).otherwise(_hash_to_slice("others")),
            "lowest": F.lit(0).cast("bigint"),
            "highest": F.when(is_main, n_other_slices).otherwise(
                n_other_slices + F.col("slices")
            )
            - 1,
        }
    )


def _compute_jaccard_matrix(texts: pa.ChunkedArray, size: int) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities using matrix products over shared n-grams."""
    shingles, offsets = _hash_shingles(texts, size)
    order = stable_argsort(shingles)
    is_new_shingle = flag_run_starts(shingles[order])
    text_indices = owners(offsets)[order]
    is_distinct = is_new_shingle | flag_run_starts(text_indices)
    is_new_shingle = is_new_shingle[is_distinct]
    text_indices = text_indices[is_distinct]
    sizes = np.bincount(text_indices)
    is_shared = ~(is_new_shingle & np.append(is_new_shingle[1:], True))
    col_indices = np.cumsum(is_new_shingle[is_shared]) - 1
    text_indices = text_indices[is_shared]

    intersections = np.zeros((len(sizes), len(sizes)))
    block_width = _MATRIX_CELLS // len(sizes)
    for start in range(0, col_indices.max(initial=-1) + 1, block_width):
        block = slice(*np.searchsorted(col_indices, [start, start + block_width]))
        matrix = np.zeros((len(sizes), col_indices[block][-1] - start + 1), np.float32)
        matrix[text_indices[block], col_indices[block] - start] = 1
        intersections += matrix @ matrix.T
    return intersections / (sizes[:, None] + sizes - intersections)


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Map each row of an adjacency matrix to the lowest row index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _verify_tile(tile: pa.Table, size: int, threshold: float) -> pa.Table:
    """Verify the candidate pairs within one slice or between two slices."""
    nodes = tile["node"].to_numpy()
    slices = tile["slice"].to_numpy()
    group_ids = nodes if tile["low"][0] == tile["high"][0] else slices
    adjacency = group_ids[:, None] != group_ids
    signatures = pc.list_flatten(tile["bands"]).to_numpy().reshape(len(tile), -1)
    for earlier_band in signatures.T[: tile["band"][0].as_py()].copy():
        adjacency &= earlier_band[:, None] != earlier_band
    candidate_rows = np.flatnonzero(adjacency.any(axis=1))
    tile = tile.take(candidate_rows)
    nodes = nodes[candidate_rows]
    adjacency = adjacency[np.ix_(candidate_rows, candidate_rows)]
    if len(tile):
        adjacency &= _compute_jaccard_matrix(tile["text"], size) >= threshold
    n_links = adjacency @ tile["copies"].to_numpy()
    result = pa.table(
        {
            "node": nodes,
            "root": nodes[_find_component_roots(adjacency)],
            "n_links": n_links,
        }
    )
    return result.filter(n_links > 0)


def _build_similarity_edges(
    candidates: DataFrame, size: int, threshold: float
) -> DataFrame:
    own_slice = F.col("slice")
    other_slice = F.col("other")
    return (
        candidates.select("node", "copies", "bands", "text", F.inline("buckets"))
        .withColumn("other", F.explode(F.sequence("lowest", "highest")))
        .withColumns(
            {
                "low": F.least(own_slice, other_slice),
                "high": F.greatest(own_slice, other_slice),
            }
        )
        .groupBy("band", "bucket", "low", "high")
        .applyInArrow(
            lambda tile: _verify_tile(tile, size, threshold),
            "node bigint, root bigint, n_links bigint",
        )
    )


def _assign_clusters(
    docs: DataFrame,
    size: int,
    threshold: float,
    recall: float,
    slice_texts: int,
    counts: bool,
) -> DataFrame:
    """Add ``class_id``, ``n_links`` and ``leads`` to keyed documents.

    ``leads`` marks rows that have the cluster's representative text. If ``counts`` is false,
    ``n_links`` counts only a subset of the edges, enough to produce the same clusters.
    """
    if size < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    docs = add_duplicate_stats(docs)
    canonical_docs = docs.filter(id_sort_key() == F.col("first_id"))
    signatures = store(
        canonical_docs.select(*DIGEST, "first_id", "copies", "text")
        .mapInArrow(
            partial(
                _compute_minhash_signatures,
                size=size,
                banding=choose_banding(threshold, recall),
            ),
            "text_hash bigint, second_hash bigint, first_id bigint, copies bigint, "
            "n_shingles bigint, bands array<bigint>",
        )
        .distinct()
        .withColumn("node", F.monotonically_increasing_id())
    )

    def compute_edges(pair_plan: DataFrame) -> DataFrame:
        buckets = F.collect_list(
            F.struct(*_BUCKET_COLUMNS, "slice", "lowest", "highest")
        ).alias("buckets")
        candidate_nodes = signatures.join(
            pair_plan.groupBy("node").agg(buckets), "node"
        )
        candidates = lookup(
            canonical_docs.select(*DIGEST, "text"),
            materialize_for_join(candidate_nodes),
            DIGEST,
            "inner",
        )
        return store(
            _build_similarity_edges(
                candidates.dropDuplicates(["node"]), size, threshold
            )
        )

    members = _assign_buckets(signatures, slice_texts)
    if counts:
        edges = compute_edges(_plan_all_pairs(members))
    else:
        members = store(members)
        edges = compute_edges(_plan_pairs_within_slices(members))
        sliced_members = members.filter("slices > 1")
        if not sliced_members.isEmpty():
            components = connected_components(edges.select("node", "root"))
            edges = edges.union(
                compute_edges(_plan_unconnected_pairs(sliced_members, components))
            )

    connected_nodes = (
        connected_components(edges.select("node", "root"))
        .join(edges.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node")
        .join(signatures.select("node", "first_id", *DIGEST), "node")
    )
    sort_key = F.struct("first_id", *DIGEST)
    representatives = connected_nodes.groupBy("component").agg(
        F.min(sort_key).alias("leader")
    )
    clusters = lookup(connected_nodes, representatives, "component").select(
        *DIGEST,
        "n_links",
        F.col("leader.first_id").alias("class_id"),
        (sort_key == F.col("leader")).alias("leads"),
    )
    return lookup(docs, materialize_for_join(clusters), DIGEST).withColumns(
        {
            "class_id": F.nullif(F.coalesce("class_id", "first_id"), F.lit(MAX_DOC_ID)),
            "n_links": F.zeroifnull("n_links") + F.col("copies") - 1,
            "leads": F.coalesce("leads", F.lit(True)),
        }
    )


def cluster_by_jaccard(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    slice_texts: int = SLICE_TEXTS,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id`` and ``n_links`` for each row.

    Two rows are linked if their sets of n-grams of lowercased, space-separated words have a Jaccard
    similarity of at least ``threshold``. ``class_id`` is the lowest id in the row's connected
    component. There are no false positives, and each true link is found with a probability of at
    least ``recall``. ``slice_texts`` only controls how the work is partitioned.

    A text shorter than an n-gram counts as a single n-gram, so null, empty and blank texts are
    linked to each other. Repeated rows are linked like any other exact duplicates. Null ids sort
    last, and a cluster with only null ids has a null ``class_id``. Other columns are ignored, and
    empty input returns no rows. Each text is compared whole, which takes tens of times its size in
    memory.
    """
    clustered_docs = _assign_clusters(
        select_keyed_documents(docs),
        shingle_words,
        threshold,
        recall,
        slice_texts,
        counts=True,
    )
    return clustered_docs.select("doc_id", "class_id", "n_links")


def deduplicate_by_jaccard(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    slice_texts: int = SLICE_TEXTS,
) -> DataFrame:
    """Keep one full row with the lowest id from each :func:`cluster_by_jaccard` cluster."""
    keyed_docs = select_keyed_documents(docs, F.struct("*").alias("row"))
    keyed_docs = _assign_clusters(
        keyed_docs, shingle_words, threshold, recall, slice_texts, counts=False
    )
    representatives = keyed_docs.filter(
        F.col("leads") & (id_sort_key() == F.col("first_id"))
    )
    # Only texts with exact duplicates can still appear more than once, so avoid shuffling the rest.
    deduplicated = (
        representatives.filter("copies > 1")
        .select(*KEY_COLUMNS, "row")
        .dropDuplicates(KEY_COLUMNS)
    )
    return (
        representatives.filter("copies = 1")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )
