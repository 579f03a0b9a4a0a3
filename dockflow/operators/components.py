"""Connected components by iterative graph contraction.

In each pass, tasks independently find the components of bounded chunks of the edge list. Each node
is then merged into its lowest-hash root across all chunks, and the edges that still connect
different roots form the next, smaller graph. The hash seed changes on every pass, so the graph
shrinks geometrically regardless of how its ids are distributed (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020). If neighbours have similar ids, the algorithm
converges in one or two passes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.operators.joins import lookup
from dockflow.session import pickle_module_by_value
from dockflow.storage.scratch import materialize, materialize_with_metrics

EDGES_PER_CHUNK = 2_000_000

pickle_module_by_value(__name__)


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Link each node to the lowest-hash node of its connected component within the chunk."""
    nodes = np.concatenate([edges["a"], edges["b"]])
    hashes = np.concatenate([edges["hash_a"], edges["hash_b"]])
    nodes, first_indices, endpoints = np.unique(
        nodes, return_index=True, return_inverse=True
    )
    hash_order = np.argsort(hashes[first_indices], kind="stable")
    nodes = nodes[hash_order]
    endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)

    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"node": nodes, "root": nodes[root]})


def _contract_chunks(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for batch in batches:
        for start in range(0, len(batch), limit):
            buffer.append(batch.slice(start, limit))
            edge_count += len(buffer[-1])
            if edge_count >= limit:
                yield _build_star_edges(pa.Table.from_batches(buffer))
                buffer, edge_count = [], 0
    if buffer:
        yield _build_star_edges(pa.Table.from_batches(buffer))


def _contract_graph(
    edges_df: DataFrame, seed: int, edges_per_chunk: int
) -> tuple[DataFrame, DataFrame]:
    """Run one contraction pass and return each node's ``label`` and the edges between labels."""
    hashes = {
        f"hash_{endpoint}": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"
    }
    stars_df = materialize(
        edges_df.withColumns(hashes).mapInArrow(
            partial(_contract_chunks, limit=edges_per_chunk), "node bigint, root bigint"
        )
    )
    label = F.min_by("root", F.xxhash64(F.lit(seed), "root"))
    labels_df = stars_df.groupBy("node").agg(label.alias("label"))
    relabelled_df = lookup(
        stars_df.filter("node != root"), labels_df.toDF("node", "a"), "node", "inner"
    )
    relabelled_df = lookup(relabelled_df, labels_df.toDF("root", "b"), "root", "inner")
    return labels_df, relabelled_df.select("a", "b")


def connected_components(
    edges_df: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each ``node`` with its ``component`` id and the component's ``size``.

    ``edges_df`` is an edge list with two bigint columns. A component's id is its lowest node id.
    Nodes without an edge to another node are excluded.
    """
    edges_df = edges_df.toDF("a", "b")
    labels_by_pass = []
    for seed in count():
        normalized_df = edges_df.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        normalized_df, metrics = materialize_with_metrics(normalized_df.distinct())
        # A graph that fits in one chunk converges in one pass on a single partition, but would
        # need many more passes across several partitions.
        is_last_pass = metrics["rows"] <= edges_per_chunk
        partitioned_df = (
            normalized_df.coalesce(1)
            if is_last_pass
            else normalized_df.repartitionByRange("a", "b")
        )
        labels_df, edges_df = _contract_graph(partitioned_df, seed, edges_per_chunk)
        labels_by_pass.append(labels_df)
        if is_last_pass:
            break

    labels_df = labels_by_pass.pop()
    for previous_labels_df in reversed(labels_by_pass):
        joined_df = lookup(
            previous_labels_df, labels_df.toDF("label", "final"), "label"
        )
        labels_df = materialize(
            joined_df.select("node", F.coalesce("final", "label").alias("label"))
        )
    components_df = labels_df.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(labels_df, components_df, "label", "inner").drop("label")
