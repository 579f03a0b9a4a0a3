"""Level-wise mining of small frequent itemsets, without enumerating each basket's subsets.

MLlib's FP-growth has no maximum itemset size, so even a few per cent of large baskets cause a
combinatorial explosion. Here each task converts a batch of baskets into a binary incidence matrix
and uses matrix multiplication to count all extensions of the previous level's frequent itemsets.
Tasks emit only the counts.

The previous level's result is sent to every task. Its size depends on the minimum support and the
basket sizes, but not on the number of baskets, and is checked against a limit.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from dockflow.operators.groups import union_all
from dockflow.session import pickle_module_by_value
from dockflow.storage.scratch import materialize

# Number of frequent itemsets extended at a time, which bounds memory use per task.
PREFIXES_PER_BLOCK = 512
# Limits on the number of frequent items, and of frequent itemsets per level, sent to every task.
MAX_ITEMS = 5_000
MAX_PREFIXES = 1_000_000

pickle_module_by_value(__name__)


def _count_extensions(
    batches: Iterator[pa.RecordBatch], items: list[str], stems: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Count the baskets that contain each prefix plus one item with a higher index.

    Each row of ``stems`` is a prefix, given as indices into ``items``.
    """
    for batch in batches:
        baskets = batch["items"]
        incidence = np.zeros((len(items), len(baskets)), dtype=bool)
        item_indices = pc.index_in(baskets.flatten(), pa.array(items, pa.string()))
        incidence[item_indices, pc.list_parent_indices(baskets)] = True
        basket_matrix = incidence.T.astype(np.float32)
        for start in range(0, len(stems), PREFIXES_PER_BLOCK):
            block = stems[start : start + PREFIXES_PER_BLOCK]
            counts = incidence[block].all(axis=1).astype(np.float32) @ basket_matrix
            prefix_idx, item_idx = np.nonzero(
                (counts > 0) & (np.arange(len(items)) > block[:, -1:])
            )
            itemsets = np.column_stack([block[prefix_idx], item_idx]).astype(np.int32)
            offsets = np.arange(len(itemsets) + 1) * itemsets.shape[1]
            yield pa.record_batch(
                {
                    "members": pa.ListArray.from_arrays(offsets, itemsets.ravel()),
                    "baskets": counts[prefix_idx, item_idx].astype(np.int64),
                }
            )


def _collect_with_limit(
    frequent_df: DataFrame, limit: int, description: str
) -> list[Row]:
    rows = frequent_df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"More than {limit} {description} are frequent; raise the minimum support"
        )
    return rows


def frequent_itemsets(
    basket_items_df: DataFrame, min_support: float, min_baskets: int, max_size: int
) -> DataFrame:
    """Find frequent itemsets of size 2 to ``max_size`` from (basket, string item) pairs.

    Returns the sorted ``items``, the number of ``baskets`` containing them all, that count as a
    fraction of all baskets (``support``), and the ratio of the support to its expected value if
    the items were independent (``lift``).
    """
    basket_items_df = materialize(
        basket_items_df.toDF("basket", "item").dropna().distinct()
    )
    num_baskets = basket_items_df.select("basket").distinct().count()
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * num_baskets))
    item_counts = (
        basket_items_df.groupBy("item").count().filter(F.col("count") >= min_count)
    )
    item_counts = sorted(_collect_with_limit(item_counts, MAX_ITEMS, "items"))
    items = [item for item, _ in item_counts]
    baskets_df = materialize(
        basket_items_df.filter(F.col("item").isin(items))
        .groupBy("basket")
        .agg(F.collect_list("item").alias("items"))
        .filter(F.size("items") > 1)
        .select("items")
    )

    level_dfs = []
    for prefix_size in range(1, max_size):
        prefixes = range(len(items))
        if level_dfs:
            prefixes = [
                row.members
                for row in _collect_with_limit(level_dfs[-1], MAX_PREFIXES, "sets")
            ]
        prefixes = np.array(prefixes, dtype=np.int32).reshape(-1, prefix_size)
        counts_df = baskets_df.mapInArrow(
            partial(_count_extensions, items=items, stems=prefixes),
            "members array<int>, baskets bigint",
        )
        candidates_df = counts_df.groupBy("members").agg(
            F.sum("baskets").alias("baskets")
        )
        level_dfs.append(
            materialize(candidates_df.filter(F.col("baskets") >= min_count))
        )

    item_names = F.lit(items).cast("array<string>")
    item_supports = F.lit([count / num_baskets for _, count in item_counts]).cast(
        "array<double>"
    )
    support = F.col("baskets") / num_baskets
    expected_support = F.aggregate(
        "members", F.lit(1.0), lambda acc, idx: acc * F.get(item_supports, idx)
    )
    return union_all(level_dfs).select(
        F.transform("members", lambda idx: F.get(item_names, idx)).alias("items"),
        "baskets",
        support.alias("support"),
        (support / expected_support).alias("lift"),
    )
