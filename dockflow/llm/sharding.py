"""Shard documents along a Hilbert curve to enable file skipping on any of several columns.

Each dimension is split at its exact quantiles into cells with roughly equal row counts. The curve
preserves locality, so a contiguous range of Hilbert indices covers a narrow range of every
dimension.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from dockflow.llm.documents import (
    key_columns,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from dockflow.llm.steps import store, materialize_for_join
from dockflow.operators.joins import lookup
from dockflow.operators.ordered import with_running_aggregates
from dockflow.storage.tables import PartitionedTable

BITS = 8
# Storage overhead per document, excluding its text.
ROW_OVERHEAD_BYTES = 16
SHARD_COLUMNS = ["curve", "shard", "slot"]


def stored_size() -> Column:
    """Return a document's size in bytes, including row overhead."""
    return F.octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD_BYTES


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute Hilbert indices from one coordinate array per dimension (Skilling, 2004)."""
    axes = [np.array(axis, np.int64) for axis in coordinates]
    for level in reversed(range(1, bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = axis >> level & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits now form the Gray code of the index.
    index = np.zeros_like(axes[0])
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _find_cell_index(
    value: Column, lower_bounds: Column, cells: Column, bits: int
) -> Column:
    """Binary search for the last cell whose lower bound is at most ``value``."""

    def advance(position: Column, stride: Column) -> Column:
        can_advance = F.try_element_at(lower_bounds, position + stride) <= value
        return F.when(can_advance, position + stride).otherwise(position)

    position = F.aggregate(
        F.lit([1 << bit for bit in range(bits, -1, -1)]), F.lit(0), advance
    )
    return F.zeroifnull(F.get(cells, position - 1))


def _quantise_dimensions(
    df: DataFrame, names: Sequence[str], bits: int
) -> list[Column]:
    """Map each dimension's values to quantile cells by midpoint rank. Nulls map to cell 0."""
    counts = df.groupingSets([[name] for name in names], *names).agg(
        F.grouping_id().alias("dimension"), F.count("*").alias("n")
    )
    ranked = with_running_aggregates(
        store(counts),
        ["dimension"],
        names,
        sums={"below": F.col("n")},
        totals={"rows": F.col("n")},
    )
    cell = F.expr(f"(2 * below + n) * {1 << bits} div (2 * rows)").alias("cell")
    splits = ranked.groupBy(cell).agg(*(F.min(name).alias(name) for name in names))
    splits = sorted(splits.collect(), key=lambda row: row.cell)

    def quantise_column(name: str) -> Column:
        column_splits = [row for row in splits if row[name] is not None]
        dtype = df.schema[name].dataType
        lower_bounds = F.array(*(F.lit(row[name]) for row in column_splits)).cast(
            ArrayType(dtype)
        )
        return _find_cell_index(
            F.col(name),
            lower_bounds,
            F.lit(np.array([row.cell for row in column_splits], int)),
            bits,
        )

    return [quantise_column(name) for name in names]


def assign_hilbert_shards(
    docs: DataFrame,
    n_shards: int,
    dimensions: Sequence[str | Column] | None = None,
    weight: Column | None = None,
    bits: int = BITS,
) -> DataFrame:
    """Add each row's zero-based Hilbert index (``curve``), ``shard`` and position (``slot``).

    The default ``dimensions`` are language, source and size. The curve is split into contiguous
    shards whose row counts differ by at most one. Given a ``weight`` such as :func:`stored_size`,
    each shard's total weight is instead within one row's weight of the mean. Skewed cells are split
    across shards like any other range.

    Nulls sort first in each dimension, null text counts as zero bytes, and weights are clamped to
    at least 1. Rows within a cell are ordered by text hash and then by ID; duplicate rows each get
    a slot. With fewer rows than shards some shards are empty, and empty input returns no rows.
    Existing columns with the output names are replaced; all others are preserved. Text is only
    hashed and passed through, regardless of its length.
    """
    dimensions = ["lang", "source", stored_size()] if dimensions is None else dimensions
    if n_shards < 1 or not 1 <= bits <= 12 or not 1 <= len(dimensions) * bits <= 63:
        raise ValueError(
            "need a shard, and dimensions of 1 to 12 bits each and at most 63 in all"
        )
    names = [f"dimension_{i}" for i in range(len(dimensions))]
    weight = F.greatest(F.lit(1), F.lit(1) if weight is None else weight).cast("bigint")
    dimension_cols = (F.col(col) if isinstance(col, str) else col for col in dimensions)
    aliased_cols = (col.alias(name) for col, name in zip(dimension_cols, names))
    size_cols = weight.alias("weight"), stored_size().alias("bytes")
    keyed_docs = stash_columns(docs, *aliased_cols, *key_columns(), *size_cols)
    # Plan the shards from metadata alone, so the text is read only once more, for the sort.
    metadata = store(keyed_docs.select(*keyed_docs.columns[len(docs.columns) :]))

    @F.arrow_udf("bigint")
    def hilbert_index_udf(*coordinates: pa.Array) -> pa.Array:
        return pa.array(hilbert_index(coordinates, bits))

    curve_index = hilbert_index_udf(*_quantise_dimensions(metadata, names, bits))
    metadata = store(metadata.withColumn("curve", curve_index).drop(*names))
    shard = F.expr(
        f"int(cast(2 * before + weight AS decimal(20, 0)) * {n_shards} div (2 * total))"
    )

    def with_shard(df: DataFrame) -> DataFrame:
        return with_running_aggregates(
            df,
            [],
            ["curve", "text_hash", "doc_id", "weight"],
            sums={"rank": F.lit(1), "before": F.col("weight")},
            totals={"total": F.col("weight")},
            outline=metadata,
        ).withColumn("shard", shard)

    shard_offsets = materialize_for_join(
        with_shard(metadata).groupBy("shard").agg(F.min("rank").alias("first"))
    )
    sharded = lookup(
        with_shard(keyed_docs.withColumn("curve", curve_index)), shard_offsets, "shard"
    )
    sharded = sharded.withColumn("slot", F.col("rank") - F.col("first"))
    return restore_columns(sharded, docs.columns, SHARD_COLUMNS)


def write_shards(sharded: DataFrame, output_path: str) -> DataFrame:
    """Write the output of :func:`assign_hilbert_shards` partitioned by shard, and read it back.

    Files are sorted in Hilbert order, so Parquet column statistics handle the pruning.
    """
    table = PartitionedTable(sharded.sparkSession, output_path, "shard")
    return table.replace(sharded.sortWithinPartitions("shard", "slot")).read()
