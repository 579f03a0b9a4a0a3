"""Exact window functions over skewed groups that are too large for one task.

A window partitioned by a key sends all rows with that key to one task. These operators use a small
sample to detect hot keys and pick boundary rows that split each one into consecutive ranges, called
slices. Windows then run per key and slice in a single shuffle, and values that span slices are
recovered from the boundary rows or from one summary row per slice. The sample affects only the
partitioning, never the result.

The input is read more than once, starting eagerly when the operator is called. It must be
deterministic, and should be materialized first if it is expensive to compute.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from dockflow.functions.times import TIMESTAMP_FORMAT_OPTIONS
from dockflow.operators.groups import union_all
from dockflow.operators.joins import lookup
from dockflow.session import get_shuffle_parallelism
from dockflow.storage.scratch import materialize_with_metrics

SLICES_PER_TASK = 4
MAX_SLICES = 8192
SAMPLES_PER_SLICE = 8
# Target slice size when row sizes are known. The slice count is capped to bound the sample size.
SLICE_BYTES = 256 << 20
MAX_WIDE_SLICES = 1 << 16
# Up to this row count, computing slice boundaries is slower than processing all rows in one task.
FEW_ROWS = 100_000

_SLICE_COLUMN = "_slice"


class _SliceBoundaries:
    """A bounded sample of rows that splits a table's hot keys into roughly equal slices."""

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        size: int | None = None,
        row_bytes: Column | None = None,
    ) -> None:
        self._place = F.struct(*keys, *order)
        key_hash = f"xxhash64({', '.join(['0', *(f'`{key}`' for key in keys)])})"
        sort_keys_df = rows.select(*keys, *order)
        num_slices = min(
            SLICES_PER_TASK * get_shuffle_parallelism(rows.sparkSession), MAX_SLICES
        )
        if row_bytes is None:
            sample_size = SAMPLES_PER_SLICE * num_slices
            sample_df = sort_keys_df.sample(
                fraction=sample_size / max(size or sort_keys_df.count(), sample_size),
                seed=0,
            )
        else:
            total_bytes = rows.agg(F.sum(row_bytes)).first()[0] or 1
            num_slices = max(
                num_slices, min(total_bytes // SLICE_BYTES, MAX_WIDE_SLICES)
            )
            sample_size = SAMPLES_PER_SLICE * num_slices
            sample_df = rows.filter(
                F.rand(0) < row_bytes * (sample_size / total_bytes)
            ).select(*keys, *order)
        sorted_sample_df = (
            sample_df.orderBy(*keys, *order)
            .limit(2 * sample_size)
            .select(F.expr(key_hash), F.to_json(self._place, TIMESTAMP_FORMAT_OPTIONS))
        )
        hot_key_hashes, boundaries = [], []
        for key, sampled_rows in groupby(
            sorted_sample_df.collect(), lambda row: row[0]
        ):
            boundary_rows = list(sampled_rows)[
                SAMPLES_PER_SLICE // 2 :: SAMPLES_PER_SLICE
            ]
            hot_key_hashes += [str(key)] if boundary_rows else []
            boundaries += [boundary for _, boundary in boundary_rows]

        boundaries_json = F.lit(f"[{','.join(boundaries)}]")
        self.points = F.sort_array(
            F.from_json(
                boundaries_json,
                ArrayType(sort_keys_df.schema),
                TIMESTAMP_FORMAT_OPTIONS,
            )
        )
        is_hot_key = (
            f"{key_hash} IN ({', '.join(hot_key_hashes)})"
            if hot_key_hashes
            else "false"
        )
        self.is_cut = F.expr(is_hot_key) if keys else F.lit(True)
        self._strides = [
            2**bit for bit in reversed(range(max(len(boundaries), 1).bit_length()))
        ]

    def with_slice(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice index using binary search, or null if its key is not split.

        The slice index is the number of boundaries at or before the row, which is also the index
        of the next boundary.
        """

        def binary_search(sort_key: Column) -> Column:
            def advance(index: Column, stride: Column) -> Column:
                can_advance = F.try_element_at(self.points, index + stride) <= sort_key
                return F.call_function("if", can_advance, index + stride, index)

            return F.aggregate(F.lit(self._strides), F.lit(0), advance)

        slice_index = F.transform(F.array(self._place), binary_search)[0]
        return rows.withColumn(_SLICE_COLUMN, F.when(self.is_cut, slice_index))


def with_lead(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], size: int | None = None
) -> DataFrame:
    """Add ``next_<name>`` for each ``order`` column, holding its value in the group's next row.

    Rows are sorted by ascending ``order``, and the last row of each group gets nulls. Pass an
    approximate row count as ``size`` if it is cheaper to obtain than counting the rows.
    """
    boundaries = _SliceBoundaries(rows, keys, order, size)
    window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order)
    # Boundaries are actual rows, so the next boundary is the successor of a slice's last row.
    next_boundary = F.get(boundaries.points, F.col(_SLICE_COLUMN))
    is_same_group = F.struct(
        *(next_boundary[key].alias(key) for key in keys)
    ) == F.struct(*keys)
    lead_exprs = {
        f"next_{name}": F.call_function(
            "lead", F.col(name), F.lit(1), F.when(is_same_group, next_boundary[name])
        ).over(window)
        for name in order
    }
    return boundaries.with_slice(rows).withColumns(lead_exprs).drop(_SLICE_COLUMN)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
    store: bool = False,
    sorts: Callable[[Mapping[str, Column], Mapping[str, Column]], Column] | None = None,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add aggregates over each row's group, or over the whole table if ``keys`` is empty.

    ``sums`` and ``maxima`` cover the preceding rows in ascending ``order``, and are 0 and null
    respectively for the first row. ``totals`` are sums over the whole group. Each maps output
    column names to input expressions. Ties in ``order`` are broken arbitrarily. If ``store`` is
    set, the input is materialized first, and groups are not sliced if it fits in one task.

    Callers that need only some ranks can skip most of the sorting with the ``sorts`` predicate. It
    receives the aggregates at the start of a slice and those of the slice itself, both keyed by
    name, and returns whether to sort the slice. Rows in skipped slices are not shuffled and all
    get the values at the start of their slice.

    To read wide rows only once, pass a materialized ``outline``: a projection of the input with
    only the columns used here, plus each row's size as ``bytes``. Slices are then roughly balanced
    by size in bytes.
    """
    sums, maxima, totals = sums or {}, maxima or {}, totals or {}
    agg_inputs = {**sums, **maxima, **totals}

    def aggregate(name: str, value: Column) -> Column:
        return F.max(value) if name in maxima else F.sum(value)

    def aggregate_over(
        name: str, value: Column, partition_by: Sequence, order_by: Sequence[str]
    ) -> Column:
        frame_end = Window.unboundedFollowing if name in totals else -1
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return aggregate(name, value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def merge_carry(name: str, local_value: Column, carry: Column) -> Column:
        if name in maxima:
            return F.greatest(local_value, carry)
        if name in totals:
            return F.coalesce(carry, local_value)
        return F.zeroifnull(local_value) + F.zeroifnull(carry)

    row_count = None
    if store:
        rows, metrics = materialize_with_metrics(rows)
        row_count = metrics["rows"]
    if store and keys and row_count <= FEW_ROWS:
        window_aggs = {
            name: aggregate_over(name, value, keys, order)
            for name, value in agg_inputs.items()
        }
        return rows.withColumns(
            {
                name: merge_carry(name, agg, F.lit(None))
                for name, agg in window_aggs.items()
            }
        )

    if outline is None:
        boundaries = _SliceBoundaries(rows, keys, order, row_count)
        sliced_df = summary_input_df = boundaries.with_slice(rows)
    else:
        boundaries = _SliceBoundaries(outline, keys, order, row_bytes=F.col("bytes"))
        sliced_df = boundaries.with_slice(rows)
        summary_input_df = boundaries.with_slice(outline)
    # One row per slice, so the size is bounded by the sample size regardless of the input size.
    summaries_df = (
        summary_input_df.filter(boundaries.is_cut)
        .groupBy(*keys, _SLICE_COLUMN)
        .agg(
            *(aggregate(name, value).alias(name) for name, value in agg_inputs.items())
        )
    )
    # Without keys, partition this small window by a constant to avoid Spark's no-partition warning.
    partition_cols = keys or [F.isnull(_SLICE_COLUMN)]
    start_values = {
        name: aggregate_over(name, F.col(name), partition_cols, [_SLICE_COLUMN])
        for name in agg_inputs
    }
    is_skipped = (
        ~sorts(start_values, {name: F.col(name) for name in agg_inputs})
        if sorts
        else F.lit(False)
    )
    carry_df = summaries_df.select(
        *keys,
        _SLICE_COLUMN,
        *(value.alias(f"_carried_{name}") for name, value in start_values.items()),
        is_skipped.alias("_is_skipped"),
    )

    def join_carry(df: DataFrame) -> DataFrame:
        return lookup(
            df, F.broadcast(carry_df), [*keys, _SLICE_COLUMN], match_nulls=True
        )

    slice_aggs = {
        name: aggregate_over(name, value, [*keys, _SLICE_COLUMN], order)
        for name, value in agg_inputs.items()
    }
    if sorts:
        flagged_df = join_carry(sliced_df)
        skip_sort = F.col("_is_skipped").eqNullSafe(True)
        joined_df = union_all(
            [
                flagged_df.filter(~skip_sort).withColumns(slice_aggs),
                flagged_df.filter(skip_sort),
            ]
        )
    else:
        joined_df = join_carry(sliced_df.withColumns(slice_aggs))
    result_exprs = (
        merge_carry(name, F.col(name), F.col(f"_carried_{name}")) for name in agg_inputs
    )
    return joined_df.select(*rows.columns, *result_exprs).toDF(
        *rows.columns, *agg_inputs
    )
