"""Reductions that partially aggregate before the shuffle, so no task receives a whole group."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.session import get_shuffle_parallelism

# Maximum number of tasks whose partial results a single final task should merge.
TREE_MERGE_WIDTH = 512


def latest(df: DataFrame, keys: Sequence[str], order: str | Column) -> DataFrame:
    """Return the row with the highest ``order`` for each key.

    Null values in that row are preserved, and null keys form a single group.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), order).alias("_winner")
    )
    return latest_df.select(
        *(
            name if name in keys else F.col("_winner")[name].alias(name)
            for name in df.columns
        )
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit in each map task, so only each task's top rows are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def lowest(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest values of a unique column.

    The partition count is capped because the final task receives ``limit`` rows per partition.
    """
    num_partitions = min(get_shuffle_parallelism(df.sparkSession), TREE_MERGE_WIDTH)
    return df.repartition(num_partitions, column).orderBy(column).limit(limit)


def cluster_by_range(df: DataFrame, *columns: str) -> DataFrame:
    """Range-partition and sort by ``columns`` to enable data skipping on the written files."""
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)


def with_merge_branch(df: DataFrame) -> DataFrame:
    """Add ``branch``, a bucket derived from the partition id, for tree aggregation.

    Aggregating by it first avoids merging all the large per-task summaries in a single task.
    """
    return df.withColumn("branch", F.spark_partition_id() % TREE_MERGE_WIDTH)


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )


def row_counts(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return each DataFrame's ``name`` and number of ``rows`` in input order, in a single job."""
    tagged_df = union_all(
        df.select(F.lit(index).alias("frame")) for index, df in enumerate(dfs.values())
    )
    counts = [
        F.count_if(F.col("frame") == index).alias(name)
        for index, name in enumerate(dfs)
    ]
    return tagged_df.agg(*counts).unpivot([], list(dfs), "name", "rows")


def checksum(column: str | Column) -> Column:
    """Aggregate a column's values into an order-independent checksum."""
    return F.sum(F.xxhash64(column).cast("decimal(20,0)"))


def group_digest(*columns: str) -> Column:
    """Aggregate a group's values into a 128-bit fingerprint without collecting them."""
    checksums = (checksum(F.struct(F.lit(seed), *columns)) for seed in range(2))
    return F.concat_ws(" ", *checksums)


def have_same_rows(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Compare checksums to check whether two DataFrames have the same rows, ignoring order."""
    row_struct = F.struct(*left_df.columns, *map(F.isnull, left_df.columns))
    return (
        left_df.agg(checksum(row_struct)).first()[0]
        == right_df.agg(checksum(row_struct)).first()[0]
    )
