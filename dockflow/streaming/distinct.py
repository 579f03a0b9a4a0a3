"""Stream deduplication that avoids shuffling all duplicates of a row to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dockflow.operators.groups import with_merge_branch


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, taken from the first batch that contains the key.

    Rows are deduplicated within each branch first, so the final task for a key receives at most one
    row per branch. The trade-off is an extra state entry for every branch the key occurs in.
    """
    per_branch = with_merge_branch(df).dropDuplicates([*keys, "branch"]).drop("branch")
    return per_branch.dropDuplicates(list(keys))
