"""Equi-joins that stay eligible for skew join optimization in adaptive query execution (AQE).

Spark splits a skewed join partition only if both inputs come directly from a shuffle and nothing
downstream relies on the join's partitioning. A plain join breaks the first condition when an input
was just aggregated or joined on the same key, and the second when such an aggregation follows it.
These joins hash derived keys instead, which satisfies both conditions. The exception is two
consecutive lookups on the same key; in that case, combine the two lookup tables first. If the join
key is unique on both sides, there is no skew and a plain join saves a shuffle.

No broadcast hints are used, so Spark broadcasts only tables below its size threshold.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JoinKeys = str | Sequence[str]


def _normalize_join_keys(on: JoinKeys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join the non-key columns of ``lookup_df`` to ``df``, repeating a row for each match.

    If a join key is a string on either side, both sides are compared as strings. Spark's implicit
    cast would otherwise convert both '7' and '007' to 7.
    """
    keys = _normalize_join_keys(on)
    string_cols = {
        name
        for side in (df, lookup_df)
        for name, dtype in side.dtypes
        if dtype == "string"
    }
    key_exprs = {
        key: f"string(`{key}`)" if key in string_cols else f"`{key}`" for key in keys
    }
    if not match_nulls:
        lookup_df = lookup_df.filter(
            " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
        )
    # greatest(key, key) equals the key, but stops Spark from reusing the existing partitioning.
    lookup_df = lookup_df.selectExpr(
        *(
            f"greatest({expr}, {expr}) AS `_other_{key}`"
            for key, expr in key_exprs.items()
        ),
        *(f"`{name}`" for name in lookup_df.columns if name not in keys),
    )
    condition = F.expr(
        " AND ".join(f"{key_exprs[key]} <=> `_other_{key}`" for key in keys)
    )
    return df.join(lookup_df, condition, how).drop(*(f"_other_{key}" for key in keys))


def semi_join(
    df: DataFrame, lookup_df: DataFrame, on: JoinKeys, match_nulls: bool = False
) -> DataFrame:
    """Return the rows of ``df`` whose join key exists in ``lookup_df``."""
    return lookup(
        df,
        lookup_df.select(*_normalize_join_keys(on)).distinct(),
        on,
        "left_semi",
        match_nulls,
    )


def anti_join(
    df: DataFrame, lookup_df: DataFrame, on: JoinKeys, match_nulls: bool = False
) -> DataFrame:
    """Return the rows of ``df`` whose join key does not exist in ``lookup_df``."""
    return lookup(
        df,
        lookup_df.select(*_normalize_join_keys(on)).distinct(),
        on,
        "left_anti",
        match_nulls,
    )


def add_missing_keys(lookup_df: DataFrame, df: DataFrame, on: JoinKeys) -> DataFrame:
    """Append a null-padded row to ``lookup_df`` for each key found only in ``df``, including null.

    An inner join with the result is equivalent to a left join with ``lookup_df``. Unlike the left
    join, AQE can also split it when the skew is on the ``lookup_df`` side.
    """
    keys = _normalize_join_keys(on)
    all_keys_df = df.select(*keys, F.lit(True).alias("_is_missing"))
    all_keys_df = all_keys_df.union(lookup_df.select(*keys, F.lit(False)))
    key_status_df = all_keys_df.groupBy(*keys).agg(
        F.bool_and("_is_missing").alias("_is_missing")
    )
    return lookup_df.unionByName(
        key_status_df.filter("_is_missing").select(*keys), allowMissingColumns=True
    )
