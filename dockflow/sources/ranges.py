"""Range partitioning on a key, using SQL predicates such that each row matches exactly one."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Enough sampled keys to keep each range within a few percent of its target size.
SAMPLES_PER_RANGE = 1024


def sql_literal(value: object) -> str:
    """Format a number, string, date or timestamp as a standard SQL literal."""
    if isinstance(value, (int, float, Decimal)):
        return format(value, "f") if isinstance(value, Decimal) else repr(value)
    prefix = (
        "TIMESTAMP "
        if isinstance(value, datetime)
        else "DATE " * isinstance(value, date)
    )
    return prefix + "'" + str(value).replace("'", "''") + "'"


def build_range_predicates(
    key: str, boundaries: Sequence, to_literal: Callable = sql_literal
) -> list[str]:
    """Build predicates for nulls, the range ending at each ascending boundary, and the rest."""
    literals = [to_literal(boundary) for boundary in boundaries]
    if not literals:
        return [f"{key} IS NULL", f"{key} IS NOT NULL"]
    inner_ranges = [
        f"{key} > {low} AND {key} <= {high}" for low, high in pairwise(literals)
    ]
    return [
        f"{key} IS NULL",
        f"{key} <= {literals[0]}",
        *inner_ranges,
        f"{key} > {literals[-1]}",
    ]


class RangedSource(Protocol):
    """A table that can be split into key ranges and read range by range."""

    def conditions(self, key: str, num_ranges: int) -> list[str]:
        """Return a null-key predicate, then up to ``num_ranges`` balanced range predicates."""

    def fetch(self, predicates: Mapping[int, str]) -> DataFrame:
        """Read the rows matching any numbered predicate, adding its number as ``range_no``."""


@dataclass(frozen=True)
class RangedFrame:
    """A :class:`RangedSource` backed by a DataFrame, with predicates in Spark SQL."""

    rows: DataFrame

    def conditions(self, key: str, num_ranges: int) -> list[str]:
        """Build range predicates from the quantiles of a sample sized only by ``num_ranges``."""
        dtype = self.rows.select(f"`{key}`").dtypes[0][1]
        sample_size = SAMPLES_PER_RANGE * num_ranges
        keys_df = self.rows.select(F.col(f"`{key}`").alias("key")).filter(
            F.isnotnull("key")
        )
        sample_df = keys_df.sample(
            fraction=sample_size / max(keys_df.count(), sample_size), seed=0
        )
        sorted_df = sample_df.orderBy("key").limit(2 * sample_size)
        samples = sorted_df.select(F.col("key").cast("string")).collect()
        indices = (
            math.ceil(len(samples) * i / num_ranges) - 1
            for i in range(1, num_ranges)
            if samples
        )

        def to_spark_literal(text: str) -> str:
            # In Spark SQL, backslashes are escapes and "$" can trigger variable substitution.
            escaped = (
                text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            )
            return (
                f"'{escaped}'" if dtype == "string" else f"CAST('{escaped}' AS {dtype})"
            )

        boundaries = dict.fromkeys(samples[index].key for index in indices)
        return build_range_predicates(f"`{key}`", list(boundaries), to_spark_literal)

    def fetch(self, predicates: Mapping[int, str]) -> DataFrame:
        """Read all ranges in a single scan. Predicate pushdown skips blocks outside them."""
        cases = " ".join(
            f"WHEN {predicate} THEN {n}" for n, predicate in predicates.items()
        )
        filtered_df = self.rows.filter(" OR ".join(predicates.values()))
        return filtered_df.withColumn("range_no", F.expr(f"CASE {cases} END"))
