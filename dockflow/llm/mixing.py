"""Interleave sources at target weights using Pfair scheduling.

Each block of a source has a release time and a deadline derived from the source's weight.
Earliest-deadline-first scheduling meets every deadline, so in any prefix of the mix each source
deviates from its target share by less than one block.

Weights are exact fractions and never rounded. The schedule repeats once every source has used its
quota, and that period may be longer than any corpus. :mod:`dockflow.llm.pfair` builds a table for
one period, or as much of it as the corpus can fill, and each document is joined to its block's slot.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.documents import (
    KEY_COLUMNS,
    key_columns,
    restore_columns,
    stash_columns,
)
from dockflow.llm.pfair import build_pfair_schedule
from dockflow.llm.steps import materialize_for_join
from dockflow.operators.joins import lookup
from dockflow.operators.ordered import with_running_aggregates

BLOCK_SIZE = 8
MAX_SOURCES = 10_000
_SCHEDULE_COLUMNS = ["release", "deadline", "slot"]
ORDER_COLUMNS = ["position", "in_mix"]
MIX_COLUMNS = ["weight", "block", *_SCHEDULE_COLUMNS, *ORDER_COLUMNS]

Weights = Mapping[str | None, float | Fraction]


def _quotas(weights: Sequence[float | Fraction]) -> list[int]:
    """Return the smallest integers exactly proportional to the weights (floats read as decimals)."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    common_divisor = Fraction(
        math.gcd(*(weight.numerator for weight in exact_weights)),
        math.lcm(*(weight.denominator for weight in exact_weights)),
    )
    return [int(weight / common_divisor) for weight in exact_weights]


def _row_size(size: Column | None) -> Column:
    return (
        F.greatest(F.lit(1), F.lit(1) if size is None else size)
        .cast("bigint")
        .alias("amount")
    )


def _count_blocks_per_source(
    docs: DataFrame, block_size: int, size: Column | None
) -> dict:
    block_count = F.ceil(F.sum(_row_size(size)) / block_size)
    rows = (
        docs.groupBy(F.col("source").cast("string"))
        .agg(block_count)
        .take(MAX_SOURCES + 1)
    )
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"More than {MAX_SOURCES} sources; group them before mixing")
    return dict(sorted(rows, key=lambda row: (row[0] is None, row[0])))


def compute_tempered_weights(
    block_counts: Mapping[str | None, int], exponent: float = 0.5
) -> dict:
    """Weight each source by its block count, damping counts above the mean by ``exponent``."""
    mean = sum(block_counts.values()) / max(len(block_counts), 1)
    return {
        source: min(count, math.ceil(mean * (count / mean) ** exponent))
        for source, count in block_counts.items()
    }


def _schedule_documents(
    docs: DataFrame,
    weights: Weights | None,
    block_size: int,
    size: Column | None,
    seed: int,
) -> DataFrame:
    """Return each document with its input columns stashed and :data:`MIX_COLUMNS` added."""
    if block_size < 1 or not all(
        0 <= weight < math.inf for weight in (weights or {}).values()
    ):
        raise ValueError(
            "block_size must be positive, and weights finite and not negative"
        )
    block_counts = _count_blocks_per_source(docs, block_size, size)
    weights = compute_tempered_weights(block_counts) if weights is None else weights
    sources = [source for source in block_counts if weights.get(source)]
    quotas = _quotas([weights[s] for s in sources])
    sizes = [block_counts[s] for s in sources]
    spark, period = docs.sparkSession, sum(quotas)
    # Scheduling one slot more than the total block count guarantees the end of the mix is covered.
    n_slots = min(period, sum(sizes) + 1)

    columns = {
        "source": pa.array(sources, pa.string()),
        "number": pa.array(range(len(sources)), pa.int64()),
        "weight": pa.array([quota / period for quota in quotas], pa.float64()),
        "quota": pa.array(
            quotas if n_slots == period else [n_slots] * len(quotas), pa.int64()
        ),
        "blocks": pa.array(sizes, pa.int64()),
        "spare_slot": pa.array([*accumulate(sizes, initial=n_slots)][:-1], pa.int64()),
    }
    source_metadata = materialize_for_join(spark.createDataFrame(pa.table(columns)))
    schedule = build_pfair_schedule(spark, quotas, slots=n_slots)
    slots = materialize_for_join(schedule.withColumnRenamed("source", "number"))

    def with_slots(df: DataFrame) -> DataFrame:
        period_offset = F.expr(f"(block div quota) * {n_slots}")
        joined = lookup(
            df.withColumn("turn", F.expr("block % quota")), slots, ["number", "turn"]
        )
        return joined.withColumns(
            {name: F.col(name) + period_offset for name in _SCHEDULE_COLUMNS}
        )

    first_missing_blocks = with_slots(
        source_metadata.withColumnRenamed("blocks", "block")
    )
    mix_length = first_missing_blocks.agg(F.min("slot")).first()[0] or 0

    df = stash_columns(
        docs, F.col("source").cast("string"), *key_columns(), _row_size(size)
    )
    df = df.withColumn("draw", F.xxhash64(F.lit(seed), *KEY_COLUMNS))
    df = with_running_aggregates(
        df, ["source"], ["draw", *KEY_COLUMNS], sums={"before": F.col("amount")}
    )
    df = lookup(df, source_metadata, "source", match_nulls=True)
    return with_slots(
        df.withColumn("block", F.expr(f"before div {block_size}"))
    ).selectExpr(
        "*",
        f"coalesce(slot, spare_slot + block) * {block_size} + before % {block_size} AS position",
        f"coalesce(slot < {mix_length}, false) AS in_mix",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    block_size: int = BLOCK_SIZE,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign each row a position in a stream that interleaves ``source`` values by ``weights``.

    Weights default to :func:`compute_tempered_weights`. Each source's rows are shuffled by ``seed``
    and split into blocks of ``block_size`` rows, or ``block_size`` units of ``size`` (e.g. tokens).
    A row belongs to the block in which it starts and has a size of at least 1.

    Adds the source's ``weight``, the ``block`` with its ``release``, ``deadline`` and ``slot``, and
    a ``position`` to sort by. The mix ends at the first slot whose source is exhausted; earlier
    rows are flagged ``in_mix``. Surplus rows from other sources follow, and no row is oversampled.
    Surplus rows not covered by a corpus-length schedule get a position but no schedule values.

    Null is treated as a regular source. Rows from a source with no weight get nulls and are not in
    the mix; weights for absent sources are ignored. Duplicate rows and rows with null ids or texts
    each get a position. Input columns that share a name with an added column are overwritten; all
    others are preserved. Empty input returns no rows. Texts of any length are only hashed and
    passed through.
    """
    return restore_columns(
        _schedule_documents(docs, weights, block_size, size, seed),
        docs.columns,
        MIX_COLUMNS,
    )


def add_mix_order(docs: DataFrame, weights: Weights | None = None) -> DataFrame:
    """Add only the ``position`` and ``in_mix`` columns of :func:`mix_sources` to ``docs``."""
    return restore_columns(
        _schedule_documents(docs, weights, BLOCK_SIZE, None, 0),
        docs.columns,
        ORDER_COLUMNS,
    )


def filter_to_mix(
    docs: DataFrame,
    weights: Weights | None = None,
    block_size: int = BLOCK_SIZE,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the rows that :func:`mix_sources` includes in the mix, with their input columns."""
    scheduled = _schedule_documents(docs, weights, block_size, size, seed)
    return restore_columns(scheduled.filter("in_mix"), docs.columns)
