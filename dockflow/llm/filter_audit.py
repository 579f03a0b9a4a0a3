"""Audit filter interactions: what each filter removes in every ordering, and at what cost.

Each filter is evaluated once per document, producing a bitmask of the filters the document fails.
The corpus is aggregated to counts per part and mask, and all orderings are evaluated from these
counts alone.
"""

import json
import math
from collections.abc import Mapping, Sequence
from itertools import permutations
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.arrays import split_batches_by_size, to_byte_buffer
from dockflow.llm.documents import select_keyed_documents, text_or_empty
from dockflow.llm.exact_duplicates import flag_duplicates
from dockflow.llm.steps import store
from dockflow.llm.terms import count_terms
from dockflow.llm.words import WHITESPACE, byte_mask
from dockflow.operators.joins import lookup

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
CAPITALS = ascii_uppercase.encode()
SYMBOLS = b"#$%&*|"
# The permutations of seven filters already produce 35,280 rows per part.
MAX_FILTERS = 7

_METRICS = ["words", "distinct_words", "characters", "capitals", "symbols"]
_STEPS_SCHEMA = "array<struct<filter_order string, step int, own int, earlier int>>"


def _compute_metrics(texts: pa.Array) -> pa.Array:
    """Compute the :data:`_METRICS` for an array of non-null texts."""
    words, (data, offsets) = count_terms(texts, WHITESPACE), to_byte_buffer(texts)
    counts = [
        np.bincount(words.text, words.count, len(texts)).astype(np.int64),
        np.bincount(words.text, minlength=len(texts)),
        pc.utf8_length(texts).cast(pa.int64()),
        *(
            np.diff(np.searchsorted(np.flatnonzero(byte_mask(data, charset)), offsets))
            for charset in (CAPITALS, SYMBOLS)
        ),
    ]
    return pa.StructArray.from_arrays(counts, _METRICS)


def build_text_filters() -> dict[str, Column]:
    """Build the failure conditions of the default filters.

    A text fails for (A) too few words, (B) too low a share of distinct words, (C) too high a share
    of capital letters or (D) containing any of :data:`SYMBOLS`.
    """

    @F.arrow_udf(", ".join(f"{name} bigint" for name in _METRICS))
    def compute_text_metrics(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_size([pa.record_batch({"text": texts})])
        return pa.concat_arrays([_compute_metrics(batch["text"]) for batch in batches])

    metrics = compute_text_metrics(text_or_empty())
    return {
        "A": metrics.words < MIN_WORDS,
        "B": 100 * metrics.distinct_words < MIN_DISTINCT_PERCENT * metrics.words,
        "C": 100 * metrics.capitals > MAX_CAPITAL_PERCENT * metrics.characters,
        "D": metrics.symbols > 0,
    }


def compute_failure_masks(
    docs: DataFrame, filters: Sequence[Column], part_col: str = "source"
) -> DataFrame:
    """Return ``doc_id``, ``part`` and a failure ``mask`` for each row.

    The mask has one bit per filter, followed by one bit for exact duplicates.
    """
    bits = (
        F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(filters)
    )
    part = F.coalesce(F.col(part_col).cast("string"), F.lit(""))
    flagged = flag_duplicates(
        select_keyed_documents(
            docs, part.alias("part"), sum(bits, F.lit(0)).alias("mask")
        )
    )
    mask = F.col("mask") + F.when(F.col("is_duplicate"), 1 << len(filters)).otherwise(0)
    return flagged.select("doc_id", "part", mask.alias("mask"))


def _count_by_mask(masks: DataFrame, labels: DataFrame) -> DataFrame:
    doc_labels = labels.groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"),
        F.bool_or(F.col("toxic") == 1).alias("toxic"),
    )
    grouped = lookup(masks, doc_labels, "doc_id").groupBy("part", "mask")
    label_counts = (F.count_if(name).alias(name) for name in ("good", "toxic"))
    return grouped.agg(F.count("*").alias("all"), *label_counts)


def _build_filter_steps(names: Sequence[str]) -> Column:
    """Build an array of every step of every filter ordering.

    ``own`` is the bit of the step's filter, and ``earlier`` is the bitmask of the preceding filters.
    """
    steps = [
        {
            "filter_order": "".join(names[i] for i in order),
            "step": step_index + 1,
            "own": 1 << order[step_index],
            "earlier": sum(1 << i for i in order[:step_index]),
        }
        for order in permutations(range(len(names)))
        for step_index in range(len(names))
    ]
    return F.from_json(F.lit(json.dumps(steps)), _STEPS_SCHEMA)


def _aggregate_step_counts(counts: DataFrame, names: Sequence[str]) -> DataFrame:
    fails_current = F.expr("mask & own != 0")
    fails_earlier = F.expr("mask & earlier != 0")
    is_removed = fails_current & ~fails_earlier
    # Among the filters that a document fails, each comes first in the same number of orderings.
    n_orderings = F.expr(f"{math.factorial(len(names))} div bit_count(mask)")

    def sum_if(condition: Column, count: Column = F.col("all")) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    return (
        counts.select("*", F.inline(_build_filter_steps(names)))
        .groupBy("part", "filter_order", "step")
        .agg(
            sum_if(~fails_current & ~fails_earlier).alias("kept"),
            sum_if(is_removed).alias("removed"),
            sum_if(fails_current & fails_earlier).alias("redundant"),
            sum_if(F.col("mask") == F.col("own")).alias("unique_fails"),
            sum_if(is_removed, F.col("good")).alias("good_lost"),
            sum_if(is_removed, F.col("toxic")).alias("toxic_lost"),
            sum_if(fails_current, F.col("all") * n_orderings).alias("shapley"),
        )
    )


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column] | None = None,
    duplicates: str = "E",
    part_col: str = "source",
) -> DataFrame:
    """Compute filter statistics for each ``part``, ``filter_order`` and ``step``.

    ``filters`` maps single-letter names to failure conditions and defaults to
    :func:`build_text_filters`. An additional filter, named by ``duplicates``, fails a row if a row
    with a smaller id has the same text, even if that row is in another part or is filtered out.

    The output counts the rows ``kept`` after the step, ``removed`` by it, ``redundant`` (failing it
    but already removed) and ``unique_fails`` (failing no other filter). ``good_lost`` and
    ``toxic_lost`` count the removed rows for which any row of ``labels`` has ``quality`` or
    ``toxic`` equal to 1, respectively. ``shapley`` is the filter's ``removed`` summed over all
    orderings, which is its Shapley value times the number of orderings.

    Null texts and parts are treated as empty strings, and a null condition passes. Null ids sort
    last and have no label. Repeated rows are each counted, but rows with the same id are not
    duplicates of each other. Other columns are ignored, and empty input returns no rows. Processing
    a text takes several times its size in memory.
    """
    filters = build_text_filters() if filters is None else filters
    names = [*filters, duplicates]
    if len(names) > MAX_FILTERS or sorted(names) != sorted(set("".join(names))):
        raise ValueError(
            f"need at most {MAX_FILTERS} filters, each named by a letter of its own"
        )
    masks = compute_failure_masks(docs, list(filters.values()), part_col)
    return _aggregate_step_counts(store(_count_by_mask(masks, labels)), names)
