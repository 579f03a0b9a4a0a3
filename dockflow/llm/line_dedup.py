"""Corpus-wide deduplication of consecutive lines using built-in DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.documents import (
    KEY_COLUMNS,
    map_span_gaps,
    id_sort_key,
    select_keyed_documents,
    merge_spans,
    total_span_length,
    join_document_results,
)
from dockflow.llm.steps import store
from dockflow.operators.joins import lookup

WINDOW_LINES = 3

# Use two differently seeded 64-bit hashes to avoid collisions across trillions of windows.
_DIGEST = ["high", "low"]


def _hash_line(line: Column, number: Column) -> Column:
    trimmed = F.btrim(line, F.lit(" \t\r\v\f"))
    hashes = (F.xxhash64(F.lit(field), trimmed).alias(field) for field in _DIGEST)
    return F.when(trimmed != "", F.struct(number.alias("number"), *hashes))


def _build_line_windows(texts: DataFrame, size: int) -> DataFrame:
    """Return the digest and line range of each sliding window of ``size`` non-blank lines."""
    lines = F.array_compact(F.transform(F.split("text", "\n"), _hash_line))
    window_lines = [F.get("lines", F.col("index") + offset) for offset in range(size)]
    return (
        texts.select(*KEY_COLUMNS, lines.alias("lines"))
        .select("*", F.posexplode_outer("lines").alias("index", "line"))
        .filter(F.col("index") + size <= F.size("lines"))
        .select(
            *KEY_COLUMNS,
            *(
                F.xxhash64(*(line[field] for line in window_lines)).alias(field)
                for field in _DIGEST
            ),
            window_lines[0]["number"].alias("start"),
            (window_lines[-1]["number"] + 1).alias("end"),
        )
    )


def _find_repeated_windows(windows: DataFrame) -> DataFrame:
    """Return every occurrence of a window except the first.

    Map-side aggregation finds the first occurrence without sending all copies to a single task.
    """
    position = F.struct(id_sort_key().alias("id"), "text_hash", "start")
    duplicates = (
        windows.groupBy(*_DIGEST)
        .agg(F.min(position).alias("first"), F.count("*").alias("times"))
        .filter("times > 1")
    )
    return lookup(windows, duplicates, _DIGEST, "inner").filter(
        position > F.col("first")
    )


def remove_repeated_lines(
    docs: DataFrame, window_size: int = WINDOW_LINES
) -> DataFrame:
    """Remove duplicate runs of ``window_size`` lines, keeping the first occurrence in the corpus.

    Occurrences are ordered by document id, then line number, in the original input. Lines are
    trimmed before comparison. Blank lines do not count towards a window and are removed only if
    they fall inside a duplicate window.

    Returns ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` and the removed line
    ``spans`` for each row. A null text is treated as empty and has no lines. Null ids sort last,
    and texts with the same id are ordered by hash. Duplicate rows count as one document and get
    the same result. Other columns are ignored, and empty input returns no rows. Each text is
    processed whole, using several times its size in memory.
    """
    if window_size < 1:
        raise ValueError("window must be positive")
    texts = select_keyed_documents(docs)
    duplicate_spans = merge_spans(
        _find_repeated_windows(store(_build_line_windows(texts, window_size)))
    )
    docs_with_spans = join_document_results(texts, duplicate_spans).select(
        "doc_id",
        F.when(F.col("text") != "", F.split("text", "\n"))
        .otherwise(F.array())
        .alias("lines"),
        F.coalesce("spans", F.array()).alias("spans"),
    )
    retained_slices = map_span_gaps(
        F.size("lines"), lambda start, length: F.slice("lines", start, length)
    )
    return docs_with_spans.select(
        "doc_id",
        F.array_join(F.flatten(retained_slices), "\n").alias("text"),
        F.size("lines").cast("bigint").alias("n_lines"),
        total_span_length("spans").alias("n_removed"),
        "spans",
    )
