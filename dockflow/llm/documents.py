"""Helpers for keying documents and joining operator results back to them.

A document's key is its id plus a hash of its text. Rows with a null or reused id therefore keep
their own results, while rows with the same id and text get the same result.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.llm.steps import materialize_for_join
from dockflow.operators.joins import lookup

KEY_COLUMNS = ["doc_id", "text_hash"]
# Sentinel for null ids, so that they sort last.
MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def key_columns() -> list[Column]:
    """Return the expressions that compute :data:`KEY_COLUMNS` for a document."""
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def id_sort_key() -> Column:
    """Return ``doc_id`` as a non-null sort key that orders null ids last."""
    return F.coalesce(F.col("doc_id"), F.lit(MAX_DOC_ID))


def select_keyed_documents(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select only the key, a non-null ``text`` and ``extra_cols``, to avoid name collisions."""
    return docs.select(*key_columns(), text_or_empty().alias("text"), *extra_cols)


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join one row of ``results`` to each keyed document.

    The texts are shuffled only if ``results`` is too large to broadcast.
    """
    return lookup(
        docs, materialize_for_join(results), KEY_COLUMNS, how, match_nulls=True
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the full rows of ``docs`` whose key is not in ``rejected``."""
    keyed_docs = docs.select(*key_columns(), F.struct("*").alias("row"))
    return join_document_results(
        keyed_docs, rejected.select(*KEY_COLUMNS).distinct(), "left_anti"
    ).select("row.*")


def stash_columns(docs: DataFrame, *working_cols: Column) -> DataFrame:
    """Append ``working_cols`` and rename the original columns by position to avoid collisions.

    A struct would also work, but Spark would shuffle its texts even if the caller selects only ids.
    """
    df = docs.select("*", *working_cols)
    n_original = len(docs.columns)
    return df.toDF(*(f"_{i}" for i in range(n_original)), *df.columns[n_original:])


def restore_columns(
    df: DataFrame, names: Sequence[str], added_cols: Sequence[str] = ()
) -> DataFrame:
    """Restore stashed columns to their original ``names`` and append ``added_cols``.

    An added column replaces a stashed column of the same name.
    """
    retained = (
        (i, name) for i, name in enumerate(names) if name.lower() not in added_cols
    )
    return df.select(*(F.col(f"_{i}").alias(name) for i, name in retained), *added_cols)


def merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ``[start, end)`` ranges into sorted ``spans``."""
    doc_window = Window.partitionBy(*KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_span_start = F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    return (
        ranges.select(*KEY_COLUMNS, "start", "end", is_span_start.alias("opens"))
        .withColumn("span", F.count_if("opens").over(doc_window))
        .groupBy(*KEY_COLUMNS, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def total_span_length(spans: str | Column) -> Column:
    """Return the total length of disjoint spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def map_span_gaps(length: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Return an array of ``func(start, count)`` for each gap outside a row's ``spans``.

    The ``start`` passed to ``func`` is 1-based.
    """
    return F.zip_with(
        F.array_prepend("spans.end", 0),
        F.array_append("spans.start", length),
        lambda start, end: func(start + 1, end - start),
    )
