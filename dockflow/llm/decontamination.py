"""Detect benchmark contamination with a prefix-filtered set join, using DataFrame functions.

Each window of a benchmark item is a set of word shingles with their offsets. A passage that
contains ``needed`` of a window's ``n`` shingles must contain at least one of any
``n - needed + 1`` of them, so the join uses only a prefix of that size, made of the shingles that
are rarest in the corpus. A very common phrase is therefore never a join key as long as the window
has enough rarer ones.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.llm.documents import (
    KEY_COLUMNS,
    select_keyed_documents,
    merge_spans,
    total_span_length,
    text_or_empty,
    join_document_results,
    exclude_documents,
)
from dockflow.llm.steps import store, materialize_for_join, materialize_with_metrics
from dockflow.operators.joins import lookup
from dockflow.operators.parsing import with_computed_once

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# A word is a run of ASCII letters, digits and any non-ASCII characters.
SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())


def _split_words(text: Column) -> Column:
    """Tokenize with ``translate`` and a split on spaces, which is twice as fast as a regex."""
    spaces = " " * len(SEPARATORS)
    normalized = F.translate(
        text, ascii_uppercase + SEPARATORS, ascii_lowercase + spaces
    )
    return F.array_remove(F.split(normalized, " "), "").alias("words")


def _explode_shingles(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode ``words`` into one shingle hash (``token``) per ``position`` and ``width``.

    Shingles that extend past the last word are truncated.
    """

    def build_shingle(width: int) -> Column:
        words = (F.get("words", F.col("position") + offset) for offset in range(width))
        return F.struct(F.lit(width).alias("width"), F.xxhash64(*words).alias("token"))

    fields = (
        build_shingle(width)[name] for width in widths for name in ("width", "token")
    )
    return (
        df.select("*", F.posexplode_outer("words").alias("position", "word"))
        .withColumn("n_words", F.size("words"))
        .select("*", F.stack(F.lit(len(widths)), *fields).alias("width", "token"))
        .drop("words", "word")
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct sliding windows, each as a ``phrase`` of ``length`` words."""
    items = benchmark.select(
        F.col("item_id").cast("string"), _split_words(text_or_empty())
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    phrases = items.filter(F.size("words") > 0).select(
        "*", F.explode(starts).alias("start")
    )
    return phrases.select(
        "item_id",
        F.array_join(F.slice("words", "start", window), " ").alias("phrase"),
        F.least(F.size("words"), F.lit(window)).alias("length"),
    ).distinct()


def _select_prefix_shingles(
    wanted: DataFrame, corpus_hits: DataFrame, containment: float
) -> DataFrame:
    """Select enough of each window's rarest shingles that any matching passage contains one."""
    frequencies = corpus_hits.groupBy("token").agg(F.count("*").alias("frequency"))
    by_frequency = Window.partitionBy("phrase").orderBy(
        F.asc_nulls_first("frequency"), "offset"
    )
    n_shingles = F.col("length") - F.col("width") + 1
    return (
        lookup(wanted, frequencies, "token")
        .withColumn(
            "needed", F.ceil(F.lit(containment).cast("decimal(10,9)") * n_shingles)
        )
        .withColumn("rank", F.row_number().over(by_frequency))
        .filter(
            (F.col("rank") <= n_shingles - F.col("needed") + 1)
            & F.col("frequency").isNotNull()
        )
        .select("token", "phrase", "offset", "length", "width", "needed")
    )


def _find_candidates(corpus_hits: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Collect, per document, the windows that match a prefix shingle and fit within the text."""
    candidate = F.struct("start", "phrase", "length", "width", "needed")
    return (
        lookup(corpus_hits, materialize_for_join(prefixes), "token", "inner")
        .filter("length <= n_words")
        .withColumn("start", F.col("position") - F.col("offset"))
        .filter("start BETWEEN 0 AND n_words - length")
        .groupBy(*KEY_COLUMNS)
        .agg(F.collect_set(candidate).alias("places"))
    )


def _verify_candidates(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep the candidates with enough matching shingles, comparing words rather than hashes."""

    def shingle_matches(start: Column) -> Column:
        return F.slice("passage", start, "width") == F.slice("expected", start, "width")

    passages = (
        join_document_results(docs, candidates, "inner")
        .select(*KEY_COLUMNS, "places", _split_words(F.col("text")))
        .select(*KEY_COLUMNS, "words", F.inline("places"))
    )
    passages = with_computed_once(
        passages,
        passage=F.slice("words", F.col("start") + 1, "length"),
        expected=F.split("phrase", " "),
    )
    matches = F.filter(
        F.sequence(F.lit(1), F.col("length") - F.col("width") + 1), shingle_matches
    )
    return passages.filter(F.size(matches) >= F.col("needed")).select(
        *KEY_COLUMNS, "phrase", "start", (F.col("start") + F.col("length")).alias("end")
    )


class _SearchResult(NamedTuple):
    """Window occurrences, the window-to-item mapping, and ``n_words`` of documents with words."""

    occurrences: DataFrame
    items: DataFrame
    lengths: DataFrame


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, containment: float
) -> _SearchResult:
    if window < 1 or not 0 < containment <= 1:
        raise ValueError(
            "window must be positive, and containment above 0 and at most 1"
        )
    shingle_width = F.least("length", F.lit(SHINGLE_WORDS))
    windows, metrics = materialize_with_metrics(
        _build_benchmark_windows(benchmark, window), widths=F.collect_set(shingle_width)
    )
    widths = sorted(metrics["widths"] or [SHINGLE_WORDS])
    phrases = (
        windows.select("phrase").distinct().withColumn("words", F.split("phrase", " "))
    )
    benchmark_shingles = (
        _explode_shingles(phrases, widths)
        .withColumnsRenamed({"position": "offset", "n_words": "length"})
        .filter((F.col("width") == shingle_width) & F.expr("offset + width <= length"))
    )
    # Tokenize the corpus only once. Keep each document's first position to get its word count.
    corpus_shingles = _explode_shingles(
        docs.select(*KEY_COLUMNS, _split_words(F.col("text"))), widths
    ).drop("width")
    tokens = materialize_for_join(
        benchmark_shingles.select("token", F.lit(True).alias("is_wanted")).distinct()
    )
    filtered_shingles = store(
        corpus_shingles.join(tokens, "token", "left").filter(
            "is_wanted OR position = 0"
        )
    )
    corpus_hits = filtered_shingles.filter("is_wanted")
    candidates = _find_candidates(
        corpus_hits,
        _select_prefix_shingles(benchmark_shingles, corpus_hits, containment),
    )
    return _SearchResult(
        _verify_candidates(docs, candidates),
        windows.select("phrase", "item_id"),
        filtered_shingles.filter("position = 0")
        .select(*KEY_COLUMNS, "n_words")
        .distinct(),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    containment: float = 1.0,
) -> DataFrame:
    """Find the word spans in each row of ``docs`` that match ``benchmark`` (``item_id``, ``text``).

    A window is ``window`` consecutive words of a benchmark item; a shorter item is a single window.
    A passage matches if it contains at least the fraction ``containment`` of a window's three-word
    shingles at the same offsets, so 1 requires an exact match. Case is ignored only for A to Z.

    Returns ``doc_id``, ``n_words``, the matched word ``spans``, their total length ``n_hit`` and
    the ``item_ids`` as sorted strings. A null or empty text in either table has no words. Items
    with a null id still match but are omitted from ``item_ids``. Duplicate items count once,
    duplicate documents each get a row, and other columns are ignored. Empty ``docs`` returns no
    rows. Each text is verified in memory together with its candidate passages, which takes tens of
    times the size of the text.
    """
    keyed_docs = select_keyed_documents(docs)
    matches = _find_benchmark_matches(keyed_docs, benchmark, window, containment)
    occurrences = store(matches.occurrences)
    matched_items = (
        lookup(
            occurrences.select(*KEY_COLUMNS, "phrase").distinct(),
            matches.items,
            "phrase",
            "inner",
        )
        .groupBy(*KEY_COLUMNS)
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    results = lookup(
        merge_spans(occurrences), matched_items, KEY_COLUMNS, match_nulls=True
    )
    results = lookup(matches.lengths, results, KEY_COLUMNS, match_nulls=True)
    spans = F.coalesce("spans", F.array())
    return lookup(
        keyed_docs.select(*KEY_COLUMNS), results, KEY_COLUMNS, match_nulls=True
    ).select(
        "doc_id",
        F.zeroifnull("n_words").cast("bigint").alias("n_words"),
        total_span_length(spans).alias("n_hit"),
        spans.alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    containment: float = 1.0,
) -> DataFrame:
    """Return the full rows of ``docs`` for which :func:`find_contamination` finds no match."""
    return exclude_documents(
        docs,
        _find_benchmark_matches(
            select_keyed_documents(docs), benchmark, window, containment
        ).occurrences,
    )
