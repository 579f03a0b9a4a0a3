"""Queries that run each operator on a corpus folder. Most return one row per document."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.decontamination import find_contamination
from dockflow.llm.documents import text_or_empty
from dockflow.llm.filter_audit import audit_filters
from dockflow.llm.jaccard_join import cluster_by_jaccard
from dockflow.llm.language_id import fit_language_model
from dockflow.llm.lexical_search import build_index
from dockflow.llm.line_dedup import remove_repeated_lines
from dockflow.llm.lm_scoring import compute_backoff_scores
from dockflow.llm.mixing import MIX_COLUMNS, mix_sources
from dockflow.llm.quality_classifier import fit_quality_model
from dockflow.llm.quality_rules import evaluate_quality
from dockflow.llm.sharding import assign_hilbert_shards, stored_size, write_shards
from dockflow.llm.substring_dedup import remove_repeated_substrings
from dockflow.storage.scratch import create_scratch_folder

SHARDS = 40
TOKENIZER = "byte_bpe_50k.json"
END_ID = 0


def read_corpus(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table: ``documents``, ``benchmark`` or ``labels``."""
    return spark.read.parquet(f"{os.fspath(folder).rstrip('/')}/{table}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's contaminated word count and the benchmark items it overlaps."""
    contamination = find_contamination(
        read_corpus(spark, folder), read_corpus(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's stupid-backoff score from leave-one-out trigram counts."""
    return compute_backoff_scores(read_corpus(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's position in a mixed stream that downweights oversized sources."""
    return mix_sources(read_corpus(spark, folder)).select(
        "doc_id", "source", *MIX_COLUMNS
    )


def token_ids(
    spark: SparkSession,
    folder: str,
    output_path: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the corpus as packed token IDs, and read back each document's offset and checksum.

    Defaults to the byte-level tokenizer in the ``TOKENIZER_DIR`` directory.
    """
    # Only this query needs the optional tokenizers package.
    from dockflow.llm.token_files import read_token_files, write_token_files

    output_path = output_path or create_scratch_folder(spark, "tokens")
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    write_token_files(read_corpus(spark, folder), output_path, tokenizer_file, END_ID)
    return read_token_files(spark, output_path).select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the removal of substrings of 50 bytes or more that occur in an earlier document."""
    return remove_repeated_substrings(read_corpus(spark, folder)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_shards(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Write the corpus as shards balanced by row count, and read back the shard assignments."""
    sharded = assign_hilbert_shards(read_corpus(spark, folder), SHARDS)
    return write_shards(
        sharded, output_path or create_scratch_folder(spark, "shards")
    ).select(
        "doc_id",
        stored_size().alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a third of labels."""
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    ).eqNullSafe(1)
    docs = read_corpus(spark, folder)
    model = fit_quality_model(
        docs, read_corpus(spark, folder, "labels").filter(~is_held_out)
    )
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count."""
    return cluster_by_jaccard(read_corpus(spark, folder))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove three-line sequences that occur earlier in the corpus from each document."""
    return remove_repeated_lines(read_corpus(spark, folder)).select(
        "doc_id",
        "n_lines",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        "text",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics and perplexity, and whether it passes the quality rules."""
    return evaluate_quality(read_corpus(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "perplexity",
        "reason",
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report what each of the five filters removes, per source and filter ordering."""
    return audit_filters(
        read_corpus(spark, folder), read_corpus(spark, folder, "labels")
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    return build_index(read_corpus(spark, folder)).search(
        read_corpus(spark, folder, "benchmark")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    ).eqNullSafe(0)
    docs = read_corpus(spark, folder)
    predictions = fit_language_model(docs.filter(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), *predictions.columns[1:]
    )
