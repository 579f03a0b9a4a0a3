"""Test that each pipeline stage removes exactly the rows injected to trigger it."""

from collections import Counter

import corpus_pipeline
from dockflow.llm.mixing import ORDER_COLUMNS
from dockflow.llm.sharding import SHARD_COLUMNS
from tests.llm.corpus import (
    to_multiset,
    replace_words,
    frame,
    make_edge_case_documents,
    generate_text,
)

METADATA_SCHEMA = "lang string, source string"
BENCHMARK_TEXT = generate_text("item", 30)


def write_corpus(spark, output_dir, rows):
    docs_df = frame(spark, rows, METADATA_SCHEMA)
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_TEXT), (None, None)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{output_dir}/benchmark.parquet")
    return docs_df


def test_pipeline_applies_each_stage_to_edge_case_rows(spark, tmp_path, reported):
    sources = ["a"] * 16 + [None] * 16 + ["hot"] * 144
    clean_rows = [
        (100 + n, generate_text(n, 150), "en", source)
        for n, source in enumerate(sources)
    ]
    duplicate_rows = [
        clean_rows[0],
        (300, clean_rows[1][1], "en", "a"),
        (None, replace_words(clean_rows[2][1], 9), "en", "a"),
    ]
    contaminated_row = (
        301,
        f"{generate_text('leak', 20_000)} {BENCHMARK_TEXT.upper()}",
        "en",
        "a",
    )
    low_quality_rows = [
        (*doc, None, None)
        for doc in make_edge_case_documents()
        if len((doc[1] or "").split()) < 20
    ]
    low_quality_rows.append(
        (302, generate_text("junk", 150).replace(" ", "### "), "en", "a")
    )
    docs_df = write_corpus(
        spark,
        tmp_path,
        [*clean_rows, *duplicate_rows, contaminated_row, *low_quality_rows],
    )

    shards_df = corpus_pipeline.run(spark, str(tmp_path))

    assert [metrics["rows"] for metrics in reported("corpus stage")] == [
        180,
        177,
        176,
        176,
        176,
    ]
    added_columns = ORDER_COLUMNS + SHARD_COLUMNS
    assert (
        shards_df.columns
        == [name for name in docs_df.columns if name not in added_columns]
        + added_columns
    )
    assert to_multiset(shards_df, "doc_id", "text", "lang", "source") == to_multiset(
        clean_rows
    )
    # The "hot" source gets 3 of every 4 slots, so 15 of its 18 blocks are scheduled before
    # another source is exhausted.
    in_mix_df = shards_df.filter("in_mix")
    assert to_multiset(in_mix_df, "source") == Counter(
        {("a",): 16, (None,): 16, ("hot",): 120}
    )
    assert (
        to_multiset(in_mix_df, "position") == to_multiset(zip(range(152)))
        and len(to_multiset(shards_df, "position")) == 176
    )
    assert len(to_multiset(shards_df, "shard")) == 40


def test_empty_corpus_produces_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert not corpus_pipeline.run(spark, str(tmp_path)).collect()
