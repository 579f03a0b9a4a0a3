"""Test Hilbert curve adjacency, shard balance and shard pruning."""

import zlib
from collections import defaultdict
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from dockflow.llm.documents import select_keyed_documents
from dockflow.llm.queries import document_shards
from dockflow.llm.sharding import (
    SHARD_COLUMNS,
    hilbert_index,
    assign_hilbert_shards,
    stored_size,
    write_shards,
)
from tests.llm.corpus import (
    to_multiset,
    frame,
    make_edge_case_documents,
    read_table_rows,
)

METADATA_SCHEMA = "lang string, source string"


def validate_and_group_shards(rows):
    """Group rows by shard, asserting each is a contiguous curve range with consecutive slots."""
    rows, shards = sorted(rows, key=lambda row: (row.shard, row.slot)), defaultdict(
        list
    )
    assert [row.curve for row in rows] == sorted(row.curve for row in rows)
    for row in rows:
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 5), (2, 1), (2, 5), (3, 4), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.indices([1 << bits] * dimensions).reshape(dimensions, -1)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0) == 1).all()


def test_filter_on_either_dimension_prunes_most_shards(spark):
    rows = [
        (n, "", date(2024, 1, 1) + timedelta(n % 64), (n // 64) ** 3)
        for n in range(4096)
    ]
    sharded_df = assign_hilbert_shards(
        frame(spark, rows, "day date, views bigint"), 64, ["day", "views"]
    )
    shards = validate_and_group_shards(sharded_df.collect()).values()
    assert {len(shard) for shard in shards} == {64}
    for column in ("day", "views"):
        assert {len({row[column] for row in shard}) for shard in shards} == {8}


def test_shard_bytes_are_balanced_with_skewed_cell(spark):
    rows = [(n, "x" * (50 if n % 2 else n % 300), "en", "hot") for n in range(3000)]
    sharded_df = assign_hilbert_shards(
        frame(spark, rows, METADATA_SCHEMA), 7, weight=stored_size()
    )
    sizes = [
        sum(len(row.text) + 16 for row in shard_rows)
        for shard_rows in validate_and_group_shards(sharded_df.collect()).values()
    ]
    assert sizes == pytest.approx([sum(sizes) / 7] * 7, abs=316)


def test_edge_case_documents_round_trip(spark, target, without_broadcasts):
    rows = [
        (*doc, [None, "en"][n % 2], None)
        for n, doc in enumerate(make_edge_case_documents() * 2)
    ]
    docs_df = frame(spark, rows, METADATA_SCHEMA)
    stored_df = write_shards(assign_hilbert_shards(docs_df, 40), target)
    assert (
        stored_df.columns
        == [c for c in docs_df.columns if c not in SHARD_COLUMNS] + SHARD_COLUMNS
    )
    assert to_multiset(stored_df, "doc_id", "text", "lang", "source") == to_multiset(
        rows
    )
    assert {
        len(shard) for shard in validate_and_group_shards(stored_df.collect()).values()
    } == {1}


def test_sample_corpus(spark, small_tables, target):
    rows = document_shards(spark, small_tables, target).collect()
    slots_per_file = [
        pq.read_table(file)["slot"].to_pylist()
        for file in Path(target).rglob("*.parquet")
    ]
    assert slots_per_file and all(slots == sorted(slots) for slots in slots_per_file)
    docs = read_table_rows(small_tables, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in docs
    ]
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    assert {
        shard: len(shard_rows)
        for shard, shard_rows in validate_and_group_shards(rows).items()
    } == dict.fromkeys(range(40), 5)


def test_shard_and_slot_assignments_match_global_sort(spark, tmp_path):
    rows = [
        (n, "é" * (n * n % 41) or None, [None, "de", "en"][n % 3], f"s{n % 7}")
        for n in range(330)
    ]
    docs_df = frame(spark, rows, METADATA_SCHEMA)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    hashes = {
        row.doc_id: row.text_hash for row in select_keyed_documents(docs_df).collect()
    }
    _, texts, langs, sources = zip(*rows)
    encoded_texts = [(text or "").encode() for text in texts]

    def quantize_by_rank(value, values):
        n_smaller = sum(
            other is None or value is not None and other < value for other in values
        )
        return (
            0
            if value is None
            else (2 * n_smaller + values.count(value)) * 256 // (2 * len(values))
        )

    dimensions = langs, sources, list(map(len, encoded_texts))
    curve = hilbert_index(
        [
            [quantize_by_rank(value, values) for value in values]
            for values in dimensions
        ],
        8,
    )
    sorted_ids = sorted(range(330), key=lambda n: (curve[n], hashes[n], n))
    shards = [(2 * rank + 1) * 40 // 660 for rank in range(330)]
    expected = [
        (
            n,
            len(encoded_texts[n]) + 16,
            zlib.crc32(encoded_texts[n]),
            shard,
            rank - shards.index(shard),
        )
        for rank, (n, shard) in enumerate(zip(sorted_ids, shards))
    ]
    result_df = document_shards(spark, tmp_path)
    assert to_multiset(
        result_df, "doc_id", "size", "text_crc32", "shard", "slot"
    ) == to_multiset(expected)


def test_empty_table(spark, target):
    assert not write_shards(
        assign_hilbert_shards(frame(spark, [], METADATA_SCHEMA), 40), target
    ).collect()
