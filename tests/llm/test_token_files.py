"""Test that token files round-trip the tokenizer's output exactly."""

import os
import subprocess
import sys
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dockflow.llm import tokenizing
from dockflow.llm.queries import TOKENIZER, token_ids
from dockflow.llm.token_files import (
    pack_ids,
    read_token_files,
    read_token_range,
    unpack_ids,
    write_token_files,
)
from tests.llm.corpus import (
    to_multiset,
    frame,
    make_edge_case_documents,
    read_table_rows,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85  　aé1.😀",
    "  ",
    "'s",
    "word",
    "<|endoftext|>",
]


def get_tokenizer_path(name=TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_without_special_tokens(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return tokenizing.BatchEncoder(tokenizer.to_str())


@pytest.mark.parametrize("bits", [1, 3, 8, 15, 16, 17, 31, 32])
@pytest.mark.parametrize("count", [0, 1, 64, 333])
def test_ids_pack_and_unpack_at_exact_bit_width(bits, count):
    ids = np.random.default_rng(count).integers(1 << bits, size=count, dtype=np.uint32)
    expected_int = sum(int(token_id) << bits * i for i, token_id in enumerate(ids))
    packed = pack_ids(ids, bits)
    assert packed == expected_int.to_bytes((bits * count + 7) // 8, "little")
    midpoint = count // 2
    assert (
        unpack_ids(packed, bits, count - midpoint, midpoint * bits).tolist()
        == ids[midpoint:].tolist()
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), max_size=5)
)
@example(texts=["", "\n\n", "a", "b\n\n", "", "c"])
def test_batch_encoder_matches_tokenizer(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [encode_without_special_tokens(tokenizer, text) for text in texts]


def test_cache_eviction_preserves_token_ids(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_KNOWN_PIECES", 2)
    for text in ("one two three", "three two one four"):
        assert encoder.encode(pa.array([text]))[
            0
        ].tolist() == encode_without_special_tokens(tokenizer, text)


def test_invalid_utf8_is_encoded_as_replacement_characters(tokenizer, encoder):
    # The input is intentionally invalid UTF-8.
    text = b"some new\xff and broken\xc3 pieces"
    ids, _ = encoder.encode(pa.array([text]).view(pa.string()))
    assert ids.tolist() == encode_without_special_tokens(
        tokenizer, text.decode(errors="replace")
    )


@pytest.mark.parametrize(
    ("name", "end_id", "bits"), [(TOKENIZER, 0, 16), ("word_bpe_49k.json", 70_000, 17)]
)
def test_edge_case_documents_round_trip_in_order_with_random_access(
    spark, target, name, end_id, bits
):
    docs = make_edge_case_documents()
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    index_df = write_token_files(
        frame(spark, docs), target, get_tokenizer_path(name), end_id, 700
    )
    rows = read_token_files(spark, target).orderBy("start").collect()
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert to_multiset(actual) == to_multiset(
        (doc_id, [*encode_without_special_tokens(reference_tokenizer, text), end_id])
        for doc_id, text in docs
    )
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([len(ids) for _, ids in actual])[:-1],
    ]

    token_stream = [token_id for _, ids in actual for token_id in ids]
    files = list(Path(target).glob("data/*.tokens"))
    assert index_df.count() > len(files) > 1
    assert sum(file.stat().st_size for file in files) == pytest.approx(
        len(token_stream) * bits / 8, 0.01
    )
    range_rows = read_token_range(spark, target, 101, 2003).orderBy("start").collect()
    assert (
        np.frombuffer(b"".join(row.ids for row in range_rows), "<u4").tolist()
        == token_stream[101:2003]
    )


def test_sample_corpus(spark, small_tables, tokenizer):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_table_rows(small_tables, "documents", "doc_id", "text")
    ):
        ids = np.array([*encode_without_special_tokens(tokenizer, text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert to_multiset(token_ids(spark, small_tables)) == to_multiset(expected)


def test_reader_uses_latest_index_and_detects_truncated_files(spark, target):
    write_token_files(frame(spark, [(1, "first run")]), target, get_tokenizer_path(), 0)
    (file,) = Path(target).glob("data/*.tokens")
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(Exception, match="cut short"):
        read_token_files(spark, target).collect()
    write_token_files(frame(spark, []), target, get_tokenizer_path(), 0)
    assert not read_token_files(spark, target).collect()


def test_writes_documents_in_custom_order(spark, target):
    docs_df = frame(
        spark, [(1, "a", 7), (2, "b", None), (3, "c", 0), (0, "d", 7)], "turn int"
    )
    write_token_files(docs_df, target, get_tokenizer_path(), 0, order_by="turn")
    stored_rows = read_token_files(spark, target).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == [3, 0, 1, 2]


def test_pipeline_imports_without_tokenizers_installed():
    script = "import sys; sys.modules['tokenizers'] = None; import corpus_pipeline"
    subprocess.run(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[2], check=True
    )
