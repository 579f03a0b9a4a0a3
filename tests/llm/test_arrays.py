"""Test the array helpers against pure Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dockflow.llm.arrays import (
    split_batches_by_size,
    from_fixed_width,
    from_varints,
    lengths_to_offsets,
    stable_argsort,
    to_fixed_width,
    to_varints,
)
from dockflow.llm.words import to_lowercase, split_words

hypothesis_settings = settings(deadline=None, database=None)
uint64_strategy = (
    st.integers(0, 2**64 - 1) | st.integers(2**63, 2**63 + 40) | st.integers(0, 300)
)


@hypothesis_settings
@given(st.lists(uint64_strategy))
def test_stable_argsort_matches_python_sort(values):
    expected = sorted(range(len(values)), key=values.__getitem__)
    assert stable_argsort(np.array(values, np.uint64)).tolist() == expected


@hypothesis_settings
@given(st.lists(st.lists(uint64_strategy)))
def test_varints_round_trip(rows):
    values = np.array(sum(rows, []), np.uint64)
    offsets = lengths_to_offsets([len(row) for row in rows])
    decoded, decoded_offsets = from_varints(to_varints(values, offsets))
    assert (decoded.tolist(), decoded_offsets.tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )


@hypothesis_settings
@given(st.lists(st.lists(st.lists(uint64_strategy))))
def test_from_fixed_width_decodes_mixed_widths(chunks):
    packed = [
        to_fixed_width(
            np.array(sum(rows, []), np.uint64), lengths_to_offsets(list(map(len, rows)))
        )
        for rows in chunks
    ]
    values, offsets = from_fixed_width(pa.chunked_array(packed, pa.binary()))
    assert [values[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == sum(
        chunks, []
    )


@hypothesis_settings
@given(st.lists(st.text("ab\x00é \n\v ", max_size=40)))
def test_word_hashes_match_iff_words_match(texts):
    expected = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    words = split_words(pa.array(["skipped", *texts])[1:])
    assert words.counts.tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes().tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_to_lowercase_handles_invalid_utf8():
    # The second value is intentionally invalid UTF-8.
    texts = pa.array(["É".encode(), b"A\xc3"]).view(pa.string())
    assert to_lowercase(texts).to_pylist() == ["é", "a\N{REPLACEMENT CHARACTER}"]


def test_split_batches_limits_size_and_preserves_rows():
    texts = ["x" * size for size in (0, 500, 10, 10, 5000, 0, 0, 900, 900)] + [""] * 50
    source = [
        pa.record_batch({"text": texts[i : i + 4]}) for i in range(0, len(texts), 4)
    ]
    batches = [
        batch["text"].to_pylist() for batch in split_batches_by_size(source, 1000)
    ]
    assert sum(batches, []) == texts
    assert all(
        sum(map(len, batch[:-1])) < 1000 and len(batch) <= 16 for batch in batches
    )
