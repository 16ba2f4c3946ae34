"""Test vectorized word splitting and shingling against a pure Python reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from patentloom.llm.texts import row_slices, shingle_sets, to_texts, words_of
from tests.llm.corpora import shingles

WORDS = [
    "a",
    "A",
    "b",
    "é",
    "É",
    "\x00",
    "longer-than-8",
    "longer-than-9",
    "x" * 40,
    " ",
]
TEXT_STRATEGY = st.none() | st.lists(
    st.sampled_from([*WORDS, " ", " ", " ", "\n", "\x0b"])
).map("".join)


@settings(deadline=None, database=None)
@given(st.lists(TEXT_STRATEGY, max_size=6), st.integers(1, 5))
def test_hashed_shingle_sets_match_reference_sizes_and_overlaps(texts, width):
    hashes, offsets = shingle_sets(
        words_of(to_texts(pa.array(texts, pa.string()))), width
    )
    actual = [
        set(hashes[start:end].tolist()) for start, end in zip(offsets, offsets[1:])
    ]
    expected = [shingles(text, width) for text in texts]
    assert np.diff(offsets).tolist() == [len(shingle_set) for shingle_set in expected]
    overlaps = [len(a & b) for a in actual for b in actual]
    assert overlaps == [len(a & b) for a in expected for b in expected]


def test_row_slices_preserve_row_boundaries_and_order():
    texts = ["abc", None, "", "d" * 50, "ef", "gh", "ijklm"]
    batch = pa.record_batch({"text": ["skipped", *texts]}).slice(1)
    slices = list(row_slices([batch], size=5))
    assert [text for rows, _ in slices for text in rows["text"].to_pylist()] == texts
    assert [slice_texts.data.tobytes() for _, slice_texts in slices] == [
        b"abc",
        b"d" * 50,
        b"efgh",
        b"ijklm",
    ]
