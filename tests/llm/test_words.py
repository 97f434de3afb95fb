"""Tests for vectorised tokenization and hashing against a pure Python reference."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.arrays import (
    sum_lists,
    pack_lists,
    slice_text_batches,
    unpack_lists,
)
from tallyhouse.llm.words import tokenize_normalized, shingle_sets, tokenize_whitespace

TEXT_FRAGMENTS = [
    " ",
    "\n",
    "\t",
    "\x1c",
    "\xa0",
    "\0",
    "a",
    "b",
    "é",
    "😀",
    "abcdefgh",
    "x" * 63,
]
TEXT_BATCH_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    max_size=5,
)


@settings(deadline=None, database=None)
@given(TEXT_BATCH_STRATEGY, st.integers(1, 5))
def test_hashed_shingle_overlap_matches_exact_overlap(texts, shingle_size):
    hashes, offsets = shingle_sets(
        tokenize_whitespace(pa.array(texts, pa.string())), shingle_size
    )
    hashed_shingles = [
        set(hashes[start:end]) for start, end in zip(offsets, offsets[1:])
    ]
    token_lists = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    exact_shingles = [
        set(zip(*[tokens[n:] for n in range(min(shingle_size, len(tokens)))]))
        for tokens in token_lists
    ]
    assert [len(a & b) for a in hashed_shingles for b in hashed_shingles] == [
        len(a & b) for a in exact_shingles for b in exact_shingles
    ]


def test_tokenize_normalized_ignores_case_and_punctuation():
    tokens = tokenize_normalized(
        pa.array(["Ça VA—très “bien”,\xa0n°1?", "ça va très bien n 1"])
    )
    assert list(tokens.offsets) == [0, 6, 12]
    assert list(tokens.hashes[:6]) == list(tokens.hashes[6:])


def test_slice_text_batches_splits_on_row_boundaries():
    batch = pa.record_batch({"text": ["abc", None, "x" * 50, "", "de", "f"]})
    slices = [
        chunk["text"].to_pylist()
        for chunk in slice_text_batches([batch, batch.slice(0, 0)], 4)
    ]
    assert slices == [["abc", None, "x" * 50], ["", "de", "f"]]


def test_unpack_lists_handles_sliced_arrays():
    values, offsets = unpack_lists(
        pack_lists(np.arange(6), np.array([0, 2, 2, 6])).slice(1), np.int64
    )
    assert (list(values), list(offsets)) == ([2, 3, 4, 5], [0, 0, 4])
    assert list(sum_lists(values, offsets)) == [0, 14]
