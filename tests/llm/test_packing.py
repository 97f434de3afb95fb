"""Tests for tokenization and packing against the reference tokenizer and a naive best-fit packer."""

import json
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import queries, tokenizing
from tallyhouse.llm.packing import assemble_sequences, pack_pieces, plan_best_fit
from tallyhouse.llm.tables import read_table
from tallyhouse.llm.tokenizing import tokenize_pieces, resolve_tokenizer_path
from tests.compare import assert_rows_equal, sorted_rows
from tests.llm.corpus import DOCS_SCHEMA, by_id, generate_text, with_extra_columns

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"
TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\xa0",
    " ",
    "\x85",
    "'s",
    "'",
    "the",
    "é",
    "茶",
    "12",
    ".",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILENAME))


@pytest.fixture(scope="module")
def encoder():
    tokenizer_json = Path(resolve_tokenizer_path(queries.TOKENIZER_FILENAME)).read_text(
        encoding="utf-8"
    )
    ranks = tokenizing._extract_bpe_ranks(tokenizer_json)
    assert ranks is not None
    return tokenizing.Encoder(tokenizer_json, ranks)


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def get_best_fit_sequence_lengths(lengths, capacity):
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        best_fit_length = max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        )
        if best_fit_length:
            sequence_lengths.remove(best_fit_length)
        sequence_lengths.append(best_fit_length + length)
    return sorted(sequence_lengths)


def get_sequence_lengths(placements):
    """Return the sorted sequence lengths, asserting that sequence IDs and offsets are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@settings(deadline=None, database=None, max_examples=300)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
def test_encoder_matches_reference_tokenizer(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [list(token_ids) for token_ids in np.split(ids, offsets[1:-1])] == [
        get_token_ids(tokenizer, t) for t in texts
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_plan_matches_naive_best_fit(histogram):
    placements = [
        (
            run.first_sequence + n // run.per_sequence,
            run.offset + n % run.per_sequence * run.length,
            run.length,
        )
        for run in plan_best_fit(histogram, 24)
        for n in range(run.sequences * run.per_sequence)
    ]
    assert Counter(length for *_, length in placements) == histogram
    assert get_sequence_lengths(placements) == get_best_fit_sequence_lengths(
        Counter(histogram).elements(), 24
    )


def test_packing_with_skewed_lengths_matches_naive_best_fit(frame, either_size):
    rng = random.Random(0)
    lengths = [rng.choice([7, rng.randint(1, 64)]) for _ in range(1500)]
    packed_df = pack_pieces(
        frame(PIECE_SCHEMA, *[(n // 2, 0, length) for n, length in enumerate(lengths)]),
        64,
    )
    placements = sorted_rows(packed_df.select("sequence_id", "offset", "length"))
    assert get_sequence_lengths(placements) == get_best_fit_sequence_lengths(
        lengths, 64
    )


def test_packing_preserves_all_tokens_and_matches_naive_best_fit(
    spark, small_dir, tokenizer
):
    expected = []
    for doc_id, text in by_id(
        read_table(spark, small_dir, "documents"), "text"
    ).items():
        ids = np.array([*get_token_ids(tokenizer, text), 0], "<u4")
        boundaries = [0, *range(len(ids), 0, -2048)[::-1]]
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    rows = sorted_rows(queries.best_fit_packing(spark, small_dir))
    assert [row[:5] for row in rows] == sorted(expected)
    lengths = [row[3] for row in rows]
    assert get_sequence_lengths(
        (*row[5:], row[3]) for row in rows
    ) == get_best_fit_sequence_lengths(lengths, 2048)


def test_edge_case_rows_round_trip_through_packed_sequences(frame, tokenizer):
    text_at_capacity = " the" * 63
    long_text = f"{generate_text(30_000, 1)} {'x' * 200_000}{' ' * 200_000}end"
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, text_at_capacity),
        (5, long_text),
    ]
    docs_df = with_extra_columns(frame(DOCS_SCHEMA, *rows), "ids", "length", "piece")
    pieces_df = tokenize_pieces(
        docs_df,
        resolve_tokenizer_path(queries.TOKENIZER_FILENAME),
        capacity=64,
        end_id=9,
    )
    packed_df = pack_pieces(
        with_extra_columns(pieces_df, "offset", "row", "salt", "slot", "count"), 64
    ).checkpoint()
    sequences = by_id(assemble_sequences(packed_df), "ids")
    assert max(map(len, sequences.values())) == 4 * 64

    actual = defaultdict(list)
    expected = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        actual[row.doc_id] += np.frombuffer(
            sequences[row.sequence_id], "<u4", row.length, 4 * row.offset
        ).tolist()
        assert (row.length == 64 or row.piece == 0) and row.salt == "salt"
    for doc_id, text in rows:
        expected[doc_id] += [*get_token_ids(tokenizer, text), 9]
    assert actual == expected


def test_custom_tokenizer_config_is_respected(frame, tmp_path):
    config = json.loads(
        Path(resolve_tokenizer_path(queries.TOKENIZER_FILENAME)).read_text(
            encoding="utf-8"
        )
    )
    (tmp_path / "lower.json").write_text(
        json.dumps(config | {"normalizer": {"type": "Lowercase"}})
    )
    (piece,) = tokenize_pieces(
        frame(DOCS_SCHEMA, (1, "LOUD Words")), f"{tmp_path}/lower.json", 64, 0
    ).collect()
    lowercase_tokenizer = Tokenizer.from_file(f"{tmp_path}/lower.json")
    assert np.frombuffer(piece.ids, "<u4").tolist() == [
        *get_token_ids(lowercase_tokenizer, "loud words"),
        0,
    ]


@pytest.mark.parametrize("length", [None, 0, 65])
def test_invalid_piece_length_raises(frame, length):
    with pytest.raises(ValueError, match="length"):
        pack_pieces(frame(PIECE_SCHEMA, (1, 0, length)), 64)


def test_empty_input(frame):
    assert_rows_equal(pack_pieces(queries.training_pieces(frame(DOCS_SCHEMA))), [])
