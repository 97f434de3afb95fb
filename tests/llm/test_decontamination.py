"""Tests for benchmark contamination detection using greedy string tiling."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.arrays import mix64
from tallyhouse.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from tallyhouse.llm.tiling import find_greedy_tiles
from tests.compare import assert_rows_equal
from tests.llm.corpus import DOCS_SCHEMA, generate_text, with_extra_columns, words

ITEM_SCHEMA = "item_id bigint, text string"
ITEM_WORDS = words(40, seed=0)
TOKEN_RUNS_STRATEGY = st.lists(
    st.sampled_from([[0], [1], [2], [0] * 7, [0, 1, 2, 1] * 5]), max_size=10
)


def tiles_by_brute_force(
    pattern: list, text: list, min_match: int
) -> list[tuple[int, int, int]]:
    pattern = [*pattern, "end of pattern"]
    text = [*text, "end of text"]
    tiles = []
    while True:
        longest_match = (0, 0, 0)
        for p in range(len(pattern)):
            for t in range(len(text)):
                length = 0
                while pattern[p + length] == text[t + length]:
                    length += 1
                longest_match = (
                    (p, t, length) if length > longest_match[2] else longest_match
                )
        p, t, length = longest_match
        if length < min_match:
            return tiles
        pattern[p : p + length], text[t : t + length] = ["marked"] * length, [
            "taken"
        ] * length
        tiles.append(longest_match)


@settings(deadline=None, database=None, max_examples=200)
@given(TOKEN_RUNS_STRATEGY, TOKEN_RUNS_STRATEGY, st.integers(1, 6))
def test_tiling_matches_brute_force(pattern, text, min_match):
    pattern, text = sum(pattern, []), sum(text, [])
    token_hashes = [mix64(np.array(tokens, np.int64) + 1) for tokens in (pattern, text)]
    assert find_greedy_tiles(*token_hashes, min_match) == tiles_by_brute_force(
        pattern, text, min_match
    )


def test_detects_reordered_and_reformatted_passages(frame):
    passages = [" ".join(ITEM_WORDS[start : start + 10]) for start in (30, 10, 20, 0)]
    docs_df = frame(
        DOCS_SCHEMA,
        (1, f"{generate_text(7, 1)} “{', '.join(ITEM_WORDS).upper()}”."),
        (2, " meanwhile ".join(passages)),
        (3, " ".join(ITEM_WORDS[:20])),
        (4, " ".join(ITEM_WORDS[:19] * 3)),
        (5, " ".join(random.Random(0).sample(ITEM_WORDS, 40))),
    )
    matches_df = find_contamination(
        docs_df, frame(ITEM_SCHEMA, (9, " ".join(ITEM_WORDS)))
    )
    assert_rows_equal(matches_df.drop("tiles"), [(1, 9, 1.0), (2, 9, 1.0), (3, 9, 0.5)])
    assert_rows_equal(
        matches_df.filter("doc_id = 1").selectExpr("inline(tiles)"), [(0, 7, 40)]
    )


@pytest.mark.parametrize("index_bytes", [200, 1 << 20])
def test_seed_join_has_no_false_negatives(frame, index_bytes):
    rng = random.Random(1)
    items, docs = (
        [rng.choices("abcd", k=k) for _ in range(n)] for k, n in ((12, 15), (40, 30))
    )
    coverage_by_pair = {
        (doc_id, item_id): sum(tile[2] for tile in tiles_by_brute_force(item, doc, 4))
        / 12
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
    }
    matches_df = find_contamination(
        frame(DOCS_SCHEMA, *enumerate(map(" ".join, docs))),
        frame(ITEM_SCHEMA, *enumerate(map(" ".join, items))),
        min_match=4,
        index_bytes=index_bytes,
    )
    expected = [
        (*pair, coverage)
        for pair, coverage in coverage_by_pair.items()
        if coverage >= 0.5
    ]
    assert 20 < len(expected) < 400
    assert_rows_equal(matches_df.drop("tiles"), expected)


def test_handles_edge_case_rows(frame):
    item = " ".join(ITEM_WORDS)
    items_df = frame(
        ITEM_SCHEMA, (8, item), (8, item), (7, item), (1, None), (2, ""), (None, "the")
    )
    contaminated = [
        (None, item),
        (1, item),
        (1, item),
        (2, f"{generate_text(200_000, 5)} {item}"),
    ]
    clean = [(3, None), (4, ""), (5, "the"), (5, "the")]
    extra_cols = "item_id", "coverage", "found", "unwanted"
    docs_df = with_extra_columns(frame(DOCS_SCHEMA, *contaminated, *clean), *extra_cols)
    items_df = with_extra_columns(items_df, "doc_id")
    expected = [(doc_id, True, 2, 7, 1.0) for doc_id, _ in contaminated] + [
        (doc_id, False, 0, None, None) for doc_id, _ in clean
    ]
    assert_rows_equal(flag_contaminated(docs_df, items_df), expected)
    assert_rows_equal(
        drop_contaminated(docs_df, items_df), [(*row, *extra_cols) for row in clean]
    )


def test_handles_empty_inputs(frame):
    assert_rows_equal(
        flag_contaminated(
            frame(DOCS_SCHEMA), frame(ITEM_SCHEMA, (1, generate_text(9, 1)))
        ),
        [],
    )
    assert_rows_equal(
        drop_contaminated(
            frame(DOCS_SCHEMA, (1, generate_text(9, 1))), frame(ITEM_SCHEMA)
        ),
        [(1, generate_text(9, 1))],
    )
