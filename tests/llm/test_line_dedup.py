"""Tests for passage deduplication using content-defined chunking."""

import random
from collections import Counter

from tallyhouse.llm import line_dedup
from tallyhouse.llm.line_dedup import ChunkingConfig, remove_duplicate_chunks
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    DOCS_SCHEMA,
    by_id,
    lines,
    generate_text,
    with_extra_columns,
)

PASSAGE = lines(30, seed=0)


def text(*parts: list[str]) -> str:
    return "\n".join(line for part in parts for line in part)


def chunks(doc_lines: list[str]) -> list[tuple[str, ...]]:
    spans = ChunkingConfig().chunks([line.encode() for line in doc_lines])
    return [tuple(doc_lines[start:end]) for start, end in spans]


def test_line_insertion_shifts_only_nearby_chunk_boundaries():
    original = lines(2000, seed=1)
    before = chunks(original)
    after = chunks(["new", *original[:900], "new", *original[900:]])
    assert len(set(before) - set(after)) < 10 < len(before) / 50
    assert min(map(len, before)) == 2 and set().union(*before) == set(original)


def test_duplicate_thirty_word_lines_are_removed_in_pairs_but_not_singly(frame):
    first_line, second_line, single_line = (
        generate_text(30, seed) for seed in (1, 2, 3)
    )
    bodies = {
        n: [generate_text(n, 10 + n), single_line, generate_text(n, 50 + n)]
        for n in range(1, 30)
    }
    docs_df = frame(
        DOCS_SCHEMA,
        *[
            (n, text(body, [first_line, "", second_line], [f"end {n}"]))
            for n, body in bodies.items()
        ],
    )
    result = by_id(remove_duplicate_chunks(docs_df), "text")
    assert [
        n for n, body in bodies.items() if result[n] != text(body, [f"end {n}"])
    ] == [1]


def test_single_duplicate_line_is_removed_only_above_fifty_words(frame):
    notice = generate_text(50, 1)
    paragraph = generate_text(51, 2)
    bodies = {
        n: [generate_text(9 * n, 10 + n), notice, generate_text(n, 50 + n)]
        for n in range(1, 9)
    }
    docs_df = frame(
        DOCS_SCHEMA,
        *[(n, text(body, [paragraph, f"end {n}"])) for n, body in bodies.items()],
    )
    expected = [(n, text(bodies[n], [f"end {n}"]), 1) for n in range(2, 9)]
    assert_rows_equal(
        remove_duplicate_chunks(docs_df),
        [(1, text(bodies[1], [paragraph, "end 1"]), 0), *expected],
    )


def test_duplicate_passage_is_fully_removed_at_any_offset(frame, either_size):
    unique_lines = {
        doc_id: (lines(doc_id, doc_id), lines(3, 100 + doc_id))
        for doc_id in range(1, 9)
    }
    docs_df = frame(
        DOCS_SCHEMA,
        *[
            (n, text(prefix, PASSAGE, suffix))
            for n, (prefix, suffix) in unique_lines.items()
        ],
    )
    expected = [(n, text(*unique_lines[n]), 30) for n in range(2, 9)]
    assert_rows_equal(
        remove_duplicate_chunks(docs_df),
        [(1, text(unique_lines[1][0], PASSAGE, unique_lines[1][1]), 0), *expected],
    )


def test_removes_all_duplicate_chunks_and_preserves_distinct_lines(frame):
    rng = random.Random(3)
    blocks = [lines(size, size) for size in range(1, 15)]
    corpus = {n: sum(rng.sample(blocks, 3), lines(2, 50 + n)) for n in range(60)}
    result = by_id(
        remove_duplicate_chunks(
            frame(DOCS_SCHEMA, *[(n, text(c)) for n, c in corpus.items()])
        ),
        "text",
    )

    seen = set()
    for doc_id, original in corpus.items():
        line_counts = Counter(result[doc_id].split("\n"))
        duplicate_chunks = [c for c in chunks(original) if c in seen]
        assert not line_counts.keys() & {
            line for chunk in duplicate_chunks for line in chunk
        }
        assert (
            line_counts <= Counter(original) and set(original[:2]) <= line_counts.keys()
        )
        seen.update(chunks(original))
    assert set(text(result.values()).split("\n")) == {
        line for c in corpus.values() for line in c
    }


def test_hash_collisions_do_not_remove_distinct_chunks(frame, monkeypatch):
    monkeypatch.setattr(line_dedup, "_chunk_hash", lambda content: 7)
    docs_df = frame(
        DOCS_SCHEMA,
        (1, text(PASSAGE)),
        (2, text(lines(30, seed=2))),
        (3, text(PASSAGE)),
    )
    assert by_id(remove_duplicate_chunks(docs_df), "removed_lines") == {
        1: 0,
        2: 0,
        3: 30,
    }


def test_edge_case_rows(frame):
    passage_text = text(PASSAGE)
    long_text = text(lines(20_000, seed=4))
    footer = PASSAGE[0] * 9
    rows = [
        (None, passage_text, passage_text, 0),
        (1, passage_text, passage_text, 0),
        (1, passage_text, passage_text, 0),
        (2, passage_text, "", 30),
        (2, "another text\nunder the same id", "another text\nunder the same id", 0),
        (3, None, None, 0),
        (4, "", "", 0),
        (5, "\n\n \n" * 20, "\n\n \n" * 20, 0),
        (6, footer, footer, 0),
        (7, footer, "", 1),
        (8, f"{long_text}\n{passage_text}", long_text, 30),
    ]
    extra_columns = "version", "repeats", "start", "spans", "removed_lines"
    docs_df = with_extra_columns(
        frame(DOCS_SCHEMA, *[row[:2] for row in rows]), *extra_columns
    )
    expected = [
        (doc_id, expected_text, *extra_columns[:-1], n_removed)
        for doc_id, _, expected_text, n_removed in rows
    ]
    assert_rows_equal(remove_duplicate_chunks(docs_df), expected)


def test_removes_duplicate_passage_within_document(frame):
    result_df = remove_duplicate_chunks(
        frame(DOCS_SCHEMA, (1, text(PASSAGE, ["between"], PASSAGE)))
    )
    assert_rows_equal(result_df, [(1, text(PASSAGE, ["between"]), 30)])


def test_empty_input(frame):
    assert_rows_equal(remove_duplicate_chunks(frame(DOCS_SCHEMA)), [])
