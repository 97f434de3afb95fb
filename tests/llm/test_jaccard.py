"""Tests for the grouped prefix-filter Jaccard join against a brute-force all-pairs comparison."""

import itertools
import random
import re
from collections import Counter
from fractions import Fraction

import duckdb
import pytest

from tallyhouse.llm import jaccard, queries, shingles, sql
from tallyhouse.llm.jaccard import (
    drop_near_duplicates,
    find_jaccard_components,
    find_jaccard_pairs,
)
from tallyhouse.llm.tables import scratch
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    DOCS_SCHEMA,
    by_id,
    generate_text,
    with_extra_columns,
    words,
)


def get_shingles(text: str, width: int) -> frozenset:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    return frozenset(zip(*[tokens[n:] for n in range(min(width, len(tokens)))]))


def make_near_duplicates(seed: int) -> list[str]:
    """Generate texts by randomly editing earlier ones, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = [words(length, length) + words(12, seed=0) for length in (0, 5, 20, 40, 70)]
    while len(texts) < 250:
        copy = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(copy))
            copy[pos : pos + rng.randrange(2)] = rng.choices("xyZ", k=rng.randrange(3))
        texts.append(copy)
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize("width, threshold", [(4, 0.85), (2, 0.6)])
def test_pairs_and_components_match_brute_force(frame, monkeypatch, width, threshold):
    monkeypatch.setattr(shingles, "MIN_HOT_DOCUMENTS", 60)
    monkeypatch.setattr(jaccard, "PAIRS_PER_TILE", 200)
    texts = make_near_duplicates(seed=width)
    shingle_sets = [get_shingles(text, width) for text in texts]
    component_ids, expected_pairs, link_counts = (
        list(range(len(shingle_sets))),
        [],
        Counter(),
    )
    for (a, set_a), (b, set_b) in itertools.combinations(enumerate(shingle_sets), 2):
        if (similarity := Fraction(len(set_a & set_b), len(set_a | set_b))) >= Fraction(
            str(threshold)
        ):
            link_counts.update((a, b))
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
            if (shingle_sets.index(set_a), shingle_sets.index(set_b)) == (a, b):
                expected_pairs.append((a, b, float(similarity)))

    docs_df = frame(DOCS_SCHEMA, *enumerate(texts))
    expected = [
        (n, len(s), component_ids[n], shingle_sets.index(s))
        for n, s in enumerate(shingle_sets)
    ]
    assert_rows_equal(find_jaccard_components(docs_df, width, threshold), expected)
    pairs_df, members_df = find_jaccard_pairs(docs_df, width, threshold)
    assert_rows_equal(pairs_df, expected_pairs)
    link_counts_df = jaccard.count_links(pairs_df, members_df).select(
        "doc_id", "n_links"
    )
    assert_rows_equal(
        link_counts_df, [(n, link_counts[n]) for n in range(len(shingle_sets))]
    )


def test_count_links_counts_distinct_ids(frame):
    text = generate_text(60, 1)
    rows = [
        (1, text, 2),
        (1, text, 2),
        (2, text, 2),
        (3, f"{text} more", 2),
        (4, generate_text(60, 2), 0),
    ]
    rows += [(None, text, 0), (5, None, 0), (6, "", 0), (7, "", 0)]
    link_counts_df = jaccard.count_links(
        *find_jaccard_pairs(frame(DOCS_SCHEMA, *[row[:2] for row in rows]))
    )
    assert_rows_equal(
        link_counts_df.select("doc_id", "n_links"),
        [(doc_id, n) for doc_id, _, n in rows],
    )


def test_jaccard_join_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_rows_equal(
            queries.jaccard_join(spark, small_dir),
            connection.sql(sql.JACCARD_JOIN).fetchall(),
        )


def test_large_near_duplicate_cluster_avoids_all_pairs_verification(
    frame, monkeypatch, as_if_large
):
    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    original_verify, pair_counts = jaccard._verify, []
    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    rng = random.Random(1)
    cluster = [words(200, seed=1) for _ in range(1500)]
    for copy in cluster[1:]:
        for _ in range(2):
            copy[rng.randrange(200)] = rng.choice(["the", "of", f"typo{rng.random()}"])
    components_df = find_jaccard_components(
        frame(DOCS_SCHEMA, *enumerate(map(" ".join, cluster))), 4, 0.85
    )
    assert set(by_id(components_df, "component_id").values()) == {0}
    assert sum(pair_counts) < 3 * len(cluster)


@pytest.fixture
def verified(monkeypatch):
    """Record the number of candidate pairs passed to each full shingle-set verification."""

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    original_verify, pair_counts = jaccard._verify, []
    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    return pair_counts


def make_edited_copies(tokens: list[str], count: int, edits: int) -> list[list[str]]:
    """Return copies with typos spaced far enough apart that each edit changes four shingles."""
    rng = random.Random(edits)
    copies = [list(tokens) for _ in range(count)]
    for copy in copies:
        for pos in rng.sample(range(4, 196, 4), edits):
            copy[pos] = f"typo{rng.random()}"
    return copies


def get_component_sizes(frame, texts: list[list[str]]) -> Counter:
    components_df = find_jaccard_components(
        frame(DOCS_SCHEMA, *enumerate(map(" ".join, texts))), 4, 0.85
    )
    return Counter(by_id(components_df, "component_id").values())


def test_copy_with_boilerplate_does_not_replace_original_as_pivot(frame, verified):
    # The original and its longer copy have 208 and 224 shingles, so both qualify for the same pivot.
    original = words(211, seed=1)
    boilerplate = words(16, seed=2)
    cluster = [
        original,
        original + boilerplate,
        *make_edited_copies(original, 400, edits=3),
    ]
    unrelated_texts = [words(40, seed) + boilerplate for seed in range(10, 610)]
    assert get_component_sizes(frame, cluster + unrelated_texts).most_common(1) == [
        (0, len(cluster))
    ]
    assert len(cluster) - 10 < verified[0] <= sum(verified) < 2 * len(cluster)


def test_cluster_similar_to_larger_cluster_gets_separate_pivot(frame, verified):
    body = words(200, seed=1)
    footers = [words(40, seed) for seed in (2, 3)]
    texts = [
        [f"page{n}", *body, *footer]
        for footer, count in zip(footers, (400, 300))
        for n in range(count * 10, count * 11)
    ]
    unrelated_texts = [
        words(40, seed) + footers[0] + footers[1] for seed in range(10, 510)
    ]
    assert get_component_sizes(frame, texts + unrelated_texts).most_common(2) == [
        (0, 400),
        (400, 300),
    ]
    assert sum(verified) < 3 * len(texts)


def test_sets_differing_only_in_suffix_avoid_all_pairs_verification(frame, verified):
    passages = [words(40, seed) for seed in range(2, 12)]
    texts = [
        [
            *words(20, seed=100 + n % 8),
            *[word for p in combination for word in [*p, "a", "b", "c"]],
        ]
        for n, combination in enumerate(itertools.combinations(passages, 5))
    ]
    assert len(get_component_sizes(frame, texts)) == len(texts)
    assert sum(verified) < 3 * len(texts)


def test_sets_with_only_exact_duplicates_are_excluded_from_join(spark, frame):
    isolated_text = generate_text(60, 1)
    text = generate_text(60, 2)
    docs_df = frame(
        DOCS_SCHEMA,
        (1, isolated_text),
        (1, isolated_text),
        (2, isolated_text),
        (3, text),
        (4, text),
        (5, f"{text} too"),
    )
    with scratch(spark, "sets") as materialize:
        _, shingle_sets_df = shingles.build_shingle_sets(
            docs_df, 4, Fraction(17, 20), materialize
        )
        assert_rows_equal(shingle_sets_df.select("id"), [(3,), (5,)])


def test_edge_case_rows_and_pairs_at_threshold(frame):
    base_tokens = words(23, seed=7)
    long_tokens = words(100_000, seed=8)
    rows = [
        (1, " ".join(base_tokens), 20, 1),
        (2, "\t\r\n".join(base_tokens[:20]), 17, 1),
        (3, " ".join(base_tokens[4:]), 16, 3),
        (4, None, 0, 4),
        (5, "", 0, 5),
        (6, " \n", 0, 6),
        (7, "Très  COURT", 1, 7),
        (8, "très court", 1, 7),
        (8, "très court", 1, 7),
        (9, "TRÈS court", 1, 9),
        (None, "très court", 1, None),
        (10, "très court", 1, 10),
        (10, "one id, two texts", 1, 10),
        (11, " ".join(long_tokens), 99_997, -(2**62)),
        (-(2**62), " ".join(long_tokens[5000:]), 94_997, -(2**62)),
    ]
    docs_df = with_extra_columns(
        frame(DOCS_SCHEMA, *[row[:2] for row in rows]),
        "id",
        "size",
        "group",
        "component_id",
    )
    result_df = find_jaccard_components(docs_df, width=4, threshold=0.85).drop(
        "class_id"
    )
    assert_rows_equal(result_df, [(doc_id, *expected) for doc_id, _, *expected in rows])


def test_drop_near_duplicates_keeps_one_document_per_component(frame):
    text = generate_text(100, 1)
    docs_df = frame(
        "text string, doc_id int",
        (text, 5),
        (text + " more", 3),
        (generate_text(100, 2), 9),
        (text, None),
    )
    deduplicated_df = drop_near_duplicates(with_extra_columns(docs_df, "unwanted"))
    assert deduplicated_df.columns == ["text", "doc_id", "unwanted"]
    assert_rows_equal(
        deduplicated_df.drop("text"), [(n, "unwanted") for n in (3, 9, None)]
    )


def test_empty_input(frame):
    assert_rows_equal(find_jaccard_components(frame(DOCS_SCHEMA)), [])
