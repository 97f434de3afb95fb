"""Tests for LSH forest nearest-neighbour search against a brute-force baseline."""

import math

import numpy as np
import pytest

from tallyhouse.llm import neighbours, queries
from tallyhouse.llm.neighbours import build_forest, find_nearest_neighbours
from tallyhouse.llm.tables import read_table
from tests.compare import assert_rows_equal, sorted_rows
from tests.llm.corpus import with_extra_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def compute_recall(neighbour_rows: list[tuple], matrix: np.ndarray, k: int) -> float:
    """Return recall@k over every 20th vector, also validating scores, ranks and sort order."""
    matrix, hits = matrix.astype(np.float64), []
    for query_id in range(0, len(matrix), 20):
        scores = matrix @ matrix[query_id]
        scores[query_id] = -math.inf
        _, ranks, ids, actual_scores = zip(
            *[row for row in neighbour_rows if row[0] == query_id]
        )
        assert ranks == tuple(range(1, k + 1))
        assert (
            list(actual_scores)
            == sorted(actual_scores, reverse=True)
            == pytest.approx(scores[list(ids)])
        )
        hits += [true_id in ids for true_id in np.argsort(-scores)[:k]]
    return float(np.mean(hits))


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 32))[rng.integers(40, size=count)]
    points += 0.2 * rng.normal(size=points.shape)
    return (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)


def test_recall_on_embeddings_table(spark, data_dir):
    vectors = (
        read_table(spark, data_dir, "embeddings")
        .orderBy("vec_id")
        .toArrow()["embedding"]
    )
    neighbour_rows = sorted_rows(queries.nearest_neighbours(spark, data_dir))
    assert compute_recall(neighbour_rows, np.array(vectors.to_pylist()), k=20) >= 0.95


def test_recall_across_shards_and_blocks_with_unequal_norms(frame, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 40)
    matrix = make_clustered_vectors(3000) * np.random.default_rng(2).lognormal(
        size=(3000, 1)
    ).astype(np.float32)
    vectors_df = frame(VECTOR_SCHEMA, *enumerate(matrix.tolist()))
    neighbours_df = find_nearest_neighbours(
        build_forest(vectors_df, shard_size=700),
        vectors_df.filter("vec_id % 20 = 0"),
        10,
    )
    assert compute_recall(sorted_rows(neighbours_df), matrix, k=10) >= 0.95


def test_measure_recall_matches_brute_force(frame):
    matrix = np.random.default_rng(3).normal(size=(3000, 32)).astype(np.float32)
    vectors_df = frame(VECTOR_SCHEMA, *enumerate(matrix.tolist()))
    forest = build_forest(vectors_df)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    expected = compute_recall(
        sorted_rows(find_nearest_neighbours(forest, queries_df, 5, recall=0.3)),
        matrix,
        k=5,
    )
    assert 0.3 <= expected < 0.9
    assert neighbours.measure_recall(
        forest, queries_df, 5, recall=0.3
    ) == pytest.approx(expected)
    assert neighbours.measure_recall(forest, frame(VECTOR_SCHEMA), 5) == 1


def test_search_scans_few_candidates_for_clustered_vectors(frame):
    matrix = make_clustered_vectors(4000)
    forest = build_forest(frame(VECTOR_SCHEMA, *enumerate(matrix.tolist())))
    shard = neighbours._Shard(forest.rows.toArrow().to_struct_array()[0], forest.trees)
    (signatures,) = neighbours._compute_lsh_signatures(
        shard.matrix[:1], np.zeros(1), forest.trees, forest.seed
    )
    visited = shard.ids == 0
    top_k = shard._ascend(
        visited, matrix[0], shard.roots + signatures, k=10, recall=0.99
    )
    assert set(top_k) >= set(np.argsort(-(matrix @ matrix[0]))[1:11])
    assert visited.mean() < 0.05


def test_ranking_uses_double_precision_scores(frame):
    vectors_df = frame(
        VECTOR_SCHEMA, (0, [1.0, 1.0]), *[(n, [1.0, n * 1e-12]) for n in range(1, 50)]
    )
    neighbours_df = find_nearest_neighbours(
        build_forest(vectors_df), vectors_df.filter("vec_id = 0"), 2
    )
    assert_rows_equal(neighbours_df.drop("score"), [(0, 1, 49), (0, 2, 48)])


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(frame):
    vectors_df = frame(VECTOR_SCHEMA, *[(n, [0.6, 0.8]) for n in range(500)])
    neighbours_df = find_nearest_neighbours(
        build_forest(vectors_df, shard_size=100), vectors_df.filter("vec_id = 1"), 3
    )
    assert_rows_equal(neighbours_df.drop("score"), [(1, 1, 0), (1, 2, 2), (1, 3, 3)])


def test_edge_case_rows(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [(1, [1.0, 0.0]), (2, [-3.0, 1.0]), (2, [-3.0, 1.0]), (3, [2.0, 2.0])]
    edge_case_rows = [
        (None, [1.0, 1.0]),
        (4, [1.0]),
        (5, [0.5] * 2000),
        (6, [2.0] * 2000),
    ]
    vectors_df = frame(
        VECTOR_SCHEMA, *valid_rows, *edge_case_rows, *enumerate(invalid_vectors, 10)
    )
    vectors_df = with_extra_columns(
        vectors_df, "size", "part", "score", "rank", "query_id"
    )
    expected = [(1, 1, 3, 2.0), (1, 2, 2, -3.0), (2, 1, 1, -3.0), (2, 2, 3, -4.0)]
    expected += [(3, 1, 1, 2.0), (3, 2, 2, -4.0), (5, 1, 6, 2000.0), (6, 1, 5, 2000.0)]
    assert_rows_equal(
        find_nearest_neighbours(build_forest(vectors_df), vectors_df, 20), expected
    )


def test_empty_input(frame):
    assert_rows_equal(
        find_nearest_neighbours(
            build_forest(frame(VECTOR_SCHEMA)), frame(VECTOR_SCHEMA), 20
        ),
        [],
    )
