"""Approximate nearest neighbour search by inner product, using an LSH forest.

Each tree is a sorted array of the vectors' random-hyperplane signatures. A query descends to its
longest matching prefix, then ascends all trees synchronously, so the most likely candidates are
visited first (Bawa, Condie and Ganesan, WWW 2005). The search stops once a vector as close as the
current k-th neighbour would have been visited with the target probability
(Aumüller et al., ESA 2019). The recall guarantee therefore holds on any data, and clustered data is
cheap to search.

Vectors are hash-partitioned by id into shards with one forest each, so duplicate vectors don't
cause skew. Queries are sent to every shard in blocks, and the per-shard top-k results are merged.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import concat_ranges

TREES = 64
HASH_BITS = 32
RECALL = 0.95
VECTORS_PER_SHARD = 16_384
QUERIES_PER_BLOCK = 1024
# A search starts at the depth where all trees combined yield this many candidates per neighbour.
OPENING_CANDIDATES = 16


class LshForest(NamedTuple):
    """An LSH index: one row per shard and vector dimension, plus the query hashing parameters."""

    rows: DataFrame
    shards: int
    trees: int
    seed: int


def build_forest(
    vectors: DataFrame,
    num_trees: int = TREES,
    shard_size: int = VECTORS_PER_SHARD,
    seed: int = 0,
) -> LshForest:
    """Build an LSH forest from the rows with a valid ``vec_id`` and ``embedding``.

    Rows with a null id are skipped, as are vectors that are null, empty, all zero or have a null or
    non-finite component. Other columns are not read.
    """

    def build_shard(key: tuple, table: pa.Table) -> pa.Table:
        ids, matrix = _as_arrays(table)
        # An extra coordinate maps all vectors onto a sphere, where maximizing the inner product
        # with a query is equivalent to minimizing the angle (Neyshabur and Srebro, ICML 2015).
        sq_norms = np.einsum("ij,ij->i", matrix, matrix)
        signatures = _compute_lsh_signatures(
            matrix, np.sqrt(sq_norms.max() - sq_norms), num_trees, seed
        ).T
        order = np.argsort(signatures, axis=1).astype(np.uint32)
        signatures = np.take_along_axis(signatures, order, axis=1)
        return _pack_row(key, ids=ids, matrix=matrix, strings=signatures, leaves=order)

    grouped, num_shards = _partition_vectors(vectors, shard_size)
    schema = (
        "size int, part int, ids binary, matrix binary, strings binary, leaves binary"
    )
    return LshForest(
        grouped.applyInArrow(build_shard, schema), num_shards, num_trees, seed
    )


def find_nearest_neighbours(
    forest: LshForest, queries: DataFrame, k: int, recall: float = RECALL
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision inner product of the original vectors, and ties go to the
    lower id. Each true neighbour is found with probability at least ``recall``. A query is compared
    with vectors of the same dimension, excluding those with its own id; if there are fewer than
    ``k``, all are returned. Invalid queries are skipped as in ``build_forest``. Duplicate rows
    count once; distinct vectors that share an id are ranked separately.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1")
    num_trees, seed = forest.trees, forest.seed

    def build_query_block(key: tuple, table: pa.Table) -> pa.Table:
        ids, matrix = _as_arrays(table)
        signatures = _compute_lsh_signatures(
            matrix, np.zeros(len(ids)), num_trees, seed
        )
        return _pack_row(key, query_ids=ids, queries=matrix, query_strings=signatures)

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield _Shard(row, num_trees).search_block(row, k, recall)

    schema = (
        "size int, part int, query_ids binary, queries binary, query_strings binary"
    )
    blocks = _partition_vectors(queries, QUERIES_PER_BLOCK)[0].applyInArrow(
        build_query_block, schema
    )
    replicated_blocks = blocks.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(forest.shards - 1)))
    )
    candidates = forest.rows.hint("merge").join(replicated_blocks, ["size", "part"])
    candidates = candidates.mapInArrow(
        search_shards, "query_id bigint, vec_id bigint, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def measure_recall(
    forest: LshForest, queries: DataFrame, k: int, recall: float = RECALL
) -> float:
    """Return the fraction of the queries' true neighbours that are found, or 1 if there are none.

    The ground truth comes from an exhaustive search, which scores every vector for every query.
    """
    approximate, exact = (
        find_nearest_neighbours(forest, queries, k, target)
        .select("query_id", "vec_id")
        .distinct()
        for target in (recall, 1)
    )
    joined = exact.join(
        approximate.withColumn("hit", F.lit(True)), ["query_id", "vec_id"], "left"
    )
    hits, total = joined.agg(F.count("hit"), F.count("*")).first()
    return hits / total if total else 1.0


class _Shard:
    """A shard's vectors, with its trees stored as one sorted array of (tree, signature) keys."""

    def __init__(self, row: pa.StructScalar, num_trees: int):
        self.ids = _unpack_field(row, "ids", np.int64)
        self.matrix = _unpack_field(row, "matrix", np.float64).reshape(
            len(self.ids), -1
        )
        # Candidates are prefiltered in single precision. Cosines that differ by less than
        # ``rounding`` may be misordered, so all candidates within that margin are rescored exactly.
        self.scaled = (self.matrix / np.linalg.norm(self.matrix, axis=1).max()).astype(
            np.float32
        )
        self.rounding = 2 * (self.matrix.shape[1] + 2) * np.finfo(np.float32).eps
        self.roots = np.arange(num_trees) << HASH_BITS
        signatures = _unpack_field(row, "strings", np.uint32).reshape(num_trees, -1)
        self.keys = (self.roots[:, None] + signatures).ravel()
        self.leaves = _unpack_field(row, "leaves", np.uint32)

    def search_block(
        self, row: pa.StructScalar, k: int, recall: float
    ) -> pa.RecordBatch:
        ids = _unpack_field(row, "query_ids", np.int64)
        queries = _unpack_field(row, "queries", np.float64).reshape(len(ids), -1)
        signatures = _unpack_field(row, "query_strings", np.uint32).reshape(
            len(ids), -1
        )
        results = [
            self.search(*query, k, recall) for query in zip(ids, queries, signatures)
        ]
        top_rows, scores = zip(*results)
        return pa.record_batch(
            {
                "query_id": np.repeat(ids, [len(rows) for rows in top_rows]),
                "vec_id": self.ids[np.concatenate(top_rows)],
                "score": np.concatenate(scores),
            }
        )

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        strings: np.ndarray,
        k: int,
        recall: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and scores of the top ``k`` candidates."""
        unit_query = (query / math.sqrt(query @ query)).astype(np.float32)
        rows = self._ascend(
            self.ids == query_id, unit_query, self.roots + strings, k, recall
        )
        scores = np.einsum("ij,j->i", self.matrix[rows], query)
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return rows[order], scores[order]

    def _ascend(
        self,
        visited: np.ndarray,
        unit_query: np.ndarray,
        keys: np.ndarray,
        k: int,
        recall: float,
    ) -> np.ndarray:
        """Ascend the trees, updating ``visited`` in place, and return the top-k candidate rows."""
        depth = self._descend(keys, OPENING_CANDIDATES * k)
        low = high = np.searchsorted(self.keys, keys)
        rows = np.zeros(0, np.int64)
        cosines = np.zeros(0, np.float32)
        threshold = -1.0
        while True:
            new_low, new_high = self._subtrees(keys, depth)
            lengths = np.concatenate([low - new_low, new_high - high])
            prev_visited = visited.copy()
            visited[
                self.leaves[concat_ranges(np.concatenate([new_low, high]), lengths)]
            ] = True
            low = new_low
            high = new_high
            new_rows = np.flatnonzero(visited ^ prev_visited)
            rows = np.concatenate([rows, new_rows])
            cosines = np.concatenate(
                [cosines, self.scaled.take(new_rows, axis=0) @ unit_query]
            )
            if len(rows) >= k:
                threshold = np.partition(cosines, -k)[-k] - self.rounding
                rows = rows[cosines >= threshold]
                cosines = cosines[cosines >= threshold]
            target_depth = self._needed_depth(threshold, recall)
            if depth <= target_depth:
                return rows
            # Finding closer vectors will increase the target depth, so only ascend halfway to it.
            depth = (depth + target_depth) // 2

    def _subtrees(self, keys: np.ndarray, depth: int) -> np.ndarray:
        """Return each tree's index range of signatures matching its key's first ``depth`` bits."""
        width = 1 << HASH_BITS - depth
        lower_bounds = keys & -width
        return np.searchsorted(self.keys, [lower_bounds, lower_bounds + width])

    def _descend(self, keys: np.ndarray, min_candidates: int) -> int:
        """Return the longest prefix length with at least ``min_candidates`` matches across trees."""
        low, high = 0, HASH_BITS
        while low < high:
            mid = (low + high + 1) // 2
            starts, ends = self._subtrees(keys, mid)
            low, high = (
                (mid, high)
                if (ends - starts).sum() >= min_candidates
                else (low, mid - 1)
            )
        return low

    def _needed_depth(self, cosine: float, recall: float) -> int:
        """Return the maximum depth that finds a vector at ``cosine`` with probability ``recall``."""
        bit_match_prob = 1 - math.acos(max(cosine, -1.0)) / math.pi
        per_tree_recall = 1 - (1 - recall) ** (1 / len(self.roots))
        return (
            int(math.log(per_tree_recall, bit_match_prob)) if bit_match_prob > 0 else 0
        )


def _partition_vectors(
    vectors: DataFrame, rows_per_partition: int
) -> tuple[GroupedData, int]:
    """Return the valid vectors grouped by dimension and id hash, and the number of partitions."""
    embedding = F.col("embedding").cast("array<double>")
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.forall(embedding, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False)))
        & F.exists(embedding, lambda x: x != 0)
    )
    num_partitions = max(math.ceil(vectors.count() / rows_per_partition), 1)
    valid_vectors = vectors.filter(is_valid).select(
        F.size(embedding).alias("size"),
        F.pmod(F.hash("vec_id"), F.lit(num_partitions)).alias("part"),
        F.col("vec_id").cast("bigint"),
        "embedding",
    )
    return valid_vectors.groupBy("size", "part"), num_partitions


def _as_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate a group's rows and return their ids and vectors as NumPy arrays."""
    ids = table["vec_id"].to_numpy()
    values = pc.list_flatten(table["embedding"]).cast(pa.float64())
    order = np.argsort(ids)
    ids, matrix = ids[order], values.to_numpy().reshape(len(ids), -1)[order]
    if (ids[1:] == ids[:-1]).any():
        unique_indices = np.unique(
            np.c_[ids, matrix.view(np.int64)], axis=0, return_index=True
        )[1]
        ids = ids[unique_indices]
        matrix = matrix[unique_indices]
    return ids, matrix


def _compute_lsh_signatures(
    matrix: np.ndarray, extra_coord: np.ndarray, num_trees: int, seed: int
) -> np.ndarray:
    """Append ``extra_coord`` and return a signature per vector and tree, one bit per hyperplane."""
    augmented = np.c_[matrix, extra_coord]
    planes = np.random.default_rng(seed).standard_normal(
        (num_trees, augmented.shape[1], HASH_BITS)
    )
    return np.hstack(
        [np.packbits(augmented @ tree > 0, axis=1).view(np.uint32) for tree in planes]
    )


def _pack_row(key: tuple, **arrays: np.ndarray) -> pa.Table:
    size, part = (pa.array([value], pa.int32()) for value in key)
    return pa.table(
        {"size": size, "part": part} | {n: [a.tobytes()] for n, a in arrays.items()}
    )


def _unpack_field(row: pa.StructScalar, name: str, dtype: type) -> np.ndarray:
    return np.frombuffer(row[name].as_buffer(), dtype)
