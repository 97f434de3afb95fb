"""Detect documents that contain a benchmark item, even with its sentences reordered.

Documents are joined to items on shared seeds, which are n-grams of ``min_match`` words. Every tile
is made up of seeds, so pairs with insufficient seed coverage can be pruned safely. The remaining
pairs go through greedy string tiling, and a document is contaminated if the tiles cover at least
``min_coverage`` of the item.

The join runs map-side against a broadcast index, so the corpus is never shuffled.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import concat_ranges, slice_text_batches
from tallyhouse.llm.tables import store, exclude_documents
from tallyhouse.llm.tiling import find_greedy_tiles
from tallyhouse.llm.words import tokenize_normalized, hash_ngrams

MIN_MATCH = 5
MIN_COVERAGE = 0.5
# Benchmarks with more text than this are indexed in shards, with one corpus scan per shard.
MAX_INDEX_BYTES = 16 << 20
FILTER_BITS = 24

MATCHES_SCHEMA = """doc_id bigint, item_id bigint, coverage double,
    tiles array<struct<item_start: bigint, doc_start: bigint, length: bigint>>"""


class SeedIndex(NamedTuple):
    """Tokenized benchmark items with an inverted index from seed hash to word position."""

    item_ids: list[int | None]
    words: np.ndarray
    offsets: np.ndarray  # item boundaries in ``words``
    seeds: np.ndarray  # n-gram hashes, sorted ascending
    positions: np.ndarray  # index of each seed's first word
    may_hold: (
        np.ndarray
    )  # Bloom-style prefilter for ``seeds``, indexed by leading hash bits


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return document-item pairs where at least ``min_coverage`` of the item's words are matched.

    The output columns are ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` (longest first,
    measured in words). Case and punctuation are ignored. Documents and items with null text or
    fewer than ``min_match`` words never match. IDs are passed through and may be null. Duplicate
    documents are reported once per occurrence, while benchmark items are deduplicated. Only the ID
    and ``text`` columns are read.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    corpus = docs.select(F.col("doc_id").cast("bigint"), "text")
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").dropna(
        subset="text"
    )
    benchmark_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    num_shards = max(math.ceil(benchmark_bytes / index_bytes), 1)
    shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
    shard_matches = [
        _scan_for_matches(
            corpus, items.filter(shard == shard_id).distinct(), min_match, min_coverage
        )
        for shard_id in range(num_shards)
    ]
    return reduce(DataFrame.union, shard_matches)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and number of matched benchmark items.

    ``item_id`` and ``coverage`` describe the item with the highest coverage, with ties broken by
    lowest ID, and are null for clean documents. Rows with the same ``doc_id``, including null, get
    the same result.
    """
    matches = find_contamination(docs, benchmark, **settings).drop("tiles").distinct()
    match_summary = matches.groupBy(F.col("doc_id").alias("found")).agg(
        F.count("*").alias("n_items"),
        F.min(F.struct(-F.col("coverage"), "item_id"))["item_id"].alias("item_id"),
        F.max("coverage").alias("coverage"),
    )
    joined = docs.select("doc_id").join(
        match_summary, F.col("doc_id").eqNullSafe(F.col("found")), "left"
    )
    return joined.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "item_id",
        "coverage",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all columns."""
    return exclude_documents(docs, find_contamination(docs, benchmark, **settings))


def _scan_for_matches(
    corpus: DataFrame, items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Match the corpus against benchmark items, which must fit in a single broadcast index."""
    broadcast_index = corpus.sparkSession.sparkContext.broadcast(
        tuple(_build_seed_index(items.toArrow(), min_match))
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield _match_batch(
                batch, SeedIndex(*broadcast_index.value), min_match, min_coverage
            )

    matches = store(corpus.mapInArrow(match_partition, MATCHES_SCHEMA), "contamination")
    broadcast_index.destroy()
    return matches


def _build_seed_index(items: pa.Table, min_match: int) -> SeedIndex:
    words = tokenize_normalized(items["text"].combine_chunks())
    seeds, positions = hash_ngrams(words, min_match)
    order = np.argsort(seeds)
    prefilter = np.zeros(1 << FILTER_BITS, bool)
    prefilter[seeds >> 64 - FILTER_BITS] = True
    ids = items["item_id"].to_pylist()
    return SeedIndex(
        ids, words.hashes, words.offsets, seeds[order], positions[order], prefilter
    )


def _match_batch(
    batch: pa.RecordBatch, index: SeedIndex, min_match: int, min_coverage: float
) -> pa.RecordBatch:
    words = tokenize_normalized(batch["text"])
    seeds, positions = hash_ngrams(words, min_match)
    is_candidate = index.may_hold[seeds >> 64 - FILTER_BITS]
    seeds = seeds[is_candidate]
    offsets = np.searchsorted(positions[is_candidate], words.offsets)

    matches = []
    for row in np.flatnonzero(np.diff(offsets)):
        doc_words = words.hashes[words.offsets[row] : words.offsets[row + 1]]
        doc_seeds = np.unique(seeds[offsets[row] : offsets[row + 1]])
        for item in _find_candidate_items(doc_seeds, index, min_match, min_coverage):
            item_words = index.words[index.offsets[item] : index.offsets[item + 1]]
            tiles = find_greedy_tiles(item_words, doc_words, min_match)
            coverage = sum(length for _, _, length in tiles) / len(item_words)
            if coverage >= min_coverage:
                matches.append(
                    (
                        batch["doc_id"][row].as_py(),
                        index.item_ids[item],
                        coverage,
                        tiles,
                    )
                )
    tile_type = pa.struct(dict.fromkeys(["item_start", "doc_start", "length"], "int64"))
    fields = {
        "doc_id": "int64",
        "item_id": "int64",
        "coverage": "double",
        "tiles": pa.list_(tile_type),
    }
    return pa.RecordBatch.from_struct_array(pa.array(matches, pa.struct(fields)))


def _find_candidate_items(
    seeds: np.ndarray, index: SeedIndex, min_match: int, min_coverage: float
) -> np.ndarray:
    """Return the indices of items whose word coverage by ``seeds`` is at least ``min_coverage``."""
    hit_starts = np.searchsorted(index.seeds, seeds)
    hit_counts = np.searchsorted(index.seeds, seeds, "right") - hit_starts
    positions = np.sort(index.positions[concat_ranges(hit_starts, hit_counts)])
    covered_lengths = np.minimum(np.diff(positions, append=len(index.words)), min_match)
    item_indices = np.searchsorted(index.offsets, positions, "right") - 1
    items, inverse = np.unique(item_indices, return_inverse=True)
    item_lengths = index.offsets[items + 1] - index.offsets[items]
    return items[np.bincount(inverse, covered_lengths) / item_lengths >= min_coverage]
