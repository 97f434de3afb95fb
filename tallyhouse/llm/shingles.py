"""Convert documents into ordered shingle sets for a prefix-filtering similarity join.

Every shingle in the corpus is counted exactly. Most occur only in one set and its duplicates and
cannot contribute to any overlap, so each set stores only its size and its shared shingles, rarest
first. Documents with too few shared shingles to reach the threshold can have no prefix match and
are pruned before the join.

Shingles are 64-bit hashes, shuffled as packed arrays. The number of buckets grows with the corpus,
so per-task memory is independent of corpus size.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    sum_lists,
    mix64,
    lengths_to_offsets,
    get_parent_indices,
    pack_lists,
    mark_run_starts,
    slice_text_batches,
    unpack_lists,
)
from tallyhouse.llm.tables import Store, get_shuffle_partitions
from tallyhouse.llm.words import shingle_sets, tokenize_whitespace

SHINGLES_PER_BUCKET = 1_000_000
SCATTER_BYTES = 4 << 20
# A shingle is hot if it occurs in MIN_HOT_DOCUMENTS documents over the slices where it is frequent.
# To avoid skew, hot shingles are spread over all buckets and ranked last. Results are unaffected.
HOT_SHARE_OF_SLICE = 0.01
MIN_HOT_DOCUMENTS = 500
MAX_HOT_SHINGLES = 100_000
HOT_COUNT = np.iinfo(np.int32).max
# Size of a set's sketch, in 64-bit words.
SKETCH_WORDS = 16


def build_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction, step: Store
) -> tuple[DataFrame, DataFrame]:
    """Group identical shingle sets into classes and return their members and the candidate sets.

    Members have ``doc_id``, ``n_shingles`` and ``class_id`` (the lowest ID with the same non-empty
    set). Candidate sets, which may be similar to another set, have the class ``id``, ``size``,
    ``shared`` shingles in global order, ``sketch`` and ``centrality`` (an average frequency score).
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    summaries = step(
        texts.mapInArrow(
            lambda batches: _summarize_sets(batches, width),
            "doc_id bigint, slot bigint, size bigint, digest binary, hot map<bigint, bigint>",
        ),
        "shingle-counts",
    )
    # An ID that maps to several different sets is not assigned to any class.
    valid_docs = (
        summaries.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id", "slot")
        .agg(
            *[F.max(c).alias(c) for c in ("size", "digest")],
            F.min("digest").alias("lowest"),
            F.count("*").alias("copies"),
        )
        .filter((F.col("size") > 0) & (F.col("digest") == F.col("lowest")))
    )
    classes = step(
        valid_docs.groupBy("digest", "size").agg(
            F.min("doc_id").alias("id"),
            F.min_by("slot", "doc_id").alias("slot"),
            F.sum("copies").alias("copies"),
        ),
        "shingle-classes",
    )
    class_ids = valid_docs.join(classes, "digest").select("doc_id", "id")
    members = summaries.join(class_ids, "doc_id", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("id", "doc_id").alias("class_id"),
    )

    total_shingles = summaries.agg(F.sum("size")).first()[0] or 0
    num_partitions = get_shuffle_partitions(docs)
    num_buckets = max(math.ceil(total_shingles / SHINGLES_PER_BUCKET), num_partitions)
    hot = _find_hot_shingles(summaries)
    packed_schema = "bucket int, doc_ids binary, shingles binary"
    shared_shingles = (
        texts.filter(F.col("doc_id").isNotNull())
        .mapInArrow(
            lambda batches: _partition_shingles(batches, width, num_buckets, hot),
            packed_schema,
        )
        .repartitionById(num_partitions, F.col("bucket"))
        .groupBy("bucket")
        .applyInArrow(
            lambda table: _filter_shared_shingles(table, num_buckets, hot),
            f"{packed_schema}, counts binary",
        )
    )
    bucket = (F.col("slot") % num_buckets).cast("int").alias("bucket")
    bucketed_classes = classes.select(bucket, "id", "size", "copies")
    candidate_sets = (
        shared_shingles.groupBy("bucket")
        .cogroup(bucketed_classes.groupBy("bucket"))
        .applyInArrow(
            lambda postings, class_rows: _build_ordered_sets(
                postings, class_rows, threshold
            ),
            "id bigint, size bigint, shared array<bigint>, sketch array<bigint>, centrality double",
        )
    )
    return members, step(candidate_sets, "shingle-sets")


def _shingle_batch(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    shingles, offsets = shingle_sets(
        tokenize_whitespace(pc.ascii_lower(batch["text"])), width
    )
    return shingles.view(np.int64), offsets


def _hash_doc_ids(doc_ids: np.ndarray) -> np.ndarray:
    """Hash each ID to a uniformly distributed, non-negative integer."""
    return (mix64(doc_ids) >> 1).view(np.int64)


def _summarize_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each set's size and digest, with a slice's frequent shingle counts on its first row."""
    for batch in slice_text_batches(batches):
        shingles, offsets = _shingle_batch(batch, width)
        values, counts = np.unique(shingles, return_counts=True)
        is_frequent = counts >= max(HOT_SHARE_OF_SLICE * len(batch), 3)
        map_offsets = np.minimum(np.arange(len(batch) + 1), 1) * is_frequent.sum()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "slot": _hash_doc_ids(batch["doc_id"].fill_null(0).to_numpy()),
                "size": np.diff(offsets),
                "digest": [
                    xxhash.xxh3_128_digest(s) for s in np.split(shingles, offsets[1:-1])
                ],
                "hot": pa.MapArray.from_arrays(
                    map_offsets, values[is_frequent], counts[is_frequent]
                ),
            }
        )


def _find_hot_shingles(summaries: DataFrame) -> pa.Array:
    top_shingles = (
        summaries.select(F.explode("hot").alias("shingle", "count"))
        .groupBy("shingle")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= MIN_HOT_DOCUMENTS)
        .orderBy(F.desc("count"), "shingle")
        .take(MAX_HOT_SHINGLES)
    )
    return pa.array([row.shingle for row in top_shingles], pa.int64())


def _is_hot(shingles: np.ndarray, hot: pa.Array) -> np.ndarray:
    return pc.is_in(pa.array(shingles), hot).to_numpy(zero_copy_only=False)


def _pack_by_bucket(bucket_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per bucket, with each column's values packed into a binary field."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    run_starts = np.flatnonzero(mark_run_starts(bucket_ids[order]))
    offsets = np.append(run_starts, len(order))
    packed = {
        name: pack_lists(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[run_starts]].astype(np.int32), **packed}
    )


def _partition_shingles(
    batches: Iterator[pa.RecordBatch], width: int, num_buckets: int, hot: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Bucket shingles by hash. Hot shingles need no counting and are bucketed by document ID."""
    for batch in slice_text_batches(batches, SCATTER_BYTES):
        shingles, offsets = _shingle_batch(batch, width)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
        bucket_ids = shingles % num_buckets
        is_hot = _is_hot(shingles, hot)
        bucket_ids[is_hot] = _hash_doc_ids(doc_ids[is_hot]) % num_buckets
        yield _pack_by_bucket(bucket_ids, doc_ids=doc_ids, shingles=shingles)


def _filter_shared_shingles(
    table: pa.Table, num_buckets: int, hot: pa.Array
) -> pa.Table:
    """Count one bucket's shingles, drop singletons and rebucket the rest by document ID."""
    doc_ids, shingles = (
        unpack_lists(table[name], np.int64)[0] for name in ("doc_ids", "shingles")
    )
    values, inverse, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    counts = np.where(_is_hot(values, hot), HOT_COUNT, counts).astype(np.int32)[inverse]
    doc_ids, shingles, counts = (
        column[counts > 1] for column in (doc_ids, shingles, counts)
    )
    bucket_ids = _hash_doc_ids(doc_ids) % num_buckets
    return pa.table(
        _pack_by_bucket(bucket_ids, doc_ids=doc_ids, shingles=shingles, counts=counts)
    )


def _build_ordered_sets(
    postings: pa.Table, classes: pa.Table, threshold: Fraction
) -> pa.Table:
    """Collect a bucket's shared shingles by class, keeping classes that can reach the threshold."""
    doc_ids, shingles = (
        unpack_lists(postings[name], np.int64)[0] for name in ("doc_ids", "shingles")
    )
    counts = unpack_lists(postings["counts"], np.int32)[0]
    class_idx = (
        pc.index_in(pa.array(doc_ids), classes["id"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    order = np.flatnonzero(class_idx >= 0)
    copies = np.minimum(classes["copies"].to_numpy(), HOT_COUNT - 1)
    order = order[counts[order] > copies[class_idx[order]]]
    order = order[np.lexsort((shingles[order], counts[order], class_idx[order]))]
    # Deduplicate, since duplicate input rows emit the same shingles more than once.
    order = order[mark_run_starts(class_idx[order]) | mark_run_starts(shingles[order])]

    sizes = classes["size"].to_numpy()
    num_shared = np.bincount(class_idx[order], minlength=len(classes))
    is_candidate = num_shared * threshold.denominator >= sizes * threshold.numerator
    order = order[is_candidate[class_idx[order]]]
    offsets = lengths_to_offsets(num_shared[is_candidate])
    return pa.table(
        {
            "id": classes["id"].filter(is_candidate),
            "size": sizes[is_candidate],
            "shared": pa.ListArray.from_arrays(offsets, shingles[order]),
            "sketch": _build_parity_sketches(shingles[order], offsets),
            "centrality": _compute_frequency_scores(counts[order], offsets)
            / sizes[is_candidate],
        }
    )


def _build_parity_sketches(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Flip one bit per shingle, so Hamming distance is a lower bound on symmetric difference size."""
    words = np.zeros((len(offsets) - 1) * SKETCH_WORDS, np.int64)
    bits = _hash_doc_ids(shingles) % (64 * SKETCH_WORDS)
    np.bitwise_xor.at(
        words, get_parent_indices(offsets) * SKETCH_WORDS + bits // 64, 1 << bits % 64
    )
    return pa.ListArray.from_arrays(np.arange(len(offsets)) * SKETCH_WORDS, words)


def _compute_frequency_scores(counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the logs of each set's counts (sorted ascending), capping each at the set's median.

    Without the cap, a copy with added boilerplate would outrank its original.
    """
    medians = counts[(offsets[:-1] + offsets[1:]) // 2]
    return sum_lists(
        np.log(np.minimum(counts, medians[get_parent_indices(offsets)])), offsets
    )
