"""Pack pieces into training sequences using best-fit bin packing on their length histogram.

Best-fit decreasing treats pieces of equal length identically, so they can be allocated in bulk
(Krell et al., 2021; Ding et al., ICML 2024). The plan is equivalent to a single pass over the whole
corpus, but its size depends only on the capacity. Pieces are then assigned to slots by their rank
within each length.
"""

import bisect
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.tables import get_shuffle_partitions, store

CAPACITY = 2048


class SlotAllocation(NamedTuple):
    """Slots for ``per_sequence`` pieces of one length in each sequence of a contiguous range."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    per_sequence: int
    offset: int


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Plan a best-fit decreasing packing: longest piece first, into the fullest sequence it fits.

    Sequences with the same layout are processed as one run. Each length adds at most two runs, and
    a run holds fewer than sqrt(2 * capacity) distinct lengths, which bounds the size of the plan.
    """
    plan: list[SlotAllocation] = []
    runs_by_free_space: dict[int, list[range]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_open_run(sequences: range, free_space: int) -> None:
        if sequences and free_space:
            if not runs_by_free_space[free_space]:
                bisect.insort(free_spaces, free_space)
            runs_by_free_space[free_space].append(sequences)

    add_open_run(range(sum(histogram.values())), capacity)
    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            best_fit_idx = bisect.bisect_left(free_spaces, length)
            free_space = free_spaces[best_fit_idx]
            run = runs_by_free_space[free_space].pop()
            if not runs_by_free_space[free_space]:
                del free_spaces[best_fit_idx]
            # Once a sequence receives a piece, it remains the best fit until no more pieces fit.
            per_sequence = min(free_space // length, remaining)
            filled = run[: remaining // per_sequence]
            plan.append(
                SlotAllocation(
                    length,
                    rank,
                    filled.start,
                    len(filled),
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += len(filled) * per_sequence
            add_open_run(filled, free_space - per_sequence * length)
            add_open_run(run[len(filled) :], free_space)
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``. Both are zero-based and leave no gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; a null or
    out-of-range length raises ``ValueError``. Duplicate rows and null ids are packed like any other
    row. Extra columns are preserved, but existing ``sequence_id`` and ``offset`` columns are
    replaced. The result is deterministic for a given number of shuffle partitions.
    """
    pieces = store(pieces.drop("sequence_id", "offset"), "pieces")
    length = F.col("length").cast("bigint")
    histogram = dict(
        pieces.groupBy(F.when(length.between(1, capacity), length)).count().collect()
    )
    if None in histogram:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    allocation_type = pa.struct(dict.fromkeys(SlotAllocation._fields, "int64"))
    allocations = pa.array(
        map(tuple, plan_best_fit(histogram, capacity)), allocation_type
    )
    plan = pieces.sparkSession.createDataFrame(pa.Table.from_struct_array(allocations))

    # Salt the ranking window to avoid skew: one length may account for a third of the corpus.
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(get_shuffle_partitions(pieces)))
    salted = pieces.select(
        F.struct("*").alias("row"), length.alias("length"), salt.alias("salt")
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    bucket_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .withColumn("before", running_count - F.col("count"))
    )
    bucket_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece"
    )
    ranked = salted.withColumn("number", F.row_number().over(bucket_window))

    slot = F.col("before") + F.col("number") - 1 - F.col("first_rank")
    assigned = (
        ranked.join(bucket_offsets, ["length", "salt"])
        .join(F.broadcast(plan), "length")
        .withColumn("slot", slot)
        .filter(
            F.col("slot").between(0, F.col("sequences") * F.col("per_sequence") - 1)
        )
    )
    return assigned.select(
        "row.*",
        F.expr("first_sequence + slot div per_sequence").alias("sequence_id"),
        F.expr("offset + slot % per_sequence * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces by ``sequence_id`` into concatenated ``ids``, ``doc_ids`` and ``lengths``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.reduce(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
