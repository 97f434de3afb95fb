"""Deduplicate passages of whole lines across a corpus using content-defined chunking.

A rolling hash over the hashes of the last few lines determines the chunk boundaries. A passage is
therefore split at the same points regardless of its position or any text inserted before it
(Muthitacharoen, Chen and Mazières, SOSP 2001). Fingerprints only identify candidate chunks;
duplicates are confirmed by comparing bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise, takewhile

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import slice_text_batches
from tallyhouse.llm.tables import (
    Store,
    hint_shuffle_hash,
    scratch,
    unique_column_name,
    store,
)

# The rolling hash is a polynomial in BASE modulo this prime.
MODULUS = (1 << 61) - 1
BASE = 1_000_003

# Composite document key: the id and a hash of the text, to distinguish texts that share an id.
DOCUMENT = ["doc_id", "version"]
# Maximum number of short context lines compared on each side of a duplicate chunk.
CONTEXT_LINES = 16


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for content-defined chunking. Blank lines are neither counted nor hashed."""

    window: int = 2  # rolling hash window, in lines
    spacing: int = 100  # average number of bytes between boundaries
    min_lines: int = 2
    min_bytes: int = 100  # shorter chunks repeat by chance
    line_words: int = (
        50  # a line with more words is an unwrapped paragraph, exempt from min_lines
    )

    def boundaries(self, lines: list[bytes]) -> list[int]:
        """Return chunk boundaries as offsets into the non-blank ``lines``, including both ends.

        The probability of a boundary grows with the length of the adjacent lines. Menus are thus
        split no more finely than prose, and a paragraph of ``spacing`` bytes has a boundary on both
        sides.
        """
        hashes = [0] * self.window + [xxhash.xxh3_64_intdigest(line) for line in lines]
        offsets = [0]
        rolling_hash = 0
        outgoing_weight = pow(BASE, self.window, MODULUS)
        for i, (line, next_line) in enumerate(pairwise(lines)):
            incoming_hash = hashes[i + self.window]
            rolling_hash = (
                rolling_hash * BASE + incoming_hash - hashes[i] * outgoing_weight
            ) % MODULUS
            if rolling_hash % self.spacing < max(len(line), len(next_line)):
                offsets.append(i + 1)
        return [*offsets, len(lines)]

    def chunks(self, lines: list[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the ``[start, end)`` line range of each chunk long enough to deduplicate.

        A chunk runs from a boundary to the next or to the one after it. Skipping boundaries to
        reach the minimum length would make every split depend on the preceding ones.
        """
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        byte_offsets = [0, *accumulate(len(lines[i]) for i in nonblank_indices)]
        boundaries = self.boundaries([lines[i] for i in nonblank_indices])
        for start, end in [*pairwise(boundaries), *zip(boundaries, boundaries[2:])]:
            if byte_offsets[end] - byte_offsets[start] < self.min_bytes:
                continue
            if end - start >= self.min_lines or self.is_paragraph(
                lines[nonblank_indices[start]]
            ):
                yield nonblank_indices[start], nonblank_indices[end - 1] + 1

    def is_paragraph(self, line: bytes) -> bool:
        """Return whether a line has enough words to count as a passage by itself."""
        return len(line.split(maxsplit=self.line_words)) > self.line_words

    def context(self, lines: list[bytes]) -> list[bytes]:
        """Return the leading lines that are too short to guarantee a boundary."""
        return list(takewhile(lambda line: len(line) < self.spacing, lines))


def remove_duplicate_chunks(
    docs: DataFrame,
    config: ChunkingConfig = ChunkingConfig(),
    count_as: str = "removed_lines",
) -> DataFrame:
    """Remove duplicate chunks from ``text`` and add the number of removed lines as ``count_as``.

    A chunk is removed if an identical one occurs earlier in the corpus, ordered by ``doc_id`` and
    line. Adjacent short lines are also removed as far as they match those around the first
    occurrence, so a passage is removed in full even if it starts or ends between boundaries. The
    first occurrence of every line is kept, as are isolated duplicate lines of up to ``line_words``
    words and passages too short to contain a chunk. Lines are split on line feeds and are never
    partially removed.

    No rows are dropped: a text with all its lines removed becomes empty. Rows with a null id or text
    are ignored and left unchanged. Rows with the same id and text count as one document and get the
    same result. An existing ``count_as`` column is overwritten; all other columns pass through.
    """
    text_hash = F.xxhash64("text")
    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_hash.alias("version"), "text"
    ).dropna()
    with scratch(docs.sparkSession, "line-dedup") as step:
        candidates = texts.join(
            hint_shuffle_hash(_find_candidate_chunks(texts, config, step)), DOCUMENT
        )
        duplicate_spans = store(
            _find_duplicate_spans(candidates, config, step), "repeats"
        )

    temp_name = unique_column_name(docs, "repeats")
    temp_col = F.col(temp_name)
    join_condition = (F.col("doc_id") == temp_col["doc_id"]) & (
        text_hash == temp_col["version"]
    )
    edits = hint_shuffle_hash(duplicate_spans.select(F.struct("*").alias(temp_name)))
    joined = docs.join(edits, join_condition, "left")
    # Spark would duplicate a deterministic UDF into downstream filters, using extra Python workers.
    remove_udf = F.arrow_udf(
        _remove_line_spans, "struct<text: string, removed: bigint>"
    ).asNondeterministic()
    # Only texts with lines to remove are sent to Python.
    edited = joined.withColumn(
        temp_name,
        remove_udf(F.when(temp_col.isNotNull(), F.col("text")), temp_col["spans"]),
    )
    output_columns = {
        "text": F.coalesce(temp_col["text"], "text"),
        count_as: temp_col["removed"],
    }
    return edited.withColumns(output_columns).drop(temp_name)


def _find_candidate_chunks(
    texts: DataFrame, config: ChunkingConfig, step: Store
) -> DataFrame:
    """Return each document's ``chunks`` whose fingerprint occurs more than once in the corpus."""
    schema = ", ".join(
        f"{name} bigint" for name in [*DOCUMENT, "fingerprint", "start", "end"]
    )
    chunks = step(
        texts.mapInArrow(lambda batches: _fingerprint_chunks(batches, config), schema),
        "chunks",
    )
    duplicate_fingerprints = (
        chunks.groupBy("fingerprint").count().filter(F.col("count") > 1)
    )
    # Spark splits a skewed fingerprint's partition only if neither side of the join is an aggregate.
    candidates = chunks.join(
        step(duplicate_fingerprints, "fingerprints"), "fingerprint", "left_semi"
    )
    return candidates.groupBy(DOCUMENT).agg(
        F.collect_set(F.array("start", "end")).alias("chunks")
    )


def _find_duplicate_spans(
    candidates: DataFrame, config: ChunkingConfig, step: Store
) -> DataFrame:
    """Return each document's line ``spans`` that duplicate an earlier chunk byte for byte."""
    schema = """doc_id bigint, version bigint, start bigint, end bigint, content binary,
        before array<binary>, after array<binary>"""
    chunks = step(
        candidates.mapInArrow(lambda batches: _extract_chunks(batches, config), schema),
        "suspects",
    )
    position = F.struct(*DOCUMENT, "start")
    first_occurrence = F.min(
        F.struct(position.alias("place"), "before", "after")
    ).alias("first")
    first_chunks = step(chunks.groupBy("content").agg(first_occurrence), "first-chunks")
    duplicates = chunks.join(first_chunks, "content").filter(
        position > F.col("first.place")
    )
    span = F.array(
        F.col("start") - _count_matching_context_lines("before"),
        F.col("end") + _count_matching_context_lines("after"),
    )
    return duplicates.groupBy(DOCUMENT).agg(F.collect_set(span).alias("spans"))


def _count_matching_context_lines(side: str) -> Column:
    """Count consecutive context lines on one side of a chunk that match its first occurrence."""
    matches = F.zip_with(
        side,
        f"first.{side}",
        lambda line, original_line: line.eqNullSafe(original_line),
    )
    return F.array_position(F.array_append(matches, False), False) - 1


def _lines(batch: pa.RecordBatch) -> Iterator[list[bytes]]:
    return (
        text.split(b"\n") for text in batch["text"].cast(pa.large_binary()).to_pylist()
    )


def _build_batch_with_doc_keys(
    batch: pa.RecordBatch, records: list[tuple], fields: dict
) -> pa.RecordBatch:
    """Build a record batch with the document key columns and ``fields``.

    Each record holds its document's row index in ``batch``, followed by the values of ``fields``.
    """
    rows = pa.RecordBatch.from_struct_array(
        pa.array(records, pa.struct({"row": "int64", **fields}))
    )
    keys = {name: batch[name].take(rows["row"]) for name in DOCUMENT}
    return pa.record_batch({**keys, **{name: rows[name] for name in fields}})


def _fingerprint_chunks(
    batches: Iterator[pa.RecordBatch], config: ChunkingConfig
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        records = []
        for row_index, lines in enumerate(_lines(batch)):
            for start, end in config.chunks(lines):
                records.append(
                    (row_index, _chunk_hash(b"\n".join(lines[start:end])), start, end)
                )
        yield _build_batch_with_doc_keys(
            batch, records, dict.fromkeys(["fingerprint", "start", "end"], "int64")
        )


def _chunk_hash(content: bytes) -> int:
    return xxhash.xxh3_64_intdigest(content) >> 1


def _extract_chunks(
    batches: Iterator[pa.RecordBatch], config: ChunkingConfig
) -> Iterator[pa.RecordBatch]:
    """Extract each candidate chunk's bytes and its context on both sides, nearest line first."""
    fields = {"start": "int64", "end": "int64", "content": "binary"}
    fields |= dict.fromkeys(["before", "after"], pa.list_(pa.binary()))
    for batch in slice_text_batches(batches):
        records = []
        for row_index, (lines, chunks) in enumerate(
            zip(_lines(batch), batch["chunks"].to_pylist())
        ):
            for start, end in chunks:
                before = config.context(
                    lines[max(start - CONTEXT_LINES, 0) : start][::-1]
                )
                after = config.context(lines[end : end + CONTEXT_LINES])
                records.append(
                    (row_index, start, end, b"\n".join(lines[start:end]), before, after)
                )
        yield _build_batch_with_doc_keys(batch, records, fields)


def _remove_line_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for text, spans_to_remove in zip(texts, spans.to_pylist()):
        if spans_to_remove is None:
            results.append((None, 0))
            continue
        removed_indices = {
            i for start, end in spans_to_remove for i in range(start, end)
        }
        remaining_lines = [
            line
            for i, line in enumerate(text.as_py().split("\n"))
            if i not in removed_indices
        ]
        results.append(("\n".join(remaining_lines), len(removed_indices)))
    return pa.array(results, pa.struct({"text": "string", "removed": "int64"}))
