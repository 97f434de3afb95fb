"""Detect and redact personally identifiable information (PII) with regexes and a semi-Markov CRF.

The regexes match well-formed e-mail addresses, IPv4 addresses, card numbers and international phone
numbers. The model covers what they miss, such as obfuscated e-mail addresses, national phone
numbers, names after a title, street addresses and secrets. It predicts boundaries and entity types
jointly from span-level features. Both run in the scan stage, so no shuffle is needed.
"""

import functools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import semi_crf
from tallyhouse.llm.arrays import slice_text_batches
from tallyhouse.llm.pii_examples import Example, generate_synthetic_examples
from tallyhouse.llm.pii_features import (
    TOKEN_PATTERN,
    TRIGGER_REGEX,
    Tokens,
    luhn_sum,
    find_candidate_passages,
)

# (*SKIP) doesn't affect the matches. It avoids retrying a long alphanumeric run at every position.
PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
NON_DIGIT_PATTERN = regex.compile("[^0-9]")

MAX_EXAMPLES = 4000
EXAMPLES_PER_STEP = 32
SLICE_BYTES = 256 << 10

SPAN_ARROW_TYPE = pa.struct(
    {"kind": "string", "start": "int64", "end": "int64", "by_pattern": "bool"}
)
SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)
DetectedSpan = tuple[str, int, int, bool]


class Recognizer(NamedTuple):
    """A trained model and the PII kind for each of its type indices."""

    kinds: list[str]
    model: semi_crf.SemiCrf


def find_personal_data(
    docs: DataFrame, recognizer: Recognizer | None = None
) -> DataFrame:
    """Add or replace a ``spans`` column with the PII detected in each row's full ``text``.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a
    ``by_pattern`` flag. Pattern spans are each regex's leftmost matches that pass validation; model
    spans never overlap other spans. Spans are sorted by kind (pattern kinds first), then by start.
    Null or empty text has no spans. Rows are processed independently, so duplicates and null ids
    are allowed.
    """

    def detect_batch(texts: pa.Array, recognizer: Recognizer) -> pa.Array:
        return pa.array(_detect_spans(texts, recognizer), pa.list_(SPAN_ARROW_TYPE))

    return docs.withColumn(
        "spans", _apply_text_udf(docs, detect_batch, SPANS_SCHEMA, recognizer)
    )


def redact(docs: DataFrame, recognizer: Recognizer | None = None) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder like ``[EMAIL]``, merging overlaps."""

    def redact_batch(texts: pa.Array, recognizer: Recognizer) -> pa.Array:
        return pa.array(
            map(_mask_spans, texts.to_pylist(), _detect_spans(texts, recognizer)),
            pa.string(),
        )

    return docs.withColumn(
        "text", _apply_text_udf(docs, redact_batch, "string", recognizer)
    )


def fit_recognizer(labelled: DataFrame, max_examples: int = MAX_EXAMPLES) -> Recognizer:
    """Train on at most ``max_examples`` sentences with ``text`` and ground-truth ``spans``.

    Sentences are sampled by hash. Only spans that are candidate segments are learned: they must
    align with token boundaries, fit within the token limit and be near a trigger.
    """
    spans = F.transform(
        "spans", lambda span: F.struct(span["kind"], span["start"], span["end"])
    )
    sample = (
        labelled.select("text", spans.alias("spans"))
        .dropna()
        .orderBy(F.xxhash64("text"))
    )
    return _fit_from_examples(
        [(text, list(map(tuple, spans))) for text, spans in sample.take(max_examples)]
    )


@functools.cache
def default_recognizer() -> Recognizer:
    """Return the corpus-independent recognizer trained on ``MAX_EXAMPLES`` synthetic sentences."""
    return _fit_from_examples(list(generate_synthetic_examples(MAX_EXAMPLES)))


def find_pattern_spans(text: str) -> list[DetectedSpan]:
    """Return each pattern's leftmost non-overlapping matches, dropping any that fail validation."""
    return [
        (kind, *match.span(), True)
        for kind, pattern in PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if _is_valid_match(kind, match[0])
    ]


def _is_valid_match(kind: str, value: str) -> bool:
    if kind == "ip":
        octets = [octet.lstrip("0").zfill(3) for octet in value.split(".")]
        return all(len(octet) == 3 and octet <= "255" for octet in octets)
    digits = NON_DIGIT_PATTERN.sub("", value)
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def _apply_text_udf(
    docs: DataFrame,
    batch_fn: Callable[[pa.Array, Recognizer], pa.Array],
    return_type: str,
    recognizer: Recognizer | None,
) -> Column:
    """Apply ``batch_fn`` to ``text`` as an Arrow UDF, broadcasting the fixed-size model weights."""
    kinds, model = recognizer or default_recognizer()
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def process_batch(texts: pa.Array) -> pa.Array:
        return batch_fn(
            texts, Recognizer(kinds, semi_crf.SemiCrf(*broadcast_model.value))
        )

    return F.arrow_udf(process_batch, return_type)("text")


def _detect_spans(texts: pa.Array, recognizer: Recognizer) -> list[list[DetectedSpan]]:
    """Return each text's PII spans. Texts without a trigger can't match, so they are skipped."""
    spans_by_row: list[list[DetectedSpan]] = [[] for _ in range(len(texts))]
    kinds = [*PATTERNS, *recognizer.kinds]
    indexed = pa.record_batch({"row": np.arange(len(texts)), "text": texts})
    candidate_rows = indexed.filter(pc.match_substring_regex(texts, TRIGGER_REGEX))
    for batch in slice_text_batches([candidate_rows], SLICE_BYTES):
        batch_texts = batch["text"].to_pylist()
        for row, text, model_spans in zip(
            batch["row"].to_pylist(),
            batch_texts,
            _predict_spans(batch_texts, recognizer),
        ):
            spans_by_row[row] = find_pattern_spans(text)
            covered = np.zeros(len(text), bool)
            for _, start, end, _ in spans_by_row[row]:
                covered[start:end] = True
            spans_by_row[row] += [
                span for span in model_spans if not covered[span[1] : span[2]].any()
            ]
            spans_by_row[row].sort(key=lambda span: (kinds.index(span[0]), span[1]))
    return spans_by_row


def _predict_spans(
    texts: list[str], recognizer: Recognizer
) -> list[list[DetectedSpan]]:
    kinds, model = recognizer
    passages = [
        (row, spans)
        for row, text in enumerate(texts)
        for spans in find_candidate_passages(text)
    ]
    tokens = Tokens([(texts[row], spans) for row, spans in passages])
    segments = [
        segment for group in tokens.candidates() for segment in model.promising(group)
    ]
    spans_by_row = [[] for _ in texts]
    passage_ids = tokens.sequences()
    for start, end, kind_idx in model.decode(segments):
        span = kinds[kind_idx], tokens.spans[start][0], tokens.spans[end - 1][1], False
        spans_by_row[passages[passage_ids[start]][0]].append(span)
    return spans_by_row


def _mask_spans(text: str | None, spans: list[DetectedSpan]) -> str | None:
    parts, position = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return text and "".join([*parts, text[position:]])


def _fit_from_examples(examples: list[Example]) -> Recognizer:
    kinds = sorted({kind for _, spans in examples for kind, _, _ in spans})
    if not kinds:
        raise ValueError("no example has a span")
    return Recognizer(
        kinds, semi_crf.fit(list(_iter_training_batches(examples, kinds)), len(kinds))
    )


def _iter_training_batches(
    examples: list[Example], kinds: list[str]
) -> Iterator[semi_crf.Batch]:
    for batch_start in range(0, len(examples), EXAMPLES_PER_STEP):
        batch = examples[batch_start : batch_start + EXAMPLES_PER_STEP]
        tokens = Tokens(
            [
                (text, [token.span() for token in TOKEN_PATTERN.finditer(text)])
                for text, _ in batch
            ]
        )
        candidates = semi_crf.Candidates(
            *map(np.concatenate, zip(*tokens.candidates()))
        )
        token_spans = np.array(tokens.spans)
        rows = tokens.sequences()[candidates.starts]
        starts = token_spans[candidates.starts, 0]
        ends = token_spans[candidates.ends - 1, 1]
        labels = np.full(len(rows), -1)
        for row, (_, spans) in enumerate(batch):
            for kind, start, end in spans:
                labels[(rows == row) & (starts == start) & (ends == end)] = kinds.index(
                    kind
                )
        yield semi_crf.Batch(tokens.offsets, candidates, labels)
