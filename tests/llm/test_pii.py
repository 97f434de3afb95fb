"""Tests for PII detection. All names, numbers, addresses and credentials are synthetic."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from tallyhouse.llm import pii, queries, semi_crf
from tallyhouse.llm.pii_examples import generate_synthetic_examples
from tallyhouse.llm.tables import read_table
from tests.compare import assert_rows_equal, sorted_rows
from tests.llm.corpus import DOCS_SCHEMA, by_id, generate_text, with_extra_columns

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
REDACTION_CASES = {
    "Ask Dr. Imke Vandersloot about it.": "Ask Dr. [PERSON] about it.",
    "Hello, my name is Tobias Wrenfield and I knit.": "Hello, my name is [PERSON] and I knit.",
    "Ring (415) 555-0132 or +44 20 7946 0958 today.": "Ring [PHONE] or [PHONE] today.",
    "Use quill.fox at example dot org instead.": "Use [EMAIL] instead.",
    "We moved to 221 Larkspur Road last year.": "We moved to [ADDRESS] last year.",
    "Set password=tr0ub4dor9x and restart.": "Set password=[SECRET] and restart.",
    "The form says 078-05-1120, which is wrong.": "The form says [NATIONAL_ID], which is wrong.",
    "😀 a@b.example paid with 4111 1111 1111 1111.": "😀 [EMAIL] paid with [CARD].",
}
NON_PII_TEXTS = [
    "Version 2.0 came out on 2021-03-14 and costs $12.50.",
    "In 1998 about 12,400,000 people lived in 3 Regions.",
    "The name of the game is a secret, my dear friend.",
    "Neither 999.12.1.300 nor 4111 1111 1111 1112 is valid.",
]


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn_sum = sum(
            sum(divmod(digit * (1 + n % 2), 10)) for n, digit in enumerate(digits[::-1])
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        checks = {
            "card": 16 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 8 <= len(digits) <= 15,
        }
        return checks.get(kind, True)

    matches = [
        (kind, m)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def test_pattern_spans_match_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"a.@_+- (é05",
        "1.2",
        ".255",
        ".256",
        ".000",
        "b@c.d",
        "+1 ",
        "4111",
        "4111111111111111",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=12))
        assert [
            span[:3] for span in pii.find_pattern_spans(text)
        ] == find_reference_spans(text), text


@pytest.mark.parametrize("seed", range(5))
def test_semi_crf_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    spans = [
        (start, end)
        for start in range(5)
        for end in range(start + 1, min(start + 3, 5) + 1)
    ]
    candidates = semi_crf.Candidates(*np.array(spans).T, np.arange(len(spans))[:, None])
    model = semi_crf.SemiCrf(
        rng.normal(-1, 2, (len(spans), 2)), rng.normal(0, 1, (2, 2))
    )

    def iter_segmentations(position: int):
        yield []
        for (start, end), kind in itertools.product(spans, range(2)):
            if start >= position:
                yield from (
                    [(start, end, kind), *rest] for rest in iter_segmentations(end)
                )

    def get_transitions(segments: list) -> list[tuple[int, int]]:
        return [(a[2], b[2]) for a, b in itertools.pairwise(segments) if a[1] == b[0]]

    def score(segments: list) -> float:
        emission_score = sum(
            model.weights[spans.index(segment[:2]), segment[2]] for segment in segments
        )
        return emission_score + sum(
            model.touching[transition] for transition in get_transitions(segments)
        )

    assert model.decode(model.promising(candidates)) == max(
        iter_segmentations(0), key=score
    )
    normalizer = sum(np.exp(score(segments)) for segments in iter_segmentations(0))
    span_marginals = np.zeros((len(spans), 2))
    transition_counts = np.zeros((2, 2))
    for segments in iter_segmentations(0):
        for start, end, kind in segments:
            span_marginals[spans.index((start, end)), kind] += (
                np.exp(score(segments)) / normalizer
            )
        for transition in get_transitions(segments):
            transition_counts[transition] += np.exp(score(segments)) / normalizer
    actual = semi_crf.compute_marginals(
        model, semi_crf.Batch(np.array([0, 5]), candidates, None)
    )
    assert np.allclose(actual[0], span_marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_precision_and_recall_on_held_out_examples():
    texts, labelled_spans = zip(*generate_synthetic_examples(600, seed=99))
    predicted_spans = pii._predict_spans(list(texts), pii.default_recognizer())
    expected = {
        (row, *span) for row, spans in enumerate(labelled_spans) for span in spans
    }
    predicted = {
        (row, *span[:3]) for row, spans in enumerate(predicted_spans) for span in spans
    }
    assert len(expected & predicted) >= 0.97 * max(len(expected), len(predicted))


def test_redacts_only_pii_in_handwritten_sentences(frame):
    expected = REDACTION_CASES | {text: text for text in NON_PII_TEXTS}
    redacted = by_id(pii.redact(frame(DOCS_SCHEMA, *enumerate(expected))), "text")
    assert [redacted[doc_id] for doc_id in range(len(expected))] == list(
        expected.values()
    )


def test_query_includes_pattern_spans_and_ignores_plain_prose(spark, data_dir):
    texts = by_id(read_table(spark, data_dir, "documents"), "text")
    rows = sorted_rows(queries.personal_data(spark, data_dir))
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, spans in rows:
        reference_spans = find_reference_spans(texts[doc_id])
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in reference_spans
        )
        assert counts == [
            [span[0] for span in reference_spans].count(kind)
            for kind in REFERENCE_PATTERNS
        ]
        assert digest == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert set(serialized_spans.split(",")) <= {"", *spans.split(",")}
        assert bool(spans) == bool(
            reference_spans or re.search('AKIA|password=|token = "', texts[doc_id])
        )


def test_recognizer_learns_new_entity_type_from_labelled_rows(frame):
    spans_type = "array<struct<kind: string, start: int, end: int>>"
    rows = [(f"my badge B-{n}7 is here", [("badge", 9, 14)]) for n in range(10, 70)]
    rows += [(f"room {n} is here", []) for n in range(60)] + [
        (None, []),
        ("unlabelled 1", None),
    ]
    recognizer = pii.fit_recognizer(frame(f"text string, spans {spans_type}", *rows))
    docs_df = frame(DOCS_SCHEMA, (1, "your badge B-993 is in room 4"))
    assert_rows_equal(
        pii.redact(docs_df, recognizer), [(1, "your badge [BADGE] is in room 4")]
    )


def test_edge_case_rows(frame):
    email = "a@b.example"
    filler = (
        f"{'x' * 300_000} {'7' * 300_000} {generate_text(50_000, 1)} {'1, ' * 20_000}"
    )
    rows = [
        (None, email),
        (1, email),
        (1, email),
        (2, None),
        (3, ""),
        (4, filler + email),
    ]
    docs_df = with_extra_columns(frame(DOCS_SCHEMA, *rows), "spans", "row")
    spans_df = pii.find_personal_data(docs_df).selectExpr(
        "doc_id", "row", "inline_outer(spans)"
    )
    expected = [(n, "row", "email", 0, 11, True) for n in (None, 1, 1)]
    expected += [(n, "row", *[None] * 4) for n in (2, 3)]
    assert_rows_equal(
        spans_df, [*expected, (4, "row", "email", len(filler), len(filler) + 11, True)]
    )
    assert_rows_equal(
        pii.redact(frame(DOCS_SCHEMA, (2, None), (3, ""))), [(2, None), (3, "")]
    )
    assert_rows_equal(pii.find_personal_data(frame(DOCS_SCHEMA)), [])
