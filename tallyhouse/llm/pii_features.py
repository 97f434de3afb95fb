"""Candidate segment generation and span-level feature extraction for the PII model.

Every PII kind the model supports is signalled by a trigger: a digit, an at sign or a cue word. The
full text is scanned for triggers, and the candidates are all runs of up to ``MAX_TOKENS`` tokens
that contain or closely follow one.
"""

import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np

from tallyhouse.llm.arrays import mix64, lengths_to_offsets, get_parent_indices
from tallyhouse.llm.semi_crf import FEATURE_BITS, Candidates
from tallyhouse.llm.words import HASH_BASE

MAX_TOKENS = 16
# Number of context tokens on each side of a segment.
CONTEXT_TOKENS = 3

# Words that typically precede PII or spell out part of it.
CUE_WORDS = (
    """dear dot dr frau herr madame mme monsieur mr mrs ms name passwd password prof pwd
    secret señor señora sr sra token""".split()
)
TRIGGER_REGEX = rf"(?i)[0-9@_]|\b(?:{'|'.join(CUE_WORDS)})\b|(?-i:\bAKIA)"
# Each of these tokens has a binary feature for its presence in a segment.
INDICATOR_TOKENS = (
    "@ . - : ( / , + _ = at dot street st road rd avenue ave lane rue calle".split()
)

TRIGGER_PATTERN = re.compile(TRIGGER_REGEX)
TOKEN_PATTERN = re.compile(r"[^\W_]+|\S|\n")
HEX_PATTERN = re.compile("[0-9a-f]+")
TOKEN_CLASSES = (
    "digits",
    "lower",
    "title",
    "upper",
    "hex",
    "upper-mixed",
    "mixed",
    "other",
)
# Maps a digit in a doubled position to its contribution to the Luhn sum.
LUHN_DOUBLING_TABLE = str.maketrans("0123456789", "0246813579")

# Per-token attributes: hashes of the word, prefix and two shapes, and values aggregated per segment.
TOKEN_ATTRIBUTES_DTYPE = np.dtype(
    [(name, np.uint64) for name in "word prefix fine coarse flags".split()]
    + [
        (name, np.int64)
        for name in "digits chars luhn_even luhn_odd words triggers".split()
    ]
)

Span = tuple[int, int]


def find_candidate_passages(text: str) -> Iterator[list[Span]]:
    """Yield the token spans of each passage close enough to a trigger to affect detection."""
    window_size = MAX_TOKENS + 2 * CONTEXT_TOKENS
    position = 0
    while trigger := TRIGGER_PATTERN.search(text, position):
        # Tokenization is symmetric, so scan backwards for the start to avoid tokenizing all the
        # preceding text.
        start = trigger.start()
        for _, token in zip(
            range(window_size), TOKEN_PATTERN.finditer(text[position:start][::-1])
        ):
            start = trigger.start() - token.end()
        spans, tokens_since_trigger = [], 0
        for token in TOKEN_PATTERN.finditer(text, start):
            spans.append(token.span())
            tokens_since_trigger = (
                0 if TRIGGER_PATTERN.search(token[0]) else tokens_since_trigger + 1
            )
            if tokens_since_trigger == 2 * window_size:
                del spans[-window_size:]
                break
        position = spans[-1][1]
        yield spans


def luhn_sum(digits: str, is_last_doubled: bool = False) -> int:
    """Return the Luhn sum of ASCII digits, which is a multiple of ten for a valid number."""
    plain = digits[::-1][is_last_doubled::2]
    doubled = digits[::-1][not is_last_doubled :: 2]
    return sum((plain + doubled.translate(LUHN_DOUBLING_TABLE)).encode()) - ord(
        "0"
    ) * len(digits)


class Tokens:
    """A flat token table for a batch of passages, each padded with empty tokens on both sides."""

    def __init__(self, passages: Sequence[tuple[str, Sequence[Span]]]):
        padding = [(0, 0)] * CONTEXT_TOKENS
        self.offsets = lengths_to_offsets(
            [len(spans) + 2 * CONTEXT_TOKENS for _, spans in passages]
        )
        self.spans = [
            span for _, spans in passages for span in (*padding, *spans, *padding)
        ]
        self.table = np.zeros(len(self.spans), TOKEN_ATTRIBUTES_DTYPE)
        cache: dict[tuple[str, bool], tuple] = {}
        for (text, spans), offset in zip(passages, self.offsets):
            for token_idx, (start, end) in enumerate(spans, offset + CONTEXT_TOKENS):
                key = text[start:end], start > 0 and not text[start - 1].isspace()
                self.table[token_idx] = cache.get(key) or cache.setdefault(
                    key, _compute_token_attributes(*key)
                )

    def sequences(self) -> np.ndarray:
        """Return the passage index of each token."""
        return get_parent_indices(self.offsets)

    def candidates(self) -> Iterator[Candidates]:
        """Yield the candidate segments of each length, updating their aggregates incrementally."""
        table = self.table
        cumsums = {
            name: lengths_to_offsets(table[name])
            for name in ("digits", "chars", "words", "triggers")
        }
        starts = np.arange(len(table))
        fine, coarse, flags = np.zeros((3, len(table)), np.uint64)
        luhn = np.zeros((2, len(table)), np.int64)
        for length in range(1, MAX_TOKENS + 1):
            starts = starts[table["chars"][starts + length - 1] > 0]
            last_token = table[starts + length - 1]
            fine[starts] = fine[starts] * HASH_BASE + (
                last_token["fine"] >> int(length == 1)
            )
            coarse[starts] = coarse[starts] * HASH_BASE + (
                last_token["coarse"] >> int(length == 1)
            )
            flags[starts] |= last_token["flags"]
            parity = last_token["digits"] % 2
            luhn[:, starts] = (
                luhn[parity, starts] + last_token["luhn_even"],
                luhn[1 - parity, starts] + last_token["luhn_odd"],
            )
            first = starts[
                cumsums["triggers"][starts + length]
                > cumsums["triggers"][starts - CONTEXT_TOKENS]
            ]
            end = first + length
            counts = [
                cumsums[name][end] - cumsums[name][first]
                for name in ("digits", "chars", "words")
            ]
            aggregates = (
                fine[first],
                coarse[first],
                flags[first],
                luhn[0, first] % 10 == 0,
                *counts,
            )
            yield Candidates(first, end, self._features(first, end, *aggregates))

    def _features(
        self, first: np.ndarray, end: np.ndarray, *aggregates: np.ndarray
    ) -> np.ndarray:
        fine, coarse, flags, passes_luhn, num_digits, num_chars, num_words = aggregates
        word = self.table["word"]
        shape = self.table["coarse"]
        fine_shape = self.table["fine"]
        last, num_tokens = end - 1, end - first
        templates = [
            (),
            (num_words,),
            (num_tokens, num_words),
            (fine,),
            (coarse,),
            (coarse, flags),
            (flags, np.minimum(num_chars // 4, 12)),
            (np.minimum(num_digits, 24), passes_luhn & (num_digits > 12), flags & 0xFF),
            (self.table["prefix"][first], num_tokens),
            (word[first],),
            (word[last],),
            (fine_shape[first], fine_shape[last]),
            (shape[first - 1], shape[first]),
            (shape[first - 2], shape[first - 1], shape[first]),
            (shape[last], shape[end]),
            (shape[last], shape[end], shape[end + 1]),
            (word[first - 1], shape[first]),
            (word[first - 2], word[first - 1]),
            (word[first - 3], word[first - 2], word[first - 1]),
            (word[end],),
        ]
        columns = []
        for template_id, components in enumerate(templates, 1):
            hashes = np.full(len(first), template_id, np.uint64)
            for component in components:
                hashes = hashes * HASH_BASE + component.astype(np.uint64)
            columns.append((mix64(hashes) >> 64 - FEATURE_BITS).astype(np.int32))
        return np.stack(columns, axis=1)


def _compute_token_attributes(token: str, is_attached: bool) -> tuple:
    """Return a token's ``TOKEN_ATTRIBUTES_DTYPE`` record.

    The lowest bit of each shape is set if no whitespace separates the token from the previous one.
    """
    token_class = _classify_token(token)
    lower = token.lower()
    digits = token if token_class == "digits" else ""
    coarse = (
        token
        if token_class == "other"
        else "cue" if lower in CUE_WORDS else token_class
    )
    length_bucket = (
        min(len(token), 20)
        if digits
        else min(len(token) // 5, 9) * (not token.isalpha())
    )
    flags = 1 << TOKEN_CLASSES.index(token_class) | (
        len(digits) > 3 or digits.zfill(3) > "255"
    ) << len(TOKEN_CLASSES)
    if lower in INDICATOR_TOKENS:
        flags |= 2 << len(TOKEN_CLASSES) + INDICATOR_TOKENS.index(lower)
    hash_inputs = (
        "0" if digits else lower,
        "0" if digits else token[:4],
        f"{coarse} {length_bucket}",
        coarse,
    )
    word, prefix, *shapes = (zlib.crc32(text.encode()) for text in hash_inputs)
    return (
        *(word, prefix, *[shape << 1 | is_attached for shape in shapes], flags),
        *(len(digits), len(token), luhn_sum(digits), luhn_sum(digits, True)),
        *(token.isalpha(), TRIGGER_PATTERN.search(token) is not None),
    )


def _classify_token(token: str) -> str:
    if token.isalpha():
        return "title" if token.istitle() else "upper" if token.isupper() else "lower"
    if not token.isalnum():
        return "other"
    if token.isascii() and token.isdigit():
        return "digits"
    return (
        "hex"
        if HEX_PATTERN.fullmatch(token)
        else "upper-mixed" if token.isupper() else "mixed"
    )
