"""Weak supervision for text quality: heuristic labeling functions and a label model.

Each labeling function is noisy, and several cover each kind of low-quality text. The label model
(Dawid and Skene, 1979) estimates their accuracy on good and bad texts from their agreement alone,
and converts a document's votes into the probability that it is good.
"""

import string
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import sum_lists, get_parent_indices, mark_run_starts
from tallyhouse.llm.words import TokenizedTexts, shingle_sets, sort_and_mark_distinct

GOOD, BAD, ABSTAIN = "+", "-", "."


class LabelingFunction(NamedTuple):
    """A rule that votes when a feature reaches ``good`` or ``bad``, and abstains in between."""

    measure: str
    good: float
    bad: float
    min_words: int  # abstains on shorter texts


LABELING_FUNCTIONS = (
    LabelingFunction("letter_share", good=0.88, bad=0.75, min_words=20),
    LabelingFunction("symbols_per_word", good=0.05, bad=0.25, min_words=10),
    LabelingFunction("doubled_marks_per_word", good=0.05, bad=0.25, min_words=10),
    LabelingFunction("capital_share", good=0.2, bad=0.6, min_words=10),
    LabelingFunction("clean_word_share", good=0.7, bad=0.52, min_words=30),
    LabelingFunction("short_word_share", good=0.1, bad=0.03, min_words=40),
    LabelingFunction("top_word_share", good=0.13, bad=0.3, min_words=40),
    LabelingFunction("echo_share", good=0.1, bad=0.35, min_words=15),
    LabelingFunction("vocabulary_growth", good=0.8, bad=0.65, min_words=15),
    LabelingFunction("distinct_pair_share", good=0.6, bad=0.3, min_words=30),
)

LETTER, CAPITAL, MARK, SYMBOL = 1, 2, 4, 8
# Punctuation that is rare in prose. Non-ASCII bytes count as letters.
SYMBOLS = "#$%&*+<=>@\\^_`{|}~"
BYTE_CLASS_FLAGS = np.array(
    [
        LETTER * (byte >= 0x80 or chr(byte).isalpha())
        + CAPITAL * (chr(byte) in string.ascii_uppercase)
        + MARK * (chr(byte) in string.punctuation)
        + SYMBOL * (chr(byte) in SYMBOLS)
        for byte in range(256)
    ],
    np.uint8,
)

# Priors: a labeling function accepts nearly all good texts and rejects half of the bad ones, and
# most texts are good. PRIOR_DOCUMENTS is the strength of these priors, as a pseudo-count.
PRIOR_ON_GOOD = 0.995
PRIOR_ON_BAD = 0.5
PRIOR_GOOD_SHARE = 0.8
PRIOR_DOCUMENTS = 10
MAX_ITERATIONS = 1000
TOLERANCE = 1e-8


def repeated_word_mask(words: TokenizedTexts, lag: int) -> np.ndarray:
    """Return a mask of the words that equal the word ``lag`` positions earlier in the same text."""
    is_repeat = np.zeros(len(words.hashes), bool)
    is_repeat[lag:] = words.hashes[lag:] == words.hashes[:-lag]
    leading_indices = (words.offsets[:, None] + np.arange(lag)).ravel()
    is_repeat[leading_indices[leading_indices < len(is_repeat)]] = False
    return is_repeat


def compute_text_features(words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Compute the per-text features used by the labeling functions."""
    word_counts = np.maximum(np.diff(words.offsets), 1)
    word_lengths = words.ends - words.starts
    byte_classes = BYTE_CLASS_FLAGS[words.data]

    def count_bytes(flags: np.ndarray) -> np.ndarray:
        return sum_lists(flags > 0, words.byte_offsets)

    def word_share(flags: np.ndarray) -> np.ndarray:
        return sum_lists(flags, words.offsets) / word_counts

    letter_counts = count_bytes(byte_classes & LETTER)
    is_repeated_punct = (
        ((byte_classes & MARK) > 0)
        & ~mark_run_starts(words.data)
        & (words.data != ord("."))
    )
    is_clean_word = (
        byte_classes[words.starts] & byte_classes[words.ends - 1] & LETTER
    ) > 0
    distinct_indices = np.flatnonzero(
        sort_and_mark_distinct(words.hashes.copy(), words.offsets)
    )
    vocab_offsets = np.searchsorted(distinct_indices, words.offsets)
    top_word_counts = np.zeros(len(word_counts), np.int64)
    np.maximum.at(
        top_word_counts,
        get_parent_indices(vocab_offsets),
        np.diff(distinct_indices, append=len(words.hashes)),
    )
    return {
        "letter_share": letter_counts
        / np.maximum(sum_lists(word_lengths, words.offsets), 1),
        "symbols_per_word": count_bytes(byte_classes & SYMBOL) / word_counts,
        "doubled_marks_per_word": count_bytes(is_repeated_punct) / word_counts,
        "capital_share": count_bytes(byte_classes & CAPITAL)
        / np.maximum(letter_counts, 1),
        "clean_word_share": word_share(is_clean_word),
        "short_word_share": word_share(is_clean_word & (word_lengths <= 3)),
        "top_word_share": top_word_counts / word_counts,
        "echo_share": word_share(
            repeated_word_mask(words, 1) | repeated_word_mask(words, 2)
        ),
        "vocabulary_growth": np.log1p(np.diff(vocab_offsets)) / np.log1p(word_counts),
        "distinct_pair_share": np.diff(shingle_sets(words, 2)[1]) / word_counts,
    }


def apply_labeling_functions(words: TokenizedTexts) -> list[str]:
    """Return each text's vote pattern, with one character per labeling function."""
    features = compute_text_features(words)
    word_counts = np.diff(words.offsets)
    vote_columns = []
    for name, good_threshold, bad_threshold, min_words in LABELING_FUNCTIONS:
        score = (features[name] - bad_threshold) / (good_threshold - bad_threshold)
        conditions = [word_counts < min_words, score >= 1, score <= 0]
        vote_columns.append(
            np.select(conditions, [ABSTAIN, GOOD, BAD], ABSTAIN).tolist()
        )
    return ["".join(votes) for votes in zip(*vote_columns)]


class LabelModel(NamedTuple):
    """The class prior for good texts, and each labeling function's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, patterns: Sequence[str]) -> np.ndarray:
        """Return the probability that a text is good, given each vote pattern."""
        good_votes, bad_votes = _vote_indicators(patterns, len(self.accuracy_on_good))
        log_odds = (
            np.log(self.good_share / (1 - self.good_share))
            + good_votes @ np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
            + bad_votes @ np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        )
        return logistic(log_odds)


def fit_label_model(
    pattern_counts: Mapping[str, int], labellers: int = len(LABELING_FUNCTIONS)
) -> LabelModel:
    """Fit the label model by expectation-maximization, given the text count per vote pattern."""
    patterns = sorted(pattern_counts)
    text_counts = np.array([pattern_counts[pattern] for pattern in patterns], float)
    good_votes, bad_votes = _vote_indicators(patterns, labellers)

    def smoothed_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + prior * PRIOR_DOCUMENTS) / (trials + PRIOR_DOCUMENTS)

    posterior = (bad_votes.sum(axis=1) < 2).astype(float)
    for _ in range(MAX_ITERATIONS):
        good_counts = text_counts * posterior
        bad_counts = text_counts * (1 - posterior)
        model = LabelModel(
            float(
                smoothed_rate(good_counts.sum(), text_counts.sum(), PRIOR_GOOD_SHARE)
            ),
            smoothed_rate(
                good_counts @ good_votes,
                good_counts @ (good_votes + bad_votes),
                PRIOR_ON_GOOD,
            ),
            smoothed_rate(
                bad_counts @ bad_votes,
                bad_counts @ (good_votes + bad_votes),
                PRIOR_ON_BAD,
            ),
        )
        posterior, prev_posterior = model.posterior(patterns), posterior
        if np.abs(posterior - prev_posterior).max(initial=0) < TOLERANCE:
            break
    return model


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def _vote_indicators(
    patterns: Sequence[str], labellers: int
) -> tuple[np.ndarray, np.ndarray]:
    votes = np.array([list(pattern) for pattern in patterns], str).reshape(
        -1, labellers
    )
    return (votes == GOOD).astype(float), (votes == BAD).astype(float)
