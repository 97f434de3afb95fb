"""A semi-Markov conditional random field (Sarawagi and Cohen, NeurIPS 2004).

A labelling splits a token sequence into typed segments and single outside tokens. Its score is the
sum of the segment-level feature weights, plus a transition weight for each pair of directly
adjacent segments. Outside tokens score 0.
"""

import heapq
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

FEATURE_BITS = 18
EPOCHS = 4
LEARNING_RATE = 0.5
# Initial AdaGrad accumulator value, which keeps the weights of rare features small.
DAMPING = 1.0


class Candidates(NamedTuple):
    """Candidate segments, each with a token range and a row of features."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


class Batch(NamedTuple):
    """A batch of training sequences, with tokens indexed consecutively across sequences."""

    offsets: np.ndarray  # token offsets of the sequence boundaries
    candidates: Candidates
    types: np.ndarray  # each candidate's gold type, or -1 if it is not a segment


class SemiCrf(NamedTuple):
    """Model parameters: per-type feature ``weights`` and transition weights (``touching``)."""

    weights: np.ndarray
    touching: np.ndarray

    def scores(self, candidates: Candidates) -> np.ndarray:
        """Return the score of each candidate for each type."""
        return sum(self.weights[column] for column in candidates.features.T)

    def promising(self, candidates: Candidates) -> list[tuple[int, int, int, float]]:
        """Return (start, end, type, score) for each segment that could be in the best labelling.

        Pruned segments cannot beat labelling their tokens as outside, regardless of transitions.
        """
        scores = self.scores(candidates)
        rows, types = np.nonzero(scores + 2 * self.touching.max(initial=0) > 0)
        columns = (
            candidates.starts[rows],
            candidates.ends[rows],
            types,
            scores[rows, types],
        )
        return list(zip(*[column.tolist() for column in columns]))

    def decode(
        self, segments: Sequence[tuple[int, int, int, float]]
    ) -> list[tuple[int, int, int]]:
        """Return the (start, end, type) segments of the best labelling, using Viterbi decoding."""
        segments = sorted(segments)
        # A path is represented as (score, index of its last segment).
        best_closed, backpointers = (0.0, -1), []
        paths_by_end: dict[int, list[tuple[float, int]]] = {}
        open_ends: list[int] = []
        for idx, (start, end, segment_type, score) in enumerate(segments):
            while open_ends and open_ends[0] < start:
                best_closed = max(
                    best_closed, *paths_by_end.pop(heapq.heappop(open_ends))
                )
            adjacent_paths = [
                (
                    path_score + self.touching[segments[last_idx][2], segment_type],
                    last_idx,
                )
                for path_score, last_idx in paths_by_end.get(start, [])
            ]
            path_score, last_idx = max([best_closed, *adjacent_paths])
            backpointers.append(last_idx)
            if end not in paths_by_end:
                heapq.heappush(open_ends, end)
            paths_by_end.setdefault(end, []).append((path_score + score, idx))

        _, last_idx = max([best_closed, *map(max, paths_by_end.values())])
        best_path = []
        while last_idx >= 0:
            best_path.append(segments[last_idx][:3])
            last_idx = backpointers[last_idx]
        return best_path[::-1]


def fit(batches: Sequence[Batch], num_types: int) -> SemiCrf:
    """Train with AdaGrad to maximise the conditional likelihood of the gold labellings."""
    model = SemiCrf(
        np.zeros((1 << FEATURE_BITS, num_types), np.float32),
        np.zeros((num_types, num_types)),
    )
    grad_sq_sums = SemiCrf(*[np.full_like(param, DAMPING) for param in model])
    batch_features = [
        np.unique(batch.candidates.features.ravel(), return_inverse=True)
        for batch in batches
    ]
    for _ in range(EPOCHS):
        for batch, (feature_ids, inverse) in zip(batches, batch_features):
            errors, transition_grad = compute_marginals(model, batch)
            gold = np.flatnonzero(batch.types >= 0)
            gold = gold[np.argsort(batch.candidates.starts[gold])]
            errors[gold, batch.types[gold]] -= 1
            next_starts = batch.candidates.starts[gold[1:]]
            is_adjacent = (batch.candidates.ends[gold[:-1]] == next_starts) & ~np.isin(
                next_starts, batch.offsets
            )
            np.subtract.at(
                transition_grad,
                (
                    batch.types[gold[:-1][is_adjacent]],
                    batch.types[gold[1:][is_adjacent]],
                ),
                1,
            )

            width = batch.candidates.features.shape[1]
            type_grads = [
                np.bincount(inverse, np.repeat(error, width), len(feature_ids))
                for error in errors.T
            ]
            weight_grad = np.stack(type_grads, axis=1)
            grad_sq_sums.weights[feature_ids] += weight_grad**2
            model.weights[feature_ids] -= (
                LEARNING_RATE * weight_grad / np.sqrt(grad_sq_sums.weights[feature_ids])
            )
            grad_sq_sums.touching[:] += transition_grad**2
            model.touching[:] -= (
                LEARNING_RATE * transition_grad / np.sqrt(grad_sq_sums.touching)
            )
    return model


def compute_marginals(model: SemiCrf, batch: Batch) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability of each (candidate, type) and the expected transition counts.

    The forward-backward algorithm is vectorized over all sequences, padded with outside tokens.
    """
    starts, ends, _ = batch.candidates
    seq_ids = np.searchsorted(batch.offsets, starts, "right") - 1
    starts = starts - batch.offsets[seq_ids]
    ends = ends - batch.offsets[seq_ids]
    num_tokens = ends.max(initial=0)
    max_segment_len = (ends - starts).max(initial=0)
    shape = len(batch.offsets) - 1, len(model.touching)
    potentials = np.exp(model.scores(batch.candidates), dtype=float)
    dense_potentials = np.zeros((num_tokens, max_segment_len, *shape))
    dense_potentials[starts, ends - starts - 1, seq_ids] = potentials
    transitions = np.exp(model.touching)

    # Forward pass: total weight of the prefixes that end in each type, or that can precede it.
    alpha_end, alpha_start = np.zeros((2, num_tokens + max_segment_len + 1, *shape))
    alpha_outside = np.ones((shape[0], 1))
    for pos in range(num_tokens):
        alpha_start[pos] = alpha_outside + alpha_end[pos] @ transitions
        alpha_end[pos + 1 : pos + 1 + max_segment_len] += (
            alpha_start[pos] * dense_potentials[pos]
        )
        alpha_outside = alpha_outside + alpha_end[pos].sum(axis=1, keepdims=True)

    # Backward pass: total weight of the suffixes that start with each type, or that can follow it.
    beta_start = np.zeros_like(alpha_end)
    beta_end = np.ones_like(alpha_end)
    total = np.ones((shape[0], 1))
    for pos in reversed(range(num_tokens)):
        beta_window = beta_end[pos + 1 : pos + 1 + max_segment_len]
        beta_start[pos] = (dense_potentials[pos] * beta_window).sum(axis=0)
        beta_end[pos] = total + beta_start[pos] @ transitions.T
        total = total + beta_start[pos].sum(axis=1, keepdims=True)

    unnormalized = alpha_start[starts, seq_ids] * potentials * beta_end[ends, seq_ids]
    return (
        unnormalized / total[seq_ids],
        np.einsum("psj,psk->jk", alpha_end / total, beta_start) * transitions,
    )
