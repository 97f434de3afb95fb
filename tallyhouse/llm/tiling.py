"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.words import HASH_BASE

INITIAL_SEARCH_LENGTH = 16

# (pattern start, text start, length)
Tile = tuple[int, int, int]


def find_greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Tile two sequences of word hashes with common runs of at least ``min_match`` words.

    Repeatedly marks the longest unmarked match, breaking ties by earliest position. Tiles never
    overlap and may appear in any order in either sequence. Long matches are found first, so
    searches for shorter ones only consider the remaining unmarked words.
    """
    pattern_unmarked = np.ones(len(pattern), bool)
    text_unmarked = np.ones(len(text), bool)
    tiles: list[Tile] = []
    search_length = max(INITIAL_SEARCH_LENGTH, min_match)
    while True:
        heap = sorted(
            _find_maximal_matches(
                pattern, text, pattern_unmarked, text_unmarked, search_length
            )
        )
        while heap:
            neg_length, p, t = heapq.heappop(heap)
            length = -neg_length
            unmarked = pattern_unmarked[p : p + length] & text_unmarked[t : t + length]
            if unmarked.all():
                pattern_unmarked[p : p + length] = text_unmarked[t : t + length] = False
                tiles.append((p, t, length))
                continue
            run_bounds = np.flatnonzero(
                np.diff(unmarked, prepend=False, append=False)
            ).tolist()
            for start, end in zip(run_bounds[0::2], run_bounds[1::2]):
                if end - start >= search_length:
                    heapq.heappush(heap, (start - end, p + start, t + start))
        if search_length == min_match or pattern_unmarked.sum() < min_match:
            return tiles
        search_length = max(search_length // 2, min_match)


def _find_maximal_matches(
    pattern: np.ndarray,
    text: np.ndarray,
    pattern_unmarked: np.ndarray,
    text_unmarked: np.ndarray,
    search_length: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield (-length, pattern start, text start) for unmarked matches of at least ``search_length``."""
    pattern_starts, pattern_hashes = _hash_unmarked_windows(
        pattern, pattern_unmarked, search_length
    )
    text_starts, text_hashes = _hash_unmarked_windows(
        text, text_unmarked, search_length
    )
    starts_by_hash = defaultdict(list)
    for p, window_hash in zip(pattern_starts.tolist(), pattern_hashes.tolist()):
        starts_by_hash[window_hash].append(p)
    has_match = np.isin(text_hashes, pattern_hashes)
    for t, window_hash in zip(
        text_starts[has_match].tolist(), text_hashes[has_match].tolist()
    ):
        for p in starts_by_hash[window_hash]:
            prev_unmarked = p and t and pattern_unmarked[p - 1] and text_unmarked[t - 1]
            if prev_unmarked and pattern[p - 1] == text[t - 1]:
                continue
            max_length = min(len(pattern) - p, len(text) - t)
            p_slice = slice(p, p + max_length)
            t_slice = slice(t, t + max_length)
            is_match = (
                (pattern[p_slice] == text[t_slice])
                & pattern_unmarked[p_slice]
                & text_unmarked[t_slice]
            )
            length = max_length if is_match.all() else int(is_match.argmin())
            if length >= search_length:
                yield -length, p, t


def _hash_unmarked_windows(
    words: np.ndarray, unmarked: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and Karp-Rabin hash of each unmarked window, computed from prefix sums."""
    marked_counts = lengths_to_offsets(~unmarked)
    starts = np.flatnonzero(marked_counts[width:] == marked_counts[:-width])
    powers, inverse_powers = (
        np.cumprod(np.full(len(words), base, np.uint64))
        for base in (HASH_BASE, pow(HASH_BASE, -1, 1 << 64))
    )
    prefix_sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers, out=prefix_sums[1:])
    return (
        starts,
        (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers[starts],
    )
