"""Vectorized tokenization and word hashing that avoids creating a Python object per word."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.arrays import mix64, concat_ranges, mark_run_starts, unpack_lists

# Odd base of the polynomial n-gram hash, computed modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15
# Block size for word hashing. The rare words over LONG_WORD_BYTES are hashed individually.
BLOCK_BYTES = 8
LONG_WORD_BYTES = 64
BLOCK_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(BLOCK_BYTES + 1)], np.uint64
)

IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts, stored as flat arrays. Null texts have no words."""

    data: np.ndarray  # concatenated UTF-8 bytes of all texts
    byte_offsets: np.ndarray  # text boundaries in data
    starts: np.ndarray  # start byte offset of each word
    ends: np.ndarray  # end byte offset of each word (exclusive)
    hashes: np.ndarray  # 64-bit hash of each word
    offsets: np.ndarray  # text boundaries in the per-word arrays


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, preserving case and punctuation."""
    data, byte_offsets = _padded_bytes(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    return _tokenize(data, byte_offsets, ~is_space)


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Lowercase texts and split them on whitespace and punctuation."""
    data, byte_offsets = _padded_bytes(pc.utf8_lower(texts))
    in_word = IS_WORD_BYTE[data]
    # U+0080 to U+00BF and U+2000 to U+203F contain the typographic spaces, quotes and dashes.
    latin1_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero(data == 0xE2)
    in_word[latin1_starts[:, None] + np.arange(2)] = False
    in_word[
        three_byte_starts[data[three_byte_starts + 1] == 0x80][:, None] + np.arange(3)
    ] = False
    return _tokenize(data, byte_offsets, in_word)


def hash_ngrams(
    words: TokenizedTexts, ngram_size: int, *, keep_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and starting word index of every n-gram in each text.

    With ``keep_short``, a non-empty text with fewer than ``ngram_size`` words counts as one n-gram.
    """
    hashes = words.hashes.copy()
    for shift in range(1, ngram_size):
        hashes[:-shift] += words.hashes[shift:] * pow(HASH_BASE, shift, 1 << 64)

    word_counts = np.diff(words.offsets)
    ngram_counts = np.maximum(word_counts - ngram_size + 1, 0)
    if keep_short:
        is_short = (word_counts > 0) & (ngram_counts == 0)
        ngram_counts[is_short] = 1
        short_starts = words.offsets[:-1][is_short]
        hashes[short_starts] = 0
        for shift in range(ngram_size - 1):
            active_starts = short_starts[word_counts[is_short] > shift]
            hashes[active_starts] += words.hashes[active_starts + shift] * pow(
                HASH_BASE, shift, 1 << 64
            )
    positions = concat_ranges(words.offsets[:-1], ngram_counts)
    return hashes[positions], positions


def shingle_sets(
    words: TokenizedTexts, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram hashes in ascending order, as values and offsets."""
    hashes, positions = hash_ngrams(words, ngram_size, keep_short=True)
    offsets = np.searchsorted(positions, words.offsets)
    distinct_indices = np.flatnonzero(sort_and_mark_distinct(hashes, offsets))
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def sort_and_mark_distinct(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sort each list in place and return a mask of each value's first occurrence in its list."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = mark_run_starts(values)
    is_first[offsets[offsets < len(values)]] = True
    return is_first


def _padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return bytes and offsets, padding each text with spaces so block reads stay within it."""
    return unpack_lists(
        pc.binary_join_element_wise(
            texts.cast("string").fill_null(""), " " * BLOCK_BYTES, ""
        )
    )


def _tokenize(
    data: np.ndarray, byte_offsets: np.ndarray, in_word: np.ndarray
) -> TokenizedTexts:
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    hashes = _hash_words(data, starts, ends - starts)
    return TokenizedTexts(
        data, byte_offsets, starts, ends, hashes, np.searchsorted(starts, byte_offsets)
    )


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    blocks = np.ndarray(max(len(data) - BLOCK_BYTES + 1, 0), "<u8", data, strides=1)
    first_blocks = blocks[starts] & BLOCK_MASKS[np.minimum(lengths, BLOCK_BYTES)]
    hashes = mix64(first_blocks + lengths.astype(np.uint64) * HASH_BASE)
    pending = np.flatnonzero(lengths > BLOCK_BYTES)
    for offset in range(BLOCK_BYTES, LONG_WORD_BYTES, BLOCK_BYTES):
        pending = pending[lengths[pending] > offset]
        mask = BLOCK_MASKS[np.minimum(lengths[pending] - offset, BLOCK_BYTES)]
        hashes[pending] = mix64(
            hashes[pending] ^ (blocks[starts[pending] + offset] & mask)
        )
    for idx in pending[lengths[pending] > LONG_WORD_BYTES]:
        hashes[idx] = xxhash.xxh3_64_intdigest(
            data[starts[idx] : starts[idx] + lengths[idx]]
        )
    return hashes
