"""Tokenize documents and split them into pieces that fit in a training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    get_parent_indices,
    pack_lists,
    concat_ranges,
    slice_text_batches,
    unpack_lists,
)

TOKEN_DTYPE = np.dtype("<u4")
# Text tokenized per batch. Larger batches reuse more repeated words but need 20x this in memory.
BATCH_BYTES = 3 << 20
# Longer runs of text without a space fall back to ``tokenizers``, which handles any length.
LONG_CHUNK_BYTES = 4096

# The byte-level BPE pre-tokenization regex, and the bytes that tokenizer files store unchanged.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of up to ``capacity`` tokens.

    ``tokenizer_path`` is a ``tokenizers`` JSON file that only needs to exist on the driver. No
    special tokens are added. Only documents that exceed ``capacity`` are split, and only the first
    piece may be shorter. The output columns are ``doc_id``, ``piece`` (zero-based), ``start`` (token
    offset in the document), ``length`` and ``ids`` (packed little-endian uint32).

    Null or empty text yields only ``end_id``. Document IDs are passed through and may be null, and
    duplicate rows produce duplicate pieces. Other columns are not read.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, _extract_bpe_ranks(tokenizer_json))
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_text_batches(batches, BATCH_BYTES):
            encoder = encoder or Encoder(*tokenizer_bc.value)
            ids, offsets = encoder.encode(batch["text"].fill_null(""))
            ids = np.insert(ids, offsets[1:], end_id)
            yield _split_into_pieces(
                batch["doc_id"], ids, np.diff(offsets) + 1, capacity
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize_partition, schema
    )


class Encoder:
    """Produces the same token IDs as ``tokenizers``, about 10x faster for plain byte-level BPE.

    These tokens never span the boundary between a word and the following space, so texts are split
    into chunks there. Each distinct chunk is encoded once by ``tiktoken`` with the same vocabulary.
    """

    def __init__(self, tokenizer_json: str, ranks: tuple[dict, dict] | None):
        self._definition = tokenizer_json
        self._general = None
        self._fast = None
        if ranks:
            mergeable_ranks, special_tokens = ranks
            self._fast = tiktoken.Encoding(
                "corpus",
                pat_str=SPLIT_PATTERN,
                mergeable_ranks=mergeable_ranks,
                special_tokens=special_tokens,
            )
            vocab = mergeable_ranks | {
                token.encode(): token_id for token, token_id in special_tokens.items()
            }
            self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int32)
            self._token_bytes[list(vocab.values())] = list(map(len, vocab))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs of all texts as a flat array, with per-text offsets."""
        if self._fast is None:
            encoded = [self._encode_any(text) for text in texts.to_pylist()]
            return np.concatenate(encoded), lengths_to_offsets(
                [len(ids) for ids in encoded]
            )
        data, text_offsets = unpack_lists(texts)
        is_boundary = _is_word_end(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = pack_lists(data, boundaries).dictionary_encode()
        ids, offsets = self._encode_chunks(*unpack_lists(chunks.dictionary))
        dict_indices = chunks.indices.to_numpy()
        lengths = np.diff(offsets)[dict_indices]
        chunk_offsets = np.searchsorted(boundaries, text_offsets)
        return (
            ids[concat_ranges(offsets[dict_indices], lengths)],
            lengths_to_offsets(lengths)[chunk_offsets],
        )

    def _encode_chunks(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode chunks adjoining at word ends in one call, then split the IDs by byte offset."""
        long_chunks = np.flatnonzero(np.diff(offsets) > LONG_CHUNK_BYTES)
        is_break = ~_is_word_end(data)[offsets]
        is_break[long_chunks] = is_break[long_chunks + 1] = True
        long_starts = set(offsets[long_chunks].tolist())
        encoded = [np.zeros(0, TOKEN_DTYPE)]
        for start, end in pairwise(offsets[is_break].tolist()):
            text = data[start:end].tobytes().decode()
            if start in long_starts:
                encoded.append(self._encode_any(text))
            else:
                encoded.append(self._fast.encode_to_numpy(text, allowed_special="all"))
        ids = np.concatenate(encoded)
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    def _encode_any(self, text: str) -> np.ndarray:
        if self._general is None:
            self._general = Tokenizer.from_str(self._definition)
            self._general.no_truncation()
            self._general.no_padding()
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, TOKEN_DTYPE
        )


def _is_word_end(data: np.ndarray) -> np.ndarray:
    """Flag the UTF-8 byte offsets where a space follows a known non-whitespace character."""
    is_visible = (data > 0x20) & (data < 0x7F)
    # No two-byte character from U+00C0 onwards is whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_end = np.zeros(len(data) + 1, bool)
    is_end[1:-1] = is_visible[:-1] & (data[1:] == 0x20)
    return is_end


def _extract_bpe_ranks(
    tokenizer_json: str,
) -> tuple[dict[bytes, int], dict[str, int]] | None:
    """Return ranks and special tokens for plain byte-level BPE with IDs in merge order, else None."""
    spec = json.loads(tokenizer_json)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            spec["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or any(map(model.get, unsupported_options))
        )
        and not any(
            " " in token["content"] or token["single_word"] for token in added_tokens
        )
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
    )
    if not is_plain_bpe:
        return None
    remapped_bytes = [byte for byte in range(256) if byte not in VISIBLE_BYTES]
    byte_decoder = {byte: byte for byte in VISIBLE_BYTES} | dict(
        enumerate(remapped_bytes, 256)
    )
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, byte_decoder), *merged_tokens]
    vocab = model["vocab"]
    if not vocab.keys() >= set(tokens):
        return None
    if any(vocab[prev] >= vocab[curr] for prev, curr in pairwise(merged_tokens)):
        return None
    mergeable_ranks = {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in tokens
    }
    return mergeable_ranks, {token["content"]: token["id"] for token in added_tokens}


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    num_extra_pieces, remainders = np.divmod(lengths - 1, capacity)
    offsets = lengths_to_offsets(num_extra_pieces + 1)
    doc_indices = get_parent_indices(offsets)
    piece_indices = np.arange(len(doc_indices)) - offsets[doc_indices]
    ends = remainders[doc_indices] + 1 + piece_indices * capacity
    starts = np.maximum(ends - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": pack_lists(token_ids, lengths_to_offsets(ends - starts)),
        }
    )
