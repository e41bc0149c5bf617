"""Tokenize documents and split long ones into pieces that fit a training sequence."""

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from handover.llm.arrays import (
    binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
    split_batches_by_bytes,
)

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

_TOKEN_ID_DTYPE = np.dtype("<u4")
_BYTES_PER_BATCH = 4 << 20
_MAX_CACHED_WORDS = 1 << 20
_WORDS_PER_CALL = 128


def get_tokenizer_path(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each `text`, append `eos_token_id` and split into pieces of at most `max_tokens`.

    Only documents over the limit are split, and only their first piece can be short. Each piece has
    its `doc_id`, its index `piece`, the `start` and `length` of its token span, and the `ids` as
    little-endian unsigned 32-bit integers. The tokenizer is a byte-level BPE file for the
    `tokenizers` library, and only needs to be readable on the driver.

    A null or empty text yields one piece containing only `eos_token_id`. Duplicate rows yield
    duplicate pieces, a null `doc_id` is preserved, and other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _validate_byte_level_tokenizer(json.loads(tokenizer_json))
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = WordCachingTokenizer(tokenizer_broadcast.value)
        for batch in split_batches_by_bytes(batches, "text", _BYTES_PER_BATCH):
            ids, offsets = tokenizer.encode(batch["text"])
            ids_with_eos = np.insert(ids, offsets[1:], eos_token_id)
            yield _build_pieces_batch(
                batch["doc_id"], ids_with_eos, np.diff(offsets) + 1, max_tokens
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_partition, PIECES_SCHEMA
    )


class WordCachingTokenizer:
    """Tokenizer wrapper that produces identical ids but caches the encoding of each distinct word.

    No byte-level token spans a visible character and the whitespace after it, or a letter and a
    following full stop or comma. Texts can therefore be split there and encoded word by word.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit them."""
        data, text_offsets = flatten_to_bytes(texts)
        word_offsets = _word_offsets(data, text_offsets)
        words = binary_array(data, word_offsets).dictionary_encode()
        cache_indices = self._entries(words.dictionary)[words.indices.to_numpy()]
        lengths = self._lengths[cache_indices]
        ids = self._ids[
            concat_ranges(lengths_to_offsets(self._lengths)[cache_indices], lengths)
        ]
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, adding any words not yet cached."""
        if (
            len(self._words) > _MAX_CACHED_WORDS
            or self._words.nbytes > 4 * _BYTES_PER_BATCH
        ):
            self._forget()
        cache_indices = (
            pc.fill_null(pc.index_in(words, self._words), -1).to_numpy().copy()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        if len(cache_misses):
            self._learn(words.take(cache_misses))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False)
        chunks = np.array_split(strings, len(words) // _WORDS_PER_CALL + 1)
        ids = np.concatenate([self._ids_of(chunk) for chunk in chunks])
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), flatten_to_bytes(words)[1]
        )
        self._words = pa.concat_arrays([self._words, words])
        self._ids = np.concatenate([self._ids, ids])
        self._lengths = np.concatenate([self._lengths, np.diff(token_offsets)])

    def _ids_of(self, words: np.ndarray) -> np.ndarray:
        [encoded] = self._tokenizer.encode_batch_fast(
            [words.tolist()], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoded.ids, _TOKEN_ID_DTYPE)

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = np.empty(0, _TOKEN_ID_DTYPE)
        self._lengths = np.empty(0, np.int64)


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which texts can safely be split into words.

    Splits fall between texts, between a visible character and a space or newline, and between a
    lower-case letter and a full stop or comma.
    """
    # ASCII graphic characters and two-byte characters from U+00C0 up are known to be visible.
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_boundary[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _build_pieces_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_tokens)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = concat_ranges(0, piece_counts)
    end = (
        doc_lengths[doc_index]
        - (piece_counts[doc_index] - 1 - piece_index) * max_tokens
    )
    start = np.maximum(end - max_tokens, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": binary_array(
                ids, lengths_to_offsets(end - start) * _TOKEN_ID_DTYPE.itemsize
            ),
        }
    )


def _validate_byte_level_tokenizer(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = config["normalizer"] or pre_tokenizer.get("add_prefix_space")
    has_unsupported_tokens = any(
        token["lstrip"] or token["rstrip"] or re.search("[^!-~]|[.,]", token["content"])
        for token in config["added_tokens"]
    )
    if not splits_words or alters_text or has_unsupported_tokens:
        raise ValueError(
            "the tokenizer must be byte-level BPE and leave the text as it is"
        )
