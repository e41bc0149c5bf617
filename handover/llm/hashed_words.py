"""Word tokenization and feature hashing of words and their prefixes (stems)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from handover.llm.arrays import (
    binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
    hash_uint64,
)

HASH_BITS = 31
# Prefix lengths in bytes. Stems let a model generalise to unseen forms of a word.
STEM_LENGTHS = (4, 5, 6, 7, 8, 10)

_IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
# UTF-8 lead byte and sequence length for Latin-1 punctuation and for U+2000 to U+2FFF.
_PUNCTUATION_LENGTH_BY_LEAD_BYTE = {0xC2: 2, 0xE2: 3}


class HashedWords(NamedTuple):
    """Dictionary-encoded texts: text i is `words[offsets[i]:offsets[i + 1]]`.

    Each word is a row index into `hashes`. A row holds the hash of the lowercased word followed by
    the hashes of its stems, with -1 where the word is no longer than the stem length.
    """

    words: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray


def hash_words(texts: pa.Array) -> HashedWords:
    """Tokenize full texts on whitespace and punctuation, and hash each distinct word once."""
    data, text_offsets = flatten_to_bytes(texts)
    in_word = _IS_WORD_BYTE.take(data)
    for lead_byte, length in _PUNCTUATION_LENGTH_BY_LEAD_BYTE.items():
        punctuation_indices = np.flatnonzero(data == lead_byte)[:, None] + np.arange(
            length
        )
        in_word.put(punctuation_indices, False, mode="clip")
    is_boundary = np.diff(in_word, prepend=False, append=False)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = in_word[boundaries[:-1]]
    words = binary_array(
        data[in_word], lengths_to_offsets(np.diff(boundaries)[is_word])
    ).dictionary_encode()
    offsets = np.searchsorted(boundaries[:-1][is_word], text_offsets)
    vocabulary = pc.utf8_lower(words.dictionary.cast(pa.string()))
    return HashedWords(
        words.indices.to_numpy(), offsets, _hash_words_and_stems(vocabulary)
    )


def _hash_words_and_stems(words: pa.Array) -> np.ndarray:
    data, offsets = flatten_to_bytes(words)
    starts, lengths = offsets[:-1], np.diff(offsets)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        hash_uint64((concat_ranges(0, lengths) << 8 | data).view(np.uint64)),
        out=prefix_sums[1:],
    )

    def hash_prefixes(ends: np.ndarray, salt: int) -> np.ndarray:
        total = (
            prefix_sums.take(ends, mode="clip") - prefix_sums[starts] + np.uint64(salt)
        )
        return (hash_uint64(total) >> np.uint64(64 - HASH_BITS)).astype(np.int32)

    stem_hashes = [
        np.where(lengths > n, hash_prefixes(starts + n, salt=1), -1)
        for n in STEM_LENGTHS
    ]
    return np.column_stack([hash_prefixes(offsets[1:], salt=0), *stem_hashes])
