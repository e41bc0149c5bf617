"""Suffix sorting to a fixed depth by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np

from handover.llm.arrays import sliding_uint64_view, run_boundaries

Q_GRAM = 8


def sort_suffixes(
    text: np.ndarray, suffix_lengths: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes of at least `depth` bytes, sorted by those bytes, and their buckets.

    `text` holds concatenated strings, and `suffix_lengths[i]` is the number of bytes from i to the
    end of its string. Two suffixes share a bucket if and only if their first `depth` bytes match.

    Suffixes are initially bucketed by their first q-gram, and each has a pointer to the slot where
    its bucket begins. A bucket is refined by sorting it on the pointers of the suffixes a fixed
    offset later. The pointers are updated in place, so each refinement doubles the sorted prefix.
    """
    suffixes = np.flatnonzero(suffix_lengths >= Q_GRAM)
    pointers = np.zeros(len(text), np.int64)

    def refine(slots: np.ndarray, keys: np.ndarray, sorted_bytes: int) -> None:
        order = np.argsort(keys)
        suffixes[slots] = members = suffixes[slots[order]]
        bounds = run_boundaries(keys[order])
        sizes = np.diff(bounds)
        pointers[members] = np.repeat(slots[bounds[:-1]], sizes)
        if sorted_bytes < depth:
            offset = min(sorted_bytes, depth - sorted_bytes)
            is_tied = np.repeat(sizes > 1, sizes) & (
                suffix_lengths[members] >= sorted_bytes + offset
            )
            members = members[is_tied]
            next_keys = pointers[members] << 32 | pointers[members + offset]
            refine(slots[is_tied], next_keys, sorted_bytes + offset)

    q_grams = sliding_uint64_view(text, ">").astype(np.uint64)[suffixes]
    refine(np.arange(len(suffixes)), q_grams, Q_GRAM)
    valid_suffixes = suffixes[suffix_lengths[suffixes] >= depth]
    return valid_suffixes, pointers[valid_suffixes]
