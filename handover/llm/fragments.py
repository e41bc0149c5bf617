"""Split texts into overlapping fragments so that identical windows shuffle to the same task.

Each fixed-length window selects an internal anchor based only on its own bytes (the mod-minimizer
of Groot Koerkamp and Pibiri, 2024), so identical windows have identical anchors. Adjacent windows
usually share an anchor and are shuffled as one fragment. For 50-byte windows, this cuts shuffle
volume from fifty times the text size to about four times.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from handover.llm.arrays import (
    sliding_uint64_view,
    flatten_to_bytes,
    concat_ranges,
    run_boundaries,
    hash_uint64,
)

_WINDOWS_AT_ONCE = 1 << 16
_LOCATION_FIELDS = [
    ("length", "<i2"),
    ("anchor", "<i2"),
    ("start", "<i4"),
    ("doc_id", "<i8"),
]


class Fragmenter:
    """Builds and processes structured arrays of fragments for a fixed window length.

    Each fragment holds its zero-padded `text`, its `length`, its source `doc_id` and `start`
    offset, and its `anchor` offset, which is -1 for a standalone window.
    """

    def __init__(self, window: int):
        self.window = window
        self._seed_bytes = 7 + window % 2
        self._choices = (window - self._seed_bytes + 1) // 2
        self._anchor_bytes = window - self._choices + 1
        self.width = -(-(window + self._choices - 1) // 8) * 8
        self.dtype = np.dtype([("text", np.uint8, self.width), *_LOCATION_FIELDS])

    def cut(self, doc_ids: np.ndarray, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield batches of a few thousand fragments, covering every text window exactly once."""
        data, offsets = flatten_to_bytes(texts)
        for chunk_start in range(0, len(data), _WINDOWS_AT_ONCE):
            num_windows = min(_WINDOWS_AT_ONCE, len(data) - chunk_start)
            chunk = np.pad(
                data[chunk_start : chunk_start + num_windows + self.width],
                (0, self.width),
            )
            anchors = self._anchors(chunk, num_windows)
            doc_boundaries = (
                offsets[
                    slice(
                        *np.searchsorted(
                            offsets, [chunk_start, chunk_start + num_windows]
                        )
                    )
                ]
                - chunk_start
            )
            boundaries = np.sort(
                np.concatenate([run_boundaries(anchors), doc_boundaries])
            )
            doc_indices = (
                np.searchsorted(offsets, boundaries[:-1] + chunk_start, "right") - 1
            )
            ends = np.minimum(
                boundaries[1:] + self.window - 1, offsets[doc_indices + 1] - chunk_start
            )
            valid_indices = np.flatnonzero(ends - boundaries[:-1] >= self.window)
            starts = boundaries[valid_indices]
            doc_indices = doc_indices[valid_indices]
            fragments = self._copy_out(chunk, starts, ends[valid_indices] - starts)
            fragments["anchor"] = anchors[starts] - starts
            fragments["start"] = starts + chunk_start - offsets[doc_indices]
            fragments["doc_id"] = doc_ids[doc_indices]
            yield fragments

    def single_windows(self, fragments: np.ndarray) -> np.ndarray:
        """Explode fragments into one fragment per window."""
        window_counts = fragments["length"] - self.window + 1
        parent_indices = np.repeat(np.arange(len(fragments)), window_counts)
        window_offsets = concat_ranges(0, window_counts)
        starts = parent_indices * self.dtype.itemsize + window_offsets
        lengths = np.full(len(starts), self.window)
        windows = self._copy_out(fragments.view(np.uint8), starts, lengths)
        windows["anchor"] = -1
        windows["start"] = fragments["start"][parent_indices] + window_offsets
        windows["doc_id"] = fragments["doc_id"][parent_indices]
        return windows

    def keys(self, fragments: np.ndarray) -> np.ndarray:
        """Return a 63-bit hash of each fragment's anchor, or of its window if it has no anchor."""
        anchors = fragments["anchor"]
        starts = np.arange(len(fragments)) * self.dtype.itemsize + np.maximum(
            anchors, 0
        )
        keys = _hash_at(fragments.view(np.uint8), starts, self._anchor_bytes)
        keys[anchors < 0] = _hash_at(
            fragments.view(np.uint8), starts[anchors < 0], self.window
        )
        return keys

    def number_contents(self, fragments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each fragment's content ID and the minimum `doc_id` for each content ID.

        Identical bytes share a content ID. IDs are assigned from 0 in order of first appearance.
        """
        content_bytes = self.width + self.dtype["length"].itemsize
        buffers = [None, pa.py_buffer(self._rows(fragments)[:, :content_bytes].ravel())]
        encoded = pa.Array.from_buffers(
            pa.binary(content_bytes), len(fragments), buffers
        ).dictionary_encode()
        content_ids = encoded.indices.to_numpy()
        min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, content_ids, fragments["doc_id"].copy())
        return content_ids, min_doc_ids

    def are_later_copies(self, fragments: np.ndarray) -> np.ndarray:
        """Return a mask of the fragments that exactly duplicate one with a smaller `doc_id`."""
        content_ids, min_doc_ids = self.number_contents(fragments)
        return fragments["doc_id"] > min_doc_ids[content_ids]

    def pack(self, fragments: np.ndarray) -> bytes:
        """Serialise and compress fragments: texts first, then metadata in column-major order."""
        texts, metadata = np.hsplit(self._rows(fragments), [self.width])
        return zstandard.compress(texts.tobytes() + metadata.T.tobytes(), level=1)

    def unpack(self, packed: bytes) -> np.ndarray:
        """Decompress and deserialise fragments written by `pack`."""
        data = np.frombuffer(zstandard.decompress(packed), np.uint8)
        num_fragments = len(data) // self.dtype.itemsize
        texts, metadata = np.split(data, [num_fragments * self.width])
        columns = metadata.reshape(self.dtype.itemsize - self.width, num_fragments)
        return (
            np.hstack([texts.reshape(num_fragments, self.width), columns.T])
            .ravel()
            .view(self.dtype)
        )

    def _anchors(self, chunk: np.ndarray, num_windows: int) -> np.ndarray:
        """Return the anchor's start offset for each of the first `num_windows` windows."""
        seeds_per_window = 2 * self._choices
        positions = np.arange(num_windows + seeds_per_window - 1, dtype=np.uint32)
        seeds = sliding_uint64_view(chunk)[: len(positions)] << np.uint64(
            64 - 8 * self._seed_bytes
        )
        min_hashes = hash_uint64(seeds)
        min_hashes.view("<u4")[::2] = positions
        span = 1
        while span < seeds_per_window:
            step = min(span, seeds_per_window - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span += step
        min_positions = min_hashes.astype(np.uint32)
        return min_positions - (
            min_positions - positions[:num_windows] >= self._choices
        ) * np.uint32(self._choices)

    def _copy_out(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        texts = sliding_window_view(np.pad(data, (0, self.width)), self.width)[starts]
        texts *= np.tri(self.width + 1, self.width, -1, np.uint8).take(lengths, axis=0)
        fragments = np.empty(len(starts), self.dtype)
        fragments["text"], fragments["length"] = texts, lengths
        return fragments

    def _rows(self, fragments: np.ndarray) -> np.ndarray:
        return fragments.view(np.uint8).reshape(len(fragments), self.dtype.itemsize)


def _hash_at(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    words = sliding_uint64_view(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes = hash_uint64(hashes ^ words[starts + offset])
    return (hashes >> np.uint64(1)).astype(np.int64)
