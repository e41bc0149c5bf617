"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from `data` and byte offsets (inverse of `flatten_to_bytes`)."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_releasing_memory(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches unchanged, releasing unused Arrow memory to the OS after each one."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `target_bytes` of a text column. Long rows stay whole."""
    for batch in iter_releasing_memory(batches):
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy()
        for start, end in pairwise(
            run_boundaries(lengths_to_offsets(lengths)[:-1] // target_bytes)
        ):
            yield batch.slice(start, end - start)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield an iterator of batches per value of a numeric `key`. Input must be sorted by `key`."""
    slices = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in pairwise(run_boundaries(batch[key].to_numpy()))
    )
    return (group for _, group in groupby(slices, lambda batch: batch[key][0].as_py()))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    result = np.repeat(starts - offsets[:-1], lengths)
    result += np.arange(offsets[-1])
    return result


def run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a view in which element i is bytes i to i + 7 read as a uint64."""
    return np.ndarray(max(len(data) - 7, 0), f"{byte_order}u8", data, strides=(1,))


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Apply a fast bijective hash to unsigned 64-bit integers."""
    mixed = values * _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(32)
    mixed *= _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(32)
    return mixed
