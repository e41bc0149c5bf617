"""Exact substring deduplication across documents, using a sharded suffix array.

1. Texts are split into fragments, which are shuffled into buckets by anchor. All suffixes that
   share their first `min_bytes` land in the same bucket. Fragments are shuffled in compressed
   blocks; to keep those large, the shuffle runs in several stages when there are many buckets.
2. Identical fragments are deduplicated as early as possible, before and after the shuffle, so each
   batch shuffles only one copy of a common passage. Fragments whose anchor is still a hot key are
   split into single windows, which are partitioned individually.
3. Each bucket sorts the suffixes of its distinct fragments by bucket-pointer refinement, and
   reports those whose neighbours in the suffix array come from an earlier document.

Hashes are used only for partitioning. Every match is determined by comparing the actual bytes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from handover.llm.arrays import (
    iter_releasing_memory,
    run_boundaries,
    iter_sorted_groups,
)
from handover.llm.fragments import Fragmenter
from handover.llm.frames import (
    all_columns,
    checkpoint_and_free_shuffles,
    null_to_empty,
    get_shuffle_partitions,
    unique_column_name,
)
from handover.llm.suffix_array import sort_suffixes
from handover.storage.scratch import materialize

_SHUFFLE_SCHEMA = "bucket int, fragments binary, settled binary"
_OCCURRENCE_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("row", "<i4")])
_TEXT_BYTES_PER_BUCKET = 4 << 20
_FRAGMENTS_PER_BATCH = 1 << 17
_FRAGMENTS_PER_SORT = 1 << 11
# As in range partitioning, the sample is used only to balance the buckets. Results do not depend on
# which anchors it finds.
_SKEW_SAMPLE_FRACTION = 1 / 64
_MAX_SPLIT_ANCHORS = 1 << 16


def find_repeats(
    documents: DataFrame,
    min_bytes: int = 50,
    waves: int = 2,
    hot_anchor_fragments: int = 1 << 16,
    fan_out: int = 4096,
) -> DataFrame:
    """Add `repeats`: the maximal repeated byte spans [`start`, `end`) of the UTF-8 `text`.

    A byte is repeated if it lies in a substring of `min_bytes` that also occurs in a document with
    a smaller `doc_id`. Substrings never cross documents, and repeats within a document are ignored.

    Buckets are processed in `waves` passes. Each pass rereads the texts and frees its shuffle
    files, so more passes need less disk. Anchors with more than `hot_anchor_fragments` fragments
    are split, and each shuffle stage divides a batch into at most `fan_out` blocks. None of these
    three settings affects the result.

    Null, empty and short texts have no spans. Rows with a null id are excluded from matching and
    also have no spans. Rows that share an id are not matched against each other, and each gets the
    union of their spans. Other columns are preserved; an existing `repeats` column is overwritten.
    """
    if not 16 <= min_bytes <= 4096 or waves < 1 or fan_out < 2:
        raise ValueError(
            "min_bytes must be from 16 to 4096, waves at least 1 and fan_out 2"
        )
    texts = documents.select(F.col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    fragmenter = Fragmenter(min_bytes)
    num_partitions = get_shuffle_partitions(documents)
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_buckets = num_partitions * ceil(
        total_bytes / _TEXT_BYTES_PER_BUCKET / waves / num_partitions
    )
    hot_keys = _find_hot_anchors(texts, fragmenter, hot_anchor_fragments)

    strides = [1]
    while strides[0] * fan_out < num_buckets:
        strides.insert(0, strides[0] * fan_out)

    def shuffle_by_bucket(blocks: DataFrame) -> DataFrame:
        hashed_df = blocks.withColumn("stamp", F.xxhash64("fragments", "settled"))
        return hashed_df.repartitionById(num_partitions, "bucket").sortWithinPartitions(
            "bucket", "stamp"
        )

    def run_pass(pass_index: int) -> DataFrame:
        dedup_pass = _DedupPass(fragmenter, pass_index, waves, num_buckets, hot_keys)
        # Every stage reads sorted input, so a retried task produces identical blocks.
        sorted_texts = texts.sortWithinPartitions("doc_id", "text")
        blocks = sorted_texts.mapInArrow(
            partial(dedup_pass.deal, strides[0]), _SHUFFLE_SCHEMA
        )
        for stride in strides[1:]:
            blocks = shuffle_by_bucket(blocks).mapInArrow(
                partial(dedup_pass.relay, stride), _SHUFFLE_SCHEMA
            )
        spans = shuffle_by_bucket(blocks).mapInArrow(
            dedup_pass.search, "doc_id long, start long, end long"
        )
        return checkpoint_and_free_shuffles(_merge_spans(spans))

    spans_per_pass = [run_pass(pass_index) for pass_index in range(waves)]
    repeats = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("repeats")
    repeats_df = (
        _merge_spans(reduce(DataFrame.union, spans_per_pass))
        .groupBy("doc_id")
        .agg(repeats)
    )
    annotated_df = documents.drop("repeats").join(
        materialize(repeats_df), "doc_id", "left"
    )
    return annotated_df.withColumn("repeats", F.coalesce("repeats", F.array()))


def bytes_outside_repeats(whole_characters: bool = False) -> Column:
    """Return `text` as bytes, with its `repeats` spans removed.

    With `whole_characters`, characters that a span only partly covers are kept, so the result is
    valid UTF-8.
    """

    def remove_spans(text: bytes, spans: list[dict]) -> bytes:
        segments, position = [], 0
        for span in spans:
            start, end = span["start"], span["end"]
            while whole_characters and _is_utf8_continuation(text, start):
                start += 1
            while whole_characters and _is_utf8_continuation(text, end):
                end -= 1
            segments.append(text[position:start])
            position = end
        return b"".join([*segments, text[position:]])

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [remove_spans(a.as_py(), b.as_py()) for a, b in zip(texts, spans)],
            pa.binary(),
        )

    return remove_spans_udf(null_to_empty("text").cast("binary"), "repeats")


def remove_repeats(documents: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove the spans found by `find_repeats` from `text`, preserving the input columns.

    Multi-byte characters are never split. Documents whose entire text is removed are dropped, while
    null and empty texts are left unchanged.
    """
    backup_col = unique_column_name(documents, "own_repeats")
    annotated_df = find_repeats(
        documents.withColumnRenamed("repeats", backup_col), min_bytes
    )
    is_fully_repeated = F.exists(
        "repeats", lambda s: (s.start == 0) & (s.end >= F.octet_length("text"))
    )
    deduped_text = F.when(
        F.col("text").isNotNull(),
        bytes_outside_repeats(whole_characters=True).cast("string"),
    )
    deduped_df = annotated_df.filter(~is_fully_repeated.eqNullSafe(True)).withColumn(
        "text", deduped_text
    )
    return (
        deduped_df.drop("repeats")
        .withColumnRenamed(backup_col, "repeats")
        .select(*all_columns(documents))
    )


@dataclass(frozen=True)
class _DedupPass:
    """The stages of one deduplication pass, which handles a subset of the anchors.

    Each shuffle stage routes a fragment to any bucket in the range of `stride` buckets that
    contains its target bucket.
    """

    fragmenter: Fragmenter
    number: int
    waves: int
    buckets: int
    hot_keys: np.ndarray

    def deal(
        self, stride: int, texts: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Split the texts into fragments and emit this pass's blocks for the first shuffle."""
        fragmenter = self.fragmenter
        pass_fragments = (
            chunk.compress((fragmenter.keys(chunk) >> 40) % self.waves == self.number)
            for chunk in _iter_fragments(texts, fragmenter)
        )
        for fragments in _rebatch(pass_fragments):
            fragments, resolved_spans = _deduplicate_fragments(fragments, fragmenter)
            is_hot = np.isin(fragmenter.keys(fragments), self.hot_keys)
            yield self._parcels(stride, fragments.compress(~is_hot), resolved_spans)
            hot_fragments = fragments.compress(is_hot)
            split_points = range(
                _FRAGMENTS_PER_SORT, len(hot_fragments), _FRAGMENTS_PER_SORT
            )
            for windows in _rebatch(
                map(fragmenter.single_windows, np.split(hot_fragments, split_points))
            ):
                yield self._parcels(
                    stride, *_deduplicate_fragments(windows, fragmenter)
                )

    def relay(
        self, stride: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Deduplicate co-located fragments and emit the rest as blocks for the next shuffle."""
        for bucket in iter_sorted_groups(batches, "bucket"):
            for fragments, resolved_spans in self._contents(bucket):
                fragments, duplicate_spans = _deduplicate_fragments(
                    fragments, self.fragmenter
                )
                yield self._parcels(
                    stride, fragments, np.hstack([resolved_spans, duplicate_spans])
                )

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the repeated spans in each bucket."""
        for bucket in iter_sorted_groups(batches, "bucket"):
            for spans in self._search_bucket(bucket):
                yield pa.record_batch(list(spans), ["doc_id", "start", "end"])

    def _search_bucket(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        bucket = _FragmentBucket(self.fragmenter)
        for fragments, resolved_spans in self._contents(batches):
            yield resolved_spans
            bucket.add(fragments)
            yield from bucket.settle_copies()
        yield from bucket.repeated_spans()

    def _parcels(
        self, stride: int, fragments: np.ndarray, resolved_spans: np.ndarray
    ) -> pa.RecordBatch:
        """Serialize one block per bucket range, spreading the resolved spans across the blocks."""
        keys = self.fragmenter.keys(fragments)
        range_ids = keys % self.buckets // stride
        order = np.sort(range_ids << 32 | np.arange(len(range_ids))) & 0xFFFFFFFF
        groups = np.split(order, run_boundaries(range_ids[order])[1:-1])
        bucket_ids = [
            range_ids[group].max(initial=0) * stride
            + (keys[group] >> 32).sum() % stride
            for group in groups
        ]
        return pa.record_batch(
            {
                "bucket": np.array(bucket_ids, np.int32),
                "fragments": [
                    self.fragmenter.pack(fragments.take(group)) for group in groups
                ],
                "settled": [
                    chunk.tobytes()
                    for chunk in np.array_split(resolved_spans, len(groups), 1)
                ],
            }
        )

    def _contents(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Deserialize blocks, yielding fragments and resolved spans in batches of bounded size."""
        fragments, resolved_spans, count = [], [], 0

        def flush() -> tuple[np.ndarray, np.ndarray]:
            batch = np.concatenate(fragments), np.hstack(resolved_spans)
            del fragments[:], resolved_spans[:]
            return batch

        for record_batch in batches:
            for packed, spans in zip(
                record_batch["fragments"], record_batch["settled"]
            ):
                if count >= _FRAGMENTS_PER_BATCH:
                    yield flush()
                    count = 0
                fragments.append(self.fragmenter.unpack(packed.as_py()))
                resolved_spans.append(
                    np.frombuffer(spans.as_py(), np.int64).reshape(3, -1)
                )
                count += len(fragments[-1]) + resolved_spans[-1].shape[1]
        yield flush()


class _FragmentBucket:
    """Distinct fragments, each with its occurrences in the earliest document that contains it.

    A repetitive text has many occurrences of few fragments, so each is stored and sorted only once.
    """

    def __init__(self, fragmenter: Fragmenter):
        self._fragmenter = fragmenter
        self._distinct = np.empty(0, fragmenter.dtype)
        self._places: list[np.ndarray] = []

    def add(self, fragments: np.ndarray) -> None:
        """Add a batch of fragments. Previously seen fragments keep their row indices."""
        num_existing = len(self._distinct)
        combined = np.concatenate([self._distinct, fragments])
        rows, min_doc_ids = self._fragmenter.number_contents(combined)
        self._distinct = combined.take(run_boundaries(np.maximum.accumulate(rows))[:-1])
        self._distinct["doc_id"] = min_doc_ids
        occurrences = np.empty(len(fragments), _OCCURRENCE_DTYPE)
        occurrences["doc_id"], occurrences["start"] = (
            fragments["doc_id"],
            fragments["start"],
        )
        occurrences["row"] = rows[num_existing:]
        self._places.append(occurrences)

    def settle_copies(self) -> Iterator[np.ndarray]:
        """Remove occurrences whose whole fragment is in an earlier document, yielding their spans."""
        for i, occurrences in enumerate(self._places):
            is_duplicate = (
                occurrences["doc_id"] > self._distinct["doc_id"][occurrences["row"]]
            )
            if is_duplicate.any():
                self._places[i], duplicates = occurrences.compress(
                    ~is_duplicate
                ), occurrences.compress(is_duplicate)
                ends = duplicates["start"] + self._distinct["length"][duplicates["row"]]
                yield _merge_adjacent_spans(
                    duplicates["doc_id"], duplicates["start"], ends
                )

    def repeated_spans(self) -> Iterator[np.ndarray]:
        """For the remaining occurrences, yield the spans of windows found in an earlier document."""
        start_offsets, end_offsets = np.zeros((2, len(self._distinct)), np.int32)
        for candidates in _iter_candidate_rows(self._distinct, self._fragmenter):
            matched, *span_bounds = _find_repeated_spans(
                self._distinct[candidates], self._fragmenter.window
            )
            start_offsets[candidates[matched]], end_offsets[candidates[matched]] = (
                span_bounds
            )
        for occurrences in self._places:
            hits = occurrences.compress(end_offsets[occurrences["row"]] > 0)
            starts, rows = hits["start"], hits["row"]
            yield _merge_adjacent_spans(
                hits["doc_id"], starts + start_offsets[rows], starts + end_offsets[rows]
            )


def _find_hot_anchors(
    texts: DataFrame, fragmenter: Fragmenter, threshold: int
) -> np.ndarray:
    """Return the keys of anchors estimated to shuffle more than `threshold` fragments."""

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fragments in _rebatch(_iter_fragments(batches, fragmenter)):
            shuffle_keys = fragmenter.keys(fragments)[
                ~fragmenter.are_later_copies(fragments)
            ]
            yield pa.record_batch(
                list(np.unique(shuffle_keys, return_counts=True)), ["key", "n"]
            )

    partial_counts = texts.sample(_SKEW_SAMPLE_FRACTION, seed=0).mapInArrow(
        count_keys, "key long, n long"
    )
    key_counts = partial_counts.groupBy("key").agg(F.sum("n").alias("n"))
    hot_keys_df = key_counts.filter(
        F.col("n") > threshold * _SKEW_SAMPLE_FRACTION
    ).orderBy(F.desc("n"))
    return np.array([row.key for row in hot_keys_df.take(_MAX_SPLIT_ANCHORS)], np.int64)


def _iter_fragments(
    batches: Iterable[pa.RecordBatch], fragmenter: Fragmenter
) -> Iterator[np.ndarray]:
    for batch in iter_releasing_memory(batches):
        yield from fragmenter.cut(batch["doc_id"].to_numpy(), batch["text"])


def _rebatch(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += len(chunk)
        if count >= _FRAGMENTS_PER_BATCH:
            batch = np.concatenate(buffer)
            buffer = []
            count = 0
            yield batch
    if count:
        yield np.concatenate(buffer)


def _deduplicate_fragments(
    fragments: np.ndarray, fragmenter: Fragmenter
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fragments not in an earlier document of this batch, and the spans of the rest."""
    is_duplicate = fragmenter.are_later_copies(fragments)
    doc_ids, starts, lengths = (
        fragments[name][is_duplicate] for name in ("doc_id", "start", "length")
    )
    return fragments.compress(~is_duplicate), _merge_adjacent_spans(
        doc_ids, starts, starts + lengths
    )


def _iter_candidate_rows(
    fragments: np.ndarray, fragmenter: Fragmenter
) -> Iterator[np.ndarray]:
    """Yield row indices in batches of whole anchors. Single-document anchors cannot match."""
    keys = fragmenter.keys(fragments)
    order = np.argsort(keys)
    keys = keys[order]
    doc_ids = fragments["doc_id"][order]
    bounds = run_boundaries(keys)
    is_shared = np.minimum.reduceat(doc_ids, bounds[:-1]) < np.maximum.reduceat(
        doc_ids, bounds[:-1]
    )
    is_candidate = np.repeat(is_shared, np.diff(bounds))
    order = order[is_candidate]
    bounds = run_boundaries(keys[is_candidate])
    for start, end in pairwise(
        bounds[run_boundaries(bounds[:-1] // _FRAGMENTS_PER_SORT)]
    ):
        yield order[start:end]


def _find_repeated_spans(
    fragments: np.ndarray, window_size: int
) -> tuple[np.ndarray, ...]:
    """Return the rows with a window found in an earlier document, and their start and end offsets.

    All windows of a fragment overlap, so any subset of them forms one contiguous span.
    """
    width = fragments["text"].shape[1]
    suffix_lengths = fragments["length"][:, None] - np.arange(width, dtype=np.int16)
    suffixes, buckets = sort_suffixes(
        fragments["text"].ravel(), suffix_lengths.ravel(), window_size
    )
    doc_ids = fragments["doc_id"][suffixes // width]
    bounds = run_boundaries(buckets)
    min_doc_ids = np.repeat(np.minimum.reduceat(doc_ids, bounds[:-1]), np.diff(bounds))
    rows, offsets = np.divmod(np.sort(suffixes[doc_ids > min_doc_ids]), width)
    bounds = run_boundaries(rows)
    return (
        rows[bounds[:-1]],
        offsets[bounds[:-1]],
        offsets[bounds[1:] - 1] + window_size,
    )


def _merge_adjacent_spans(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Merge each span into the previous one if it extends it, and return a (3, n) array."""
    is_boundary = np.ones(len(starts) + 1, bool)
    extends_previous = (
        (starts[:-1] <= starts[1:])
        & (starts[1:] <= ends[:-1])
        & (ends[:-1] <= ends[1:])
    )
    is_boundary[1:-1] = ~extends_previous | (doc_ids[1:] != doc_ids[:-1])
    is_run_start = is_boundary[:-1]
    is_run_end = is_boundary[1:]
    return np.array(
        [doc_ids[is_run_start], starts[is_run_start], ends[is_run_end]], np.int64
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _is_utf8_continuation(text: bytes, position: int) -> bool:
    return 0 < position < len(text) and text[position] & 0xC0 == 0x80
