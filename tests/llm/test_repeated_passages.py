"""Tests for repeated passage removal against a brute-force sliding-window search."""

import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from handover.llm.fragments import Fragmenter
from handover.llm.queries import suffix_array_dedup
from handover.llm.repeated_passages import _DedupPass, find_repeats, remove_repeats
from handover.llm.suffix_array import sort_suffixes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)

PATTERNS = ["a" * 9, "ab" * 7, "b", "é"]


def reference_repeat_masks(rows, window_size):
    seen, masks = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        windows = [
            data[i : i + window_size] for i in range(len(data) - window_size + 1)
        ]
        masks[doc_id] = np.zeros(len(data), bool)
        for i, window in enumerate(windows):
            if window in seen:
                masks[doc_id][i : i + window_size] = True
        seen.update(windows)
    return masks


def mask_to_spans(mask):
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return list(zip(boundaries[::2], boundaries[1::2]))


def search_one_bucket(rows, window_size):
    """Return repeated-byte masks, simulating one map task per document and a single bucket."""
    dedup_pass = _DedupPass(
        Fragmenter(window_size),
        number=0,
        waves=1,
        buckets=1,
        hot_keys=np.empty(0, np.int64),
    )
    batches = (
        pa.record_batch({"doc_id": [doc_id], "text": [text]}) for doc_id, text in rows
    )
    masks = {doc_id: np.zeros(len(text.encode()), bool) for doc_id, text in rows}
    for spans in dedup_pass.search(
        shuffle_batch
        for batch in batches
        for shuffle_batch in dedup_pass.deal(1, [batch])
    ):
        for span in spans.to_pylist():
            masks[span["doc_id"]][span["start"] : span["end"]] = True
    return masks


def masks_to_spans_by_doc(masks):
    return {doc_id: mask_to_spans(mask) for doc_id, mask in masks.items()}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    long_text = generate_prose(rng, 40_000)
    passage = generate_prose(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text,
        "ab" * 500,
        "ba" * 40,
    ]
    texts += [
        f"{generate_prose(rng, 20)} {passage} {generate_prose(rng, 20)}"
        for _ in range(300)
    ]
    for length in [*range(40, 62), 500, 70_000]:
        start = rng.randrange(100_000)
        texts.append(f"#{long_text[start : start + length]}#{generate_prose(rng, 5)}")
    texts += ["".join(rng.choices("ab", [30, 1], k=300)) for _ in range(30)]
    return list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


@settings(deadline=None)
@given(
    st.lists(st.text("aab\0", max_size=70), min_size=1, max_size=6), st.integers(8, 30)
)
def test_suffixes_are_sorted_and_bucketed_by_prefix(strings, depth):
    strings = [*strings, strings[0][3:], "a" * 40]
    text = "".join(strings).encode()
    suffix_lengths = np.concatenate(
        [np.arange(len(string), 0, -1) for string in strings]
    )
    suffixes, buckets = sort_suffixes(
        np.frombuffer(text, np.uint8), suffix_lengths, depth
    )
    prefixes = [text[i : i + depth] for i in suffixes]
    assert sorted(suffixes) == np.flatnonzero(suffix_lengths >= depth).tolist()
    assert prefixes == sorted(prefixes)
    assert len(set(zip(prefixes, buckets))) == len(set(prefixes)) == len(set(buckets))


@pytest.mark.parametrize("window", [16, 17, 50, 101])
def test_fragments_cover_each_window_once_and_equal_windows_share_a_key(rows, window):
    fragmenter = Fragmenter(window)
    texts = [(text or "").encode()[:70_000] for _, text in rows[:40]]
    fragments = np.concatenate(
        list(fragmenter.cut(np.arange(len(texts)), pa.array(texts)))
    )
    fragments = fragmenter.unpack(fragmenter.pack(fragments))
    windows = fragmenter.single_windows(fragments)
    substrings = [bytes(text[:window]) for text in windows["text"]]
    assert list(zip(windows["doc_id"], windows["start"], substrings)) == [
        (doc_id, i, text[i : i + window])
        for doc_id, text in enumerate(texts)
        for i in range(len(text) - window + 1)
    ]
    keys = np.repeat(fragmenter.keys(fragments), fragments["length"] - window + 1)
    assert len(set(zip(substrings, keys))) == len(set(substrings))


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"min_bytes": 21, "waves": 1, "fan_out": 2},
        {"waves": 3, "hot_anchor_fragments": 0},
    ],
    ids=["defaults", "short windows in three hops", "split anchors"],
)
def test_spans_match_brute_force(spark, rows, options):
    actual = (
        find_repeats(make_documents_df(spark, rows), **options)
        .select("doc_id", "repeats")
        .collect()
    )
    expected = reference_repeat_masks(rows, options.get("min_bytes", 50))
    assert {row.doc_id: [tuple(span) for span in row.repeats] for row in actual} == {
        doc_id: mask_to_spans(mask) for doc_id, mask in expected.items()
    }


def test_finds_all_spans_when_documents_contain_only_a_hot_anchor(spark):
    rows = [(doc_id, "-" * 60) for doc_id in range(1000)]
    result_df = find_repeats(
        make_documents_df(spark, rows), waves=1, hot_anchor_fragments=0
    )
    assert [row.repeats for row in sorted(result_df.collect())] == [[]] + [
        [(0, 60)]
    ] * 999


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(PATTERNS), max_size=20)), st.randoms())
def test_repetitive_texts_match_brute_force_in_any_order(texts, rng):
    rows = rng.sample(list(enumerate(map("".join, texts))), len(texts))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("handover.llm.repeated_passages._FRAGMENTS_PER_BATCH", 8)
        assert masks_to_spans_by_doc(
            search_one_bucket(rows, 16)
        ) == masks_to_spans_by_doc(reference_repeat_masks(rows, 16))


def test_long_single_character_run_uses_bounded_memory():
    short_run_rows = [
        (i, f"{i} rule {'a' * 45} ends at {i * 7919}") for i in range(2, 100)
    ]
    rows = [(1, "a" * 2_000_000), *short_run_rows, (0, "a" * 50)]
    tracemalloc.start()
    try:
        masks = search_one_bucket(rows, 50)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert masks[1].all() and not masks[0].any()
    assert peak_bytes < 200 << 20


def test_query_reports_removal_stats_and_hash_of_remaining_text(spark, rows, tmp_path):
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    masks = reference_repeat_masks(rows, 50)
    expected = set()
    for doc_id, text in rows:
        mask = masks[doc_id]
        data = np.frombuffer((text or "").encode(), np.uint8)
        digest = hashlib.sha256(data[~mask]).hexdigest()
        expected.add((doc_id, len(data), mask.sum(), len(mask_to_spans(mask)), digest))
    assert (
        set(map(tuple, suffix_array_dedup(spark, str(tmp_path)).collect())) == expected
    )


def test_removal_preserves_utf8_boundaries_and_edge_case_rows(spark):
    passage = "0123456789" * 5
    # In UTF-8, "é" and "è" share their first byte, and "é" and "ũ" share their last.
    first, second = f"é{passage}é", f"ũ{passage}è"
    rows = [
        (1, first),
        (1, first),
        (2, second),
        (2, second),
        (3, None),
        (4, ""),
        (None, first),
    ]
    actual = remove_repeats(
        with_conflicting_columns(
            make_documents_df(spark, rows), "repeats", "start", "bucket"
        )
    ).collect()
    expected = [
        (1, first),
        (1, first),
        (2, "ũè"),
        (2, "ũè"),
        (3, None),
        (4, ""),
        (None, first),
    ]
    assert sorted(((row.doc_id, row.text) for row in actual), key=repr) == sorted(
        expected, key=repr
    )
    assert {(row.start, row.bucket) for row in actual} == {("mine", "mine")}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []
