"""Tests for SimHash clustering against reference fingerprints and an all-pairs comparison."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from handover.llm.near_duplicates import (
    _assign_bounded_cells,
    cluster_near_duplicates,
    build_near_duplicate_edges,
)
from handover.llm.queries import simhash_near_dedup
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
    words,
)


def reference_simhash(text):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_close_pairs(fingerprints, radius):
    values = np.array(fingerprints, np.uint64)
    return np.argwhere(np.bitwise_count(values[:, None] ^ values) <= radius).tolist()


@pytest.fixture(scope="module")
def crowded(spark):
    """Generate random fingerprints, a dense cluster and a long chain of near-duplicates."""
    rng = random.Random(10)
    values = [rng.getrandbits(64) for _ in range(200)]
    values += [
        values[0] ^ sum(1 << b for b in rng.sample(range(40, 64), 4))
        for _ in range(500)
    ]
    for _ in range(100):
        values.append(values[-1] ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    values = np.unique(np.array(values, np.uint64))
    return values, spark.createDataFrame(
        zip(values.view(np.int64).tolist()), "fingerprint long"
    )


def test_query_matches_brute_force(spark, tmp_path, no_broadcasts):
    rng = random.Random(10)
    texts = [
        *EDGE_CASE_TEXTS,
        "Éa\x0bB\x0cc\xa0D e",
        "éa b c\xa0d E",
        generate_prose(rng, 20_000),
    ]
    for length in (40, 300, 900):
        base_words = words(rng, length)
        for _ in range(40):
            base_words[rng.randrange(length)] = rng.choice(["New", "word"])
            texts += [" ".join(base_words)] * rng.randint(1, 2)
    rng.shuffle(texts)
    make_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    fingerprints = list(map(reference_simhash, texts))
    component_ids = reference_connected_components(
        range(len(texts)), find_close_pairs(fingerprints, 2)
    )
    assert len(set(component_ids.values())) < len(set(fingerprints)) - 10
    actual = sorted(simhash_near_dedup(spark, str(tmp_path)).collect())
    assert actual == [
        (i, f"{fingerprints[i]:016x}", component_id)
        for i, component_id in component_ids.items()
    ]


@pytest.mark.parametrize("radius, max_cell", [(0, 1024), (2, 1024), (2, 40), (3, 200)])
def test_edges_produce_same_components_as_all_pairs_comparison(
    crowded, radius, max_cell
):
    fingerprints, df = crowded
    node_ids = {
        value: i for i, value in enumerate(fingerprints.view(np.int64).tolist())
    }
    edges = [
        (node_ids[a], node_ids[b])
        for a, b in build_near_duplicate_edges(df, radius, max_cell=max_cell).collect()
    ]
    nodes = range(len(fingerprints))
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, find_close_pairs(fingerprints, radius))


def test_cells_do_not_exceed_max_size(crowded):
    cell_sizes = (
        _assign_bounded_cells(crowded[1], 2, 40).groupBy("cell").count().collect()
    )
    assert max(size for _, size in cell_sizes) <= 40


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (5, "a b c d"),
        (5, "a b c d"),
        (7, "A  B C\nD"),
        (None, "a b c d"),
        (8, None),
        (9, ""),
    ]
    df = with_conflicting_columns(
        make_documents_df(spark, rows), "fingerprint", "words", "component_id"
    )
    actual = {
        row.doc_id: row.component_id for row in cluster_near_duplicates(df).collect()
    }
    assert actual == {5: 5, 7: 5, None: 5, 8: 8, 9: 8}


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []
