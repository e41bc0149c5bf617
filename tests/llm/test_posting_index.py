"""Tests for the vector index: recall against brute force, exact scores, ties and invalid input."""

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from handover.llm.centroids import Centroids
from handover.llm.posting_index import PostingIndex, ProbeConfig, nearest_neighbours
from handover.llm.queries import approximate_neighbours
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>"


def generate_vectors(kind):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(3000, 24))
    if kind == "clustered":
        vectors += 3 * rng.normal(size=(30, 24))[rng.integers(30, size=3000)]
    elif kind == "uneven norms":
        vectors *= rng.lognormal(size=(3000, 1))
    elif kind == "a third equal":
        vectors[::3] = vectors[0]
    return vectors.astype(np.float32).astype(np.float64)


def make_vectors_df(spark, vectors):
    return spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)


def brute_force_top_k(vectors, query_id, k=20):
    scores = (vectors * vectors[query_id]).cumsum(axis=1)[:, -1]
    return [
        (i, scores[i]) for i in np.argsort(-scores, kind="stable") if i != query_id
    ][:k]


def group_by_query(result_df):
    hits_by_query = defaultdict(list)
    for row in sorted(result_df.collect()):
        hits_by_query[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(hits_by_query[row.query_id])
    return hits_by_query


@pytest.mark.parametrize("kind", ["uniform", "uneven norms", "a third equal"])
def test_query_meets_recall_target_with_exact_scores(spark, tmp_path, kind):
    vectors = generate_vectors(kind)
    make_vectors_df(spark, vectors).write.parquet(str(tmp_path / "embeddings.parquet"))
    hits_by_query = group_by_query(approximate_neighbours(spark, str(tmp_path)))
    true_positives = 0
    assert list(hits_by_query) == list(range(0, 3000, 20))
    for query_id, hits in hits_by_query.items():
        ranking = brute_force_top_k(vectors, query_id, k=3000)
        assert len(hits) == 20 and hits == [hit for hit in ranking if hit in set(hits)]
        true_positives += len(set(hits) & set(ranking[:20]))
    assert true_positives >= 0.93 * 20 * len(hits_by_query)


def test_clustered_vectors_produce_balanced_lists_and_need_few_probes(spark):
    df = make_vectors_df(spark, generate_vectors("clustered"))
    index = PostingIndex.build(df, sample_size=1500)
    assert index.home_sizes.sum() == 3000 < index.sizes.sum()
    assert index.home_sizes.max() <= 3 * 64
    assert index.tune(df, k=20, recall=0.95).lists <= len(index.sizes) / 5


@pytest.mark.parametrize("has_edges", [True, False])
def test_meets_recall_target_when_clusters_span_many_lists_in_large_index(
    spark, has_edges
):
    rng = np.random.default_rng(7)
    vectors = 3 * rng.normal(size=(50, 32))[rng.integers(50, size=20_000)]
    vectors += rng.normal(size=vectors.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors = vectors.astype(np.float32).astype(np.float64)
    df = make_vectors_df(spark, vectors)
    index = PostingIndex.build(df, list_size=16)
    queries_df = df.filter("vec_id % 20 = 0")
    assert len(index.sizes) > 1000
    if not has_edges:
        # Without edges, the recall target is met only if tuning accounts for graph search misses.
        edges = index.centroids.edges[:, :0]
        index = replace(index, centroids=replace(index.centroids, edges=edges))
    probe_config = index.tune(queries_df, k=20, recall=0.95)
    hits_by_query = group_by_query(index.search(queries_df, 20, probe_config))
    true_positives = [
        len(set(hits_by_query[i]) & set(brute_force_top_k(vectors, i)))
        for i in range(0, 20_000, 20)
    ]
    assert np.mean(true_positives) >= 0.95 * 20 and min(true_positives) > 0
    assert (probe_config.beam < len(index.sizes) / 5) == has_edges


def test_probing_every_list_is_exact_even_when_lists_span_shards(spark):
    vectors = generate_vectors("a third equal")[:600]
    df = make_vectors_df(spark, vectors)
    result_df = PostingIndex.build(df).search(
        df.limit(30), 20, ProbeConfig(99, 1e9), shard_size=50
    )
    assert group_by_query(result_df) == {
        i: brute_force_top_k(vectors, i) for i in range(30)
    }


def test_graph_search_finds_nearest_centroids():
    vectors = generate_vectors("uniform")
    centroids = Centroids.fit(vectors, 300, np.linalg.norm(vectors, axis=1).max())
    expected = np.argsort(-vectors[:100] @ centroids.points[:, :-1].T, axis=1)[:, :10]
    actual = [centroids.search(query, 10)[0] for query in vectors[:100]]
    assert sum(len(np.intersect1d(a, b)) for a, b in zip(actual, expected)) >= 950


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [2.0, 5.0]),
        (2, [2.0, -5.0]),
        (3, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [9.0],
    ]
    rows += [*enumerate(invalid_vectors, 4), (None, [9.0, 9.0])]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "lists", "score", "shard"
    )
    hits_by_query = group_by_query(
        nearest_neighbours(df, df.filter("vec_id NOT IN (1, 2, 3)"))
    )
    assert hits_by_query == {0: [(1, 2.0), (2, 2.0), (3, -1.0)]}


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_rows_without_candidates_or_queries(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    assert nearest_neighbours(df, df.filter("vec_id = 0")).collect() == []
