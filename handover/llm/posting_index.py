"""Approximate nearest neighbour search with balanced posting lists (Chen and others, 2021).

Only the centroids are held in memory. Each vector is assigned to the posting list of its nearest
centroid, and boundary vectors are replicated to several lists. A query searches the centroid graph,
prunes the results by their distance ratio to the nearest centroid, and is scored exactly against
the remaining lists.

The lists are concatenated and split into evenly sized shards, so a list that is skewed by many
identical vectors is searched by several tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handover.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_boundaries,
    iter_sorted_groups,
)
from handover.llm.centroids import MIN_BEAM_WIDTH, Centroids
from handover.llm.frames import bounded_sample, get_shuffle_partitions
from handover.llm.vectors import (
    HITS_SCHEMA,
    Vectors,
    top_k_hits,
    exact_neighbours,
    split_batches_by_rows,
    merge_hits,
    filter_valid_vectors,
)
from handover.storage.scratch import materialize

_MIN_SAMPLES_PER_LIST = 8
_QUERIES_PER_BATCH = 256


class ProbeConfig(NamedTuple):
    """The number of centroids to retrieve per query, and the distance ratio for pruning them.

    `beam` is both the beam width of the centroid search and its number of entry points.
    """

    lists: int
    ratio: float
    beam: int = MIN_BEAM_WIDTH


@dataclass(frozen=True)
class PostingIndex:
    """The materialized `postings` (`vec_id`, `embedding`, `lists`) and per-list statistics.

    `sizes` counts all vectors in each list, and `home_sizes` only those nearest to its centroid.
    """

    centroids: Centroids
    postings: DataFrame
    replicas: int
    sizes: np.ndarray
    home_sizes: np.ndarray

    @classmethod
    def build(
        cls,
        df: DataFrame,
        list_size: int = 64,
        replicas: int = 4,
        slack: float = 0.1,
        sample_size: int = 32_768,
    ) -> "PostingIndex | None":
        """Index all valid vectors of the most common dimension. Return None if there are none.

        Centroids are fitted on at most `sample_size` vectors, with one centroid per `list_size`
        vectors. If the sample is too small for that many centroids, the lists grow instead.
        """
        vectors = materialize(filter_valid_vectors(df).distinct())
        squared_norm = F.aggregate(
            "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
        )
        by_dim = vectors.groupBy(F.size("embedding").alias("length"))
        stats_df = by_dim.agg(
            F.count("*").alias("total"), F.sqrt(F.max(squared_norm)).alias("norm")
        )
        if not (stats := stats_df.orderBy(F.desc("total"), "length").first()):
            return None
        vectors = vectors.filter(F.size("embedding") == stats.length)
        sample = Vectors.of(
            bounded_sample(vectors, "vec_id", sample_size, stats.total).toArrow()
        )
        num_lists = ceil(
            min(stats.total / list_size, len(sample.ids) / _MIN_SAMPLES_PER_LIST)
        )
        centroids = Centroids.fit(sample.matrix, num_lists, stats.norm)

        @F.arrow_udf("array<int>")
        def assign_lists(embeddings: pa.Array) -> pa.Array:
            matrix = (
                embeddings.flatten()
                .to_numpy()
                .reshape(len(embeddings), -1)
                .astype(np.float64)
            )
            list_ids, is_assigned = centroids.assign(matrix, replicas, slack)
            offsets = lengths_to_offsets(is_assigned.sum(axis=1)).astype(np.int32)
            return pa.ListArray.from_arrays(offsets, list_ids[is_assigned])

        postings = materialize(vectors.withColumn("lists", assign_lists("embedding")))
        by_list = postings.select(F.posexplode("lists")).groupBy("col")
        sizes = np.zeros((num_lists, 2), np.int64)
        for list_id, *counts in by_list.agg(
            F.count("*"), F.count_if(F.col("pos") == 0)
        ).collect():
            sizes[list_id] = counts
        return cls(centroids, postings, replicas, *sizes.T)

    def tune(
        self, queries: DataFrame, k: int, recall: float, num_trials: int = 256
    ) -> ProbeConfig:
        """Return the cheapest probe config that reaches `recall` on `num_trials` sampled queries.

        Ground truth comes from a brute-force scan of the whole index. The miss budget is split
        evenly between the list count and the pruning ratio. The sampled queries are then routed as
        in `search`, and the beam width is doubled until they reach the target recall and each finds
        at least one true neighbour, or until the beam covers every centroid and so is exhaustive.
        """
        sample = bounded_sample(
            self._comparable(queries), "vec_id", num_trials
        ).toArrow()
        if not len(sample):
            return ProbeConfig(1, 1.0)
        query_vectors = Vectors.of(sample)
        ground_truth = F.broadcast(exact_neighbours(self.postings, query_vectors, k))
        lists_by_query = (
            self.postings.join(ground_truth, "vec_id")
            .groupBy("query_id")
            .agg(F.collect_list("lists"))
        )
        lists_by_query, required_probes = dict(lists_by_query.collect()), []
        trials = [
            (query, lists_by_query[query_id])
            for query_id, query in zip(*query_vectors)
            if query_id in lists_by_query
        ]
        for query, neighbour_lists in trials:
            list_ids, ratios = self.centroids.search(query, len(self.sizes))
            ranks = np.argsort(list_ids)
            required_probes += [
                (rank := ranks[lists].min(), ratios[rank]) for lists in neighbour_lists
            ]
        rank, ratio = np.quantile(
            required_probes or [(0, 1.0)], (1 + recall) / 2, axis=0, method="higher"
        )
        config = ProbeConfig(
            int(rank) + 1, float(ratio), max(int(rank) + 1, MIN_BEAM_WIDTH)
        )
        while config.beam < len(self.sizes):
            hit_counts = [
                self._reached(query, neighbour_lists, config, k)
                for query, neighbour_lists in trials
            ]
            if all(hit_counts) and sum(hit_counts) >= recall * len(required_probes):
                break
            config = config._replace(beam=min(2 * config.beam, len(self.sizes)))
        return config

    def search(
        self, queries: DataFrame, k: int, config: ProbeConfig, shard_size: int = 8192
    ) -> DataFrame:
        """Return each query's top k hits as `query_id`, 1-based `rank`, `vec_id` and `score`."""
        offsets = lengths_to_offsets(self.sizes)
        num_partitions = get_shuffle_partitions(queries)
        router = _QueryRouter(
            self.centroids, offsets, self.home_sizes, shard_size, config, k
        )
        list_id, bounds = F.col("list"), F.lit(offsets)
        position = bounds[list_id] + F.pmod(
            F.xxhash64("vec_id"), bounds[list_id + 1] - bounds[list_id]
        )
        sharded_postings = (
            self.postings.withColumn("list", F.explode("lists"))
            .withColumns(
                {"lists": F.array(list_id), "shard": F.floor(position / shard_size)}
            )
            .drop("list")
        )
        valid_queries = (
            self._comparable(queries).repartition(num_partitions, "vec_id").distinct()
        )
        probes = valid_queries.mapInArrow(router.route, sharded_postings.schema)

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in iter_sorted_groups(batches, "shard"):
                yield from _search_shard(shard, k)

        hits = (
            sharded_postings.withColumn("is_query", F.lit(0))
            .union(probes.withColumn("is_query", F.lit(1)))
            .repartitionById(num_partitions, F.col("shard").cast("int"))
            .sortWithinPartitions("shard", "is_query")
            .mapInArrow(search_shards, HITS_SCHEMA)
        )
        return merge_hits(hits, k, self.replicas)

    def _reached(
        self,
        query: np.ndarray,
        neighbour_lists: list[list[int]],
        config: ProbeConfig,
        k: int,
    ) -> int:
        """Count the neighbours, each given by its posting list ids, in a list the query probes."""
        probed = set(
            _select_lists_to_probe(
                self.centroids, self.home_sizes, query, config, k
            ).tolist()
        )
        return sum(not probed.isdisjoint(lists) for lists in neighbour_lists)

    def _comparable(self, queries: DataFrame) -> DataFrame:
        embedding = F.col("embedding").cast(self.postings.schema["embedding"].dataType)
        valid_queries = filter_valid_vectors(queries.withColumn("embedding", embedding))
        return valid_queries.filter(
            F.size("embedding") == self.centroids.points.shape[1] - 1
        )


def nearest_neighbours(
    df: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95
) -> DataFrame:
    """Index `df`, tune the probe config to reach `recall`, and run a maximum inner product search.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A query never matches its
    own id and returns all candidates if there are fewer than k. Ties are broken by the smaller id.
    Rows are excluded if the id is null, or the vector is null, zero, not of the most common
    dimension or has a null or non-finite component. Duplicate rows count once.
    """
    index = PostingIndex.build(df)
    if index is None:
        return merge_hits(df.sparkSession.createDataFrame([], HITS_SCHEMA), k)
    return index.search(queries, k, index.tune(queries, k, recall))


@dataclass(frozen=True)
class _QueryRouter:
    """Routes each query to the shards that hold the posting lists it probes."""

    centroids: Centroids
    offsets: np.ndarray
    home_sizes: np.ndarray
    shard_size: int
    probing: ProbeConfig
    k: int

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row per query and shard, with the `lists` to search in that shard."""
        for batch in split_batches_by_rows(batches, _QUERIES_PER_BATCH):
            lists_per_query = [
                _select_lists_to_probe(
                    self.centroids, self.home_sizes, query, self.probing, self.k
                )
                for query in Vectors.of(batch).matrix
            ]
            list_ids = np.concatenate(lists_per_query)
            first_shards = self.offsets[list_ids] // self.shard_size
            shard_counts = (
                (self.offsets[list_ids + 1] - 1) // self.shard_size - first_shards + 1
            )
            rows = np.repeat(
                np.repeat(np.arange(len(batch)), list(map(len, lists_per_query))),
                shard_counts,
            )
            shards = concat_ranges(first_shards, shard_counts)
            bounds = run_boundaries(shards * len(batch) + rows).astype(np.int32)
            lists_per_shard = pa.ListArray.from_arrays(
                bounds, np.repeat(list_ids, shard_counts).astype(np.int32)
            )
            routed = batch.take(rows[bounds[:-1]]).append_column(
                "lists", lists_per_shard
            )
            yield routed.append_column("shard", pa.array(shards[bounds[:-1]]))


def _select_lists_to_probe(
    centroids: Centroids,
    home_sizes: np.ndarray,
    query: np.ndarray,
    config: ProbeConfig,
    k: int,
) -> np.ndarray:
    """Return the list ids left after pruning, always keeping enough to hold k other vectors."""
    list_ids, ratios = centroids.search(query, config.lists, config.beam)
    if home_sizes[list_ids].sum() <= k:
        list_ids, ratios = centroids.search(query, len(home_sizes))
    is_needed = lengths_to_offsets(home_sizes[list_ids])[:-1] <= k
    return np.sort(list_ids[is_needed | (ratios <= config.ratio)])


def _search_shard(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Load a shard's postings, which sort first, then score its queries batch by batch."""
    groups = iter_sorted_groups(batches, "is_query")
    first_batch = next(first_group := next(groups))
    if first_batch["is_query"][0].as_py():
        return
    postings = pa.Table.from_batches([first_batch, *first_group])
    vectors = Vectors.of(postings)
    candidate_rows, row_to_column = vectors.contenders(k)
    list_ids = pc.list_flatten(postings["lists"]).to_numpy()
    is_candidate = row_to_column >= 0
    candidates = vectors.take(candidate_rows)
    columns_by_list = _group_by_posting_list(
        list_ids[is_candidate], row_to_column[is_candidate]
    )
    for batch in split_batches_by_rows(chain.from_iterable(groups), _QUERIES_PER_BATCH):
        queries = Vectors.of(batch)
        probed = batch["lists"]
        query_indices = np.repeat(
            np.arange(len(batch)), probed.value_lengths().to_numpy()
        )
        scores = np.full((len(batch), len(candidate_rows)), -np.inf)
        for list_id, query_rows in _group_by_posting_list(
            probed.flatten().to_numpy(), query_indices
        ).items():
            if (columns := columns_by_list.get(list_id)) is not None:
                list_scores = queries.matrix[query_rows] @ candidates.matrix[columns].T
                scores[np.ix_(query_rows, columns)] = list_scores
        yield top_k_hits(queries, candidates, scores, k)


def _group_by_posting_list(
    list_ids: np.ndarray, values: np.ndarray
) -> dict[int, np.ndarray]:
    order = np.argsort(list_ids, kind="stable")
    return {
        list_ids[order[a]]: values[order[a:b]]
        for a, b in pairwise(run_boundaries(list_ids[order]))
    }
