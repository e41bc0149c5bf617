"""Exact top-k inner product search: per-block top-k, merging across blocks, and brute force."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handover.llm.arrays import lengths_to_offsets, concat_ranges, run_boundaries

# `loss` is the negated score, so hits sort from best to worst with ties broken by id.
HITS_SCHEMA = "query_id long, hits array<struct<loss: double, vec_id: long>>"

_PARTITIONS_PER_MERGE = 1024
_CANDIDATES_PER_BATCH = 4096


class Vectors(NamedTuple):
    """A block of ids and their double-precision vectors."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table) -> "Vectors":
        """Build from a non-empty batch or table with `vec_id` and `embedding` columns."""
        values = pc.list_flatten(batch["embedding"]).to_numpy()
        return cls(
            batch["vec_id"].to_numpy(),
            values.reshape(len(batch), -1).astype(np.float64),
        )

    def take(self, indices: np.ndarray) -> "Vectors":
        """Select the given rows."""
        return Vectors(self.ids[indices], self.matrix[indices])

    def contenders(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct rows eligible for a top k, and each row's index among them or -1.

        Ties go to the smaller id, so only the first k + 1 identical vectors can ever be returned.
        """
        row_bytes = (
            np.ascontiguousarray(self.matrix).view(f"V{self.matrix[0].nbytes}").ravel()
        )
        pairs = np.column_stack(
            [np.unique(row_bytes, return_inverse=True)[1], self.ids]
        )
        unique_pairs, indices, inverse = np.unique(
            pairs, axis=0, return_index=True, return_inverse=True
        )
        is_eligible = concat_ranges(0, np.diff(run_boundaries(unique_pairs[:, 0]))) <= k
        return (
            indices[is_eligible],
            np.where(is_eligible, np.cumsum(is_eligible) - 1, -1)[inverse],
        )


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Select `vec_id` and `embedding` from rows with an id and a finite, non-zero vector."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return df.select(F.col("vec_id").cast("long"), "embedding").filter(is_valid)


def split_batches_by_rows(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `max_rows` rows."""
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def top_k_hits(
    queries: Vectors, candidates: Vectors, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return each query's top k candidates, excluding the query itself.

    `scores` holds the inner products, or -inf where unknown. Rounding error in a matrix product
    depends on row position, so candidates in or near the top k are rescored one dimension at a
    time, which gives identical vectors identical scores.
    """
    scores[queries.ids[:, None] == candidates.ids] = -np.inf
    kth_index = max(len(candidates.ids) - k, 0)
    score_bound = (
        np.linalg.norm(queries.matrix, axis=1)
        * np.linalg.norm(candidates.matrix, axis=1).max()
    )
    cutoff = np.partition(scores, kth_index, axis=1)[:, kth_index] - 1e-12 * score_bound
    rows, columns = np.nonzero((scores >= cutoff[:, None]) & (scores > -np.inf))
    losses = np.zeros(len(rows))
    for query_coords, candidate_coords in zip(
        queries.matrix.T, candidates.matrix.T, strict=True
    ):
        losses -= query_coords[rows] * candidate_coords[columns]
    ids = candidates.ids[columns]
    counts = np.bincount(rows, minlength=len(queries.ids))
    top_indices = np.lexsort([ids, losses, rows])[concat_ranges(0, counts) < k]
    hits = pa.StructArray.from_arrays(
        [losses[top_indices], ids[top_indices]], ["loss", "vec_id"]
    )
    hit_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(np.minimum(counts, k)).astype(np.int32), hits
    )
    return pa.record_batch({"query_id": queries.ids, "hits": hit_lists})


def merge_hits(hits: DataFrame, k: int, max_copies: int = 1) -> DataFrame:
    """Merge each query's hit lists into its top k: `query_id`, 1-based `rank`, `vec_id`, `score`.

    A hit may appear up to `max_copies` times in the input. The aggregation runs in two stages so
    that no single group collects a list from every partition.
    """
    top_with_duplicates = F.slice(
        F.sort_array(F.flatten(F.collect_list("hits"))), 1, k * max_copies
    )
    top_k = F.slice(F.array_distinct(top_with_duplicates), 1, k).alias("hits")
    bucketed = hits.withColumn(
        "part", F.floor(F.spark_partition_id() / _PARTITIONS_PER_MERGE)
    )
    merged = (
        bucketed.groupBy("query_id", "part").agg(top_k).groupBy("query_id").agg(top_k)
    )
    ranked = merged.select("query_id", F.posexplode("hits"))
    return ranked.selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "0 - col.loss AS score"
    )


def exact_neighbours(vectors: DataFrame, queries: Vectors, k: int) -> DataFrame:
    """Find the top k neighbours of a small query set by brute force, one block at a time.

    `vectors` must all be valid and have the same dimension as the queries.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_candidates, hits = queries.take([]), None
        for block in map(
            Vectors.of, split_batches_by_rows(batches, _CANDIDATES_PER_BATCH)
        ):
            candidates = Vectors(*map(np.concatenate, zip(top_candidates, block)))
            candidates = candidates.take(candidates.contenders(k)[0])
            hits = top_k_hits(
                queries, candidates, queries.matrix @ candidates.matrix.T, k
            )
            top_candidates = candidates.take(
                np.isin(candidates.ids, hits["hits"].values.field("vec_id"))
            )
        if hits is not None:
            yield hits

    return merge_hits(
        vectors.select("vec_id", "embedding").mapInArrow(scan_partition, HITS_SCHEMA), k
    )
