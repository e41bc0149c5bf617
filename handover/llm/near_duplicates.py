"""Near-duplicate document clustering using SimHash fingerprints and pivot distance tables.

Identical fingerprints are deduplicated first. The distinct ones are bucketed into bounded-size
cells such that any two within the search radius share a cell. Within a cell, each fingerprint's
Hamming distances to a set of reference fingerprints (pivots) form one row of a distance table. By
the triangle inequality, two rows that differ by more than the radius in any column cannot match;
the remaining candidate pairs are verified exactly. Each task emits only a spanning forest of its
matches, never all pairs.
"""

from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handover.llm.bit_votes import explode_shingles, aggregate_bit_votes
from handover.llm.frames import (
    skew_safe_left_join,
    null_to_empty,
    get_shuffle_partitions,
)
from handover.network.contraction import connected_components
from handover.storage.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ALL_BITS_MASK = -1
_FINGERPRINTS_PER_SHARD = 1 << 16


def simhash(documents_df: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute a 64-bit SimHash `fingerprint` for each `doc_id`.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and only A to Z are lowercased. A text with fewer than `shingle_words` words
    forms a single shingle, and a text with no words has fingerprint 0.
    """
    lowercase_text = F.translate(
        null_to_empty("text"), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )
    words = F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN), 0)
    shingles_df = explode_shingles(documents_df, ["doc_id"], words, shingle_words)
    vote_weight = (F.col("shingle") != "").cast("long")
    return aggregate_bit_votes(
        shingles_df, ["doc_id"], {"fingerprint": F.xxhash64("shingle")}, vote_weight
    )


def cluster_near_duplicates(
    documents_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each `doc_id` with its `fingerprint` and `component_id`, its cluster's smallest id.

    Clusters are the connected components of documents whose fingerprints differ in at most
    `max_distance` bits. Null and empty texts have fingerprint 0 and are clustered like any other.
    Rows with the same id, including null, are treated as one document that pools their shingles.
    Other columns are ignored. Empty input produces no rows.
    """
    fingerprints_df = materialize(simhash(documents_df, shingle_words))
    first_id = F.min("doc_id").alias("first_id")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(first_id, F.count("*").alias("n"))
    )
    labels_df = connected_components(
        build_near_duplicate_edges(distinct_df, max_distance)
    ).toDF("fingerprint", "label")
    duplicates_df = materialize(
        distinct_df.join(labels_df, "fingerprint", "left")
        .filter("n > 1 OR label IS NOT NULL")
        .select(
            "fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("label")
        )
    )
    component_ids_df = duplicates_df.groupBy("label").agg(
        F.min("first_id").alias("component_id")
    )
    clusters_df = skew_safe_left_join(
        duplicates_df, component_ids_df, "label", "fingerprint"
    ).drop("label", "first_id")
    return skew_safe_left_join(
        fingerprints_df, clusters_df, "fingerprint", "doc_id"
    ).select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def build_near_duplicate_edges(
    distinct_df: DataFrame,
    max_distance: int,
    num_pivots: int = 32,
    max_cell: int = 1024,
) -> DataFrame:
    """Build (`source`, `target`) edges connecting distinct `fingerprint`s within `max_distance`."""
    if not 0 <= max_distance <= 8 or num_pivots < 1:
        raise ValueError("max_distance must be from 0 to 8, and pivots positive")
    pivots = np.random.default_rng(0).integers(0, 2**64, num_pivots, np.uint64)

    def build_shard_edges(shard: pa.Table) -> pa.Table:
        fingerprints = shard["fingerprint"].to_numpy()
        cells = shard["cell"].to_numpy()
        roots = _find_component_roots(
            fingerprints.view(np.uint64), cells, pivots, max_distance
        )
        is_non_root = fingerprints[roots] != fingerprints
        return pa.table(
            {
                "source": fingerprints[is_non_root],
                "target": fingerprints[roots[is_non_root]],
            }
        )

    num_partitions = get_shuffle_partitions(distinct_df)
    rows_per_partition = (
        max(distinct_df.count(), 1) * (max_distance + 1) / num_partitions
    )
    num_shards = num_partitions * ceil(rows_per_partition / _FINGERPRINTS_PER_SHARD)
    cells_df = _assign_bounded_cells(
        distinct_df, max_distance, max(max_cell, 2 ** (max_distance + 1))
    )
    sharded_df = cells_df.withColumn(
        "shard", F.pmod("cell", F.lit(num_shards)).cast("int")
    )
    by_shard = sharded_df.repartitionById(num_partitions, "shard").groupBy("shard")
    return by_shard.applyInArrow(
        build_shard_edges, "source long, target long"
    ).distinct()


def _assign_bounded_cells(
    distinct_df: DataFrame, radius: int, max_cell: int
) -> DataFrame:
    """Assign each `fingerprint` to a few `cell`s so that any two within `radius` share a cell.

    The bits are split into radius + 1 blocks, so by the pigeonhole principle such a pair matches
    in at least one block. Oversized cells are split recursively on the remaining free bits. This
    terminates because a cell with few free bits can hold only a few distinct fingerprints.
    """
    finished_dfs, masks = [], [_ALL_BITS_MASK]
    pending_df = distinct_df.select("fingerprint", F.lit(0).alias("mask"))
    while True:
        masks = [
            mask ^ block
            for mask in masks
            for block in _split_bit_mask(mask, radius + 1)
        ]
        first_child = F.col("mask") * (radius + 1)
        free_bits = F.lit(np.array(masks, np.int64))[F.col("mask")]
        cells_df = pending_df.withColumn(
            "mask", F.explode(F.sequence(first_child, first_child + radius))
        )
        cells_df = cells_df.withColumn(
            "cell", F.xxhash64(free_bits, free_bits.bitwiseOR(F.col("fingerprint")))
        )
        oversized_df = materialize(
            cells_df.groupBy("cell").count().filter(F.col("count") > max_cell)
        )
        if oversized_df.isEmpty():
            return reduce(
                DataFrame.union, finished_dfs, cells_df.select("fingerprint", "cell")
            )
        flagged_df = materialize(
            skew_safe_left_join(cells_df, oversized_df, "cell", "fingerprint")
        )
        finished_dfs.append(
            flagged_df.filter("count IS NULL").select("fingerprint", "cell")
        )
        pending_df = flagged_df.filter("count IS NOT NULL").select(
            "fingerprint", "mask"
        )


def _split_bit_mask(mask: int, num_blocks: int) -> list[int]:
    """Distribute the set bits of a signed 64-bit mask round-robin across `num_blocks` masks."""
    bits = [
        bit
        for bit in (*(1 << position for position in range(63)), -(1 << 63))
        if mask & bit
    ]
    return [sum(bits[offset::num_blocks]) for offset in range(num_blocks)]


def _find_component_roots(
    fingerprints: np.ndarray, cells: np.ndarray, pivots: np.ndarray, radius: int
) -> np.ndarray:
    """Return, for each row, the root row index of its connected component within its cell."""
    # Sort by cell and distance to the first pivot, so each row's candidates directly follow it.
    order = np.lexsort(
        [fingerprints, np.bitwise_count(fingerprints ^ pivots[0]), cells]
    )
    fingerprints = fingerprints[order]
    cells = cells[order]
    pivot_distances = np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)
    parents = np.arange(len(order))
    left, offset = np.arange(len(order) - 1), 1
    while len(left):
        right = left + offset
        left = left[
            (cells[left] == cells[right])
            & (pivot_distances[right, 0] - pivot_distances[left, 0] <= radius)
        ]
        candidates = left[
            np.abs(pivot_distances[left] - pivot_distances[left + offset]).max(axis=1)
            <= radius
        ]
        distances = np.bitwise_count(
            fingerprints[candidates] ^ fingerprints[candidates + offset]
        )
        matches = candidates[distances <= radius]
        _union(parents, matches, matches + offset)
        offset += 1
        left = left[left + offset < len(order)]
    roots = np.empty_like(order)
    roots[order] = order[_find(parents, np.arange(len(order)))]
    return roots


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find(parents, left)
        right = _find(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while ((grandparents := parents[parents[nodes]]) != parents[nodes]).any():
        parents[nodes] = grandparents
    return grandparents
