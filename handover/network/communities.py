"""Modularity-based community detection: the Louvain method (Blondel et al., 2008) on DataFrames.

Each sweep moves all nodes in parallel to their best neighbouring community. When modularity stops
improving, each community is contracted to a single node and the process repeats on that graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handover.network.contraction import (
    to_bidirectional_edges,
    relabel_edges,
    resolve_final_labels,
)
from handover.operators.joins import null_safe_join
from handover.storage.scratch import materialize

# Any node may join a larger community, but only this percentage may join a smaller one per sweep.
# Otherwise neighbours that move simultaneously would swap communities indefinitely.
_MOVABLE_NODE_PERCENT = 30
_MAX_IDLE_SWEEPS = 2


def detect_communities(edges: DataFrame, min_gain: float = 0.02) -> DataFrame:
    """Assign a community `label` to each `node` of undirected (`source`, `target`, `weight`) edges.

    Stops when the relative modularity gain falls below `min_gain`. Hashes replace random numbers,
    so the result is deterministic for a given graph.
    """
    directed_edges = materialize(
        _add_self_loops(to_bidirectional_edges(edges, "weight"))
    )
    total_weight = directed_edges.agg(F.sum("weight")).first()[0] or 1
    levels: list[DataFrame] = []
    while True:
        labels, improved = _move_nodes(directed_edges, total_weight, min_gain)
        levels.append(labels.select("node", "label"))
        if not improved:
            return resolve_final_labels(levels)
        directed_edges = materialize(
            _add_self_loops(relabel_edges(directed_edges, levels[-1]))
        )


def _add_self_loops(edges: DataFrame) -> DataFrame:
    """Merge parallel edges and add self-loops, so a node's own community is always a candidate."""
    with_self_loops = edges.selectExpr(
        "source", "stack(2, target, weight, source, 0L) AS (target, weight)"
    )
    return with_self_loops.groupBy("source", "target").agg(
        F.sum("weight").alias("weight")
    )


def _move_nodes(
    edges: DataFrame, total_weight: int, min_gain: float
) -> tuple[DataFrame, bool]:
    """Return the best labels across sweeps and whether they improve on singleton communities."""
    degrees = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    best_labels = labels = materialize(
        degrees.selectExpr("*", "node AS label", "xxhash64(node) AS lot")
    )
    scores: list[float] = []
    idle_sweeps = 0
    while idle_sweeps < _MAX_IDLE_SWEEPS:
        next_labels = materialize(
            _assign_best_communities(
                _score_candidate_communities(edges, labels, total_weight)
            )
        )
        sums = next_labels.groupBy().sum("inside", "expected", "untapped").first()
        internal_fraction, expected_weight, potential_gain = (
            float(value or 0) / total_weight for value in sums
        )
        modularity = internal_fraction - expected_weight / total_weight
        gain = modularity - max(scores, default=-1)
        gain_threshold = min_gain * abs(modularity)
        scores.append(modularity)
        if gain > 0:
            best_labels = labels
        if potential_gain <= gain_threshold:
            break
        idle_sweeps = 0 if gain > gain_threshold else idle_sweeps + 1
        labels = next_labels
    return best_labels, max(scores) - scores[0] > min_gain * abs(max(scores))


def _score_candidate_communities(
    edges: DataFrame, labels: DataFrame, total_weight: int
) -> DataFrame:
    """Return one row per node and adjacent community, with the modularity `gain` of joining it."""
    volumes = labels.groupBy("label").agg(F.sum("degree").alias("volume"))
    members = null_safe_join(
        labels.select("node", "degree", "lot", "label"), volumes, ["label"]
    )
    return (
        edges.join(members.selectExpr("node AS target", "label", "volume"), "target")
        .groupBy(F.col("source").alias("node"), "label", "volume")
        .agg(
            F.expr("sum(weight) AS weight"),
            F.expr("sum(if(source = target, 0, weight)) AS pull"),
        )
        .join(
            members.withColumnsRenamed({"label": "own_label", "volume": "own_volume"}),
            "node",
        )
        .selectExpr(
            "*",
            "label = own_label AS is_own",
            f"pull - degree * (if(is_own, volume - degree, volume) / {total_weight}) AS gain",
            f"pmod(lot, 100) < {_MOVABLE_NODE_PERCENT} AS is_free",
            "is_free OR (volume, label) >= (own_volume, own_label) AS is_allowed",
        )
    )


def _assign_best_communities(candidates: DataFrame) -> DataFrame:
    """Assign each node its best allowed community and rehash its pseudo-random `lot` value.

    `inside` and `expected` are the node's modularity terms before the moves, and `untapped` is the
    potential gain of its best move. All use exact numeric types, so their sums are order-independent.
    """
    agg_exprs = (
        "max_by(label, (gain, is_own, label)) FILTER (WHERE is_allowed) AS label",
        "xxhash64(max(lot)) AS lot",
        "max(weight) FILTER (WHERE is_own) AS inside",
        "CAST(degree AS DECIMAL(19, 0)) * max(own_volume) AS expected",
        "CAST(2 * (max(gain) - max(gain) FILTER (WHERE is_own)) AS DECIMAL(24, 6)) AS untapped",
    )
    return candidates.groupBy("node", "degree").agg(*map(F.expr, agg_exprs))
