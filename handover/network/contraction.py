"""Multilevel graph contraction and connected components.

Each level labels the nodes and merges those that share a label into one node of a smaller graph.
The final labels are then mapped back through all levels to the original nodes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handover.operators.joins import null_safe_join
from handover.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component `label` to each `node` of undirected (`source`, `target`) edges.

    Uses local contraction (Łącki, Mirrokni and Włodarczyk, 2018): each node is labelled with
    the ID of the lowest-hash node within two hops. The graph shrinks by a constant factor per
    level, so even a long chain needs only a logarithmic number of levels.
    """
    levels: list[DataFrame] = []
    edges = materialize(edges.select("source", "target"))
    while not levels or not edges.isEmpty():
        levels.append(materialize(_compute_two_hop_min_labels(edges, seed=len(levels))))
        edges = materialize(
            relabel_edges(edges, levels[-1]).filter("source <> target").distinct()
        )
    return resolve_final_labels(levels)


def to_bidirectional_edges(edges: DataFrame, *extra_columns: str) -> DataFrame:
    """Expand each undirected edge into two directed edges."""
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)", *extra_columns
    )


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their labels."""
    for endpoint in ("source", "target"):
        labelled_edges = edges.join(labels.toDF(endpoint, "label"), endpoint)
        edges = labelled_edges.drop(endpoint).withColumnRenamed("label", endpoint)
    return edges


def resolve_final_labels(levels: Sequence[DataFrame]) -> DataFrame:
    """Map the first level's nodes to their final labels, joining the smallest levels first."""
    final_labels = levels[-1]
    for labels in reversed(levels[:-1]):
        joined = labels.join(final_labels.toDF("label", "final"), "label", "left")
        final_labels = joined.select(
            "node", F.coalesce("final", "label").alias("label")
        )
    return final_labels


def add_group_id_and_size(labels: DataFrame) -> DataFrame:
    """Replace each node's `label` with its group's minimum node ID (`first_node`) and `size`."""
    labels = materialize(labels)
    groups = labels.groupBy("label").agg(
        F.min("node").alias("first_node"), F.count("*").alias("size")
    )
    return null_safe_join(labels, groups, ["label"]).drop("label")


def _compute_two_hop_min_labels(edges: DataFrame, seed: int) -> DataFrame:
    directed_edges = to_bidirectional_edges(edges)
    hashed_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("name"),
        )
        for endpoint in ("source", "target")
    ]
    one_hop_min = directed_edges.groupBy("target").agg(
        F.min(F.least(*hashed_endpoints)).alias("lot")
    )
    return (
        null_safe_join(directed_edges, one_hop_min, ["target"])
        .groupBy(F.col("source").alias("node"))
        .agg(F.min("lot")["name"].alias("label"))
    )
