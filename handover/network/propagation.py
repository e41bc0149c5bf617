"""Score propagation along graph edges for a fixed number of iterations."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handover.operators.joins import null_safe_join
from handover.storage.scratch import materialize

Step = Callable[[DataFrame], DataFrame]

_CHECKPOINT_INTERVAL = 10
_POOL_NODE_ID = -1


def run_steps(state: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply steps in order, checkpointing periodically to bound plan size and recomputation."""
    for step_number, step in enumerate(steps, start=1):
        state = step(state)
        if step_number % _CHECKPOINT_INTERVAL == 0 or step_number == len(steps):
            state = materialize(state)
    return state


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute weighted PageRank for each `node` of distinct (`source`, `target`, `weight`) edges.

    Also returns `out_weight` and `in_weight`. Dangling nodes (no outgoing edges) distribute their
    rank evenly across all nodes. A virtual pool node tracks their total rank, so each iteration is
    one join and one aggregation, with no global sum in between.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr("stack(2, source, weight, 0L, target, 0L, weight)")
    nodes = materialize(
        endpoints.toDF("node", "out_weight", "in_weight")
        .groupBy("node")
        .agg(
            F.sum("out_weight").alias("out_weight"),
            F.sum("in_weight").alias("in_weight"),
        )
        .withColumn("id", F.monotonically_increasing_id())
    )
    transitions = materialize(_build_transition_edges(edges, nodes))
    # Every node has exactly one edge from the pool node, which also carries its restart probability.
    restart_prob = F.when(F.col("id") == _POOL_NODE_ID, 1 - damping).otherwise(0.0)
    new_rank = F.sum(F.col("share") * (restart_prob + F.col("rank") * damping)).alias(
        "rank"
    )
    target_id = F.col("to_id").alias("id")

    def update_ranks(ranks: DataFrame) -> DataFrame:
        return (
            null_safe_join(transitions, ranks, ["id"]).groupBy(target_id).agg(new_rank)
        )

    initial_ranks = (
        transitions.filter(F.col("id") == _POOL_NODE_ID)
        .select("to_id", "share")
        .toDF("id", "rank")
    )
    return nodes.join(run_steps(initial_ranks, [update_ranks] * iterations), "id").drop(
        "id"
    )


def _build_transition_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the transition probability (`share`) from `id` to `to_id`, including the pool node."""
    sources = nodes.selectExpr("node AS source", "id", "out_weight")
    targets = nodes.selectExpr(
        "node AS target", "id AS to_id", "out_weight = 0 AS dead_end"
    )
    uniform_share = F.lit(1 / max(nodes.count(), 1))
    edges_to_nodes = (
        edges.join(sources, "source")
        .join(targets, "target")
        .selectExpr("id", "to_id", "weight / out_weight AS share", "dead_end")
        .union(targets.select(F.lit(_POOL_NODE_ID), "to_id", uniform_share, "dead_end"))
    )
    dangling_share = F.sum(F.when(F.col("dead_end"), F.col("share")).otherwise(0.0))
    edges_to_pool = edges_to_nodes.groupBy("id").agg(
        F.lit(_POOL_NODE_ID).alias("to_id"), dangling_share.alias("share")
    )
    return edges_to_nodes.drop("dead_end").unionByName(edges_to_pool)
