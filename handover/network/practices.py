"""Practice graph analyses: failure-linked groups, PageRank, communities and fault attribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handover.model import (
    REQUESTER_ODS_CODE,
    REQUESTER_SICBL_CODE,
    SENDER_ODS_CODE,
    SENDER_SICBL_CODE,
)
from handover.network.communities import detect_communities
from handover.network.contraction import connected_components, add_group_id_and_size
from handover.network.propagation import Step, page_rank, run_steps
from handover.operators.aggregates import count_failures, sum_columns
from handover.operators.joins import null_safe_join
from handover.operators.rows import unpivot_sides, filter_technical_failures
from handover.storage.scratch import materialize


def find_failure_linked_groups(
    transfers: DataFrame, min_conversations: int = 2
) -> DataFrame:
    """Groups of practices chained together by repeated technical failures between two of them."""
    endpoints = F.least(SENDER_ODS_CODE, REQUESTER_ODS_CODE).alias(
        "source"
    ), F.greatest(SENDER_ODS_CODE, REQUESTER_ODS_CODE).alias("target")
    edges = materialize(
        _filter_inter_practice_transfers(filter_technical_failures(transfers))
        .groupBy(*endpoints)
        .agg(F.count_distinct("conversation_id").alias("conversations"))
        .filter(F.col("conversations") >= min_conversations)
    )
    degrees = (
        edges.selectExpr("explode(array(source, target)) AS node")
        .groupBy("node")
        .count()
    )
    members = degrees.join(add_group_id_and_size(connected_components(edges)), "node")
    return members.toDF("practice_code", "linked_practices", "group_code", "group_size")


def compute_flow_rank(transfers: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each practice's PageRank over sender-to-requester edges weighted by transfer count."""
    flows = (
        _filter_inter_practice_transfers(transfers)
        .groupBy(SENDER_ODS_CODE, REQUESTER_ODS_CODE)
        .count()
    )
    ranked = page_rank(flows.toDF("source", "target", "weight"), iterations)
    return ranked.toDF("practice_code", "sent", "requested", "flow_rank")


def detect_exchange_communities(transfers: DataFrame) -> DataFrame:
    """Detect communities of practices that mostly exchange records with each other.

    Communities are based only on the edges. Each practice's location is included for comparison.
    """
    flows = materialize(
        _filter_inter_practice_transfers(transfers)
        .groupBy(
            SENDER_ODS_CODE, REQUESTER_ODS_CODE, SENDER_SICBL_CODE, REQUESTER_SICBL_CODE
        )
        .count()
    )
    attributes = {"practice_ods_code": "node", "practice_sicbl_ods_code": "location"}
    endpoints = unpivot_sides(flows, attributes, "count")
    practices = endpoints.groupBy("node").agg(F.sum("count"), F.min("location"))
    edges = flows.select(SENDER_ODS_CODE, REQUESTER_ODS_CODE, "count").toDF(
        "source", "target", "weight"
    )
    members = practices.join(
        add_group_id_and_size(detect_communities(edges)).drop("size"), "node"
    )
    return members.toDF("practice_code", "exchanges", "location_code", "community_code")


def estimate_fault_factors(transfers: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each practice's `fault_factor` as a sender and as a requester, where 1 is average.

    A transfer's failure probability is modelled as the overall rate times both sides' factors. The
    sides are fitted alternately, so a practice isn't penalized for having unreliable partners.
    """
    valid_transfers = transfers.dropna(subset=[SENDER_ODS_CODE, REQUESTER_ODS_CODE])
    pair_counts = materialize(
        count_failures(valid_transfers, SENDER_ODS_CODE, REQUESTER_ODS_CODE)
    )
    total_failures = F.sum("technical_failures")
    total_transfers = F.sum("transfer_count")
    overall_rate = (
        pair_counts.agg(F.try_divide(total_failures, total_transfers)).first()[0] or 0.0
    )
    expected_failures = (
        F.sum(F.col("transfer_count") * F.col("fault_factor")) * overall_rate
    )
    fault_factor = ((total_failures + 1) / (expected_failures + 1)).alias(
        "fault_factor"
    )

    def make_refit_step(side_col: str, partner_col: str) -> Step:
        return lambda partner_factors: (
            null_safe_join(
                pair_counts,
                partner_factors.select(partner_col, "fault_factor"),
                [partner_col],
            )
            .groupBy(side_col)
            .agg(*sum_columns("transfer_count", "technical_failures"), fault_factor)
        )

    def to_output_schema(factors: DataFrame, code_col: str, side: str) -> DataFrame:
        key_columns = F.col(code_col).alias("practice_code"), F.lit(side).alias("side")
        return factors.select(
            *key_columns, "transfer_count", "technical_failures", "fault_factor"
        )

    *steps, last_step = [
        make_refit_step(SENDER_ODS_CODE, REQUESTER_ODS_CODE),
        make_refit_step(REQUESTER_ODS_CODE, SENDER_ODS_CODE),
    ] * iterations
    initial_factors = (
        pair_counts.select(REQUESTER_ODS_CODE)
        .distinct()
        .withColumn("fault_factor", F.lit(1.0))
    )
    senders = run_steps(initial_factors, steps)
    requesters = last_step(senders)
    return to_output_schema(senders, SENDER_ODS_CODE, "sending").union(
        to_output_schema(requesters, REQUESTER_ODS_CODE, "requesting")
    )


def _filter_inter_practice_transfers(transfers: DataFrame) -> DataFrame:
    """Keep transfers whose sender and requester codes are non-null and different."""
    return transfers.filter(F.col(SENDER_ODS_CODE) != F.col(REQUESTER_ODS_CODE))
