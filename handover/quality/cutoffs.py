"""Comparisons between the early-cutoff datasets and the settled dataset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handover.model import SETTLED_CUTOFF_DAYS, SOURCE_ORDER_COLUMNS
from handover.operators.aggregates import count_failures, failure_pct
from handover.operators.joins import null_safe_join
from handover.operators.rows import filter_with_conversation_id, union_cutoffs
from handover.operators.shares import with_share
from handover.storage.scratch import materialize

ABSENT_STATUS = "absent"
_CUTOFFS = (0, 3, SETTLED_CUTOFF_DAYS)


def count_status_transitions(
    transfers: DataFrame, early_transfers: DataFrame
) -> DataFrame:
    """Count conversations present at an early cutoff by their status after 0, 3 and 14 days.

    Uses each conversation's last row in each dataset, with status 'absent' if it has no row.
    The three datasets are combined in a single aggregation to avoid joins.
    """
    cutoff = F.col("cutoff_days")
    state = F.struct(*SOURCE_ORDER_COLUMNS, "status")
    combined_df = filter_with_conversation_id(
        union_cutoffs(transfers, early_transfers)
    ).filter(cutoff.isin(*_CUTOFFS))
    last_states = [
        F.max(F.when(cutoff == days, state)).alias(f"day_{days}") for days in _CUTOFFS
    ]
    conversations_df = combined_df.groupBy("conversation_id").agg(*last_states)
    status_cols = [
        F.nvl2(f"day_{days}", f"day_{days}.status", F.lit(ABSENT_STATUS)).alias(
            f"status_day_{days}"
        )
        for days in _CUTOFFS
    ]
    transitions_df = (
        conversations_df.filter(F.isnotnull("day_0") | F.isnotnull("day_3"))
        .groupBy(*status_cols)
        .agg(F.count("*").alias("conversations"))
    )
    return with_share(
        materialize(transitions_df),
        "conversations",
        "pct_of_day_0_status",
        ["status_day_0"],
    )


def compute_failure_drift(
    transfers: DataFrame, early_transfers: DataFrame
) -> DataFrame:
    """Per day and sending supplier, how far each early failure percentage is from the final one."""
    join_keys = ["file_date", "sending_supplier"]

    def aggregate_failures(df: DataFrame, prefix: str, *group_cols: str) -> DataFrame:
        return count_failures(df, *group_cols).select(
            *group_cols,
            F.col("transfer_count").alias(f"{prefix}_count"),
            failure_pct().alias(f"{prefix}_failure_pct"),
        )

    early_df = aggregate_failures(early_transfers, "early", "cutoff_days", *join_keys)
    return null_safe_join(
        early_df,
        aggregate_failures(transfers, "settled", *join_keys),
        join_keys,
        "left",
    ).withColumns(
        {
            "settled_count": F.zeroifnull("settled_count"),
            "drift_points": F.col("early_failure_pct") - F.col("settled_failure_pct"),
        }
    )
