"""Daily sketches that can be rolled up to any longer period without rescanning transfers.

Daily percentiles and distinct counts are not additive, but their sketches are mergeable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from handover.functions.clock import month_start, week_start
from handover.functions.outcomes import has_conversation_id
from handover.model import PATHWAY_COLUMNS, REQUESTER_ODS_CODE, SENDER_ODS_CODE
from handover.operators.rows import filter_valid_durations

# A KLL sketch of this size takes about 25 KB and has a rank error below 0.3 percent.
KLL_SIZE = 1024
# A HyperLogLog sketch of 2^15 registers takes 32 KB and has a standard error of 0.6 percent.
HLL_LOG_REGISTERS = 15

_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def build_daily_duration_sketches(transfers: DataFrame) -> DataFrame:
    """A quantile sketch of the integration times of each day and supplier pathway."""
    sketch = F.kll_sketch_agg_bigint("sla_duration", KLL_SIZE).alias("durations")
    return (
        filter_valid_durations(transfers)
        .groupBy("file_date", *PATHWAY_COLUMNS)
        .agg(sketch)
    )


def estimate_duration_percentiles(
    sketches_df: DataFrame, *period_cols: Column | str
) -> DataFrame:
    """Return the exact duration count and estimated percentiles per period and pathway."""
    merged_df = sketches_df.groupBy(*period_cols, *PATHWAY_COLUMNS).agg(
        F.kll_merge_agg_bigint("durations", KLL_SIZE).alias("durations")
    )
    estimates = {
        name: F.kll_sketch_get_quantile_bigint("durations", F.lit(rank))
        for name, rank in _QUANTILES.items()
    }
    count = F.kll_sketch_get_n_bigint("durations")
    return merged_df.withColumns({"duration_count": count, **estimates}).drop(
        "durations"
    )


def build_daily_distinct_sketches(transfers: DataFrame) -> DataFrame:
    """Build daily row counts and HyperLogLog sketches of conversations and practice pairs."""
    conversation_hash = F.when(has_conversation_id(), F.xxhash64("conversation_id"))
    pair_hash = F.when(
        F.isnotnull(REQUESTER_ODS_CODE) & F.isnotnull(SENDER_ODS_CODE),
        F.xxhash64(REQUESTER_ODS_CODE, SENDER_ODS_CODE),
    )
    return transfers.groupBy("file_date").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(conversation_hash, HLL_LOG_REGISTERS).alias("conversations"),
        F.hll_sketch_agg(pair_hash, HLL_LOG_REGISTERS).alias("practice_pairs"),
    )


def rollup_distinct_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct conversations and practice pairs per day, week, month and overall."""
    periods = F.create_map(
        *(F.lit("day"), F.col("file_date")),
        *(F.lit("week"), week_start()),
        *(F.lit("month"), month_start()),
        *(F.lit("all"), F.lit(None)),
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("conversations", "practice_pairs")
    ]
    return (
        sketches_df.select("*", F.explode(periods).alias("period_kind", "period"))
        .groupBy("period_kind", "period")
        .agg(
            F.coalesce("period", F.min("file_date")).alias("period_start"),
            F.sum("row_count").alias("row_count"),
            *estimates,
        )
        .drop("period")
    )
