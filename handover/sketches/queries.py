"""Approximate queries and samples over the settled transfers in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from handover.functions.clock import month_start
from handover.model import SENDER_ASID
from handover.operators.rows import failed, filter_technical_failures
from handover.sinks.parquet_tables import publish_table
from handover.sketches import summaries
from handover.sketches.frequent import find_heavy_hitters
from handover.sketches.sampling import stratified_sample
from handover.sources.tables import Tables
from handover.storage.scratch import new_scratch_uri


def approx_duration_percentiles(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store daily sketches of integration time and estimate monthly percentiles from them."""
    sketches_df = summaries.build_daily_duration_sketches(
        Tables(spark, data_dir).transfers
    )
    published_df = publish_table(
        sketches_df, root or new_scratch_uri(spark, "sketches"), "daily_durations"
    )
    return summaries.estimate_duration_percentiles(published_df, month_start())


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store daily sketches of conversations and practice pairs, and roll them up by period."""
    sketches_df = summaries.build_daily_distinct_sketches(
        Tables(spark, data_dir).transfers
    )
    published_df = publish_table(
        sketches_df, root or new_scratch_uri(spark, "sketches"), "daily_distincts"
    )
    return summaries.rollup_distinct_counts(published_df)


def approx_frequent_failing_senders(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """The sending systems behind a noticeable share of all technical failures."""
    failures_df = filter_technical_failures(Tables(spark, data_dir).transfers)
    senders_df = find_heavy_hitters(failures_df, SENDER_ASID, share)
    return senders_df.toDF(SENDER_ASID, "estimated_failures", "all_failures")


def failure_audit_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Failures to check by hand, drawn from every sending supplier and failure reason."""
    failures_df = failed(Tables(spark, data_dir).transfers).select(
        "source_row",
        "conversation_id",
        "file_date",
        "sending_supplier",
        "status",
        "failure_reason",
    )
    strata = ["sending_supplier", "failure_reason"]
    return stratified_sample(failures_df, strata, "source_row", size, seed)
