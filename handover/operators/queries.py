"""Standalone queries that run each report step on all settled transfers in a data directory.

Use them to inspect intermediate results when tracing a figure in a report.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from handover.functions import outcomes
from handover.model import (
    ERROR_CODE_COLUMNS,
    PATHWAY_COLUMNS,
    REQUESTER_ODS_CODE,
    REQUESTER_ATTRIBUTES,
)
from handover.operators import aggregates, rows
from handover.operators.shares import with_share
from handover.sources.tables import Tables


def filter_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the technical and unclassified failures."""
    return rows.flatten(rows.failed(Tables(spark, data_dir).transfers))


def filter_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transfers whose record was received."""
    return rows.flatten(_load_received_transfers(spark, data_dir))


def hour_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transfer's request hour as a formatted string."""
    return rows.with_hour_label(_load_transfers(spark, data_dir, "date_requested"))


def status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each transfer is a technical or an unclassified failure."""
    return rows.with_status_flags(_load_transfers(spark, data_dir, "status"))


def sla_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SLA band of each transfer's integration time."""
    return rows.with_sla_band(_load_transfers(spark, data_dir, "sla_duration"))


def on_time_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each record was integrated within 3 days or, failing that, within 8."""
    transfers = _load_transfers(spark, data_dir, "status", "sla_duration")
    return rows.with_indicators(transfers, outcomes.on_time_conditions())


def late_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each record was integrated late, not at all, or either."""
    transfers = _load_transfers(spark, data_dir, "failure_reason")
    return rows.with_indicators(transfers, outcomes.late_conditions())


def describe_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the error code arrays into one row per code and add its description."""
    tables = Tables(spark, data_dir)
    unpivoted_df = rows.unpivot_error_stages(tables.transfers, "source_row")
    exploded_df = unpivoted_df.select(
        "source_row", "stage", F.explode("codes").alias("code")
    )
    return tables.code_book.describe(exploded_df)


def label_code_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each transfer's three error code arrays as readable labels."""
    return Tables(spark, data_dir).code_book.label(
        _load_transfers(spark, data_dir, *ERROR_CODE_COLUMNS)
    )


def count_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers per supplier pathway, status, reason and errors."""
    tables = Tables(spark, data_dir)
    return aggregates.count_by_outcome(tables.transfers, tables.code_book)


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each outcome's percentage of all transfers."""
    counts = count_by_outcome(spark, data_dir)
    return with_share(counts, "number_of_transfers", "pct_of_transfers")


def share_of_pathway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each outcome as a percentage of its supplier pathway."""
    counts = count_by_outcome(spark, data_dir)
    return with_share(
        counts, "number_of_transfers", "pct_of_supplier_pathway", within=PATHWAY_COLUMNS
    )


def share_of_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each technical failure outcome as a percentage of all technical failures."""
    counts = count_by_outcome(spark, data_dir)
    is_technical_failure = outcomes.is_technical_failure()
    return with_share(
        counts,
        "number_of_transfers",
        "pct_of_technical_failures",
        among=is_technical_failure,
    )


def count_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers and failures by request hour."""
    return aggregates.count_by_hour(Tables(spark, data_dir).transfers)


def totals_by_practice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received records per requesting practice, in total and by integration time bucket."""
    count_exprs = aggregates.alias_columns(aggregates.integration_count_exprs())
    return (
        _load_received_transfers(spark, data_dir)
        .groupBy(REQUESTER_ODS_CODE)
        .agg(*count_exprs)
    )


def percentage_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each practice's integration counts and their percentages of its received records."""
    received_col, *bucket_cols = aggregates.integration_count_exprs()
    return aggregates.with_percentages(
        totals_by_practice(spark, data_dir), bucket_cols, received_col
    )


def first_seen_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each practice's name and location from its first received transfer."""
    return aggregates.aggregate_first_seen(
        _load_received_transfers(spark, data_dir),
        REQUESTER_ODS_CODE,
        REQUESTER_ATTRIBUTES,
    )


def failure_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """All transfers, the technical failures among them, and their percentage."""
    return aggregates.compute_failure_metrics(Tables(spark, data_dir).transfers)


def _load_received_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rows.received(Tables(spark, data_dir).transfers)


def _load_transfers(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return Tables(spark, data_dir).transfers.select("source_row", *columns)
