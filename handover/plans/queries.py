"""Window filters, reports and request checks on a data directory's tables. Nothing is published."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from handover.model import SETTLED_CUTOFF_DAYS
from handover.operators import aggregates, rows
from handover.operators.ordering import with_global_rank
from handover.plans.reports import (
    FAILURE_DETAILS,
    HOURLY_VOLUMES,
    INTEGRATION_TIMES,
    PATHWAY_OUTCOMES,
)
from handover.plans.windows import ReportWindow
from handover.sources.tables import Tables

# Defaults for the predefined queries and runs.
RUN_DATE = date(2024, 4, 22)
CUSTOM_WINDOW = ReportWindow.between(date(2023, 12, 11), date(2024, 4, 5))


def filter_custom_window(
    spark: SparkSession, data_dir: str, window: ReportWindow = CUSTOM_WINDOW
) -> DataFrame:
    """Return the settled transfers whose `file_date` falls within the reporting window."""
    transfers = Tables(spark, data_dir).transfers
    return rows.flatten(
        rows.filter_by_file_date(transfers, window.start_date, window.end_date)
    )


def filter_trailing_days(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, days: int = 90
) -> DataFrame:
    """Return the transfers from the most recent `days` days that have settled by `run_date`."""
    window = ReportWindow.trailing_days(run_date, days, SETTLED_CUTOFF_DAYS)
    return filter_custom_window(spark, data_dir, window)


def filter_trailing_months(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, months: int = 3
) -> DataFrame:
    """Return the settled transfers from the last `months` full months before `run_date`."""
    return filter_custom_window(
        spark, data_dir, ReportWindow.trailing_months(run_date, months)
    )


def project_display_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all settled transfers, failed or not, onto the failure report's display columns."""
    tables = Tables(spark, data_dir)
    return rows.select_and_rename(
        tables.code_book.label(tables.transfers), FAILURE_DETAILS.headings
    )


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome counts in their published sort order, numbered by `line_no`."""
    tables = Tables(spark, data_dir)
    counts = aggregates.count_by_outcome(tables.transfers, tables.code_book)
    return with_global_rank(counts, PATHWAY_OUTCOMES.full_order, "line_no").orderBy(
        "line_no"
    )


def report_pathway_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes and errors per supplier pathway with their shares, over all settled transfers."""
    tables = Tables(spark, data_dir)
    return PATHWAY_OUTCOMES.table(tables.transfers, tables.code_book)


def report_failure_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all settled technical and unclassified failures, with their error descriptions."""
    tables = Tables(spark, data_dir)
    return FAILURE_DETAILS.table(tables.transfers, tables.code_book)


def report_integration_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report integration times per practice, over all settled transfers."""
    return INTEGRATION_TIMES.table(Tables(spark, data_dir).transfers)


def report_hourly_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transfer and failure counts per request hour, over all settled transfers."""
    return HOURLY_VOLUMES.table(Tables(spark, data_dir).transfers)
