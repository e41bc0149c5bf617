"""Query entry points that run the analyses on the settled transfers in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from handover.analysis import errors, failures, integration, practices, volumes
from handover.sources.tables import Tables


def location_integration_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly integration results at practice, location and national level."""
    return integration.location_rollup(Tables(spark, data_dir).transfers)


def practice_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly trend in each practice's 8-day SLA breach rate."""
    return integration.monthly_trend(Tables(spark, data_dir).transfers)


def slowest_practices_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five practices per location with the highest 8-day SLA breach rate."""
    return integration.slowest_practices(Tables(spark, data_dir).transfers)


def integration_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact integration time percentiles per practice."""
    return integration.duration_percentiles(Tables(spark, data_dir).transfers)


def integration_day_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of each weekly cohort integrated after 1 to 14 days."""
    return integration.cumulative_integration_curve(Tables(spark, data_dir).transfers)


def daily_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count waiting and overdue records per location at each midnight."""
    return integration.open_backlog(Tables(spark, data_dir).transfers)


def sending_practice_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, failures, reply time and most frequent error per sending practice."""
    tables = Tables(spark, data_dir)
    return practices.sender_scorecard(tables.transfers, tables.code_book)


def practice_failure_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more often each sender fails than its supplier pathways explain."""
    return practices.failure_outliers(Tables(spark, data_dir).transfers)


def practice_silent_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of two weeks or more in which a practice had no activity."""
    return practices.find_inactive_periods(Tables(spark, data_dir).transfers)


def supplier_switch_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find practices that changed supplier, with their failure rates before and after."""
    return practices.supplier_switches(Tables(spark, data_dir).transfers)


def location_transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, failures and net flow for each route between locations."""
    return practices.location_flows(Tables(spark, data_dir).transfers)


def error_code_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count error code occurrences per stage, and flag codes found in the code book."""
    tables = Tables(spark, data_dir)
    return errors.code_frequencies(tables.transfers, tables.code_book)


def error_code_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules for error codes that co-occur in a transfer."""
    return errors.code_association_rules(Tables(spark, data_dir).transfers)


def top_failure_causes_per_pathway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the most frequent technical failure causes for each supplier pathway."""
    tables = Tables(spark, data_dir)
    return errors.top_failure_causes(tables.transfers, tables.code_book)


def new_error_codes_per_pathway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find error codes first seen on a pathway in the last two weeks of the data."""
    tables = Tables(spark, data_dir)
    return errors.find_new_codes(tables.transfers, tables.code_book)


def pathway_status_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard cube of status counts by week and both suppliers, with all subtotals."""
    return failures.status_cube(Tables(spark, data_dir).transfers)


def daily_failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pathway's daily, rolling 7-day and rolling 28-day failure percentages."""
    return failures.daily_failure_rates(Tables(spark, data_dir).transfers)


def failure_rate_change_by_pathway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the monthly change in failure percentage into traffic mix and rate effects."""
    return failures.decompose_rate_change(Tables(spark, data_dir).transfers)


def supplier_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages of each sending supplier, and how many practices they hit."""
    return failures.detect_outages(Tables(spark, data_dir).transfers)


def failed_transfer_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likely retry of each technical failure, and how it went."""
    return failures.find_retries(Tables(spark, data_dir).transfers)


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute load and failure rate by weekday and hour, for capacity and maintenance planning."""
    return volumes.weekday_hour_profile(Tables(spark, data_dir).transfers)


def hourly_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 1, 1),
    end: date = date(2024, 4, 8),
) -> DataFrame:
    """Score each supplier's hourly volume against previous weeks to detect spikes and drops."""
    return volumes.score_volume_anomalies(Tables(spark, data_dir).transfers, start, end)
