"""Data quality queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from handover.quality import cutoffs, validation
from handover.sources.tables import Tables
from handover.storage.scratch import new_scratch_uri


def validate_transfers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Split transfers into clean and quarantined rows, and return all rule violations."""
    tables = Tables(spark, data_dir)
    root = root or new_scratch_uri(spark, "validation")
    result = validation.validate(tables.transfers, tables.code_book, root)
    return validation.explode_rule_violations(result.quarantine)


def cutoff_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions across the 0, 3 and 14-day cutoffs."""
    tables = Tables(spark, data_dir)
    return cutoffs.count_status_transitions(tables.transfers, tables.early_transfers)


def cutoff_failure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gap between early and settled failure percentages, per day and sending supplier."""
    tables = Tables(spark, data_dir)
    return cutoffs.compute_failure_drift(tables.transfers, tables.early_transfers)
