"""Entry points for network analyses of the settled transfers in a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from handover.network import practices
from handover.sources.tables import Tables
from handover.storage.scratch import materialize_and_clean_up


def failure_linked_practice_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group practices linked by repeated failures, so that a shared fault is investigated once."""
    return _run_analysis(spark, data_dir, practices.find_failure_linked_groups)


def practice_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each practice's PageRank in the record transfer graph."""
    return _run_analysis(spark, data_dir, practices.compute_flow_rank)


def practice_exchange_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each practice's record exchange community alongside its location."""
    return _run_analysis(spark, data_dir, practices.detect_exchange_communities)


def failure_side_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each practice's own part in technical failures, apart from that of its partners."""
    return _run_analysis(spark, data_dir, practices.estimate_fault_factors)


def _run_analysis(
    spark: SparkSession, data_dir: str, analysis: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run an iterative analysis and clean up its intermediate tables."""
    return materialize_and_clean_up(
        spark, lambda: analysis(Tables(spark, data_dir).transfers)
    )
