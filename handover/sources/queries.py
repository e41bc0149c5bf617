"""Scans and storage jobs for the tables in a data directory."""

from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from handover.model import SETTLED_CUTOFF_DAYS
from handover.operators.rows import flatten
from handover.sources.inventory import compute_daily_stats
from handover.sources.tables import Tables
from handover.storage.scratch import new_scratch_uri


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the settled transfers, validated against the declared schema."""
    return flatten(Tables(spark, data_dir).transfers)


def union_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the daily files of all cutoffs without deduplicating."""
    return flatten(Tables(spark, data_dir).all_data_sets)
