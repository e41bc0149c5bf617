"""Tests for column pruning, scan reuse, filter and limit pushdown, and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from handover.analysis.queries import slowest_practices_per_location
from handover.operators.queries import (
    count_by_outcome,
    share_of_failures,
    share_of_pathway,
    share_of_total,
)
from handover.operators.shares import with_total
from handover.plans import queries
from handover.sketches.queries import failure_audit_sample
from tests.comparison import get_physical_plan


@pytest.fixture
def everything_is_large(spark):
    """Disable auto-broadcast and lower AQE thresholds so small data triggers skew handling."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_hourly_report_prunes_scan_to_three_columns(spark, medium_data):
    plan = get_physical_plan(queries.report_hourly_volumes(spark, medium_data))
    assert (
        "struct<conversation_id:string,date_requested:timestamp_ntz,status:string>"
        in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.report_pathway_outcomes,
        share_of_total,
        share_of_pathway,
        share_of_failures,
    ],
)
def test_counts_and_totals_use_single_scan(spark, medium_data, query):
    def measure_bytes_read(query_fn):
        result_df = query_fn(spark, medium_data)
        statistics = (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        )
        bytes_before = statistics.get("file").getLong("bytesRead")
        result_df.collect()
        return statistics.get("file").getLong("bytesRead") - bytes_before

    assert measure_bytes_read(query) == measure_bytes_read(count_by_outcome) > 0


@pytest.mark.parametrize(
    "query, condition",
    [
        (queries.report_failure_details, "In(status"),
        (queries.report_integration_times, "In(status"),
        (queries.filter_trailing_months, "GreaterThanOrEqual(file_date,2024-01-01)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, medium_data, query, condition):
    [pushed_filters] = re.findall(
        "PushedFilters: (.*)", get_physical_plan(query(spark, medium_data))
    )
    assert condition in pushed_filters


@pytest.mark.parametrize(
    "query", [slowest_practices_per_location, failure_audit_sample]
)
def test_window_group_limit_applies_before_shuffle(spark, medium_data, query):
    assert re.search(
        "WindowGroupLimit .* Partial", get_physical_plan(query(spark, medium_data))
    )


def test_with_total_uses_skew_join_for_hot_key(spark, everything_is_large):
    key = F.when(F.col("id") % 10 == 0, F.col("id"))
    skewed_df = spark.range(0, 100_000, numPartitions=8).withColumn("key", key)
    result_df = with_total(skewed_df, "id", "total", within=["key"])
    assert len(result_df.collect()) == 100_000
    assert "skew=true" in get_physical_plan(result_df)
