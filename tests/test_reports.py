"""Tests for invariants of the four report tables on edge-case data."""

import pytest

from handover.plans.reports import (
    FAILURE_DETAILS,
    HOURLY_VOLUMES,
    INTEGRATION_TIMES,
    PATHWAY_OUTCOMES,
    REPORTS,
)
from handover.sources.tables import Tables
from tests.comparison import run_sql


@pytest.fixture(scope="module")
def transfers(spark, awkward_data):
    return Tables(spark, awkward_data).transfers


@pytest.fixture(scope="module")
def tables(transfers):
    return {
        name: report.table(transfers).toArrow().to_pydict()
        for name, report in REPORTS.items()
    }


def nulls_first_sort_keys(*columns):
    return [[(value is not None, value) for value in row] for row in zip(*columns)]


@pytest.mark.parametrize("name", REPORTS)
def test_repartitioning_preserves_rows_and_order(
    transfers, tables, many_partitions, name
):
    assert (
        REPORTS[name].table(transfers.repartition(7)).toArrow().to_pydict()
        == tables[name]
    )


def test_counts_sum_to_transfers_with_non_null_id(transfers, tables):
    expected_count = transfers.filter("conversation_id IS NOT NULL").count()
    assert sum(tables[PATHWAY_OUTCOMES.name]["number of transfers"]) == expected_count
    assert (
        sum(tables[HOURLY_VOLUMES.name]["Total number of transfers"]) == expected_count
    )


def test_percentages_sum_to_100_per_group(tables):
    report = tables[PATHWAY_OUTCOMES.name]
    supplier_pairs = zip(report["requesting supplier"], report["sending supplier"])
    pathways = {
        pair
        for pair, count in zip(supplier_pairs, report["number of transfers"])
        if count
    }
    group_counts = {
        "transfers": 1,
        "technical failures": 1,
        "supplier pathway": len(pathways),
    }
    for denominator, group_count in group_counts.items():
        assert sum(filter(None, report[f"% of {denominator}"])) == pytest.approx(
            100 * group_count
        )


def test_outcomes_are_sorted_by_count_desc_then_pathway_and_status(tables):
    report = tables[PATHWAY_OUTCOMES.name]
    negated_counts = [-count for count in report["number of transfers"]]
    keys = nulls_first_sort_keys(
        negated_counts,
        report["requesting supplier"],
        report["sending supplier"],
        report["status"],
    )
    assert keys == sorted(keys)


def test_practices_are_sorted_by_code_point_with_nulls_first(tables):
    report = tables[INTEGRATION_TIMES.name]
    keys = nulls_first_sort_keys(
        report["Sub ICB Location name"], report["Requesting practice name"]
    )
    assert keys == sorted(keys)


def test_failure_details_preserve_source_order(tables, awkward_data):
    expected = run_sql(
        """SELECT conversation_id FROM transfers
        WHERE status IN ('Technical failure', 'Unclassified failure')
        ORDER BY file_date, source_row""",
        awkward_data,
    )
    assert tables[FAILURE_DETAILS.name]["conversation ID"] == expected[0].to_pylist()
