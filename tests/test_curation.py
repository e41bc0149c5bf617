"""Tests that curated tables are independent of load order, batching and repeated loads."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from handover import model
from handover.curation import queries
from handover.curation.latest_state import LatestStateTable
from handover.curation.pathway_totals import PathwayTotals
from handover.curation.practices import PracticeDirectory
from handover.curation.revisions import metrics_as_of
from handover.curation.transfers import deduplicate
from handover.operators.code_book import DEFAULT_CODE_BOOK
from handover.plans.reports import build_integration_times
from handover.quality.validation import validate
from handover.sources.parquet import SchemaMismatchError
from handover.sources.tables import Tables
from tests.awkward_data import generate_edge_case_tables
from tests.builders import (
    LATE_FIELDS,
    PENDING_FIELDS,
    TECHNICAL_FAILURE_FIELDS,
    make_transfer_records,
    transfers,
    values,
)


def test_failed_merge_preserves_previous_state_and_can_be_retried(spark, tmp_path):
    state_table = LatestStateTable(spark, str(tmp_path))
    early_df = transfers(
        spark, PENDING_FIELDS | {"cutoff_days": 0}, schema=model.EARLY_TRANSFERS_SCHEMA
    )
    state_table.merge(early_df, settled=False)
    settled_df = transfers(spark, {}).repartition(2)

    failing_df = settled_df.withColumn("status", F.raise_error("status").cast("string"))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        state_table.merge(failing_df, settled=True)
    assert values(state_table.read(), "status") == [(model.PROCESS_FAILURE,)]

    state_table.merge(settled_df, settled=True)
    assert values(state_table.read(), "status") == [(model.ON_TIME,)]


def test_pathway_totals_use_latest_delivery_per_day(spark, tmp_path):
    def make_redelivery(day, overrides):
        row = overrides | {"delivered_at": datetime(2024, 2, day)}
        return transfers(spark, row, schema=model.REDELIVERED_TRANSFERS_SCHEMA)

    totals = PathwayTotals(spark, str(tmp_path))
    initial_df = transfers(
        spark,
        TECHNICAL_FAILURE_FIELDS,
        TECHNICAL_FAILURE_FIELDS,
        {"file_date": date(2024, 1, 11)},
    )
    newer_df = make_redelivery(20, PENDING_FIELDS)
    older_df = make_redelivery(10, TECHNICAL_FAILURE_FIELDS)
    for batch_df in (initial_df, newer_df, older_df, newer_df, initial_df):
        totals.apply(batch_df)
    assert values(
        totals.read(), "status", "number_of_transfers", "pct_of_supplier_pathway"
    ) == [
        (model.ON_TIME, 1, 50.0),
        (model.PROCESS_FAILURE, 1, 50.0),
    ]


def test_directory_skips_already_merged_days_and_keeps_non_null_values(spark, tmp_path):
    january = {"requesting_practice_name": "Known"}
    february = {"file_date": date(2024, 2, 1), "requesting_practice_name": None}
    directory = PracticeDirectory(spark, str(tmp_path))
    directory.merge(transfers(spark, january))
    directory.merge(transfers(spark, january, february))
    requester_df = directory.read().filter("practice_code = 'R1'")
    assert values(requester_df, "practice_name", "times_requesting") == [("Known", 2)]


def test_deduplication_keeps_rows_intact_and_counts_all_copies(spark, awkward_data):
    transfers_df = Tables(spark, awkward_data).transfers
    deduplicated_df = deduplicate(transfers_df)
    assert (
        deduplicated_df.select(*transfers_df.columns).exceptAll(transfers_df).isEmpty()
    )
    assert deduplicated_df.agg(F.sum("copies")).first()[0] == transfers_df.count()


def test_enriched_table_is_partitioned_by_file_date(spark, awkward_data, tmp_path):
    enriched_df = queries.enrich_transfers(spark, awkward_data, str(tmp_path))
    partition_df = spark.read.parquet(
        str(tmp_path / "enriched_transfers" / "file_date=2024-01-15")
    )
    assert (
        partition_df.count()
        == enriched_df.filter("file_date = '2024-01-15'").count()
        > 0
    )


def test_union_of_valid_and_quarantined_rows_equals_input(spark, tmp_path):
    transfers_df = transfers(
        spark,
        {},
        {"conversation_id": "", "final_error_codes": [1]},
        TECHNICAL_FAILURE_FIELDS,
    )
    valid_df, quarantined_df = validate(transfers_df, DEFAULT_CODE_BOOK, str(tmp_path))
    assert values(quarantined_df, "source_row", "problems") == [
        (1, ["missing_id", "unknown_code"])
    ]
    assert values(valid_df.unionByName(quarantined_df.drop("problems"))) == values(
        transfers_df
    )


def test_validation_checks_schema_before_writing(spark, tmp_path):
    invalid_df = transfers(spark, {}).withColumn("sla_duration", F.lit("soon"))
    with pytest.raises(SchemaMismatchError, match="sla_duration is string, not bigint"):
        validate(invalid_df, DEFAULT_CODE_BOOK, str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_small_merge_writes_only_delta_until_compaction(spark, tmp_path):
    state_table = LatestStateTable(spark, str(tmp_path), loads_per_compaction=3)
    for batch in ([{}] * 50, [TECHNICAL_FAILURE_FIELDS | {"source_row": 99}], []):
        state_table.merge(transfers(spark, *batch), settled=True)
    row_counts = [
        spark.read.parquet(str(path)).count() for path in (tmp_path / "data").iterdir()
    ]
    assert sorted(row_counts) == [1, 50, 50]
    assert values(state_table.read().groupBy("status").count(), "count") == [
        (1,),
        (49,),
    ]


def test_reverted_practice_name_creates_new_version(run):
    names = [(1, "Old"), (2, "New"), (2, "Old"), (5, "old"), (6, None), (9, "Old")]
    rows = [
        {"file_date": date(2024, 1, day), "requesting_practice_name": name}
        for day, name in names
    ]
    history_df = run(queries.practice_attribute_history, *rows)
    assert values(history_df.drop("practice_code", "location_code")) == [
        (1, "Old", date(2024, 1, 1), date(2024, 1, 5), 2),
        (2, "old", date(2024, 1, 5), date(2024, 1, 9), 1),
        (3, "Old", date(2024, 1, 9), None, 1),
    ]


def test_new_version_is_created_only_when_delivery_changes_metrics(run):
    deliveries = [
        (1, {"sla_duration": 5}),
        (2, LATE_FIELDS),
        (3, TECHNICAL_FAILURE_FIELDS),
        (4, LATE_FIELDS),
    ]
    redelivered_records = make_transfer_records(
        overrides | {"delivered_at": datetime(2024, 2, day)}
        for day, overrides in deliveries
    )
    history_df = run(
        queries.report_revision_history, {}, redelivered_transfers=redelivered_records
    )
    assert values(history_df.drop("month_start", "practice_code")) == [
        (1, None, datetime(2024, 2, 2), 1, 1, 0, 0, 0),
        (2, datetime(2024, 2, 2), datetime(2024, 2, 3), 1, 0, 0, 1, 0),
        (3, datetime(2024, 2, 4), None, 1, 0, 0, 1, 0),
    ]


def test_point_in_time_metrics_match_full_recompute(spark, awkward_data):
    tables = generate_edge_case_tables(seed=1)
    history_df = queries.report_revision_history(spark, awkward_data)
    current_rows = tables["transfers"]
    for delivered_at in sorted(
        {row["delivered_at"] for row in tables["redelivered_transfers"]}
    ):
        delivered_rows = [
            row
            for row in tables["redelivered_transfers"]
            if row["delivered_at"] == delivered_at
        ]
        file_dates = {row["file_date"] for row in delivered_rows}
        current_rows = [
            row for row in current_rows if row["file_date"] not in file_dates
        ] + delivered_rows
        snapshot_df = metrics_as_of(history_df, delivered_at).filter(
            "month_start = '2024-03-01'"
        )
        snapshot_df = snapshot_df.drop("month_start")
        march_rows = [
            row for row in current_rows if str(row["file_date"]).startswith("2024-03")
        ]
        expected_df = build_integration_times(transfers(spark, *march_rows))
        assert values(snapshot_df) == values(expected_df, *snapshot_df.columns)
