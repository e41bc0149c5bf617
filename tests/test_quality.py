"""Tests for the input data quality checks, using hand-computed expected results."""

from datetime import date, datetime

from handover import model
from handover.quality import queries
from tests.builders import (
    PENDING_FIELDS,
    TECHNICAL_FAILURE_FIELDS,
    make_transfer_records,
    values,
)


def january_date(day):
    return date(2024, 1, day)


def test_validation_rules_and_boundary_values(run):
    cases = [
        ({"sla_duration": model.EIGHT_DAYS_SECONDS}, None),
        ({"sla_duration": model.EIGHT_DAYS_SECONDS + 1}, "on_time_conflict"),
        ({"sla_duration": None}, "on_time_conflict"),
        ({"failure_reason": ""}, "on_time_conflict"),
        (
            {
                "sla_duration": 0,
                "last_sender_message_timestamp": datetime(2024, 1, 10, 9, 30),
            },
            None,
        ),
        ({"sla_duration": -1}, "negative_time"),
        (
            {"last_sender_message_timestamp": datetime(2024, 1, 10, 9, 29)},
            "negative_time",
        ),
        ({"conversation_id": None}, "missing_id"),
        ({"date_requested": None}, "missing_time"),
        ({"requesting_practice_ods_code": ""}, "missing_practice"),
        ({"status": "integrated on time"}, "unknown_status"),
        ({"sender_error_codes": None}, "null_code_list"),
        ({"sender_error_codes": [None]}, None),
        ({"sender_error_codes": [1]}, "unknown_code"),
    ]
    problems_df = run(
        queries.validate_transfers, *(overrides for overrides, _ in cases)
    )
    expected = [(n, problem) for n, (_, problem) in enumerate(cases) if problem]
    assert values(problems_df, "source_row", "problem") == expected


def test_status_transitions_are_tracked_across_cutoffs(run):
    early_overrides = [PENDING_FIELDS | {"cutoff_days": 0}] * 2
    early_overrides += [
        {"conversation_id": "c0", "cutoff_days": 3, "status": status}
        for status in ("x", None)
    ]
    transitions_df = run(
        queries.cutoff_status_transitions,
        {},
        {"conversation_id": "z"},
        early_transfers=make_transfer_records(early_overrides),
    )
    assert values(transitions_df) == [
        (model.PROCESS_FAILURE, None, model.ON_TIME, 1, 50.0),
        (model.PROCESS_FAILURE, "absent", "absent", 1, 50.0),
    ]


def test_drift_matches_null_suppliers_and_handles_missing_settled_rows(run):
    null_supplier = {"sending_supplier": None}
    early_records = make_transfer_records(
        row | {"cutoff_days": 0}
        for row in (null_supplier | TECHNICAL_FAILURE_FIELDS, null_supplier, {})
    )
    drift_df = run(
        queries.cutoff_failure_drift,
        null_supplier | TECHNICAL_FAILURE_FIELDS,
        *[null_supplier] * 3,
        early_transfers=early_records
    )
    assert values(drift_df.drop("cutoff_days", "file_date")) == [
        (None, 2, 50.0, 4, 25.0, 25.0),
        ("Birch", 1, 0.0, 0, None, None),
    ]
