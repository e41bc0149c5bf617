"""Tests that report windows and run settings follow the same rules as the requests table."""

from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from handover.plans.settings import RunMetrics, RunSettings
from handover.plans.windows import InvalidSettingsError, ReportWindow

NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)
ONE_DAY = timedelta(days=1)


def make_settings(**overrides):
    required = {
        "input_root": "in",
        "output_root": "out",
        "build_tag": "v1",
        "cutoff_days": 14,
    }
    return RunSettings(**required | {"run_date": date(2024, 1, 20)} | overrides)


@pytest.mark.parametrize(
    "given, label, first, days",
    [
        ({"number_of_days": 1, "cutoff_days": 0}, "1-days", date(2024, 1, 19), 1),
        ({"number_of_days": 7}, "7-days", date(2023, 12, 30), 7),
        ({"number_of_months": 1}, "1-months", date(2023, 12, 1), 31),
        (
            {"number_of_months": 14, "cutoff_days": 40},
            "14-months",
            date(2022, 11, 1),
            426,
        ),
        (
            {"number_of_months": 1, "run_date": date(2024, 3, 31)},
            "1-months",
            date(2024, 2, 1),
            29,
        ),
        ({"number_of_days": 2, "number_of_months": 1}, "2-days", date(2024, 1, 4), 2),
        (
            {"number_of_days": 0, "number_of_months": 1},
            "1-months",
            date(2023, 12, 1),
            31,
        ),
        (
            {"number_of_days": 2, "end_datetime": NEW_YEAR},
            "2-days",
            date(2024, 1, 4),
            2,
        ),
        (
            {
                "start_datetime": NEW_YEAR - ONE_DAY,
                "end_datetime": NEW_YEAR + ONE_DAY,
                "number_of_days": 9,
            },
            "custom",
            date(2023, 12, 31),
            2,
        ),
    ],
)
def test_window_precedence_is_custom_then_days_then_months(given, label, first, days):
    window = make_settings(**given).window
    assert window.label == label
    assert window.dates == [first + ONE_DAY * offset for offset in range(days)]


@pytest.mark.parametrize(
    "given, complaint",
    [
        ({}, "no window"),
        ({"end_datetime": NEW_YEAR, "number_of_days": 0}, "no window"),
        ({"start_datetime": NEW_YEAR, "number_of_days": 1}, "needs an end"),
        (
            {"start_datetime": NEW_YEAR, "end_datetime": NEW_YEAR - ONE_DAY},
            "after its end",
        ),
        (
            {"start_datetime": NEW_YEAR, "end_datetime": NEW_YEAR.replace(hour=5)},
            "midnight",
        ),
        ({"number_of_days": -1}, "number_of_days"),
        ({"number_of_months": 1000}, "number_of_months"),
        ({"number_of_days": 1, "cutoff_days": None}, "cutoff_days"),
        ({"number_of_days": 1, "build_tag": None}, "build_tag"),
        ({"number_of_days": 1, "output_root": ""}, "output_root"),
    ],
)
def test_invalid_settings_are_rejected(given, complaint):
    with pytest.raises(InvalidSettingsError, match=complaint):
        make_settings(**given)


def test_window_with_equal_bounds_is_empty():
    assert ReportWindow(NEW_YEAR, NEW_YEAR).dates == []


def test_window_uses_local_dates_and_metadata_preserves_utc_offset():
    start = datetime(2024, 6, 1, tzinfo=timezone(timedelta(hours=1)))
    settings = make_settings(start_datetime=start, end_datetime=start + ONE_DAY)
    assert settings.window.dates == [date(2024, 6, 1)]
    metadata = settings.metadata("ANY", RunMetrics())
    assert metadata["reporting-window-start-datetime"] == "2024-06-01T00:00:00+01:00"
