"""Tests for backfilling daily reports and republishing redelivered days."""

from datetime import date, datetime
from pathlib import Path

import pytest

from handover import model
from handover.plans.daily import DailyReports
from handover.storage.folder import Folder
from tests.builders import TECHNICAL_FAILURE_FIELDS, transfers, values, write_daily_file

REPORT_DATES = [date(2024, 1, day) for day in range(1, 5)]


@pytest.fixture
def daily(spark, tmp_path):
    for day, overrides in zip(
        REPORT_DATES,
        ([{}, TECHNICAL_FAILURE_FIELDS], [], [{"date_requested": None}], [{}]),
    ):
        write_daily_file(tmp_path, day, *overrides)
    return DailyReports(spark, str(tmp_path), str(tmp_path), "v1")


def get_modification_times(root: Path) -> dict[str, int]:
    return {path.name: path.stat().st_mtime_ns for path in root.glob("v*/**/2024-*")}


def read_report_contents(root: Path) -> dict[str, str]:
    return {
        str(path.relative_to(root)): path.read_text()
        for path in root.glob("v5/**/2024-*")
    }


def redelivered_transfers(spark, *overrides):
    return transfers(spark, *overrides, schema=model.REDELIVERED_TRANSFERS_SCHEMA)


def test_resumed_backfill_matches_uninterrupted_run(
    spark, daily, tmp_path, monkeypatch
):
    original_move = Folder.move

    def fail_on_third_day(folder, source, target):
        if target == f"{daily.key(REPORT_DATES[2])}.metadata.json":
            raise OSError("stopped")
        original_move(folder, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "move", fail_on_third_day)
        daily.backfill(REPORT_DATES, days_per_step=3)
    assert not (tmp_path / daily.key(REPORT_DATES[2])).exists()
    mtimes_before = get_modification_times(tmp_path)

    assert daily.backfill(REPORT_DATES) == REPORT_DATES[2:]
    assert mtimes_before.items() <= get_modification_times(tmp_path).items()
    assert daily.backfill(REPORT_DATES) == []

    DailyReports(spark, str(tmp_path), str(tmp_path / "unbroken"), "v1").backfill(
        REPORT_DATES
    )
    assert read_report_contents(tmp_path) == read_report_contents(tmp_path / "unbroken")


def test_applies_only_latest_redelivery_per_day_and_is_idempotent(
    spark, daily, tmp_path
):
    def make_delivery(day, hour, **overrides):
        return {
            "file_date": day,
            "delivered_at": datetime(2024, 3, 31, hour, 30),
            **overrides,
        }

    daily.backfill(REPORT_DATES)
    mtimes_before = get_modification_times(tmp_path)
    new_day = date(2024, 1, 9)
    deliveries_df = redelivered_transfers(
        spark,
        make_delivery(REPORT_DATES[0], 2),
        make_delivery(REPORT_DATES[0], 0, **TECHNICAL_FAILURE_FIELDS),
        make_delivery(new_day, 0),
    )

    assert daily.apply_redeliveries(deliveries_df) == {
        REPORT_DATES[0]: True,
        new_day: True,
    }
    mtimes_after = get_modification_times(tmp_path)
    assert {
        name[:10]
        for name in mtimes_after
        if mtimes_after[name] != mtimes_before.get(name)
    } == {
        "2024-01-01",
        "2024-01-09",
    }
    assert values(daily.read([REPORT_DATES[0], REPORT_DATES[3], new_day])) == [
        (REPORT_DATES[0], "2024-01-10 09:00", 1, 0, 0, True),
        (REPORT_DATES[3], "2024-01-10 09:00", 1, 0, 0, False),
        (new_day, "2024-01-10 09:00", 1, 0, 0, True),
    ]

    assert daily.apply_redeliveries(deliveries_df) == {
        REPORT_DATES[0]: False,
        new_day: False,
    }
    assert daily.apply_redeliveries(
        redelivered_transfers(spark, make_delivery(REPORT_DATES[0], 1))
    ) == {REPORT_DATES[0]: False}
    assert get_modification_times(tmp_path) == mtimes_after
