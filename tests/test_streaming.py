"""Tests for streaming jobs across micro-batches. Each delivery restarts from the checkpoint."""

from datetime import date, datetime, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from handover import model
from handover.functions.paths import daily_file_key
from handover.storage.folder import Folder
from handover.storage.table_store import TableStore
from handover.streaming import (
    closed_days,
    conversations,
    failures,
    queries,
    releases,
    totals,
)
from handover.streaming.replay import run_available_now, read_file_stream
from tests.builders import (
    PENDING_FIELDS,
    TECHNICAL_FAILURE_FIELDS,
    make_arrow_table,
    make_transfer_records,
    values,
    write_parquet,
    write_tables,
)

NOON = datetime(2024, 1, 10, 12)


class StreamSourceDirectory:
    """An input directory for a streaming file source."""

    def __init__(self, spark, path, schema):
        path.mkdir()
        self.stream = read_file_stream(spark, str(path), schema)
        self._files = (path / f"{i}.parquet" for i in count())
        self._schema = schema

    def deliver(self, writer, *overrides):
        write_parquet(
            next(self._files),
            make_arrow_table(make_transfer_records(overrides), self._schema),
        )
        run_available_now(writer)


@pytest.fixture
def settled(spark, tmp_path):
    return StreamSourceDirectory(spark, tmp_path / "settled", model.TRANSFERS_SCHEMA)


@pytest.fixture
def early(spark, tmp_path):
    return StreamSourceDirectory(
        spark, tmp_path / "early", model.EARLY_TRANSFERS_SCHEMA
    )


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before its commit", "after its commit"]
)
def test_interrupted_batch_is_applied_exactly_once(
    settled, store, monkeypatch, committed
):
    original_move = Folder.move

    def failing_move(folder, source, target):
        if committed:
            original_move(folder, source, target)
        raise OSError("stopped")

    writer = totals.write_hourly_volumes(settled.stream, store)
    settled.deliver(writer, {}, {"date_requested": None})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Folder, "move", failing_move)
        settled.deliver(writer, TECHNICAL_FAILURE_FIELDS)
    settled.deliver(writer, {"date_requested": None}, {})

    assert values(store.read(totals.HOURS_TABLE)) == [
        (None, 2, 0, 0),
        ("2024-01-10 09:00", 3, 1, 0),
    ]


def test_restart_with_new_checkpoint_fails_instead_of_double_counting(
    settled, store, tmp_path
):
    writer = failures.write_failure_bursts(settled.stream, store)
    settled.deliver(writer, TECHNICAL_FAILURE_FIELDS, TECHNICAL_FAILURE_FIELDS)
    with pytest.raises(StreamingQueryException, match="checkpoint and tables disagree"):
        run_available_now(writer.option("checkpointLocation", str(tmp_path / "fresh")))
    assert values(failures.read_failure_bursts(store), "failures") == [(2,)]


def test_alert_is_retracted_when_late_data_lowers_failure_rate(settled, store):
    writer = totals.write_failure_rate_alerts(settled.stream, store)
    settled.deliver(
        writer, TECHNICAL_FAILURE_FIELDS, TECHNICAL_FAILURE_FIELDS, *[{}] * 6
    )
    expected_alerts = [(datetime(2024, 1, 10, hour), 25.0) for hour in range(4, 10)]
    assert (
        values(store.read(totals.ALERTS_TABLE), "window_start", "failure_pct")
        == expected_alerts
    )

    settled.deliver(writer, {"date_requested": NOON, "file_date": date(2024, 6, 1)})
    assert (
        values(store.read(totals.ALERTS_TABLE), "window_start", "failure_pct")
        == expected_alerts[:3]
    )


def test_daily_metrics_are_published_on_close_and_never_updated(settled, store):
    def make_record(days_later, **overrides):
        return {"file_date": NOON.date() + timedelta(days=days_later), **overrides}

    writer = closed_days.write_closed_day_metrics(settled.stream, store)
    settled.deliver(writer, make_record(0), make_record(14, **TECHNICAL_FAILURE_FIELDS))
    assert values(store.read(closed_days.CLOSED_DAYS_TABLE)) == []

    settled.deliver(
        writer, make_record(15, conversation_id="undated", date_requested=None)
    )
    settled.deliver(
        writer,
        make_record(15, conversation_id="late"),
        make_record(1, conversation_id="misfiled"),
    )
    assert values(store.read(closed_days.CLOSED_DAYS_TABLE)) == [
        (NOON.date(), 2, 1, 50.0)
    ]
    rejected_ids = values(store.read(closed_days.REJECTED_TABLE), "conversation_id")
    assert rejected_ids == [("late",), ("misfiled",), ("undated",)]


def test_failure_feed_deduplicates_unchanged_records(settled, store):
    failure = TECHNICAL_FAILURE_FIELDS | {
        "conversation_id": "a",
        "final_error_codes": [25, 6],
    }
    null_id_failure = TECHNICAL_FAILURE_FIELDS | {
        "conversation_id": None,
        "date_requested": None,
    }
    writer = failures.write_failure_feed(settled.stream, store)
    settled.deliver(writer, failure, failure, null_id_failure, {})
    settled.deliver(writer, null_id_failure)
    reordered_failure = failure | {"final_error_codes": [6, 25, 6]}
    settled.deliver(writer, reordered_failure, failure | {"failure_reason": "x"})

    feed_rows = values(
        store.read(failures.FEED_TABLE), "conversation_id", "failure_reason"
    )
    assert feed_rows == [(None, "Final error"), ("a", "Final error"), ("a", "x")]


def test_late_failure_merges_two_bursts(settled, store):
    def make_failure(hours, sender="002", requester="001"):
        return TECHNICAL_FAILURE_FIELDS | {
            "date_requested": NOON + timedelta(hours=hours),
            "sending_practice_asid": sender,
            "requesting_practice_asid": requester,
        }

    columns = "sending_practice_asid", "first_failure", "failures", "requesters"
    writer = failures.write_failure_bursts(settled.stream, store)
    settled.deliver(
        writer,
        *map(make_failure, (0, 1, 5, 7, 9.001)),
        make_failure(0, "9"),
        make_failure(0, "9", None),
    )
    assert values(failures.read_failure_bursts(store), *columns) == [
        ("002", NOON, 2, 1),
        ("002", NOON + timedelta(hours=5), 2, 1),
        ("9", NOON, 2, 1),
    ]

    settled.deliver(writer, make_failure(3, requester="other"))
    merged_bursts = [("002", NOON, 5, 2), ("9", NOON, 2, 1)]
    assert values(failures.read_failure_bursts(store), *columns) == merged_bursts


def test_batch_rewrites_only_adjacent_bursts(settled, store):
    daily_failures = [
        TECHNICAL_FAILURE_FIELDS | {"date_requested": NOON + timedelta(days=days)}
        for days in range(30)
    ]
    writer = failures.write_failure_bursts(settled.stream, store)
    settled.deliver(writer, *daily_failures)
    settled.deliver(writer, daily_failures[3], daily_failures[25])
    assert store.read("burst_changes").count() == 30 + 2 * 2
    assert values(failures.read_failure_bursts(store), "failures") == [(2,), (2,)]


def test_lower_precedence_row_neither_reopens_nor_closes_conversation(
    early, settled, store
):
    def collect_worklist():
        worklist_df = conversations.read_pending_worklist(store)
        return values(worklist_df, "conversation_id", "cutoff_days", "observations")

    writer = conversations.write_pending_worklist(early.stream, settled.stream, store)
    settled.deliver(writer, {}, PENDING_FIELDS)
    early.deliver(
        writer,
        *(
            overrides | {"cutoff_days": 0}
            for overrides in (PENDING_FIELDS, {}, PENDING_FIELDS)
        ),
    )
    assert collect_worklist() == [("c1", 14, 2), ("c2", 0, 1)]

    early.deliver(writer, {"conversation_id": "c2", "cutoff_days": 3})
    assert collect_worklist() == [("c1", 14, 2)]


def test_settlement_join_emits_each_pair_once_regardless_of_arrival_order(
    early, settled, store
):
    def make_record(source_row, conversation_id, days=0, **overrides):
        file_date = NOON.date() + timedelta(days=days)
        return {
            "source_row": source_row,
            "conversation_id": conversation_id,
            "file_date": file_date,
            **overrides,
        }

    early_failure = TECHNICAL_FAILURE_FIELDS | {"cutoff_days": 0}
    writer = conversations.write_failure_settlements(
        early.stream, settled.stream, store
    )
    settled.deliver(
        writer,
        make_record(10, "a", days=-14),
        make_record(11, "a", days=-15),
        make_record(12, ""),
    )
    early.deliver(
        writer,
        make_record(1, "a", **early_failure),
        make_record(2, "b", **early_failure),
        make_record(3, "", **early_failure),
    )
    settled.deliver(
        writer,
        make_record(13, "b", days=14, **TECHNICAL_FAILURE_FIELDS),
        make_record(14, "b", status=None),
    )

    settlements_df = store.read(conversations.SETTLEMENTS_TABLE)
    assert values(
        settlements_df, "early_source_row", "settled_source_row", "confirmed"
    ) == [
        (1, 10, False),
        (2, 13, True),
        (2, 14, False),
    ]


def test_request_is_released_once_when_last_input_file_arrives(spark, store, tmp_path):
    def make_request(request_id, days):
        return {
            "request_id": request_id,
            "requested_at": NOON,
            "cutoff_days": 0,
            "number_of_days": days,
        }

    def make_file_entry(day, hours):
        key = daily_file_key(0, date(2024, 1, day))
        return {
            "object_key": key,
            "modified_at": NOON + timedelta(hours=hours, microseconds=5),
        }

    requests = StreamSourceDirectory(
        spark, tmp_path / "requests", model.REPORT_REQUESTS_SCHEMA
    )
    listing = StreamSourceDirectory(
        spark, tmp_path / "listing", model.INPUT_FILES_SCHEMA
    )
    writer = releases.write_request_releases(requests.stream, listing.stream, store)
    empty_window = dict.fromkeys(
        ["start_datetime", "end_datetime"], datetime(2024, 1, 1)
    )
    listing.deliver(
        writer,
        make_file_entry(9, -3),
        make_file_entry(7, 0)
        | {"object_key": make_file_entry(7, 0)["object_key"].upper()},
    )
    requests.deliver(
        writer,
        *(make_request(n, n) for n in (0, 1, 1, 2, 3)),
        make_request(4, 0) | empty_window,
    )
    assert values(
        store.read(releases.WAITING_TABLE), "request_id", "files_missing"
    ) == [(2, 1), (3, 2)]

    listing.deliver(writer, make_file_entry(8, 1))
    requests.deliver(writer, make_request(2, 2), make_request(3, 3))
    assert values(releases.read_requests(store)) == [
        (1, 1, 0, NOON, 0.0),
        (2, 2, 0, make_file_entry(8, 1)["modified_at"], 3600.000005),
        (3, 3, 1, None, None),
        (4, 0, 0, NOON, 0.0),
    ]


def test_stream_pathway_outcomes_ingests_new_days_and_recomputes_percentages(
    spark, tmp_path
):
    first_batch = [{}, TECHNICAL_FAILURE_FIELDS]
    second_batch = [{"file_date": date(2024, 1, 11)}] * 2
    for overrides in (first_batch, first_batch + second_batch):
        data_dir = write_tables(tmp_path, transfers=make_transfer_records(overrides))
        outcomes_df = queries.stream_pathway_outcomes(
            spark, data_dir, str(tmp_path / "root")
        )
    columns = (
        "status",
        "number_of_transfers",
        "pct_of_transfers",
        "pct_of_technical_failures",
    )
    expected = [
        (model.ON_TIME, 3, 75.0, None),
        (model.TECHNICAL_FAILURE, 1, 25.0, 100.0),
    ]
    assert values(outcomes_df, *columns) == expected
