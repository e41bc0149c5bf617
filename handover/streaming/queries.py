"""Entry points that replay a data directory through each streaming job and return its output.

A job's inbox, checkpoint and tables are stored under `root`, which defaults to a scratch directory.
Calling a job again with the same `root` resumes it from its checkpoint. A replay copies its input
into the stream's source files, so inputs are pruned to the columns that the job reads.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from handover import model
from handover.model import (
    ERROR_CODE_COLUMNS,
    PATHWAY_COLUMNS,
    REQUESTER_ODS_CODE,
    SOURCE_ORDER_COLUMNS,
)
from handover.sources.tables import Tables
from handover.storage.scratch import new_scratch_uri
from handover.storage.table_store import TableStore
from handover.streaming import closed_days, conversations, failures, releases, totals
from handover.streaming.replay import Feed, replay

RootUri = str | None

_EVENT_COLUMNS = (*SOURCE_ORDER_COLUMNS, "date_requested", "status")
_OUTCOME_COLUMNS = (*_EVENT_COLUMNS, "conversation_id", "failure_reason")


def stream_hourly_volumes(
    spark: SparkSession, data_dir: str, root: RootUri = None
) -> DataFrame:
    """Return the hourly report, with past hours updated as late data arrives."""
    feed = Feed(
        Tables(spark, data_dir).transfers.select(*_EVENT_COLUMNS, "conversation_id")
    )
    return _run_replay(totals.write_hourly_volumes, root, feed).read(totals.HOURS_TABLE)


def stream_pathway_outcomes(
    spark: SparkSession, data_dir: str, root: RootUri = None
) -> DataFrame:
    """Return the pathway report, built from incrementally updated counts."""
    tables = Tables(spark, data_dir)
    feed = Feed(
        tables.transfers.select(
            *_OUTCOME_COLUMNS, *PATHWAY_COLUMNS, *ERROR_CODE_COLUMNS
        )
    )
    store = _run_replay(totals.write_pathway_outcomes, root, feed)
    return totals.read_pathway_outcomes(store, tables.code_book)


def stream_failure_rate_alerts(
    spark: SparkSession, data_dir: str, root: RootUri = None
) -> DataFrame:
    """Return the pathways and six-hour windows with a technical failure rate of at least 25%."""
    feed = Feed(
        Tables(spark, data_dir).transfers.select(*_EVENT_COLUMNS, *PATHWAY_COLUMNS)
    )
    return _run_replay(totals.write_failure_rate_alerts, root, feed).read(
        totals.ALERTS_TABLE
    )


def stream_closed_day_metrics(
    spark: SparkSession, data_dir: str, root: RootUri = None
) -> DataFrame:
    """Return failure metrics for each request date whose cutoff has passed."""
    feed = Feed(Tables(spark, data_dir).transfers)
    return _run_replay(closed_days.write_closed_day_metrics, root, feed).read(
        closed_days.CLOSED_DAYS_TABLE
    )


def stream_failure_feed(
    spark: SparkSession, data_dir: str, root: RootUri = None
) -> DataFrame:
    """Return deduplicated failures with their error descriptions."""
    tables = Tables(spark, data_dir)
    feed = Feed(
        tables.transfers.select(
            *_OUTCOME_COLUMNS,
            *PATHWAY_COLUMNS,
            REQUESTER_ODS_CODE,
            model.SENDER_ODS_CODE,
            *ERROR_CODE_COLUMNS,
        )
    )
    job = partial(failures.write_failure_feed, codes=tables.code_book)
    return _run_replay(job, root, feed).read(failures.FEED_TABLE)


def stream_sender_failure_bursts(
    spark: SparkSession, data_dir: str, root: RootUri = None
) -> DataFrame:
    """Each sending system's bursts of technical failures: one incident, one row."""
    asid_columns = model.SENDER_ASID, model.REQUESTER_ASID
    feed = Feed(
        Tables(spark, data_dir).transfers.select(*_EVENT_COLUMNS, *asid_columns)
    )
    return failures.read_failure_bursts(
        _run_replay(failures.write_failure_bursts, root, feed)
    )


def stream_pending_worklist(
    spark: SparkSession, data_dir: str, root: RootUri = None
) -> DataFrame:
    """Return the records whose highest-precedence row is still pending integration."""
    feeds = _build_early_and_settled_feeds(spark, data_dir)
    settings = conversations.ROCKSDB_STATE_CONFIG
    store = _run_replay(
        conversations.write_pending_worklist, root, *feeds, settings=settings
    )
    return conversations.read_pending_worklist(store)


def stream_early_failure_settlement(
    spark: SparkSession, data_dir: str, root: RootUri = None
) -> DataFrame:
    """Each early technical failure with how it settled: confirmed, or a false alarm."""
    store = _run_replay(
        conversations.write_failure_settlements,
        root,
        *_build_early_and_settled_feeds(spark, data_dir),
    )
    return store.read(conversations.SETTLEMENTS_TABLE)


def stream_request_release(
    spark: SparkSession, data_dir: str, root: RootUri = None
) -> DataFrame:
    """Return each report request's release time, or the number of daily files still missing."""
    tables = Tables(spark, data_dir)
    requests_feed = Feed(
        tables.report_requests, ["request_id"], ["requested_at", "request_id"]
    )
    listing_feed = Feed(
        tables.input_files, ["object_key"], ["modified_at", "object_key"]
    )
    return releases.read_requests(
        _run_replay(releases.write_request_releases, root, requests_feed, listing_feed)
    )


def _build_early_and_settled_feeds(
    spark: SparkSession, data_dir: str
) -> tuple[Feed, Feed]:
    tables = Tables(spark, data_dir)
    columns = [*_OUTCOME_COLUMNS, REQUESTER_ODS_CODE]
    early_df = tables.early_transfers.select(*columns, "cutoff_days")
    return Feed(early_df, unit=["cutoff_days", "file_date"]), Feed(
        tables.transfers.select(columns)
    )


def _run_replay(
    job: Callable[..., DataStreamWriter],
    root: RootUri,
    *feeds: Feed,
    settings: Mapping[str, str] | None = None,
) -> TableStore:
    spark = feeds[0].rows.sparkSession
    store = TableStore(spark, root or new_scratch_uri(spark, "stream"))
    replay(feeds, job, store, settings)
    return store
