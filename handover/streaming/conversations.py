"""Streaming jobs that track conversations across the early and settled transfer streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from handover import model
from handover.curation.latest_state import PRECEDENCE_COLUMNS, with_precedence_columns
from handover.functions.outcomes import has_status
from handover.operators.rows import (
    filter_with_conversation_id,
    filter_technical_failures,
)
from handover.operators.shares import global_aggregate
from handover.storage.table_store import Load, TableStore
from handover.streaming.sink import write_stream_to_store, upsert_stream_to_store

WORKLIST_TABLE = "worklist"
SETTLEMENTS_TABLE = "settlements"

# Session config for the RocksDB state store. Changelog checkpointing saves only per-batch changes.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# All fields are nullable so that the state schema stays the same when one stream has no files.
_SNAPSHOT_SCHEMA = (
    "struct<settled: boolean, cutoff_days: int, file_date: date, source_row: bigint,"
    f" date_requested: timestamp_ntz, {model.REQUESTER_ODS_CODE}: string, pending: boolean>"
)
_EARLY_FAILURES_TABLE = "early_failures"
_SETTLED_OUTCOMES_TABLE = "settled_outcomes"


def write_pending_worklist(
    early_transfers: DataFrame, transfers: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Maintain a `worklist` of conversations whose highest-precedence row is pending integration.

    Streaming state holds the highest-precedence snapshot of every conversation, including closed
    ones, so a lower-precedence row can't reopen one and a batch updates only its own conversations.
    The state grows with the data, so run the stream in a session with `ROCKSDB_STATE_CONFIG`.
    """
    is_pending = has_status(model.PROCESS_FAILURE) & (
        F.col("failure_reason") == model.NOT_INTEGRATED
    )
    snapshot = F.struct(
        *PRECEDENCE_COLUMNS, "date_requested", model.REQUESTER_ODS_CODE, is_pending
    ).cast(_SNAPSHOT_SCHEMA)
    snapshots_df = (
        with_precedence_columns(early_transfers, settled=False)
        .unionByName(with_precedence_columns(transfers, settled=True))
        .transform(filter_with_conversation_id)
        .groupBy("conversation_id")
        .agg(F.max(snapshot).alias("view"), F.count("*").alias("observations"))
    )
    return upsert_stream_to_store(
        snapshots_df,
        store,
        WORKLIST_TABLE,
        ["conversation_id"],
        keep=F.col("view.pending"),
    )


def read_pending_worklist(store: TableStore) -> DataFrame:
    """Return the records pending integration as of the latest batch."""
    snapshot_columns = [
        f"view.{name}"
        for name in ("date_requested", model.REQUESTER_ODS_CODE, "cutoff_days")
    ]
    return store.read(WORKLIST_TABLE).select(
        "conversation_id", *snapshot_columns, "observations"
    )


def write_failure_settlements(
    early_transfers: DataFrame,
    transfers: DataFrame,
    store: TableStore,
    within_days: int = model.SETTLED_CUTOFF_DAYS,
) -> DataStreamWriter:
    """Append to `settlements` each early technical failure with each settled row that it matches.

    Both sides are logged in the store, and a batch joins its new rows with the nearby days of the
    other side's log. Unlike a stream-stream join this needs no watermark, so either side may be
    any amount late, and adaptive execution can split a conversation that repeats very often.
    """
    columns = ["conversation_id", "file_date", "source_row", "status", "failure_reason"]
    early_df = filter_technical_failures(early_transfers).select(
        *columns, "cutoff_days"
    )
    combined_df = filter_with_conversation_id(
        early_df.unionByName(transfers.select(columns), allowMissingColumns=True)
    )

    def filter_to_date_range(history_df: DataFrame, new_df: DataFrame) -> DataFrame:
        min_date = global_aggregate(new_df, F.date_sub(F.min("file_date"), within_days))
        max_date = global_aggregate(new_df, F.date_add(F.max("file_date"), within_days))
        return history_df.filter(F.col("file_date").between(min_date, max_date))

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        existing_early_df = load.read(_EARLY_FAILURES_TABLE, like=batch_df)
        new_early_df = load.append(
            _EARLY_FAILURES_TABLE, batch_df.filter(F.isnotnull("cutoff_days"))
        )
        new_settled_df = load.append(
            _SETTLED_OUTCOMES_TABLE, batch_df.filter(F.isnull("cutoff_days"))
        )
        all_settled_df = load.read(_SETTLED_OUTCOMES_TABLE, like=batch_df)
        early_matches_df = _join_within_days(
            new_early_df,
            filter_to_date_range(all_settled_df, new_early_df),
            within_days,
        )
        settled_matches_df = _join_within_days(
            filter_to_date_range(existing_early_df, new_settled_df),
            new_settled_df,
            within_days,
        )
        load.append(SETTLEMENTS_TABLE, early_matches_df.unionByName(settled_matches_df))

    return write_stream_to_store(combined_df, store, process_batch)


def _join_within_days(
    early_df: DataFrame, settled_df: DataFrame, within_days: int
) -> DataFrame:
    """Range-join early and settled rows by conversation, with file dates within `within_days`.

    Only the same and adjacent date buckets are joined, so a long-lived ID produces no distant pairs.
    """
    date_bucket = F.floor(F.unix_date("file_date") / max(within_days, 1))
    early_df = early_df.withColumn(
        "block", F.explode(F.sequence(date_bucket - 1, date_bucket + 1))
    )
    is_confirmed = F.equal_null("settled.status", F.lit(model.TECHNICAL_FAILURE))
    return (
        early_df.alias("early")
        .join(
            settled_df.withColumn("block", date_bucket).alias("settled"),
            ["conversation_id", "block"],
        )
        .filter(
            F.abs(F.date_diff("early.file_date", "settled.file_date")) <= within_days
        )
        .withColumn("confirmed", is_confirmed)
        .selectExpr(
            "early.source_row AS early_source_row",
            "settled.source_row AS settled_source_row",
            "conversation_id",
            "early.cutoff_days",
            "early.failure_reason AS early_reason",
            "settled.status AS settled_status",
            "settled.failure_reason AS settled_reason",
            "confirmed",
        )
    )
