"""Streaming jobs for support teams: a deduplicated failure feed and sessionized failure bursts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from handover.functions.clock import epoch_hour, seconds_between
from handover.model import (
    ERROR_CODE_COLUMNS,
    PATHWAY_COLUMNS,
    REQUESTER_ODS_CODE,
    REQUESTER_ASID,
    SENDER_ODS_CODE,
    SENDER_ASID,
)
from handover.operators.code_book import DEFAULT_CODE_BOOK, CodeBook
from handover.operators.joins import null_safe_join
from handover.operators.rows import failed, filter_technical_failures
from handover.operators.shares import global_aggregate
from handover.storage.table_store import Load, TableStore
from handover.streaming.sink import write_stream_to_store

FEED_TABLE = "feed"

_BURST_CHANGES_TABLE = "burst_changes"
_FAILURE_SLOTS_TABLE = "failure_slots"
_FEED_COLUMNS = (
    "conversation_id",
    "date_requested",
    *PATHWAY_COLUMNS,
    REQUESTER_ODS_CODE,
    SENDER_ODS_CODE,
    "status",
    "failure_reason",
    *ERROR_CODE_COLUMNS,
)


def write_failure_feed(
    transfers: DataFrame, store: TableStore, codes: CodeBook = DEFAULT_CODE_BOOK
) -> DataStreamWriter:
    """Append deduplicated failures to the `feed` table, however late the duplicates arrive.

    Each batch is anti-joined against the feed itself, which avoids a growing state store.
    Duplicates share a request time, so only feed rows in the batch's time range, or with a null
    request time, are compared.
    """

    def append_new_failures(load: Load, batch_df: DataFrame) -> None:
        failures_df = load.stage(codes.label(batch_df).distinct())
        request_time = F.col("date_requested")
        min_time, max_time = (
            global_aggregate(failures_df, agg_func(request_time))
            for agg_func in (F.min, F.max)
        )
        existing_df = load.read(FEED_TABLE, like=failures_df)
        candidates_df = existing_df.filter(
            request_time.isNull() | request_time.between(min_time, max_time)
        )
        load.append(
            FEED_TABLE,
            null_safe_join(failures_df, candidates_df, failures_df.columns, "anti"),
        )

    return write_stream_to_store(
        failed(transfers).select(*_FEED_COLUMNS), store, append_new_failures
    )


def write_failure_bursts(
    transfers: DataFrame, store: TableStore, gap_hours: int = 2
) -> DataStreamWriter:
    """Keep each sending system's runs of technical failures that are at most a gap apart.

    Failures are stored as counts per slot of the gap's length. All failures of a slot belong to
    one burst, so bursts are chains of slots however many failures there are. A batch withdraws
    the bursts next to its own slots and stores them rebuilt, which lets a late row join two of
    them. The rest of the history is neither rebuilt nor rewritten.
    """

    def to_slot(timestamp_col: str) -> Column:
        return F.floor(epoch_hour(timestamp_col) / gap_hours)

    def overlaps_slot_range(
        slots_df: DataFrame, start_col: str, end_col: str
    ) -> Column:
        """Build a predicate that lets Parquet skip files outside the slot range of `slots_df`."""
        min_slot, max_slot = (
            global_aggregate(slots_df, agg_func("slot")) for agg_func in (F.min, F.max)
        )
        return (F.col(end_col) >= min_slot) & (F.col(start_col) <= max_slot)

    def update_bursts(load: Load, batch_df: DataFrame) -> None:
        join_keys = [SENDER_ASID, "slot"]
        slot = to_slot("date_requested").alias("slot")
        new_slots_df = load.append(
            _FAILURE_SLOTS_TABLE,
            batch_df.groupBy(SENDER_ASID, slot, REQUESTER_ASID).agg(
                F.min("date_requested").alias("first_failure"),
                F.max("date_requested").alias("last_failure"),
                F.count("*").alias("failures"),
            ),
        )
        changelog_columns = {
            "slot_before": to_slot("first_failure") - 1,
            "slot_after": to_slot("last_failure") + 1,
            "change": F.lit(1),
        }
        changelog_df = load.read(
            _BURST_CHANGES_TABLE,
            like=_sessionize_slots(new_slots_df, gap_hours).withColumns(
                changelog_columns
            ),
        )
        candidate_bursts_df = _get_current_bursts(
            changelog_df.filter(
                overlaps_slot_range(new_slots_df, "slot_before", "slot_after")
            )
        )
        candidate_slots_df = candidate_bursts_df.withColumn(
            "slot", F.explode(F.sequence("slot_before", "slot_after"))
        )
        affected_bursts_df = load.stage(
            candidate_slots_df.join(new_slots_df, join_keys, "semi")
            .drop("slot")
            .distinct()
        )

        burst_slot = F.explode(
            F.sequence(F.col("slot_before") + 1, F.col("slot_after") - 1)
        )
        affected_keys_df = affected_bursts_df.select(
            SENDER_ASID, burst_slot.alias("slot")
        ).union(new_slots_df.select(join_keys))
        slots_df = load.read(_FAILURE_SLOTS_TABLE, like=new_slots_df).filter(
            overlaps_slot_range(affected_keys_df, "slot", "slot")
        )
        recomputed_df = _sessionize_slots(
            slots_df.join(affected_keys_df, join_keys, "semi"), gap_hours
        ).withColumns(changelog_columns)
        load.append(
            _BURST_CHANGES_TABLE,
            recomputed_df.unionByName(
                affected_bursts_df.withColumn("change", F.lit(-1))
            ),
        )

    valid_df = filter_technical_failures(transfers).dropna(
        subset=[SENDER_ASID, "date_requested"]
    )
    failures_df = valid_df.select(SENDER_ASID, REQUESTER_ASID, "date_requested")
    return write_stream_to_store(failures_df, store, update_bursts)


def read_failure_bursts(store: TableStore, min_failures: int = 2) -> DataFrame:
    """Return the current bursts with their time range, failure count and requester count."""
    changelog_df = store.read(_BURST_CHANGES_TABLE).filter(
        F.col("failures") >= min_failures
    )
    return _get_current_bursts(changelog_df).drop("slot_before", "slot_after")


def _get_current_bursts(changelog_df: DataFrame) -> DataFrame:
    """Return the bursts with more insertions than retractions in the changelog."""
    bursts_df = changelog_df.groupBy(*changelog_df.drop("change").columns).agg(
        F.sum("change").alias("change")
    )
    return bursts_df.filter("change > 0").drop("change")


def _sessionize_slots(slots_df: DataFrame, gap_hours: int) -> DataFrame:
    """Group each sender's slots into bursts, windowing over one row per slot, not per failure."""
    time_range_aggs = (
        F.min("first_failure").alias("first_failure"),
        F.max("last_failure").alias("last_failure"),
    )
    sender_window = Window.partitionBy(SENDER_ASID).orderBy("slot")
    gap_seconds = seconds_between(
        F.lag("last_failure").over(sender_window), F.col("first_failure")
    )
    burst_ids_df = (
        slots_df.groupBy(SENDER_ASID, "slot")
        .agg(*time_range_aggs)
        .withColumn("after_pause", gap_seconds > gap_hours * 3600)
        .select(
            SENDER_ASID,
            "slot",
            F.count_if("after_pause").over(sender_window).alias("burst"),
        )
    )
    return (
        slots_df.join(burst_ids_df, [SENDER_ASID, "slot"])
        .groupBy(SENDER_ASID, "burst")
        .agg(
            *time_range_aggs,
            F.sum("failures").alias("failures"),
            F.count_distinct(REQUESTER_ASID).alias("requesters"),
        )
        .drop("burst")
    )
