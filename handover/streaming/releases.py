"""Hold report requests until all their daily files arrive, so no run starts on incomplete input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from handover.functions.clock import seconds_between
from handover.operators.shares import global_aggregate
from handover.plans.requests import runnable
from handover.sources.completeness import listed_days, with_files_in_window
from handover.storage.table_store import Load, TableStore
from handover.streaming.sink import write_stream_to_store

WAITING_TABLE = "waiting"
RELEASED_TABLE = "released"

_ARRIVED_FILES_TABLE = "arrived_files"


def write_request_releases(
    requests: DataFrame, listing: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Hold requests in `waiting` and move each to `released` once all its files have arrived.

    Requests and files may arrive in any order. Requests without a valid cutoff and window are
    skipped, and duplicate requests are released only once.
    """

    def release_ready_requests(load: Load, batch_df: DataFrame) -> None:
        new_files_df = load.append(
            _ARRIVED_FILES_TABLE, listed_days(batch_df.select(*listing.columns))
        )
        new_requests_df = runnable(batch_df.filter(F.isnotnull("request_id")))
        open_requests_df = (
            load.read(WAITING_TABLE, like=new_requests_df)
            .unionByName(new_requests_df)
            .distinct()
        )
        readiness_df = with_files_in_window(
            open_requests_df, load.read(_ARRIVED_FILES_TABLE, like=new_files_df)
        )
        is_ready = F.col("files_missing") == 0
        released_at = F.when(
            is_ready, F.greatest("requested_at", F.array_max("files.modified_at"))
        )
        readiness_df = load.stage(
            readiness_df.withColumn("released_at", released_at).drop("files")
        )

        # Duplicate requests share `requested_at`, so deduplication can skip older released rows.
        is_recent = F.col("requested_at") >= global_aggregate(
            readiness_df.filter(is_ready), F.min("requested_at")
        )
        recent_releases_df = load.read(RELEASED_TABLE, like=readiness_df).filter(
            is_recent
        )
        load.append(
            RELEASED_TABLE,
            readiness_df.filter(is_ready).join(
                recent_releases_df, "request_id", "left_anti"
            ),
        )
        load.replace(WAITING_TABLE, readiness_df.filter(~is_ready))

    return write_stream_to_store(
        requests.unionByName(listing, allowMissingColumns=True),
        store,
        release_ready_requests,
    )


def read_requests(store: TableStore) -> DataFrame:
    """Return all valid requests so far with their wait time or number of missing files."""
    wait_seconds = seconds_between(F.col("requested_at"), F.col("released_at")).cast(
        "double"
    )
    return (
        store.read(RELEASED_TABLE)
        .unionByName(store.read(WAITING_TABLE))
        .withColumn("wait_seconds", wait_seconds)
        .select(
            "request_id", "files_needed", "files_missing", "released_at", "wait_seconds"
        )
    )
