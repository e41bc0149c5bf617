"""Replay stored tables as file streams to backfill or incrementally update a streaming job."""

from collections.abc import Callable, Mapping, Sequence
from math import ceil
from time import time_ns
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from handover.model import SOURCE_ORDER_COLUMNS
from handover.storage.folder import Folder, generate_unique_name
from handover.storage.table_store import TableStore

DEFAULT_NUM_BATCHES = 3

_SHUFFLE_PARTITIONS_CONFIG = "spark.sql.shuffle.partitions"
_ROWS_PER_PARTITION = 1_000_000


class Feed(NamedTuple):
    """A table to replay, ordered by `order`. Rows with the same `unit` key are delivered together."""

    rows: DataFrame
    unit: Sequence[str] = ("file_date",)
    order: Sequence[str] = SOURCE_ORDER_COLUMNS


def read_file_stream(
    spark: SparkSession, uri: str, schema: StructType, **options: int
) -> DataFrame:
    """Return a stream of the Parquet files under `uri`, including subdirectories."""
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(uri, recursiveFileLookup=True)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume a job from its checkpoint, process all available files, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    feeds: Sequence[Feed],
    job: Callable[..., DataStreamWriter],
    store: TableStore,
    settings: Mapping[str, str] | None = None,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Run `job`, which takes one stream per feed and the store, until all rows are processed.

    The streams read from the store's `inbox`, which receives each `unit` key of a feed only once.
    This makes replay idempotent: a rerun resumes an interrupted job, picks up any new keys, and is
    otherwise a no-op. `settings` apply only to the streaming session.
    """
    row_count = sum(feed.rows.count() for feed in feeds)
    # A stateful stream checkpoints every partition after each batch and can't coalesce small ones.
    target_partitions = max(
        store.spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_PARTITION
    )
    num_partitions = min(
        target_partitions, int(store.spark.conf.get(_SHUFFLE_PARTITIONS_CONFIG))
    )
    spark = _clone_session(
        store.spark,
        {_SHUFFLE_PARTITIONS_CONFIG: str(num_partitions), **(settings or {})},
    )
    files_per_batch = ceil(num_partitions / num_batches)
    streams = []
    for index, feed in enumerate(feeds):
        inbox_dir = f"inbox/{index}"
        _deliver_new_files(feed, store.folder, inbox_dir, files_per_batch * num_batches)
        uri = store.folder.uri(inbox_dir)
        schema = feed.rows.schema
        streams.append(
            read_file_stream(spark, uri, schema, maxFilesPerTrigger=files_per_batch)
        )
    run_available_now(job(*streams, store))


def _deliver_new_files(
    feed: Feed, folder: Folder, inbox_dir: str, num_files: int
) -> None:
    """Stage the rows whose `unit` key is not yet in the inbox, then publish them in a single move.

    The first delivery is written even if it is empty, so that the job runs and creates its tables.
    """
    df = feed.rows
    if any(folder.children(inbox_dir)):
        reader = df.sparkSession.read.schema(df.schema)
        delivered_keys_df = reader.parquet(
            folder.uri(inbox_dir), recursiveFileLookup=True
        ).select(*feed.unit)
        df = df.join(delivered_keys_df.distinct(), list(feed.unit), "left_anti")
        if df.isEmpty():
            return
    with folder.staging() as staging_dir:
        df.repartitionByRange(num_files, *feed.order).write.parquet(
            folder.uri(f"{staging_dir}/files")
        )
        part_files = sorted(
            folder.children(f"{staging_dir}/files"), key=lambda key: (len(key), key)
        )
        for mtime_ms, part_file in enumerate(part_files, time_ns() // 1_000_000):
            folder.set_modified(part_file, mtime_ms)
        folder.move(f"{staging_dir}/files", f"{inbox_dir}/{generate_unique_name()}")


def _clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    for name, value in {**spark.conf.getAll, **overrides}.items():
        if (
            name in overrides
            or spark.conf.isModifiable(name)
            or not name.startswith("spark.")
        ):
            session.conf.set(name, value)
    return session
