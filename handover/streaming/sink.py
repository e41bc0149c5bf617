"""Idempotent `foreachBatch` sinks that commit micro-batches to a table store."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter

from handover.operators.joins import upsert_groups
from handover.storage.table_store import Load, TableStore

_LAST_BATCH_KEY = "last_batch"


def write_stream_to_store(
    stream_df: DataFrame,
    store: TableStore,
    process_batch: Callable[[Load, DataFrame], None],
) -> DataStreamWriter:
    """Commit each micro-batch as one load of the store, which also holds the stream's checkpoint.

    Spark may replay the last batch after a restart, so batch IDs already committed are skipped.
    Filter and project the stream first: nothing in `process_batch` is pushed down to the file scan.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        last_query_id, last_batch_id = store.notes.get(_LAST_BATCH_KEY, (query_id, -1))
        if query_id != last_query_id:
            raise RuntimeError(f"checkpoint and tables disagree in {store.folder.root}")
        if batch_id <= last_batch_id:
            # The batch must still be executed so that Spark commits any upstream aggregation state.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.load() as load:
            load.notes[_LAST_BATCH_KEY] = query_id, batch_id
            process_batch(load, batch_df)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(commit_batch)
    return writer.option("checkpointLocation", store.folder.uri("checkpoint"))


def upsert_stream_to_store(
    aggregated_df: DataFrame,
    store: TableStore,
    table_name: str,
    keys: Sequence[str],
    keep: Column | None = None,
) -> DataStreamWriter:
    """Upsert a streaming aggregation into a table, deleting groups that no longer match `keep`."""

    def upsert_batch(load: Load, batch_df: DataFrame) -> None:
        updates_df = load.stage(batch_df)
        merged_df = upsert_groups(
            load.read(table_name, like=updates_df), updates_df, keys
        )
        load.replace(table_name, merged_df if keep is None else merged_df.filter(keep))

    return write_stream_to_store(aggregated_df, store, upsert_batch)
