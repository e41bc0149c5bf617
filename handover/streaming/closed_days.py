"""Final failure metrics per request date, published once the date's cutoff has passed.

A watermark doesn't work here, because days are closed by file date but aggregated by request date.
The counts for open days are therefore persisted in the table store.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from handover.functions.clock import day_of
from handover.model import SETTLED_CUTOFF_DAYS
from handover.operators.aggregates import (
    to_run_metrics,
    count_failures,
    rollup_failure_counts,
)
from handover.storage.table_store import Load, TableStore
from handover.streaming.sink import write_stream_to_store

CLOSED_DAYS_TABLE = "closed_days"
OPEN_DAYS_TABLE = "open_days"
REJECTED_TABLE = "set_aside"

_LATEST_FILE_DATE_KEY = "latest_file_date"


def write_closed_day_metrics(
    transfers: DataFrame, store: TableStore, cutoff_days: int = SETTLED_CUTOFF_DAYS
) -> DataStreamWriter:
    """Append a day's metrics to `closed_days` once a file dated past its cutoff arrives.

    Closed days are never updated. Rows that arrive after their day's cutoff, and rows with a null
    request time, are quarantined in the `set_aside` table. Files should arrive in date order.
    """

    def is_past_cutoff(day: Column | str, as_of_date: Column) -> Column:
        return F.date_diff(as_of_date, day) > cutoff_days

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        previous_file_date = date.fromisoformat(
            load.notes.get(_LATEST_FILE_DATE_KEY, date.min.isoformat())
        )
        request_date = day_of("date_requested").alias("request_date")
        arrival_date = F.greatest(
            "file_date", F.lit(previous_file_date.isoformat()).cast("date")
        )
        load.append(
            REJECTED_TABLE,
            batch_df.filter(
                F.isnull(request_date) | is_past_cutoff(request_date, arrival_date)
            ),
        )

        counts_df = load.stage(count_failures(batch_df, "file_date", request_date))
        latest_file_date = max(
            previous_file_date,
            counts_df.agg(F.max("file_date")).first()[0] or previous_file_date,
        )
        load.notes[_LATEST_FILE_DATE_KEY] = latest_file_date.isoformat()

        on_time_df = counts_df.filter(
            ~is_past_cutoff("request_date", arrival_date)
        ).drop("file_date")
        daily_df = rollup_failure_counts(
            load.read(OPEN_DAYS_TABLE, like=on_time_df).unionByName(on_time_df),
            "request_date",
        )
        is_closed = is_past_cutoff(
            "request_date", F.lit(latest_file_date.isoformat()).cast("date")
        )
        load.append(CLOSED_DAYS_TABLE, to_run_metrics(daily_df.filter(is_closed)))
        load.replace(OPEN_DAYS_TABLE, daily_df.filter(~is_closed))

    return write_stream_to_store(transfers, store, process_batch)
