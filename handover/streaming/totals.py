"""Streaming aggregations for hourly volumes, pathway outcomes and failure rate alerts.

No watermark is set, so arbitrarily late rows still update their group. State size grows with the
number of distinct hours and pathways, not with the number of transfers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from handover.model import ERROR_CODE_COLUMNS, PATHWAY_COLUMNS
from handover.operators import aggregates
from handover.operators.code_book import DEFAULT_CODE_BOOK, CodeBook
from handover.plans.reports import with_outcome_shares
from handover.storage.table_store import TableStore
from handover.streaming.sink import upsert_stream_to_store

HOURS_TABLE = "hours"
OUTCOMES_TABLE = "outcomes"
ALERTS_TABLE = "alerts"


def write_hourly_volumes(transfers: DataFrame, store: TableStore) -> DataStreamWriter:
    """Upsert the hourly report into the `hours` table."""
    return upsert_stream_to_store(
        aggregates.count_by_hour(transfers), store, HOURS_TABLE, ["date_time"]
    )


def write_pathway_outcomes(transfers: DataFrame, store: TableStore) -> DataStreamWriter:
    """Upsert the pathway report's counts into the `outcomes` table."""
    keys = [*aggregates.OUTCOME_COLUMNS, *ERROR_CODE_COLUMNS]
    return upsert_stream_to_store(
        aggregates.count_by_code_sets(transfers), store, OUTCOMES_TABLE, keys
    )


def read_pathway_outcomes(
    store: TableStore, codes: CodeBook = DEFAULT_CODE_BOOK
) -> DataFrame:
    """Return the pathway report. Shares change with every batch, so they are computed on read."""
    return codes.label_sets(with_outcome_shares(store.read(OUTCOMES_TABLE)))


def write_failure_rate_alerts(
    transfers: DataFrame,
    store: TableStore,
    hours: int = 6,
    min_failures: int = 2,
    min_pct: int = 25,
) -> DataStreamWriter:
    """Keep in `alerts` each pathway and sliding window with a high technical failure rate.

    A window starts at every full hour. An alert is withdrawn if late rows bring its rate down.
    """
    window = F.window("date_requested", f"{hours} hours", "1 hour")
    failure_rates_df = aggregates.count_failures(
        transfers, *PATHWAY_COLUMNS, window
    ).select(
        *PATHWAY_COLUMNS,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "transfer_count",
        "technical_failures",
        aggregates.failure_pct().alias("failure_pct"),
    )
    should_alert = aggregates.meets_failure_thresholds(min_failures, min_pct)
    return upsert_stream_to_store(
        failure_rates_df,
        store,
        ALERTS_TABLE,
        [*PATHWAY_COLUMNS, "window_start"],
        keep=should_alert,
    )
