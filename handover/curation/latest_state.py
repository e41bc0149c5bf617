"""The latest state of each conversation, merged from provisional and settled loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from handover.model import REQUESTER_ODS_CODE, SETTLED_CUTOFF_DAYS, SOURCE_ORDER_COLUMNS
from handover.operators.aggregates import get_latest_per_key
from handover.operators.rows import filter_with_conversation_id
from handover.storage.table_store import TableStore

# Within a conversation, the row that sorts highest on these columns takes precedence.
PRECEDENCE_COLUMNS = ("settled", "cutoff_days", *SOURCE_ORDER_COLUMNS)

_STATE_COLUMNS = (
    "date_requested",
    REQUESTER_ODS_CODE,
    "status",
    "failure_reason",
    "sla_duration",
)
_TABLE = "conversations"
_LOADS_TABLE = "loads"


def with_precedence_columns(transfers: DataFrame, settled: bool) -> DataFrame:
    """Add the columns that settled or provisional transfers need for `PRECEDENCE_COLUMNS`."""
    cutoff_days = F.lit(SETTLED_CUTOFF_DAYS) if settled else F.col("cutoff_days")
    return transfers.withColumns(
        {"settled": F.lit(settled), "cutoff_days": cutoff_days}
    )


class LatestStateTable:
    """A merge-on-read table with one row per conversation. Loads are idempotent, in any order.

    Each load appends only its own deduplicated rows, so its cost scales with the batch size. Reads
    select the highest-precedence row per conversation, as does the compaction that runs every
    `loads_per_compaction` loads.
    """

    def __init__(self, spark: SparkSession, root: str, loads_per_compaction: int = 32):
        self._store = TableStore(spark, root)
        self._loads_per_compaction = loads_per_compaction

    def merge(self, transfers: DataFrame, settled: bool) -> None:
        """Upsert conversations, updating existing ones only from higher-precedence rows."""
        updates = with_precedence_columns(
            filter_with_conversation_id(transfers), settled
        )
        updates = updates.select(
            "conversation_id", *PRECEDENCE_COLUMNS, *_STATE_COLUMNS
        )
        with self._store.load() as load:
            load.notes[_LOADS_TABLE] = load.notes.get(_LOADS_TABLE, 0) + 1
            if load.notes[_LOADS_TABLE] % self._loads_per_compaction:
                load.append(_TABLE, _latest_per_conversation(updates))
            else:
                load.replace(
                    _TABLE,
                    _latest_per_conversation(
                        load.read(_TABLE, updates).unionByName(updates)
                    ),
                )

    def read(self) -> DataFrame:
        """Return the state as of the last committed merge."""
        return _latest_per_conversation(self._store.read(_TABLE)).drop("source_row")


def _latest_per_conversation(df: DataFrame) -> DataFrame:
    return get_latest_per_key(df, ["conversation_id"], PRECEDENCE_COLUMNS)
