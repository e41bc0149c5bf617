"""Monthly totals per supplier pathway and status, kept current without recounting old days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from handover.functions.clock import month_start
from handover.model import PATHWAY_COLUMNS
from handover.operators.aggregates import sum_columns
from handover.operators.deliveries import DELIVERY_KEYS
from handover.operators.joins import null_safe_join
from handover.operators.shares import with_share
from handover.storage.table_store import TableStore

_GROUP_KEYS = (*PATHWAY_COLUMNS, "status")
_COUNT_COLUMNS = ("row_count", "number_of_transfers")
_DAILY_TABLE = "days"
_MONTHLY_TABLE = "months"


class PathwayTotals:
    """Persisted monthly totals, along with the counts from each day's latest delivery."""

    def __init__(self, spark: SparkSession, root: str):
        self._store = TableStore(spark, root)

    def apply(self, transfers: DataFrame) -> None:
        """Add the counts from complete daily files and retract those of the files they replace.

        Files without `delivered_at` are initial deliveries. A delivery only takes effect if it is
        newer than the one stored for its day, so loads are idempotent and order-independent.
        """
        if "delivered_at" not in transfers.columns:
            transfers = transfers.withColumn(
                "delivered_at", F.lit(None).cast("timestamp_ntz")
            )
        daily_counts = transfers.groupBy(*DELIVERY_KEYS, *_GROUP_KEYS).agg(
            F.count("*").alias("row_count"),
            F.count("conversation_id").alias("number_of_transfers"),
        )
        with self._store.load() as load:
            stored_counts = load.read(_DAILY_TABLE, like=daily_counts)
            new_counts = load.stage(
                null_safe_join(
                    daily_counts,
                    stored_counts.select(DELIVERY_KEYS),
                    DELIVERY_KEYS,
                    "anti",
                )
            )
            all_counts = stored_counts.unionByName(new_counts)
            latest_deliveries = all_counts.groupBy("file_date").agg(
                F.max("delivered_at").alias("delivered_at")
            )

            additions = null_safe_join(
                new_counts, latest_deliveries, DELIVERY_KEYS, "semi"
            )
            retractions = null_safe_join(
                stored_counts, latest_deliveries, DELIVERY_KEYS, "anti"
            )
            deltas = additions.unionByName(
                retractions.withColumns({c: -F.col(c) for c in _COUNT_COLUMNS})
            )
            deltas = deltas.select(month_start(), *_GROUP_KEYS, *_COUNT_COLUMNS)
            monthly_counts = load.read(_MONTHLY_TABLE, like=deltas).unionByName(deltas)
            totals = monthly_counts.groupBy("month_start", *_GROUP_KEYS).agg(
                *sum_columns(*_COUNT_COLUMNS)
            )

            load.replace(_MONTHLY_TABLE, totals.filter("row_count > 0"))
            load.replace(
                _DAILY_TABLE,
                null_safe_join(all_counts, latest_deliveries, DELIVERY_KEYS, "semi"),
            )

    def read(self) -> DataFrame:
        """Return the stored totals with each status's percentage of its month and pathway."""
        totals = self._store.read(_MONTHLY_TABLE).drop("row_count")
        partition_columns = ["month_start", *PATHWAY_COLUMNS]
        return with_share(
            totals, "number_of_transfers", "pct_of_supplier_pathway", partition_columns
        )
