"""Handle redelivered daily files. Each delivery overwrites the entire file for its date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handover.storage.scratch import materialize

DELIVERY_KEYS = ["file_date", "delivered_at"]


def get_latest_deliveries(redelivered_df: DataFrame) -> DataFrame:
    """Return the latest `delivered_at` for each `file_date`.

    The result is materialized so that its size is known when joins are planned.
    """
    max_delivered_at = F.max("delivered_at").alias("delivered_at")
    return materialize(redelivered_df.groupBy("file_date").agg(max_delivered_at))


def filter_by_deliveries(
    redelivered_df: DataFrame, deliveries_df: DataFrame
) -> DataFrame:
    """Return the redelivered rows that belong to the given deliveries."""
    return redelivered_df.join(deliveries_df, DELIVERY_KEYS, "left_semi")
