"""Daily statistics for reconciling a store against its source data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from handover.functions.paths import daily_file_key_column
from handover.model import ERROR_CODE_COLUMNS


def compute_daily_stats(transfers: DataFrame) -> DataFrame:
    """Compute counts, row offsets and boundary values per `cutoff_days` and `file_date`."""
    code_count = sum(
        F.zeroifnull(F.array_size(column)).cast("long") for column in ERROR_CODE_COLUMNS
    )
    daily_df = transfers.groupBy("cutoff_days", "file_date").agg(
        F.count("*").alias("row_count"),
        F.min_by("conversation_id", "source_row").alias("first_conversation_id"),
        F.max_by("conversation_id", "source_row").alias("last_conversation_id"),
        F.max("sla_duration").alias("max_sla_duration"),
        F.max("date_requested").alias("latest_requested"),
        F.sum(code_count).alias("code_entries"),
    )
    cumulative_count = F.sum("row_count").over(
        Window.partitionBy("cutoff_days").orderBy("file_date")
    )
    return daily_df.select(
        "cutoff_days",
        "file_date",
        daily_file_key_column(F.col("cutoff_days"), F.col("file_date")).alias(
            "object_key"
        ),
        "row_count",
        (cumulative_count - F.col("row_count")).alias("rows_before"),
        "first_conversation_id",
        "last_conversation_id",
        "max_sla_duration",
        "latest_requested",
        "code_entries",
    )
