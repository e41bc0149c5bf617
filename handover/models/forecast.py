"""Forecasting each sending supplier's hourly volume from the same hour of earlier weeks."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handover.analysis.volumes import fill_missing_hours, hourly_supplier_counts
from handover.functions.clock import HOURS_PER_WEEK, epoch_hour_at_midnight, hour_start
from handover.storage.scratch import materialize


def forecast_volumes(
    transfers: DataFrame, start: date, weeks: int = 2, history_weeks: int = 8
) -> DataFrame:
    """Return forecast and actual hourly counts from `start`, trained on earlier requests.

    The forecast is the median for that hour of the week over the last `history_weeks`, limited to
    the weeks since the supplier first appeared. The median minimizes absolute error and is robust
    to one-off spikes and outages.
    """
    start_hour = epoch_hour_at_midnight(start)
    hour = F.col("hour")
    supplier_col = "sending_supplier"
    hour_of_week = F.pmod(hour, HOURS_PER_WEEK).alias("slot")
    counts = materialize(hourly_supplier_counts(transfers))
    weeks_ago = F.ceil((start_hour - hour) / HOURS_PER_WEEK)
    weeks_seen = F.max(weeks_ago).alias("weeks_seen")
    suppliers = counts.filter(hour < start_hour).groupBy(supplier_col).agg(weeks_seen)
    seasonal_medians = (
        fill_missing_hours(
            suppliers, counts, start_hour - history_weeks * HOURS_PER_WEEK, start_hour
        )
        .filter(weeks_ago <= F.col("weeks_seen"))
        .groupBy(supplier_col, hour_of_week)
        .agg(F.median("transfer_count").alias("forecast_count"))
    )
    return (
        fill_missing_hours(
            suppliers, counts, start_hour, start_hour + weeks * HOURS_PER_WEEK
        )
        .select("*", hour_of_week)
        .join(seasonal_medians, [supplier_col, "slot"])
        .select(
            supplier_col,
            hour_start(hour).alias("hour_start"),
            F.col("transfer_count").alias("actual_count"),
            "forecast_count",
        )
    )
