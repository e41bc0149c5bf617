"""When each sending supplier is busy, and when its volume is unusual."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from handover.functions import clock
from handover.functions.clock import HOURS_PER_DAY, HOURS_PER_WEEK
from handover.operators.aggregates import count_failures, failure_pct, sum_columns
from handover.storage.scratch import materialize

_SUPPLIER = "sending_supplier"


def weekday_hour_profile(transfers: DataFrame) -> DataFrame:
    """Compute each supplier's load, failure rate and peak date for all 168 hours of the week."""
    request_date = clock.day_of("date_requested").alias("request_date")
    hour_no = F.hour("date_requested").alias("hour_no")
    valid_transfers = transfers.filter(F.isnotnull("date_requested"))
    hourly_counts = materialize(
        count_failures(valid_transfers, _SUPPLIER, request_date, hour_no)
    )
    empty_slots = (
        hourly_counts.select(_SUPPLIER)
        .distinct()
        .withColumn("weekday_no", F.explode(F.sequence(F.lit(1), F.lit(7))))
        .withColumn(
            "hour_no", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)))
        )
        .withColumns({"transfer_count": F.lit(0), "technical_failures": F.lit(0)})
    )
    slot_keys = [_SUPPLIER, "weekday_no", "hour_no"]
    peak_date = F.min_by(
        "request_date", F.struct(-F.col("transfer_count"), "request_date")
    )
    slot_stats = (
        hourly_counts.withColumn("weekday_no", F.weekday("request_date") + 1)
        .unionByName(empty_slots, allowMissingColumns=True)
        .groupBy(*slot_keys)
        .agg(
            *sum_columns("transfer_count", "technical_failures"),
            F.max("transfer_count").alias("peak_count"),
            peak_date.alias("peak_date"),
        )
    )
    return slot_stats.select(
        *slot_keys,
        "transfer_count",
        "technical_failures",
        failure_pct().alias("failure_pct"),
        "peak_count",
        "peak_date",
    )


def hourly_supplier_counts(transfers: DataFrame) -> DataFrame:
    """The `transfer_count` of each known sending supplier in each `hour` that has requests."""
    valid_transfers = transfers.filter(F.isnotnull(_SUPPLIER))
    return valid_transfers.groupBy(_SUPPLIER, clock.epoch_hour()).agg(
        F.count("*").alias("transfer_count")
    )


def fill_missing_hours(
    suppliers: DataFrame, counts: DataFrame, start_hour: int, end_hour: int
) -> DataFrame:
    """Expand `suppliers` to every hour in [start_hour, end_hour), filling missing counts with 0."""
    hour = F.explode(F.sequence(F.lit(start_hour), F.lit(end_hour - 1), F.lit(1)))
    filled = suppliers.withColumn("hour", hour).join(
        counts, [_SUPPLIER, "hour"], "left"
    )
    return filled.withColumn("transfer_count", F.zeroifnull("transfer_count"))


def score_volume_anomalies(
    transfers: DataFrame, start: date, end: date, lookback_weeks: int = 4
) -> DataFrame:
    """Score the volume of each hour in [start, end) against the same hour in previous weeks.

    The baseline is the median of those hours, and the score is the deviation from it in Poisson
    standard deviations. Hours with no requests are also scored, since they can indicate a problem.
    """
    counts = materialize(hourly_supplier_counts(transfers))
    start_hour = clock.epoch_hour_at_midnight(start)
    suppliers = counts.select(_SUPPLIER).distinct()
    filled_counts = fill_missing_hours(
        suppliers,
        counts,
        start_hour - lookback_weeks * HOURS_PER_WEEK,
        clock.epoch_hour_at_midnight(end),
    )

    slot_window = Window.partitionBy(_SUPPLIER, F.pmod("hour", HOURS_PER_WEEK)).orderBy(
        "hour"
    )
    lagged_counts = [
        F.lag("transfer_count", offset).over(slot_window)
        for offset in range(1, lookback_weeks + 1)
    ]
    median = (
        F.get("earlier", (lookback_weeks - 1) // 2)
        + F.get("earlier", lookback_weeks // 2)
    ) / 2
    baseline = F.col("baseline")
    return (
        filled_counts.withColumn("earlier", F.sort_array(F.array(*lagged_counts)))
        .filter(F.col("hour") >= start_hour)
        .withColumn("baseline", median)
        .select(
            _SUPPLIER,
            clock.hour_start("hour").alias("hour_start"),
            "transfer_count",
            baseline,
            ((F.col("transfer_count") - baseline) / F.sqrt(baseline + 1)).alias(
                "anomaly_score"
            ),
        )
    )
