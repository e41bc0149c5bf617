"""Integration time and SLA metrics for the records that practices receive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from handover.functions.clock import month_start, seconds_between, week_start
from handover.functions.outcomes import missed_target
from handover.functions.ratios import percent
from handover.model import (
    DAY_SECONDS,
    EIGHT_DAYS_SECONDS,
    REQUESTER_ODS_CODE,
    REQUESTER_SICBL_CODE,
    SETTLED_CUTOFF_DAYS,
)
from handover.operators.aggregates import (
    integration_count_exprs,
    alias_columns,
    sum_where,
    sum_columns,
)
from handover.operators.quantiles import compute_exact_percentiles
from handover.operators.rows import received, filter_valid_durations

_COLUMN_ALIASES = {
    REQUESTER_SICBL_CODE: "location_code",
    REQUESTER_ODS_CODE: "practice_code",
}


def location_rollup(transfers: DataFrame) -> DataFrame:
    """Roll up monthly integration counts at practice, location and national level.

    Transfers are pre-aggregated, so only the practice totals are expanded into the grouping sets.
    """
    count_exprs = integration_count_exprs()
    month = "month_start"
    location = "location_code"
    practice = "practice_code"
    practice_counts = (
        _received_transfers(transfers)
        .groupBy(month_start(), location, practice)
        .agg(*alias_columns(count_exprs))
    )
    grouping_sets = [[month, location, practice], [month, location], [month]]
    tier = F.when(F.grouping(practice) == 0, "practice").when(
        F.grouping(location) == 0, "location"
    )
    totals = practice_counts.groupingSets(grouping_sets, month, location, practice).agg(
        tier.otherwise("national").alias("tier"), *sum_columns(*count_exprs)
    )
    breach_col = "not_integrated_within_8_days"
    breach_pct = percent(breach_col, "transfers_received").alias(f"{breach_col}_pct")
    return totals.select(
        month, "tier", location, practice, *count_exprs, breach_pct
    ).drop(breach_col)


def monthly_trend(transfers: DataFrame) -> DataFrame:
    """Compute each practice's monthly, previous-month and cumulative SLA breach percentages."""
    valid_transfers = _received_transfers(transfers).filter(
        F.isnotnull("practice_code")
    )
    monthly_counts = _count_breaches(valid_transfers, "practice_code", month_start())
    month_window = Window.partitionBy("practice_code").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    running_pct = percent(
        F.sum("breaches").over(month_window), F.sum("received").over(month_window)
    )
    return monthly_counts.withColumns(
        {
            "previous_month_pct": F.when(
                is_consecutive, F.lag("breach_pct").over(month_window)
            ),
            "running_breach_pct": running_pct,
        }
    )


def slowest_practices(
    transfers: DataFrame, top_n: int = 5, min_received: int = 10
) -> DataFrame:
    """Return the `top_n` practices per location with the highest 8-day SLA breach rate.

    Spark pushes the row number limit below the shuffle, so each task shuffles at most `top_n` rows
    per location, however many practices the location has.
    """
    keys = ["location_code", "practice_code"]
    practice_counts = _count_breaches(
        _received_transfers(transfers).dropna(subset=keys), *keys
    )
    rank_window = Window.partitionBy("location_code").orderBy(
        F.desc(F.try_divide("breaches", "received")),
        F.desc("received"),
        "practice_code",
    )
    return (
        practice_counts.filter(F.col("received") >= min_received)
        .withColumn("place_no", F.row_number().over(rank_window))
        .filter(F.col("place_no") <= top_n)
        .select(
            "location_code",
            "place_no",
            "practice_code",
            "received",
            "breaches",
            "breach_pct",
        )
    )


def duration_percentiles(transfers: DataFrame) -> DataFrame:
    """Compute exact integration time percentiles per practice, for more detail than SLA bands."""
    percentile_levels = {
        "p50_seconds": 50,
        "p90_seconds": 90,
        "p99_seconds": 99,
        "max_seconds": 100,
    }
    durations = filter_valid_durations(transfers).withColumnsRenamed(_COLUMN_ALIASES)
    percentiles = compute_exact_percentiles(
        durations, "practice_code", "sla_duration", percentile_levels
    )
    return percentiles.withColumnRenamed("value_count", "duration_count")


def cumulative_integration_curve(
    transfers: DataFrame, max_days: int = SETTLED_CUTOFF_DAYS
) -> DataFrame:
    """Per week and requesting supplier, the share of records integrated after each day."""
    duration_seconds = F.col("sla_duration")
    cohort_keys = ["week_start", "requesting_supplier"]
    duration_days = F.ceil(F.greatest(duration_seconds, F.lit(1)) / DAY_SECONDS)
    days_taken = F.when(
        duration_seconds <= max_days * DAY_SECONDS, duration_days
    ).alias("days_taken")
    curve = (
        received(transfers)
        .groupBy(week_start(), "requesting_supplier", days_taken)
        .count()
        .withColumn("day_no", F.explode(F.sequence(F.lit(1), F.lit(max_days))))
        .groupBy(*cohort_keys, "day_no")
        .agg(
            F.sum("count").alias("received"),
            sum_where(F.col("days_taken") == F.col("day_no")).alias(
                "integrated_on_day"
            ),
            sum_where(F.col("days_taken") <= F.col("day_no")).alias(
                "integrated_by_day"
            ),
        )
    )
    return curve.withColumn("integrated_pct", percent("integrated_by_day", "received"))


def open_backlog(transfers: DataFrame) -> DataFrame:
    """Count the records awaiting integration, and those overdue, per location at each midnight.

    A record is waiting from the sender's last message until integration or the cutoff. Each wait
    is reduced to the range of midnights it covers, and identical ranges are aggregated before
    being exploded into days.
    """
    max_wait_seconds = F.lit(SETTLED_CUTOFF_DAYS * DAY_SECONDS)
    wait_seconds = F.least(
        F.coalesce("sla_duration", max_wait_seconds), max_wait_seconds
    )
    arrival_ts = F.col("last_sender_message_timestamp")
    arrival_date = arrival_ts.cast("date")
    # Rounding up fractional seconds preserves the comparisons with whole-second boundaries below.
    time_of_day = F.ceil(
        seconds_between(arrival_date.cast("timestamp_ntz"), arrival_ts)
    ).cast("long")
    wait_intervals = (
        _received_transfers(transfers)
        .filter(arrival_ts.isNotNull() & (wait_seconds > 0))
        .groupBy(
            "location_code",
            arrival_date.alias("arrival_date"),
            F.ceil(time_of_day / DAY_SECONDS).cast("int").alias("first_night"),
            (F.ceil((time_of_day + wait_seconds) / DAY_SECONDS) - 1)
            .cast("int")
            .alias("last_night"),
        )
        .count()
        .filter("first_night <= last_night")
    )
    # The ninth midnight after the arrival date is the first that is more than 8 days after arrival.
    is_overdue = F.col("night") > EIGHT_DAYS_SECONDS // DAY_SECONDS
    return (
        wait_intervals.withColumn(
            "night", F.explode(F.sequence("first_night", "last_night"))
        )
        .groupBy(
            "location_code", F.date_add("arrival_date", "night").alias("backlog_date")
        )
        .agg(F.sum("count").alias("waiting"), sum_where(is_overdue).alias("overdue"))
    )


def _received_transfers(transfers: DataFrame) -> DataFrame:
    return received(transfers).withColumnsRenamed(_COLUMN_ALIASES)


def _count_breaches(df: DataFrame, *keys: Column | str) -> DataFrame:
    counts = df.groupBy(*keys).agg(
        F.count("*").alias("received"), F.count_if(missed_target()).alias("breaches")
    )
    return counts.withColumn("breach_pct", percent("breaches", "received"))
