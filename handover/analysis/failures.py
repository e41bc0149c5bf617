"""Technical failures over time: trends, their causes, outages and retries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from handover import model
from handover.functions import clock
from handover.functions.outcomes import has_status
from handover.functions.ratios import percent
from handover.model import (
    PATHWAY_COLUMNS,
    REQUESTER_ODS_CODE,
    REQUESTER_ASID,
    SENDER_ASID,
)
from handover.operators.aggregates import (
    count_failures,
    meets_failure_thresholds,
    failure_pct,
    alias_columns,
    sum_where,
    sum_columns,
)
from handover.operators.ordering import asof_join
from handover.operators.rows import filter_technical_failures
from handover.storage.scratch import materialize

_STATUS_COLUMNS = {
    "on_time": model.ON_TIME,
    "process_failures": model.PROCESS_FAILURE,
    "technical_failures": model.TECHNICAL_FAILURE,
    "unclassified_failures": model.UNCLASSIFIED_FAILURE,
}
_MAX_ROW_ORDER = 2**63 - 1


def status_cube(transfers: DataFrame) -> DataFrame:
    """Build a cube of status counts by week, requesting supplier and sending supplier.

    `grouped_by` identifies the grouping set, e.g. 'W-S', where '-' marks a rolled-up dimension.
    Transfers are pre-aggregated, so only the base counts are expanded into the eight grouping sets.
    """
    dimensions = {
        "week_start": "W",
        "requesting_supplier": "R",
        "sending_supplier": "S",
    }
    status_counts = {
        name: F.count_if(has_status(status)) for name, status in _STATUS_COLUMNS.items()
    }
    count_exprs = {"transfer_count": F.count("*"), **status_counts}
    base_counts = transfers.groupBy(clock.week_start(), *PATHWAY_COLUMNS).agg(
        *alias_columns(count_exprs)
    )
    grouping_flags = [
        F.when(F.grouping(key) == 0, flag).otherwise("-")
        for key, flag in dimensions.items()
    ]
    cube = base_counts.cube(*dimensions).agg(
        F.concat(*grouping_flags).alias("grouped_by"), *sum_columns(*count_exprs)
    )
    return cube.select(
        "grouped_by",
        *dimensions,
        *count_exprs,
        (F.col("transfer_count") - sum(map(F.col, status_counts))).alias(
            "other_status"
        ),
        failure_pct().alias("technical_failure_pct"),
    )


def daily_failure_rates(
    transfers: DataFrame, window_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute each pathway's failure percentage per day and over rolling calendar-day windows."""
    date_window = Window.partitionBy(*PATHWAY_COLUMNS).orderBy(F.unix_date("file_date"))

    def rolling_failure_pct(days: int) -> Column:
        window = date_window.rangeBetween(1 - days, 0)
        pct = percent(
            F.sum("technical_failures").over(window),
            F.sum("transfer_count").over(window),
        )
        return pct.alias(f"failure_pct_{days}_days")

    daily_counts = count_failures(transfers, *PATHWAY_COLUMNS, "file_date")
    return daily_counts.select(
        "*", failure_pct().alias("failure_pct"), *map(rolling_failure_pct, window_days)
    )


def decompose_rate_change(transfers: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in failure percentage by pathway.

    `mix_points` is the effect of traffic shifting between pathways, and `rate_points` the effect
    of a change in the pathway's own failure rate. A month's points sum to its overall change.
    """
    # Emit each month's counts twice: for the month itself and as the next month's baseline.
    is_current = F.col("months_ago") == 0
    month_pairs = materialize(
        count_failures(transfers, clock.month_start(), *PATHWAY_COLUMNS)
        .withColumn("months_ago", F.explode(F.lit([0, 1])))
        .groupBy(
            F.add_months("month_start", "months_ago").alias("month_start"),
            *PATHWAY_COLUMNS,
        )
        .agg(
            sum_where(~is_current, "transfer_count").alias("rows_before"),
            sum_where(is_current, "transfer_count").alias("rows_now"),
            sum_where(~is_current, "technical_failures").alias("failures_before"),
            sum_where(is_current, "technical_failures").alias("failures_now"),
        )
    )
    totals = month_pairs.groupBy("month_start").agg(
        F.sum("rows_before").alias("all_before"), F.sum("rows_now").alias("all_now")
    )
    weight_before = F.try_divide("rows_before", "all_before")
    weight_now = F.try_divide("rows_now", "all_now")
    rate_before = F.zeroifnull(F.try_divide("failures_before", "rows_before"))
    rate_now = F.zeroifnull(F.try_divide("failures_now", "rows_now"))
    return month_pairs.join(
        totals.filter("all_before > 0 AND all_now > 0"), "month_start"
    ).select(
        "month_start",
        *PATHWAY_COLUMNS,
        "rows_before",
        "rows_now",
        (100 * (weight_now - weight_before) * rate_before).alias("mix_points"),
        (100 * weight_now * (rate_now - rate_before)).alias("rate_points"),
    )


def detect_outages(
    transfers: DataFrame, min_failures: int = 2, min_pct: int = 40
) -> DataFrame:
    """Unbroken runs of hours in which a sending supplier failed often, and the practices hit."""
    supplier = "sending_supplier"
    is_outage_hour = meets_failure_thresholds(min_failures, min_pct)
    valid_transfers = transfers.dropna(subset=[supplier, "date_requested"])
    # Gaps and islands: the hour minus its row number is constant across consecutive hours.
    episode_id = F.col("hour") - F.row_number().over(
        Window.partitionBy(supplier).orderBy("hour")
    )
    hourly_counts = count_failures(valid_transfers, supplier, clock.epoch_hour())
    outage_hours = materialize(
        hourly_counts.filter(is_outage_hour).withColumn("episode", episode_id)
    )

    agg_exprs = {
        "episode_start": clock.hour_start(F.min("hour")),
        "episode_end": clock.hour_start(F.max("hour") + 1),
        "bad_hours": F.count("*").cast("int"),
        "transfer_count": F.sum("transfer_count"),
        "technical_failures": F.sum("technical_failures"),
    }
    episodes = outage_hours.groupBy(supplier, "episode").agg(*alias_columns(agg_exprs))
    affected_practices = (
        filter_technical_failures(valid_transfers)
        .select(supplier, clock.epoch_hour(), REQUESTER_ODS_CODE)
        .join(outage_hours, [supplier, "hour"])
        .groupBy(supplier, "episode")
        .agg(F.count_distinct(REQUESTER_ODS_CODE).alias("practices_hit"))
    )
    joined = episodes.join(affected_practices, [supplier, "episode"])
    return joined.select(supplier, *agg_exprs, "practices_hit")


def find_retries(transfers: DataFrame, within_hours: int = 48) -> DataFrame:
    """Each technical failure with the next request between the same systems, if one came soon."""
    join_keys = [REQUESTER_ASID, SENDER_ASID]
    order_cols = ["date_requested", "tie_breaker"]
    requests = transfers.dropna(subset=[*join_keys, "date_requested"]).select(
        *join_keys, "date_requested", F.col("source_row").alias("tie_breaker"), "status"
    )
    # Sort a failure after all requests with the same timestamp, so none of them counts as a retry.
    failures = filter_technical_failures(transfers).select(
        *join_keys,
        "date_requested",
        F.lit(_MAX_ROW_ORDER).alias("tie_breaker"),
        "source_row",
        "conversation_id",
    )
    gap_seconds = clock.seconds_between(
        F.col("date_requested"), F.col("later.date_requested")
    )
    is_retry = gap_seconds <= within_hours * 3600
    return asof_join(failures, requests, join_keys, order_cols).select(
        "source_row",
        "conversation_id",
        "date_requested",
        F.when(is_retry, F.col("later.tie_breaker")).alias("retry_source_row"),
        F.when(is_retry, F.col("later.status")).alias("retry_status"),
        F.when(is_retry, gap_seconds.cast("double")).alias("gap_seconds"),
    )
