"""Practice-level analysis: reliability, inactivity, supplier changes and transfer flows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from handover.functions.clock import month_start, seconds_between
from handover.functions.codes import code_set
from handover.functions.outcomes import is_technical_failure
from handover.functions.ratios import percent
from handover.model import (
    PATHWAY_COLUMNS,
    REQUESTER_ODS_CODE,
    REQUESTER_SICBL_CODE,
    SENDER_ODS_CODE,
    SENDER_SICBL_CODE,
)
from handover.operators.aggregates import (
    count_failures,
    failure_pct,
    rollup_failure_counts,
    sum_columns,
)
from handover.operators.code_book import CodeBook
from handover.operators.joins import null_safe_join
from handover.operators.rows import unpivot_sides
from handover.operators.shares import global_aggregate, with_share
from handover.storage.scratch import materialize

_FLOAT_TOLERANCE = 1e-9


def sender_scorecard(transfers: DataFrame, codes: CodeBook) -> DataFrame:
    """Summarize volume, failures, reply time and most frequent sender error per sending practice."""
    senders = transfers.withColumnRenamed(SENDER_ODS_CODE, "practice_code")
    request_ts = F.col("date_requested")
    reply_ts = F.col("last_sender_message_timestamp")
    reply_seconds = F.when(
        reply_ts >= request_ts, seconds_between(request_ts, reply_ts)
    )
    sent_count = F.count("*")
    failure_count = F.count_if(is_technical_failure())
    mean_reply = F.try_divide(
        F.sum(reply_seconds).cast("double"), F.count_if(reply_ts >= request_ts)
    )
    metrics = senders.groupBy("practice_code").agg(
        sent_count.alias("sent"),
        failure_count.alias("technical_failures"),
        percent(failure_count, sent_count).alias("failure_pct"),
        F.count_if(reply_ts.isNull()).alias("unanswered"),
        mean_reply.alias("mean_reply_seconds"),
    )
    code = F.explode(code_set(F.col("sender_error_codes"))).alias("code")
    code_counts = (
        senders.select("practice_code", code).groupBy("practice_code", "code").count()
    )
    most_frequent_code = F.min_by("code", F.struct(-F.col("count"), "code")).alias(
        "top_code"
    )
    top_codes = code_counts.groupBy("practice_code").agg(most_frequent_code)
    scorecard = null_safe_join(metrics, top_codes, ["practice_code"], "left")
    enriched = codes.describe(scorecard, "top_code")
    return enriched.withColumnRenamed("description", "top_description").drop("is_known")


def failure_outliers(transfers: DataFrame) -> DataFrame:
    """Compute a z-score for each sender's failures against the count expected from its pathways."""
    counts = materialize(
        count_failures(
            transfers, F.col(SENDER_ODS_CODE).alias("practice_code"), *PATHWAY_COLUMNS
        )
    )
    rate = F.col("rate")
    transfer_count = F.col("transfer_count")
    pathway_rates = rollup_failure_counts(counts, *PATHWAY_COLUMNS).select(
        *PATHWAY_COLUMNS, (F.col("technical_failures") / transfer_count).alias("rate")
    )
    practice_stats = (
        null_safe_join(
            counts.filter(F.isnotnull("practice_code")), pathway_rates, PATHWAY_COLUMNS
        )
        .groupBy("practice_code")
        .agg(
            F.sum(transfer_count).alias("sent"),
            *sum_columns("technical_failures"),
            F.sum(transfer_count * rate).alias("expected_failures"),
            F.sum(transfer_count * rate * (1 - rate)).alias("variance"),
        )
    )
    residual = F.col("technical_failures") - F.col("expected_failures")
    z_score = F.try_divide(residual, F.sqrt("variance"))
    z_score = F.when(F.abs(z_score) <= _FLOAT_TOLERANCE, 0.0).otherwise(z_score)
    return practice_stats.withColumn("z_score", z_score).drop("variance")


def find_inactive_periods(transfers: DataFrame, min_days: int = 14) -> DataFrame:
    """Find periods of at least `min_days` in which a practice neither requested nor sent a record.

    Ongoing periods end on the last date in the data.
    """
    activity = unpivot_sides(
        transfers, {"practice_ods_code": "practice_code"}, "file_date"
    )
    active_days = materialize(activity.select("practice_code", "file_date").distinct())
    next_active = F.lead("file_date").over(
        Window.partitionBy("practice_code").orderBy("file_date")
    )
    period_end = F.coalesce(
        F.date_sub("next_active", 1), global_aggregate(active_days, F.max("file_date"))
    )
    return (
        active_days.filter(F.isnotnull("practice_code"))
        .withColumn("next_active", next_active)
        .withColumn("silent_to", period_end)
        .select(
            "practice_code",
            F.date_add("file_date", 1).alias("silent_from"),
            "silent_to",
            F.date_diff("silent_to", "file_date").alias("silent_days"),
            F.isnotnull("next_active").alias("resumed"),
        )
        .filter(F.col("silent_days") >= min_days)
    )


def supplier_switches(transfers: DataFrame) -> DataFrame:
    """Find months when a practice's main supplier changed, with failure rates before and after."""
    supplier = F.col("requesting_supplier")
    valid_transfers = transfers.filter(
        F.isnotnull(REQUESTER_ODS_CODE) & (supplier != "")
    )
    counts = count_failures(
        valid_transfers,
        F.col(REQUESTER_ODS_CODE).alias("practice_code"),
        month_start(),
        supplier,
    )
    monthly_stats = counts.groupBy("practice_code", "month_start").agg(
        F.min_by(supplier, F.struct(-F.col("transfer_count"), supplier)).alias(
            "supplier"
        ),
        *sum_columns("transfer_count", "technical_failures"),
    )
    month_struct = F.struct(
        "month_start", "supplier", "transfer_count", failure_pct().alias("pct")
    )
    month_window = Window.partitionBy("practice_code").orderBy("month_start")
    return (
        monthly_stats.withColumns(
            {"before": F.lag(month_struct).over(month_window), "after": month_struct}
        )
        .filter("before.supplier <> after.supplier")
        .selectExpr(
            "practice_code",
            "month_start",
            "before.month_start AS previous_month",
            "before.supplier AS old_supplier",
            "after.supplier AS new_supplier",
            "before.transfer_count AS rows_before",
            "after.transfer_count AS rows_after",
            "before.pct AS failure_pct_before",
            "after.pct AS failure_pct_after",
        )
    )


def location_flows(transfers: DataFrame) -> DataFrame:
    """Count transfers between locations, with net flow and share of the destination's intake."""
    source = F.col("from_location")
    target = F.col("to_location")
    location_aliases = {
        SENDER_SICBL_CODE: "from_location",
        REQUESTER_SICBL_CODE: "to_location",
    }
    valid_transfers = transfers.dropna(
        subset=list(location_aliases)
    ).withColumnsRenamed(location_aliases)
    routes = materialize(count_failures(valid_transfers, source, target))

    count = F.col("transfer_count")
    pair_window = Window.partitionBy(
        F.least(source, target), F.greatest(source, target)
    )
    reverse_count = F.when(source == target, count).otherwise(
        F.sum(count).over(pair_window) - count
    )
    routes_with_share = with_share(
        routes, "transfer_count", "pct_of_intake", within=["to_location"]
    )
    net_transfers = (count - reverse_count).alias("net_transfers")
    return routes_with_share.select(*routes.columns, net_transfers, "pct_of_intake")
