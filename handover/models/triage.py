"""Suggesting which kind of technical failure an unclassified failure most resembles.

The reason for a failure shows in how far the exchange got: which code lists have entries, and
whether the sender replied and the requester answered. The model counts reasons under ever more of
that evidence, and leans on the coarser counts wherever the finer ones are few.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from handover.functions.outcomes import has_status, is_technical_failure
from handover.model import ERROR_CODE_COLUMNS, UNCLASSIFIED_FAILURE
from handover.operators.joins import null_safe_join
from handover.operators.rows import failed
from handover.operators.shares import global_aggregate
from handover.storage.scratch import materialize

# Ordered coarse to fine. The first has one bit per error code array, so its values are enumerable.
_FEATURE_COLUMNS = ["lists_with_codes", "progress", "sending_supplier"]
# Pseudo-count given to the coarser estimate when smoothing the finer counts.
_PRIOR_WEIGHT = 5.0


def suggest_failure_reasons(transfers: DataFrame, split: date) -> DataFrame:
    """Return a `suggested_reason` and its `confidence` for every unclassified failure.

    Trains on technical failures filed before `split`. Later ones are also scored and returned with
    their `known_reason`, so that the accuracy of the suggestions can be measured.
    """
    failures = failed(transfers).select(
        "source_row",
        "file_date",
        "status",
        "sending_supplier",
        F.when(is_technical_failure(), F.col("failure_reason")).alias("known_reason"),
        _non_null_bitmask(*map(F.array_max, ERROR_CODE_COLUMNS)).alias(
            "lists_with_codes"
        ),
        _non_null_bitmask("last_sender_message_timestamp", "sla_duration").alias(
            "progress"
        ),
    )
    is_labelled = F.isnotnull("known_reason")
    is_before_split = F.col("file_date") < split
    reason = F.col("known_reason").alias("reason")
    counts = materialize(
        failures.filter(is_labelled & is_before_split)
        .groupBy(*_FEATURE_COLUMNS, reason)
        .count()
    )

    scored_df = failures.filter(
        (is_labelled & ~is_before_split) | has_status(UNCLASSIFIED_FAILURE)
    )
    top_reason = F.min_by(
        F.struct("reason", "chance"), F.struct(-F.col("chance"), "reason")
    )
    probabilities = _compute_prior(counts)
    for depth, feature in enumerate(_FEATURE_COLUMNS, start=1):
        keys = _FEATURE_COLUMNS[:depth]
        probabilities = materialize(
            _compute_smoothed_probabilities(probabilities, counts, keys)
        )
        suggestions = probabilities.groupBy(keys).agg(top_reason.alias(f"by_{feature}"))
        scored_df = null_safe_join(scored_df, suggestions, keys, "left")

    most_specific = F.coalesce(
        *(f"by_{feature}" for feature in reversed(_FEATURE_COLUMNS))
    )
    return scored_df.select(
        "source_row",
        "known_reason",
        most_specific["reason"].alias("suggested_reason"),
        most_specific["chance"].alias("confidence"),
    )


def _non_null_bitmask(*columns: Column | str) -> Column:
    return sum(
        F.isnotnull(column).cast("int") * 2**bit for bit, column in enumerate(columns)
    )


def _compute_prior(counts: DataFrame) -> DataFrame:
    """Return each reason's prior probability (`chance`) for every value of the coarsest feature."""
    all_bitmasks = F.explode(
        F.sequence(F.lit(0), F.lit(2 ** len(ERROR_CODE_COLUMNS) - 1))
    )
    probability = F.col("seen") / global_aggregate(counts, F.sum("count"))
    reason_counts = counts.groupBy("reason").agg(F.sum("count").alias("seen"))
    return reason_counts.select(
        all_bitmasks.alias(_FEATURE_COLUMNS[0]), "reason", probability.alias("chance")
    )


def _compute_smoothed_probabilities(
    prior: DataFrame, counts: DataFrame, keys: list[str]
) -> DataFrame:
    """Return each reason's probability (`chance`) given `keys`, smoothed towards `prior`."""
    totals = counts.groupBy(keys).agg(F.sum("count").alias("total"))
    reason_counts = counts.groupBy(*keys, "reason").agg(F.sum("count").alias("seen"))
    prior_with_totals = prior.join(
        totals, [key for key in keys if key in prior.columns], "left"
    )
    smoothed_count = F.zeroifnull("seen") + F.col("chance") * _PRIOR_WEIGHT
    probability = (smoothed_count / (F.zeroifnull("total") + _PRIOR_WEIGHT)).alias(
        "chance"
    )
    return null_safe_join(
        prior_with_totals, reason_counts, [*keys, "reason"], "left"
    ).select(*keys, "reason", probability)
