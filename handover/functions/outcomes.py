"""Expressions that classify a transfer's outcome by status, failure reason and duration."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from handover import model

# SLA bands for integration time.
WITHIN_3_DAYS = "WITHIN_3_DAYS"
WITHIN_8_DAYS = "WITHIN_8_DAYS"
BEYOND_8_DAYS = "BEYOND_8_DAYS"


def has_conversation_id() -> Column:
    """Check that the conversation ID is neither null nor empty, so it is usable as a key."""
    conversation_id = F.col("conversation_id")
    return conversation_id.isNotNull() & (conversation_id != "")


def has_status(status: str) -> Column:
    """Check whether the status equals `status`. Evaluates to null for a null status."""
    return F.col("status") == status


def is_technical_failure() -> Column:
    """Check whether the transfer failed for a technical reason."""
    return has_status(model.TECHNICAL_FAILURE)


def is_failed() -> Column:
    """Check whether the transfer is a technical or unclassified failure."""
    return F.col("status").isin(*model.FAILED_STATUSES)


def is_received() -> Column:
    """Check whether the record was received. An unknown status is neither received nor failed."""
    return F.col("status").isin(*model.RECEIVED_STATUSES)


def missed_target() -> Column:
    """Whether the record was integrated late or not at all."""
    return F.col("failure_reason").isin(model.INTEGRATED_LATE, model.NOT_INTEGRATED)


def sla_band(seconds: Column) -> Column:
    """Map a duration to its SLA band. Upper bounds are inclusive, and null maps to null."""
    return (
        F.when(seconds <= model.THREE_DAYS_SECONDS, WITHIN_3_DAYS)
        .when(seconds <= model.EIGHT_DAYS_SECONDS, WITHIN_8_DAYS)
        .when(seconds.isNotNull(), BEYOND_8_DAYS)
    )


def on_time_conditions() -> dict[str, Column]:
    """Return the two on-time conditions by name. "Within 8 days" excludes the first 3 days."""
    is_on_time = has_status(model.ON_TIME)
    seconds = F.col("sla_duration")
    is_between_targets = seconds.between(
        model.THREE_DAYS_SECONDS + 1, model.EIGHT_DAYS_SECONDS
    )
    return {
        "integrated_within_3_days": is_on_time & (seconds <= model.THREE_DAYS_SECONDS),
        "integrated_within_8_days": is_on_time & is_between_targets,
    }


def late_conditions() -> dict[str, Column]:
    """Return the missed 8-day target condition and its two cases, based only on failure reason."""
    reason = F.col("failure_reason")
    return {
        "not_integrated_within_8_days": missed_target(),
        "integrated_late": reason == model.INTEGRATED_LATE,
        "not_integrated_within_14_days": reason == model.NOT_INTEGRATED,
    }
