"""Row-level validation that quarantines records which would distort the reports."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from handover import model
from handover.functions import outcomes
from handover.functions.codes import all_codes
from handover.operators.code_book import CodeBook
from handover.sinks.parquet_tables import publish_table
from handover.sources.parquet import check_schema

VALIDATED_TABLE = "validated_transfers"


class ValidationResult(NamedTuple):
    """A disjoint split of all input rows. Quarantined rows have an extra `problems` column."""

    clean: DataFrame
    quarantine: DataFrame


def with_rule_violations(transfers: DataFrame, codes: CodeBook) -> DataFrame:
    """Add a `problems` array column listing the validation rules that each row violates."""
    flagged_df = codes.flag_unlisted(transfers, all_codes(), "_has_unlisted_code")
    rules = _build_validation_rules() | {"unknown_code": F.col("_has_unlisted_code")}
    violations = F.array(
        *(F.when(rule, name).otherwise("") for name, rule in rules.items())
    )
    return flagged_df.withColumn("problems", F.array_remove(violations, "")).drop(
        "_has_unlisted_code"
    )


def validate(transfers: DataFrame, codes: CodeBook, root: str) -> ValidationResult:
    """Validate the schema, then write each row to the clean or quarantine partition.

    The `verdict=clean` and `verdict=quarantine` partitions of `<root>/validated_transfers` are
    written in one pass without a shuffle and published together.
    """
    check_schema(transfers.schema, model.TRANSFERS_SCHEMA, "transfers")
    verdict = F.when(F.array_size("problems") == 0, "clean").otherwise("quarantine")
    validated_df = with_rule_violations(transfers, codes).withColumn("verdict", verdict)
    published_df = publish_table(validated_df, root, VALIDATED_TABLE, "verdict")
    return ValidationResult(
        clean=published_df.filter("verdict = 'clean'").drop("verdict", "problems"),
        quarantine=published_df.filter("verdict = 'quarantine'").drop("verdict"),
    )


def explode_rule_violations(quarantine_df: DataFrame) -> DataFrame:
    """Return one row per rule violation for each quarantined record."""
    violation = F.explode("problems").alias("problem")
    return quarantine_df.select("source_row", violation, "file_date", "conversation_id")


def _build_validation_rules() -> dict[str, Column]:
    """Map rule names to predicates that are true on violation. Null is treated as false."""
    status = F.col("status")
    sla_seconds = F.col("sla_duration")
    practice_code = F.col(model.REQUESTER_ODS_CODE)
    requested_at = F.col("date_requested")
    is_known_status = status.isin(*model.STATUSES)
    not_on_time = (
        F.isnotnull("failure_reason")
        | sla_seconds.isNull()
        | (sla_seconds > model.EIGHT_DAYS_SECONDS)
    )
    final_is_null, sender_is_null, intermediate_is_null = map(
        F.isnull, model.ERROR_CODE_COLUMNS
    )
    return {
        "missing_id": ~outcomes.has_conversation_id(),
        "missing_time": requested_at.isNull(),
        "missing_practice": practice_code.isNull() | (practice_code == ""),
        "unknown_status": status.isNull() | ~is_known_status,
        "on_time_conflict": outcomes.has_status(model.ON_TIME) & not_on_time,
        "negative_time": (sla_seconds < 0)
        | (F.col("last_sender_message_timestamp") < requested_at),
        "null_code_list": final_is_null | sender_is_null | intermediate_is_null,
    }
