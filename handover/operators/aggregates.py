"""Aggregations used by the reports.

Each is a hash aggregation with partial aggregation before the shuffle, so even a heavily skewed key
shuffles only one row per task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from handover import model
from handover.functions import clock, outcomes
from handover.functions.codes import code_set
from handover.functions.positions import source_position
from handover.functions.ratios import percent, rounded_percent
from handover.operators.code_book import CodeBook

OUTCOME_COLUMNS = (*model.PATHWAY_COLUMNS, "status", "failure_reason")


def alias_columns(aggregates: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [aggregate.alias(name) for name, aggregate in aggregates.items()]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def sum_where(condition: Column, column: str = "count") -> Column:
    """Sum `column` over matching rows, or 0 if none match: `count_if` for pre-aggregated rows."""
    return F.sum(F.when(condition, F.col(column)).otherwise(0))


def count_failures(transfers: DataFrame, *keys: Column | str) -> DataFrame:
    """Count all rows (`transfer_count`) and `technical_failures` per group."""
    return transfers.groupBy(*keys).agg(
        F.count("*").alias("transfer_count"),
        F.count_if(outcomes.is_technical_failure()).alias("technical_failures"),
    )


def rollup_failure_counts(counts: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up the result of `count_failures` to coarser groups."""
    return counts.groupBy(*keys).agg(
        *sum_columns("transfer_count", "technical_failures")
    )


def failure_pct() -> Column:
    """The unrounded share of technical failures in a row of `count_failures`."""
    return percent("technical_failures", "transfer_count")


def meets_failure_thresholds(min_failures: int, min_pct: int) -> Column:
    """Check that a `count_failures` row meets both thresholds, using exact integer arithmetic."""
    failures = F.col("technical_failures")
    return (failures >= min_failures) & (
        failures * 100 >= F.col("transfer_count") * min_pct
    )


def to_run_metrics(counts: DataFrame) -> DataFrame:
    """Convert the result of `count_failures` to the three metrics stored with every report."""
    percentage = rounded_percent("technical_failures", "transfer_count")
    return counts.withColumn(
        "technical_failures_percentage", percentage
    ).withColumnsRenamed(
        {
            "transfer_count": "total_transfers",
            "technical_failures": "total_technical_failures",
        }
    )


def compute_failure_metrics(transfers: DataFrame, *keys: str) -> DataFrame:
    """All rows, technical failures and their rounded percentage, overall or per group."""
    return to_run_metrics(count_failures(transfers, *keys))


def count_by_code_sets(transfers: DataFrame, *keys: str) -> DataFrame:
    """Count transfers with a conversation ID by pathway, status, reason and three error code sets."""
    code_sets = [
        code_set(F.col(column)).alias(column) for column in model.ERROR_CODE_COLUMNS
    ]
    return transfers.groupBy(*keys, *OUTCOME_COLUMNS, *code_sets).agg(
        F.count("conversation_id").alias("number_of_transfers")
    )


def count_by_outcome(transfers: DataFrame, codes: CodeBook) -> DataFrame:
    """Return `count_by_code_sets` with error code descriptions, built once per group."""
    return codes.label_sets(count_by_code_sets(transfers))


def count_by_hour(transfers: DataFrame, *keys: str) -> DataFrame:
    """Count transfers with a conversation ID, and all failures of each type, by request hour.

    Hours with no rows are omitted. Rows with no timestamp are grouped under a null `date_time`.
    """
    count_exprs = {
        "total_transfers": F.count("conversation_id"),
        "total_technical_failures": F.count_if(outcomes.is_technical_failure()),
        "total_unclassified_failures": F.count_if(
            outcomes.has_status(model.UNCLASSIFIED_FAILURE)
        ),
    }
    date_time = clock.hour_label(clock.hour_start("hour")).alias("date_time")
    hourly = transfers.groupBy(*keys, clock.epoch_hour()).agg(
        *alias_columns(count_exprs)
    )
    return hourly.select(*keys, date_time, *count_exprs)


def integration_count_exprs() -> dict[str, Column]:
    """Return named counts of transfers with a conversation ID and all rows per integration bucket."""
    buckets = outcomes.on_time_conditions() | outcomes.late_conditions()
    count_exprs = {name: F.count_if(condition) for name, condition in buckets.items()}
    return {"transfers_received": F.count("conversation_id"), **count_exprs}


def with_percentages(
    df: DataFrame, count_columns: Sequence[str], total_col: str
) -> DataFrame:
    """Insert `<name>_pct` after each of the `count_columns`, as a percentage of `total_col`."""
    columns: list[Column | str] = []
    for column in df.columns:
        columns.append(column)
        if column in count_columns:
            columns.append(percent(column, total_col).alias(f"{column}_pct"))
    return df.select(*columns)


def aggregate_first_seen(
    transfers: DataFrame,
    key: str,
    attributes: Sequence[str],
    count_exprs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each key's attributes from its first row in source order, even if null, plus counts.

    `min_by` on strings requires a sort, so rows are first hash-aggregated to one per key and
    attribute combination. Only those rows are sorted.
    """
    count_exprs = count_exprs or {}
    variants = count_variants(transfers, [key, *attributes], count_exprs)
    return rollup_variants(variants, [key], attributes, list(count_exprs))


def count_variants(
    transfers: DataFrame, columns: Sequence[str], count_exprs: Mapping[str, Column]
) -> DataFrame:
    """Group by `columns`, computing each group's first source `position` and the `count_exprs`."""
    position = F.min(source_position()).alias("position")
    return transfers.groupBy(*columns).agg(position, *alias_columns(count_exprs))


def rollup_variants(
    variants: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    count_columns: Sequence[str],
) -> DataFrame:
    """Roll up the result of `count_variants` to `keys`, keeping the first-seen attributes."""
    first_attributes = F.min_by(F.struct(*attributes), "position").alias("first")
    return (
        variants.groupBy(*keys)
        .agg(first_attributes, *sum_columns(*count_columns))
        .select(*keys, "first.*", *count_columns)
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row that sorts last by `order_by`.

    Unlike a `row_number` window, this reduces to one row per key in each task before the shuffle.
    """
    value_columns = [column for column in df.columns if column not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("last")
    return df.groupBy(*keys).agg(latest).select(*keys, "last.*").select(*df.columns)
