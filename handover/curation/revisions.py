"""Revision history of the monthly integration metrics, for point-in-time queries.

Versions are never recomputed from scratch. A daily file's counts are added on delivery and
retracted on replacement, so the metrics at any time are running sums of those deltas.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from handover.functions.clock import month_start
from handover.model import REQUESTER_ODS_CODE
from handover.operators.aggregates import integration_count_exprs, sum_columns
from handover.operators.deliveries import DELIVERY_KEYS
from handover.operators.joins import null_safe_join
from handover.operators.rows import received
from handover.storage.scratch import materialize

_GROUP_KEYS = ("month_start", "practice_code")
_METRIC_COLUMNS = (
    "transfers_received",
    "integrated_within_3_days",
    "integrated_within_8_days",
    "integrated_late",
    "not_integrated_within_14_days",
)
_COUNT_COLUMNS = ("row_count", *_METRIC_COLUMNS)


def revision_history(transfers: DataFrame, redelivered: DataFrame) -> DataFrame:
    """Return the numbered versions of the metrics for each month and practice.

    A version is valid from the delivery at `valid_from` (null for the original files) until the
    delivery at `valid_to`, which changes its metrics or removes its last row.
    """
    version_window = Window.partitionBy(*_GROUP_KEYS).orderBy("valid_from")
    metrics = F.when(F.col("row_count") > 0, F.struct(*_METRIC_COLUMNS))
    return (
        _count_deltas(transfers, redelivered)
        .withColumns(
            {name: F.sum(name).over(version_window) for name in _COUNT_COLUMNS}
        )
        .withColumn(
            "differs", ~F.equal_null(metrics, F.lag(metrics).over(version_window))
        )
        .filter("differs")
        .withColumn("valid_to", F.lead("valid_from").over(version_window))
        .filter("row_count > 0")
        .withColumn("version_no", F.row_number().over(version_window))
        .select(*_GROUP_KEYS, "version_no", "valid_from", "valid_to", *_METRIC_COLUMNS)
    )


def metrics_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the metrics that were current at a wall-clock time, using only the stored history."""
    as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= as_of_ts)
    not_expired = F.isnull("valid_to") | (F.col("valid_to") > as_of_ts)
    return history.filter(has_started & not_expired).select(
        *_GROUP_KEYS, *_METRIC_COLUMNS
    )


def _count_deltas(transfers: DataFrame, redelivered: DataFrame) -> DataFrame:
    """Compute the net change in counts per month, practice and `valid_from` timestamp."""
    previous_delivery = F.lag("replaced_at").over(
        Window.partitionBy("file_date").orderBy("replaced_at")
    )
    deliveries = (
        redelivered.select(DELIVERY_KEYS).distinct().toDF("file_date", "replaced_at")
    )
    replacements = materialize(deliveries.withColumn("delivered_at", previous_delivery))

    count_exprs = {"row_count": F.count("*"), **integration_count_exprs()}
    daily_counts = (
        received(transfers.unionByName(redelivered, allowMissingColumns=True))
        .groupBy(*DELIVERY_KEYS, F.col(REQUESTER_ODS_CODE).alias("practice_code"))
        .agg(*(count_exprs[name].alias(name) for name in _COUNT_COLUMNS))
    )
    return (
        null_safe_join(daily_counts, replacements, DELIVERY_KEYS, "left")
        .selectExpr(
            "*", "stack(2, delivered_at, 1, replaced_at, -1) AS (valid_from, sign)"
        )
        .filter("sign = 1 OR valid_from IS NOT NULL")
        .withColumns({name: F.col(name) * F.col("sign") for name in _COUNT_COLUMNS})
        .groupBy(month_start(), "practice_code", "valid_from")
        .agg(*sum_columns(*_COUNT_COLUMNS))
    )
