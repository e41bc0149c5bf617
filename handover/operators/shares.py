"""Totals and percent-of-total columns.

Totals are aggregated and joined back rather than summed over a window, so no task has to hold an
entire group. Each total rereads the input. Spark reuses the shuffle if the input's only aggregation
is the one being totalled; materialize any other input that is expensive to recompute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from handover.functions.ratios import percent
from handover.operators.joins import null_safe_join


def global_aggregate(frame: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over all rows as a scalar subquery that any DataFrame can use."""
    return frame.agg(agg_expr).scalar()


def with_total(
    frame: DataFrame, value: Column | str, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add the sum of `value` grouped by `within`, or the grand total if `within` is empty."""
    if not within:
        return frame.withColumn(name, global_aggregate(frame, F.sum(value)))
    return null_safe_join(
        frame, frame.groupBy(*within).agg(F.sum(value).alias(name)), within
    )


def with_share(
    frame: DataFrame,
    value: str,
    name: str,
    within: Sequence[str] = (),
    among: Column | None = None,
) -> DataFrame:
    """Add `value` as a percentage of its total, or null if the total is 0.

    If `among` is given, only rows matching that condition count towards the total, and all other
    rows get null.
    """
    numerator = F.col(value) if among is None else F.when(among, F.col(value))
    with_total_df = with_total(frame, numerator, "_total", within)
    return with_total_df.withColumn(name, percent(numerator, "_total")).drop("_total")
