"""Exact per-group percentiles that avoid sorting a whole group in a single task."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from handover.operators.joins import null_safe_join
from handover.storage.scratch import materialize

_BINS_PER_DOUBLING = 16


def compute_exact_percentiles(
    df: DataFrame, key_col: str, value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute `value_count` and the named nearest-rank percentiles for each key.

    `value_col` must hold non-negative integers. The first pass builds a log-scale histogram, with
    at most about a thousand bins per key, to locate the bin containing each target rank. The second
    pass sorts only the values in those bins.
    """
    bin_index = F.floor(F.log2(F.col(value_col) + 1.0) * _BINS_PER_DOUBLING)
    binned_df = df.select(key_col, value_col, bin_index.alias("bin"))
    target_ranks = {
        name: F.expr(f"({p} * value_count + 99) DIV 100")
        for name, p in percentiles.items()
    }

    def is_in_bin(rank: Column) -> Column:
        return (rank - F.col("before_bin")).between(1, F.col("in_bin"))

    key_window = Window.partitionBy(key_col)
    target_bins = materialize(
        binned_df.groupBy(key_col, "bin")
        .agg(F.count("*").alias("in_bin"))
        .withColumn(
            "before_bin",
            F.sum("in_bin").over(key_window.orderBy("bin")) - F.col("in_bin"),
        )
        .withColumn("value_count", F.sum("in_bin").over(key_window))
        .filter(F.exists(F.array(*target_ranks.values()), is_in_bin))
    )

    cumulative_count_in_bin = F.sum("count").over(
        Window.partitionBy(key_col, "bin").orderBy(value_col)
    )
    percentile_exprs = [
        F.min(F.when(F.col("at_or_below") >= rank, F.col(value_col))).alias(name)
        for name, rank in target_ranks.items()
    ]
    return (
        null_safe_join(binned_df, target_bins, [key_col, "bin"])
        .groupBy(key_col, "bin", value_col, "before_bin", "value_count")
        .count()
        .withColumn("at_or_below", F.col("before_bin") + cumulative_count_in_bin)
        .groupBy(key_col, "value_count")
        .agg(*percentile_exprs)
    )
