"""Heavy hitter detection in bounded memory using approximate top-k sketches."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MERGE_GROUPS = 256


def find_heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Return non-null values with a frequency of about `share` or more, plus `estimate` and `total`.

    The estimation error is below a quarter of `share * total`, so every value that reaches `share`
    is returned and none below half of it. Each task shuffles one sketch, and the sketches are
    merged in two stages so that no single task has to merge them all.
    """
    max_items_tracked = F.lit(ceil(20 / share))
    top_k = F.lit(ceil(2 / share))
    partial_df = (
        df.filter(F.isnotnull(column))
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col(column), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("total"),
        )
    )
    # Group by a constant so that empty input, which has no sketches to combine, yields no rows.
    merged_df = partial_df.groupBy(F.lit("all")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_items = F.inline(
        F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    )
    candidates_df = merged_df.select(top_items.alias(column, "estimate"), "total")
    return candidates_df.filter(F.col("estimate") >= F.col("total") * (0.75 * share))
