"""Deterministic stratified sampling, independent of input order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from handover.operators.joins import null_safe_join


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample up to `size` rows per stratum, adding `stratum_size` and `sample_weight` columns.

    Selects the rows with the lowest hash of `id_col`, which must be unique. Spark applies the row
    number limit in each task before the shuffle, so a large stratum is never shuffled in full.
    """
    hash_window = Window.partitionBy(*strata).orderBy(
        F.xxhash64(F.lit(seed), id_col), id_col
    )
    sampled_df = df.withColumn("_draw", F.row_number().over(hash_window)).filter(
        F.col("_draw") <= size
    )
    sizes_df = df.groupBy(*strata).agg(F.count("*").alias("stratum_size"))
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(size))
    return null_safe_join(sampled_df.drop("_draw"), sizes_df, strata).withColumn(
        "sample_weight", weight
    )
