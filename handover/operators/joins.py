"""Null-safe join and upsert helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join in which null keys match, as they do in `groupBy`.

    Also useful for joining rows back to their own aggregate. A plain join would reuse the
    aggregate's partitioning, which prevents adaptive query execution from splitting a skewed key.
    This join does not have that limitation.
    """
    right_key_names = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.equal_null(key, right_key) for key, right_key in right_key_names.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_key_names), join_conditions, how
    ).drop(*right_key_names.values())


def upsert_groups(
    existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `updates_df` into `existing_df`, replacing all existing rows for each updated key."""
    return null_safe_join(
        existing_df, updates_df.select(*keys), keys, "left_anti"
    ).unionByName(updates_df)
