"""Tests for the shared skew-safe join and bounded sampling helpers."""

from pyspark.sql import functions as F

from handover.llm.frames import bounded_sample, skew_safe_left_join, limit_sample_bytes
from tests.comparison import get_physical_plan


def test_salts_hot_key_when_lookup_table_cannot_be_broadcast(
    spark, no_broadcasts, many_partitions
):
    skewed_df = spark.range(8000).selectExpr(
        "id", "IF(id < 7000, NULL, id) AS key", "1 AS salt"
    )
    lookup_df = spark.createDataFrame(
        [(None, "hot"), (7000, "rare")], "key long, name string"
    )
    joined_df = skew_safe_left_join(skewed_df, lookup_df, "key", "id")
    assert joined_df.columns == ["id", "key", "salt", "name"]
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert dict(joined_df.groupBy("name").count().collect()) == {
        "hot": 7000,
        "rare": 1,
        None: 999,
    }
    assert (
        max(
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 2500
    )


def test_samples_are_deterministic_and_respect_size_limits(spark):
    df = spark.range(5000).selectExpr(
        "id", "repeat('x', IF(id % 2 = 0, 10, 1000)) AS text"
    )
    sample_df = bounded_sample(df, "id", 100)
    assert sample_df.count() == 100
    assert sample_df.collect() == bounded_sample(df.repartition(7), "id", 100).collect()
    limited_rows = limit_sample_bytes(sample_df, "id", "text", 205).collect()
    assert [row.text for row in limited_rows] == ["x" * 10] * 20
