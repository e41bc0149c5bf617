"""Global ranking and as-of joins that avoid sending a whole table or key to a single task.

Rows are range-partitioned on the full sort order into partitions of roughly equal size, so a
skewed key with a third of the rows is spread over a third of the partitions. Window functions run
within each partition (`_slice`), and one summary row per partition propagates the result across
partition boundaries.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from handover.functions.literals import array_literal
from handover.storage.scratch import materialize


class Descending(NamedTuple):
    """A sort key in descending order."""

    column: str


SortOrder = Sequence[str | Descending]


def sort_columns(order: SortOrder) -> list[Column]:
    """Build sort expressions. Strings sort by code point, and null is the smallest value."""
    return [
        F.desc(key.column) if isinstance(key, Descending) else F.asc(key)
        for key in order
    ]


def with_global_rank(
    df: DataFrame, order: SortOrder, output_col: str = "sort_rank"
) -> DataFrame:
    """Add each row's global rank: 1 plus the number of rows that sort strictly before it."""
    sort_exprs = sort_columns(order)
    local_rank = F.rank().over(Window.partitionBy("_slice").orderBy(*sort_exprs))
    partitioned_df = _with_partition_id(df.repartitionByRange(*sort_exprs))
    ranked_df = materialize(partitioned_df.withColumn(output_col, local_rank))
    partition_offset = _lookup_by_partition(
        list(accumulate(_count_per_partition(ranked_df, "*"), initial=0))
    )
    return ranked_df.withColumn(output_col, partition_offset + F.col(output_col)).drop(
        "_slice"
    )


def asof_join(
    probes: DataFrame, candidates: DataFrame, on: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Join each probe row to its nearest candidates, added as the structs `earlier` and `later`.

    Candidates must match the probe on the join keys in `on`; null keys never match. `earlier` is
    the last candidate at or before the probe in `order`, and `later` is the first strictly after
    it. Either is null if there is no match. `order` should be unique among a key's candidates.

    Probes with a null in `on` or `order`, and candidates with no matching probe key, skip the sort.
    """
    probes = materialize(probes)
    is_matchable = reduce(and_, map(F.isnotnull, [*on, *order]))
    partition_window = Window.partitionBy("_slice").orderBy(
        *sort_columns([*on, *order, "_is_probe"])
    )
    windowed_df = (
        range_copartition(probes.filter(is_matchable), candidates, on, order)
        .withColumn(
            "_candidate", F.when(~F.col("_is_probe"), F.struct(*candidates.columns))
        )
        .withColumn(
            "earlier", F.expr("lag(_candidate) IGNORE NULLS").over(partition_window)
        )
        .withColumn(
            "later", F.expr("lead(_candidate) IGNORE NULLS").over(partition_window)
        )
    )
    # From here on, only the probes and each partition's first and last candidates are needed.
    pruned_df = materialize(
        windowed_df.filter("_is_probe OR earlier IS NULL OR later IS NULL")
    )
    candidate_counts = _count_per_partition(pruned_df, "_candidate")
    partition_ids = range(len(candidate_counts))
    last_candidates = pruned_df.filter("NOT _is_probe AND later IS NULL")
    first_candidates = pruned_df.filter("NOT _is_probe AND earlier IS NULL")

    def nullify_key_mismatch(side: str) -> Column:
        keys_match = reduce(and_, (F.col(side)[key] == F.col(key) for key in on))
        return F.when(keys_match, F.col(side)).alias(side)

    return (
        pruned_df.filter("_is_probe")
        .transform(
            _fill_from_neighbour_partitions,
            "earlier",
            last_candidates,
            _find_preceding_nonempty_partitions(candidate_counts, partition_ids),
        )
        .transform(
            _fill_from_neighbour_partitions,
            "later",
            first_candidates,
            _find_preceding_nonempty_partitions(candidate_counts, partition_ids[::-1]),
        )
        .select(
            *probes.columns,
            nullify_key_mismatch("earlier"),
            nullify_key_mismatch("later")
        )
        .unionByName(probes.filter(~is_matchable), allowMissingColumns=True)
    )


def range_copartition(
    probes: DataFrame, candidates: DataFrame, on: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Union the probes with their keys' candidates and range-partition them, one task per `_slice`.

    Probes that tie in the sort order are salted with a hash of their other columns.
    """
    matching_candidates = candidates.join(
        materialize(probes.select(*on).distinct()), list(on), "left_semi"
    )
    combined_df = probes.withColumn("_is_probe", F.lit(True)).unionByName(
        matching_candidates.withColumn("_is_probe", F.lit(False)),
        allowMissingColumns=True,
    )
    # Pin the partitioning. Otherwise Spark would coalesce the highly compressed partitions of a
    # skewed key, and a window over `_slice` would hash several more into the same task.
    num_partitions = int(
        combined_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned_df = combined_df.repartitionByRange(
        num_partitions, *on, *order, "_is_probe", F.xxhash64(*probes.columns)
    )
    return _with_partition_id(partitioned_df).repartitionById(num_partitions, "_slice")


def _with_partition_id(df: DataFrame) -> DataFrame:
    """Add the partition ID as `_slice`. Range bounds are sampled, so materialize before reuse."""
    return df.withColumn("_slice", F.spark_partition_id())


def _count_per_partition(df: DataFrame, column: str) -> list[int]:
    """Collect one count per partition. The result is bounded by the shuffle partition count."""
    counts = dict(df.groupBy("_slice").agg(F.count(column)).collect())
    return [
        counts.get(partition_id, 0)
        for partition_id in range(max(counts, default=-1) + 1)
    ]


def _find_preceding_nonempty_partitions(
    counts: Sequence[int], scan_order: Sequence[int]
) -> list[int | None]:
    """For each partition, return the nearest non-empty one before it in `scan_order`, or None."""
    preceding_ids: list[int | None] = [None] * len(counts)
    last_nonempty_id = None
    for partition_id in scan_order:
        preceding_ids[partition_id] = last_nonempty_id
        if counts[partition_id]:
            last_nonempty_id = partition_id
    return preceding_ids


def _fill_from_neighbour_partitions(
    probes: DataFrame,
    side: str,
    one_per_slice: DataFrame,
    lenders: Sequence[int | None],
) -> DataFrame:
    """Fill nulls in the `side` column with the boundary candidate of a neighbouring partition.

    `one_per_slice` holds each partition's boundary candidate, and `lenders` maps each partition ID
    to the partition to fill from.
    """
    boundary_candidates = F.broadcast(
        one_per_slice.select("_slice", "_candidate").toDF("_lender", "_offer")
    )
    joined_df = probes.join(
        boundary_candidates, _lookup_by_partition(lenders) == F.col("_lender"), "left"
    )
    return joined_df.withColumn(side, F.coalesce(side, "_offer")).drop(
        "_lender", "_offer"
    )


def _lookup_by_partition(values: Sequence[int | None]) -> Column:
    return F.get(array_literal(values, "bigint"), F.col("_slice"))
