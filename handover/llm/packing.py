"""Best-fit packing of token pieces into training sequences, using bounded memory.

Pieces are hash-partitioned into evenly sized shards, and each shard is packed independently using
online best fit with a fixed number of open bins (Csirik and Johnson, 2001). Each shard is sorted by
descending length, so that short pieces fill the gaps left by long ones.
"""

from collections import defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from handover.llm.frames import all_columns, unique_column_name
from handover.storage.scratch import materialize

_PLACEMENT_FIELDS = [
    StructField("sequence_id", LongType()),
    StructField("offset", LongType()),
]


class OpenBins:
    """Tracks up to `limit` open bins. Bit f of the bitset is set if a bin has f tokens free."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._bitset = 0
        self._bins_by_free: dict[int, list[int]] = defaultdict(list)
        self._open = self._opened = 0

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the fullest bin that fits it, and return the bin id and offset.

        If no bin fits, open a new one, first closing the fullest bin if the limit is reached.
        """
        if fit_mask := self._bitset >> size:
            free = size + _lowest_set_bit(fit_mask)
            bin_id = self._take(free)
        else:
            if self._open == self._limit:
                self._take(_lowest_set_bit(self._bitset))
            free, bin_id = self._capacity, self._opened
            self._opened += 1
        if free > size:
            self._put(bin_id, free - size)
        return bin_id, self._capacity - free

    def _put(self, bin_id: int, free: int) -> None:
        self._bins_by_free[free].append(bin_id)
        self._bitset |= 1 << free
        self._open += 1

    def _take(self, free: int) -> int:
        bins = self._bins_by_free[free]
        if len(bins) == 1:
            self._bitset ^= 1 << free
        self._open -= 1
        return bins.pop()


def pack_best_fit(
    pieces: DataFrame,
    capacity: int = 2048,
    max_open_bins: int = 4096,
    pieces_per_shard: int = 8192,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it. Sequences have no gaps.

    `pieces` must have a `length` column. Other columns are preserved, so drop the token ids first
    if only the layout is needed. Duplicate rows are all placed, and indexed from 0 in `copy`. Ties
    in length are broken by a row hash, so the layout is independent of input partitioning. Existing
    `copy`, `sequence_id` and `offset` columns are overwritten, and empty input gives empty output.
    Raises `ValueError` if a length is null or outside 1 to `capacity`.
    """
    if min(capacity, max_open_bins, pieces_per_shard) < 1:
        raise ValueError("capacity, open_bins and pieces_per_shard must be positive")
    pieces = materialize(_add_copy_index(pieces.drop("copy", "sequence_id", "offset")))
    has_valid_length = F.col("length").between(1, capacity)
    total_count, valid_count = pieces.agg(
        F.count("*"), F.count_if(has_valid_length)
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} piece(s) don't have a length from 1 to {capacity}"
        )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("lot", "ascending")])
        bins = OpenBins(capacity, max_open_bins)
        bin_ids, offsets = np.array(
            [bins.place(size) for size in shard["length"].to_pylist()]
        ).T
        sequence_ids = (shard["shard"][0].as_py() << 32) + bin_ids
        return pa.table(
            {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    row = F.struct(*all_columns(pieces))
    hashed_df = pieces.select(row.alias("row"), "length", F.xxhash64(row).alias("lot"))
    return (
        hashed_df.withColumn(
            "shard", F.pmod("lot", F.lit(max(ceil(total_count / pieces_per_shard), 1)))
        )
        .groupBy("shard")
        .applyInArrow(
            pack_shard, StructType([hashed_df.schema["row"], *_PLACEMENT_FIELDS])
        )
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and the `doc_ids` and `offsets` of its pieces."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed_df.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _add_copy_index(df: DataFrame) -> DataFrame:
    """Add a `copy` index so that duplicate rows are spread across shards and sequences."""
    count_col = unique_column_name(df, "copies")
    counts_df = df.groupBy(*all_columns(df)).agg(F.count("*").alias(count_col))
    copy_indices = F.sequence(F.lit(0), F.col(count_col) - 1)
    return counts_df.withColumn("copy", F.explode(copy_indices)).drop(count_col)


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
