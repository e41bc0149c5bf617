"""DataFrame utilities shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from handover.operators.joins import null_safe_join
from handover.storage.scratch import checkpoint, materialize

_SALTS_PER_PARTITION = 4
_BYTES_PER_FIELD = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def null_to_empty(column: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def all_columns(df: DataFrame) -> list[Column]:
    """Return all columns of `df`, quoting their names to handle special characters."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def skew_safe_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left join a possibly skewed `df` to `lookup_df`, which must have one row per `key`.

    The join is null-safe. The lookup table is broadcast if its estimated size is within the
    session's threshold. Otherwise `df` is salted with a hash of `salt_by`, and each lookup row is
    replicated once per salt that occurs for its key: many times for a hot key, once for a rare one.
    """
    lookup_df = materialize(lookup_df)
    if _fits_broadcast(lookup_df):
        return null_safe_join(df, F.broadcast(lookup_df), [key], "left")
    salt_col = unique_column_name(df, "salt")
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df)
    salted_df = df.withColumn(salt_col, F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))
    replicated_df = null_safe_join(
        salted_df.select(key, salt_col).distinct(), lookup_df, [key]
    )
    return null_safe_join(salted_df, replicated_df, [key, salt_col], "left").drop(
        salt_col
    )


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, total_rows: int | None = None
) -> DataFrame:
    """Return up to `max_rows` rows with the lowest hash of `key`, ordered by that hash.

    Rows are pre-filtered so that the final merge doesn't receive `max_rows` rows from every task.
    The filter needs `total_rows`, which is counted if not provided.
    """
    fraction = (2 * max_rows + 100) / max(
        df.count() if total_rows is None else total_rows, 1
    )
    return (
        df.filter(hash_fraction(key) < fraction)
        .orderBy(hash_fraction(key), key)
        .limit(max_rows)
    )


def hash_fraction(key: str) -> Column:
    """Hash `key` to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(key), 11) / float(2**53)


def limit_sample_bytes(
    sample_df: DataFrame, key: str, text_col: str, max_bytes: int
) -> DataFrame:
    """Greedily keep whole rows, in key hash order, whose `text_col` fits in `max_bytes` in total.

    The sample must be bounded. It is read twice, so materialize it first.
    """
    bytes_by_hash = (
        sample_df.groupBy(hash_fraction(key))
        .agg(F.sum(F.octet_length(null_to_empty(text_col))))
        .collect()
    )
    excluded_hashes = []
    for key_hash, num_bytes in sorted(bytes_by_hash):
        if num_bytes > max_bytes:
            excluded_hashes.append(key_hash)
        else:
            max_bytes -= num_bytes
    return sample_df.filter(~hash_fraction(key).isin(excluded_hashes))


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory and clean up its upstream shuffle files.

    Spark would otherwise keep those files until the next garbage collection.
    """
    checkpointed_df = checkpoint(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def _fits_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    row_bytes = F.lit(_BYTES_PER_FIELD * (len(df.columns) + 1))
    for column, (_, dtype) in zip(all_columns(df), df.dtypes, strict=True):
        if dtype not in ("boolean", "int", "bigint", "double"):
            row_bytes += F.zeroifnull(F.octet_length(column.cast("string")))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold
