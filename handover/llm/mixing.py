"""Mix data sources to target weights using Poisson resampling.

A source's sampling rate is its target output size divided by its input size. Each document's copy
count is drawn from a Poisson distribution with that mean, so the same rule handles downsampling
and upsampling, and documents never need to be ranked within their source.
"""

from collections.abc import Mapping
from math import isfinite

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from handover.llm.frames import (
    skew_safe_left_join,
    null_to_empty,
    get_shuffle_partitions,
    unique_column_name,
)
from handover.storage.scratch import materialize

_RANDOM_BITS = 52


def compute_sampling_rates(
    documents_df: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the `size` in bytes, target `weight` and sampling `rate` of each `source`.

    Weights are fractions of the output bytes, which total `epochs` times the input bytes. They are
    normalised to sum to 1 over the sources that have text; sources missing from `weights` get 0.
    Without `weights`, a source is weighted by its size to the power 1 / `temperature`, so 1
    preserves the input mix and higher values flatten it.

    Each document counts one extra byte for its end-of-document marker, so that repeating empty
    documents still has a cost. A source without any text has size and rate 0.
    """
    numeric_args = epochs, *(weights or {}).values()
    if temperature <= 0 or not all(
        isfinite(value) and value >= 0 for value in numeric_args
    ):
        raise ValueError(
            "temperature must be positive, and weights and epochs not negative"
        )
    size = F.col("size")
    raw_weight = (
        F.pow(size, 1 / temperature) if weights is None else _source_weight(weights)
    )
    text_bytes = F.sum(F.octet_length(null_to_empty("text")))
    bytes_with_markers = F.when(text_bytes > 0, text_bytes + F.count("*")).otherwise(0)
    sizes_df = documents_df.groupBy("source").agg(bytes_with_markers.alias("size"))
    sizes_df = materialize(
        sizes_df.withColumn("weight", F.when(size > 0, raw_weight).otherwise(0.0))
    )
    total_size, total_weight = sizes_df.agg(F.sum("size"), F.sum("weight")).first()
    weight = F.col("weight") / (total_weight or 1.0)
    rate = F.zeroifnull(F.try_divide(weight * float(epochs * (total_size or 0)), size))
    return sizes_df.select("source", "size", weight.alias("weight"), rate.alias("rate"))


def mix_sources(
    documents_df: DataFrame, rates_df: DataFrame, seed: int = 0
) -> DataFrame:
    """Poisson-resample each document at its source's `rate`, then shuffle the result globally.

    Rows keep their columns and gain a zero-based `copy` index and a `shuffle_key`, which orders the
    partitions and the rows within them. Random draws are hashes of `seed` and `doc_id`, so task
    retries are deterministic and rows with the same id get the same draw. Rows with a null id are
    hashed by `text`. A null source is treated like any other, and sources without a rate are
    dropped. Text is never modified, and empty documents are sampled like the rest of their source.
    Existing `copy` and `shuffle_key` columns are overwritten. Empty input produces no rows.
    """
    identity_cols = F.col("doc_id"), F.when(F.isnull("doc_id"), F.col("text"))
    documents_df = documents_df.drop("copy", "shuffle_key")
    rate_col = unique_column_name(documents_df, "rate")
    copies_col = unique_column_name(documents_df, "copies")
    rates_df = rates_df.select("source", F.col("rate").alias(rate_col))
    with_rate_df = skew_safe_left_join(documents_df, rates_df, "source", "doc_id")
    uniform_draw = (_random_bits(seed, *identity_cols) + 0.5) / 2**_RANDOM_BITS
    with_copies_df = with_rate_df.withColumn(
        copies_col, poisson_quantile(uniform_draw, F.zeroifnull(rate_col))
    )
    copy_indices = F.slice(F.sequence(F.lit(0), copies_col), 1, F.col(copies_col))
    resampled_df = with_copies_df.withColumn("copy", F.explode(copy_indices)).drop(
        rate_col, copies_col
    )
    return _sort_by_shuffle_key(
        resampled_df.withColumn(
            "shuffle_key", _random_bits(seed, *identity_cols, "copy")
        )
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the Poisson inverse CDF: the smallest k with P(X <= k) >= `probability`.

    The PMF is computed in log space, since exp(-mean) underflows for means of 746 and above. The
    truncated tail mass is below double precision.
    """

    def accumulate_cdf(state: Column, k: Column) -> Column:
        cdf = state.total + F.exp(state.log_mass)
        is_below_target = (cdf < probability).cast("int")
        return _poisson_state(
            state.log_mass + F.log(mean / k), cdf, state.k + is_below_target
        )

    steps = F.sequence(F.lit(1), F.ceil(mean + 10 * F.sqrt(mean) + 10).cast("int"))
    final_state = F.aggregate(
        steps,
        _poisson_state(-mean.cast("double"), F.lit(0.0), F.lit(0)),
        accumulate_cdf,
    )
    return F.when(mean > 0, final_state.k).otherwise(0)


def _poisson_state(log_mass: Column, total: Column, k: Column) -> Column:
    return F.struct(log_mass.alias("log_mass"), total.alias("total"), k.alias("k"))


def _source_weight(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = F.create_map(
        *(F.lit(part) for entry in named_weights.items() for part in entry)
    )
    matched_weight = F.try_element_at(
        weight_map.cast("map<string, double>"), F.col("source")
    )
    return F.zeroifnull(
        F.when(F.isnull("source"), F.lit(weights.get(None))).otherwise(matched_weight)
    )


def _random_bits(seed: int, *columns: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 64 - _RANDOM_BITS)


def _sort_by_shuffle_key(df: DataFrame) -> DataFrame:
    """Sort globally, skipping the range partitioner's sampling pass since the keys are uniform."""
    num_partitions = get_shuffle_partitions(df)
    partition_id = F.expr(
        f"int(shuffle_key div {-(-(2**_RANDOM_BITS) // num_partitions)})"
    )
    return df.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )
