"""SimHash bit voting (Charikar, 2002) as a single aggregation within whole-stage codegen."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Counts for hash bits k and k + 32 are packed into the two 32-bit lanes of a single sum.
_HALF_BITS = 32
_LANE_LOW_BITS = 1 << _HALF_BITS | 1


def explode_shingles(
    texts: DataFrame, keys: Sequence[str], words: Column, shingle_size: int
) -> DataFrame:
    """Return `keys` with one row per space-joined word `shingle`, keeping duplicates.

    A text with fewer than `shingle_size` words yields a single shingle of all its words, which
    is empty if it has none.
    """
    num_shingles = F.greatest(F.size("words") - shingle_size + 1, F.lit(1))
    word_columns = [f"word_{shift}" for shift in range(shingle_size)]
    shifted_words = [
        F.slice("words", start, num_shingles).alias(name)
        for start, name in enumerate(word_columns, 1)
    ]
    return (
        texts.select(*keys, words.alias("words"))
        .select(*keys, F.inline_outer(F.arrays_zip(*shifted_words)))
        .select(*keys, F.concat_ws(" ", *word_columns).alias("shingle"))
    )


def aggregate_bit_votes(
    terms: DataFrame, keys: Sequence[str], hashes: Mapping[str, Column], weight: Column
) -> DataFrame:
    """Group terms by `keys` and compute a 64-bit SimHash column for each of the named `hashes`.

    Each term votes with its integer `weight` for the bits set in its hash and against the rest.
    An output bit is 1 only with a strict weighted majority, so ties give 0. The weights in a
    group must sum to less than 2^31.
    """
    weighted_hashes = terms.select(
        *keys,
        weight.alias("weight"),
        *(expr.alias(name) for name, expr in hashes.items()),
    )
    bit_sums = [
        F.expr(f"sum((({name} >> {bit}) & {_LANE_LOW_BITS}) * weight) AS {name}_{bit}")
        for name in hashes
        for bit in range(_HALF_BITS)
    ]
    vote_counts = weighted_hashes.groupBy(*keys).agg(
        F.sum("weight").alias("total"), *bit_sums
    )
    return vote_counts.select(
        *keys, *(_majority_bits(name).alias(name) for name in hashes)
    )


def to_hex(bits: Column | str) -> Column:
    """Format a 64-bit value as 16 lowercase hexadecimal digits."""
    return F.format_string("%016x", bits)


def _majority_bits(name: str) -> Column:
    bit_exprs = (
        f"(bigint(2 * (({name}_{bit} >>> {lane_offset}) & {2**_HALF_BITS - 1}) > total) << {lane_offset + bit})"
        for lane_offset in (0, _HALF_BITS)
        for bit in range(_HALF_BITS)
    )
    return F.expr(" | ".join(bit_exprs))
