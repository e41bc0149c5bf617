"""Percentage expressions that are reproducible across runs and tools."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator * 100` as a double, or null if `denominator` is 0.

    Division must come first: multiplying first changes the last digit for ratios such as 2/3.
    """
    return F.try_divide(numerator, denominator) * 100


def rounded_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Round `percent` to two decimals, half to even, using the double's exact binary value.

    `round` and `bround` use the double's shortest decimal representation instead, so they treat
    values such as 0.025 as ties even though the binary value is not one.
    """
    return F.call_function(
        "format_number", percent(numerator, denominator), F.lit("0.00")
    ).cast("double")
