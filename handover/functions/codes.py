"""Expressions for normalising error code arrays and formatting error labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from handover.model import ERROR_CODE_COLUMNS, UNKNOWN_ERROR

LABEL_SEPARATOR = ", "


def code_set(codes: Column) -> Column:
    """Return an array's distinct non-null codes in ascending order. A null array stays null.

    `array_except` removes nulls and duplicates in one pass and, unlike `array_compact`, supports
    whole-stage codegen. Most arrays are empty and skip this step.
    """
    distinct_codes = F.sort_array(
        F.array_except(codes, F.expr("array(CAST(NULL AS BIGINT))"))
    )
    return F.when(F.array_size(codes) > 0, distinct_codes).otherwise(codes)


def all_codes() -> Column:
    """Return the `code_set` of a transfer's three error code arrays, treating null as empty."""
    empty_array = F.expr("CAST(array() AS ARRAY<BIGINT>)")
    return code_set(
        F.concat(*(F.coalesce(codes, empty_array) for codes in ERROR_CODE_COLUMNS))
    )


def description_or_unknown(description: Column) -> Column:
    """Return a code's description, or `UNKNOWN_ERROR` if it is null."""
    return F.coalesce(description, F.lit(UNKNOWN_ERROR))


def code_label(code: Column, description: Column) -> Column:
    """Format a code and its description as a label, such as `25 - Timeout`."""
    return F.concat(
        code.cast("string"), F.lit(" - "), description_or_unknown(description)
    )
