"""Date and time arithmetic on wall-clock timestamps, independent of the session time zone.

`date_format`, `date_trunc` and `timestampdiff` first convert to the session time zone, which
shifts timestamps that fall in a daylight saving gap. These helpers avoid that conversion.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY


def day_of(timestamp: str) -> Column:
    """Return the date part of a timestamp, without time zone conversion."""
    return F.col(timestamp).cast("date")


def week_start(day: Column | str = "file_date") -> Column:
    """Return the Monday on or before a date, aliased as `week_start`."""
    return F.trunc(day, "week").alias("week_start")


def month_start(day: Column | str = "file_date") -> Column:
    """Return the first day of a date's month, aliased as `month_start`."""
    return F.trunc(day, "month").alias("month_start")


def epoch_hour(timestamp: str = "date_requested") -> Column:
    """Return whole hours since the epoch as `hour`, a cheap key to group, shift and enumerate."""
    return (F.unix_date(day_of(timestamp)) * HOURS_PER_DAY + F.hour(timestamp)).alias(
        "hour"
    )


def epoch_hour_at_midnight(day: date) -> int:
    """Return the `epoch_hour` at the start of a day."""
    return (day - date(1970, 1, 1)).days * HOURS_PER_DAY


def hour_start(hour: Column | str) -> Column:
    """Convert an `epoch_hour` to the timestamp at the start of that hour."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.make_dt_interval(
        F.lit(0), hour
    )


def hour_label(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour and format it like `2024-01-05 18:00`."""
    return F.concat(F.substring_index(timestamp.cast("string"), ":", 1), F.lit(":00"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def is_midnight(timestamp: Column) -> Column:
    """Check whether a timestamp is exactly midnight."""
    return timestamp == timestamp.cast("date").cast("timestamp_ntz")
