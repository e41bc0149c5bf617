"""Storage keys for daily files and reports, relative to their root paths.

Each key has two builders that share a template: a plain function for the few paths needed in
one run, and a column expression for DataFrames of requests.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Path layouts written by upstream jobs and read by downstream jobs. The first segment is a version.
_DATASET_KEY_TEMPLATE = "v11/cutoff-%s"
_DAILY_FILE_KEY_TEMPLATE = _DATASET_KEY_TEMPLATE + "/%s/%s-transfers.parquet"
_REPORT_KEY_TEMPLATE = "v5/%s/%s/%s-to-%s-%s--%s-days-cutoff.csv"
_REPORT_KEY_PATTERN = r"(v5/[^/]+/\d+/\d\d/\d\d/[^/]+-days-cutoff\.csv)[^/]*(/[^/]+)?$"


def dataset_key(cutoff_days: int) -> str:
    """Return the key prefix shared by all daily files for a cutoff."""
    return _DATASET_KEY_TEMPLATE % cutoff_days


def daily_file_key(cutoff_days: int, day: date) -> str:
    """Return the key of one day's transfers file for a cutoff."""
    return _DAILY_FILE_KEY_TEMPLATE % (
        cutoff_days,
        day.isoformat().replace("-", "/"),
        day,
    )


def report_key(name: str, label: str, start: date, end: date, cutoff_days: int) -> str:
    """Return the key of a report covering `start` (inclusive) to `end` (exclusive)."""
    date_path = start.isoformat().replace("-", "/")
    last_day = end - timedelta(days=1)
    return _REPORT_KEY_TEMPLATE % (
        label,
        date_path,
        start,
        last_day,
        name.lower(),
        cutoff_days,
    )


def daily_file_key_column(cutoff_days: Column, day: Column) -> Column:
    """Build `daily_file_key` as a column expression."""
    return _format_template(_DAILY_FILE_KEY_TEMPLATE, cutoff_days, _date_path(day), day)


def report_key_column(
    name: Column, label: Column, start: Column, end: Column, cutoff_days: Column
) -> Column:
    """Build `report_key` as a column expression."""
    last_day = F.date_sub(end, 1)
    return _format_template(
        _REPORT_KEY_TEMPLATE,
        label,
        _date_path(start),
        start,
        last_day,
        F.lower(name),
        cutoff_days,
    )


def extract_report_key(uri: Column) -> Column:
    """Extract the report key from the full URI of a report, part file or metadata file."""
    return F.regexp_extract(uri, _REPORT_KEY_PATTERN, 1)


def extract_report_start_date(key: Column | str) -> Column:
    """Extract the start date of the reporting period from a report key."""
    return F.substring_index(F.substring_index(key, "/", -1), "-to-", 1).cast("date")


def _date_path(day: Column) -> Column:
    return F.translate(day.cast("string"), "-", "/")


def _format_template(template: str, *values: Column) -> Column:
    return F.format_string(template, *(value.cast("string") for value in values))
