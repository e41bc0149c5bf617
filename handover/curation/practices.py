"""Current and historical practice attributes derived from transfers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from handover.functions.clock import month_start
from handover.functions.literals import array_literal
from handover.functions.positions import source_position
from handover.model import (
    REQUESTER_ODS_CODE,
    REQUESTER_SICBL_CODE,
    REQUESTER_NAME,
    SOURCE_ORDER_COLUMNS,
)
from handover.operators.aggregates import get_latest_per_key, sum_columns
from handover.operators.rows import unpivot_sides
from handover.storage.scratch import materialize
from handover.storage.table_store import TableStore

_ATTRIBUTE_COLUMNS = {
    "practice_name": "practice_name",
    "practice_asid": "asid",
    "supplier": "supplier_name",
    "practice_sicbl_ods_code": "location_code",
    "practice_sicbl_name": "location_name",
}
_TABLE = "practices"
_MERGED_DAYS_TABLE = "merged_days"


class PracticeDirectory:
    """A table with one row per practice, holding the latest non-null value of each attribute.

    Each value is stored with its source position, so merging entries is commutative and
    associative, and a null never overwrites a known value.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._store = TableStore(spark, root)

    def merge(self, transfers: DataFrame) -> None:
        """Upsert complete daily files in one load per month, skipping days already merged.

        Partial months are allowed. The input is scanned once, however many months it covers.
        """
        merged_days = self._store.notes.get(_MERGED_DAYS_TABLE, [])
        is_new = ~F.array_contains(
            array_literal(merged_days, "date"), F.col("file_date")
        )
        monthly_entries = materialize(_entries(transfers.filter(is_new)))
        day_masks_by_month = (
            monthly_entries.groupBy("month_start").agg(F.bit_or("days")).collect()
        )
        if not day_masks_by_month and not merged_days:
            # Write an empty directory so that reads succeed even when there are no transfers.
            day_masks_by_month = [(date.min, 0)]
        for month, day_mask in sorted(day_masks_by_month):
            entries = monthly_entries.filter(F.col("month_start") == month.isoformat())
            entries = entries.drop("month_start", "days")
            with self._store.load() as load:
                merged_days += [
                    str(month.replace(day=day))
                    for day in range(32)
                    if day_mask >> day & 1
                ]
                load.notes[_MERGED_DAYS_TABLE] = merged_days
                load.replace(
                    _TABLE,
                    _merge_entries(load.read(_TABLE, entries).unionByName(entries)),
                )

    def read(self) -> DataFrame:
        """Return the directory as of the last committed load."""
        values = {name: F.col(name)["value"] for name in _ATTRIBUTE_COLUMNS.values()}
        return self._store.read(_TABLE).withColumns(values)


def attribute_history(transfers: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each requesting practice's name and location.

    The last row of a day determines that day's state, so the window functions process at most
    one row per practice and day.
    """
    tracked_columns = ["practice_name", "location_code"]
    complete_rows = transfers.select(
        REQUESTER_ODS_CODE, REQUESTER_NAME, REQUESTER_SICBL_CODE, *SOURCE_ORDER_COLUMNS
    ).dropna()
    variants = (
        complete_rows.toDF("practice_code", *tracked_columns, *SOURCE_ORDER_COLUMNS)
        .groupBy("practice_code", "file_date", *tracked_columns)
        .agg(F.max("source_row").alias("source_row"))
    )
    daily_states = get_latest_per_key(
        variants, ["practice_code", "file_date"], ["source_row"]
    )

    practice_window = Window.partitionBy("practice_code").orderBy("file_date")
    has_changed = ~F.equal_null(
        F.struct(*tracked_columns),
        F.lag(F.struct(*tracked_columns)).over(practice_window),
    )
    versions = (
        daily_states.withColumn("changed", has_changed)
        .withColumn(
            "version_no", F.count_if("changed").over(practice_window).cast("int")
        )
        .groupBy("practice_code", "version_no", *tracked_columns)
        .agg(F.min("file_date").alias("file_date"), F.count("*").alias("days_seen"))
    )
    return versions.select(
        "practice_code",
        "version_no",
        *tracked_columns,
        F.col("file_date").alias("valid_from"),
        F.lead("file_date").over(practice_window).alias("valid_to"),
        "days_seen",
    )


def _entries(transfers: DataFrame) -> DataFrame:
    """Build one directory entry per practice, month and combination of attribute values.

    `days` is a bitmask in which bit n is set if the entry has rows from day n of the month.
    """
    attributes = list(_ATTRIBUTE_COLUMNS.values())
    is_requesting = F.col("side") == "requesting"
    # Break ties within a row by ordering the requesting side after the sending side.
    position = source_position() * 2 + is_requesting.cast("int")
    variants = (
        unpivot_sides(
            transfers,
            {"practice_ods_code": "practice_code", **_ATTRIBUTE_COLUMNS},
            *SOURCE_ORDER_COLUMNS,
        )
        .filter(F.isnotnull("practice_code"))
        .groupBy(month_start(), "practice_code", *attributes)
        .agg(
            F.max(position).alias("position"),
            F.expr("bit_or(1L << day(file_date))").alias("days"),
            F.min("file_date").alias("first_seen"),
            F.max("file_date").alias("last_seen"),
            F.count_if(is_requesting).alias("times_requesting"),
            F.count_if(~is_requesting).alias("times_sending"),
        )
    )
    versioned_values = {
        name: F.when(
            F.isnotnull(name), F.struct("position", F.col(name).alias("value"))
        )
        for name in attributes
    }
    return variants.withColumns(versioned_values).drop("position")


def _merge_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("practice_code").agg(
        *(F.max(name).alias(name) for name in _ATTRIBUTE_COLUMNS.values()),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *sum_columns("times_requesting", "times_sending"),
    )
