"""Filters and derived columns. None shuffles, and filters are pushed down to the Parquet scan."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from handover import model
from handover.functions import clock, outcomes


def filter_by_file_date(transfers: DataFrame, start: date, end: date) -> DataFrame:
    """Return the rows with a `file_date` in [`start`, `end`), regardless of request date."""
    file_date = F.col("file_date")
    return transfers.filter((file_date >= start) & (file_date < end))


def failed(transfers: DataFrame) -> DataFrame:
    """Return the technical and unclassified failures."""
    return transfers.filter(outcomes.is_failed())


def filter_technical_failures(transfers: DataFrame) -> DataFrame:
    """Return only the technical failures."""
    return transfers.filter(outcomes.is_technical_failure())


def received(transfers: DataFrame) -> DataFrame:
    """Return the transfers whose record was received, whether or not it was integrated."""
    return transfers.filter(outcomes.is_received())


def filter_valid_durations(transfers: DataFrame) -> DataFrame:
    """Return the received transfers with a non-null, non-negative `sla_duration`."""
    return received(transfers).filter(F.col("sla_duration") >= 0)


def filter_with_conversation_id(transfers: DataFrame) -> DataFrame:
    """Return the rows that have a conversation ID to match on."""
    return transfers.filter(outcomes.has_conversation_id())


def with_hour_label(transfers: DataFrame) -> DataFrame:
    """Add `date_time`, the request hour as a formatted string."""
    return transfers.withColumn("date_time", clock.hour_label(F.col("date_requested")))


def with_status_flags(transfers: DataFrame) -> DataFrame:
    """Add technical and unclassified failure flags. Both are null if the status is null."""
    return transfers.withColumns(
        {
            "is_technical_failure": outcomes.is_technical_failure(),
            "is_unclassified_failure": outcomes.has_status(model.UNCLASSIFIED_FAILURE),
        }
    )


def with_sla_band(transfers: DataFrame) -> DataFrame:
    """Add `sla_band`, the SLA band of the integration time."""
    return transfers.withColumn("sla_band", outcomes.sla_band(F.col("sla_duration")))


def with_indicators(frame: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Add an indicator column per condition: 1 if true, 0 if false or null."""
    return frame.withColumns(
        {
            name: F.when(condition, 1).otherwise(0)
            for name, condition in conditions.items()
        }
    )


def flatten(transfers: DataFrame) -> DataFrame:
    """Serialize error code arrays to JSON like `[30,null,6]`, for sinks without array support."""
    return transfers.withColumns(
        {column: F.to_json(column) for column in model.ERROR_CODE_COLUMNS}
    )


def select_and_rename(frame: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select the columns in `column_mapping`, in order, and rename them to the mapped names."""
    return frame.select(*column_mapping).toDF(*column_mapping.values())


def union_cutoffs(transfers: DataFrame, early_transfers: DataFrame) -> DataFrame:
    """Union the datasets for all cutoffs into one DataFrame with a `cutoff_days` column.

    Duplicates are kept, and the columns must match. Rows for the settled cutoff always come from
    `transfers`.
    """
    settled_df = transfers.withColumn("cutoff_days", F.lit(model.SETTLED_CUTOFF_DAYS))
    return early_transfers.filter(
        F.col("cutoff_days") != model.SETTLED_CUTOFF_DAYS
    ).unionByName(settled_df)


def unpivot_sides(
    transfers: DataFrame, attributes: Mapping[str, str], *id_cols: str
) -> DataFrame:
    """Unpivot each transfer into two rows, with `side` 'requesting' and 'sending', in one scan.

    `attributes` maps column names without the side prefix, like `supplier`, to output names.
    """
    side_structs = [
        F.struct(
            F.lit(side).alias("side"),
            *(
                F.col(f"{side}_{column}").alias(name)
                for column, name in attributes.items()
            ),
        )
        for side in model.SIDES
    ]
    return transfers.select(*id_cols, F.inline(F.array(*side_structs)))


def unpivot_error_stages(transfers: DataFrame, *id_cols: Column | str) -> DataFrame:
    """Unpivot non-empty error code arrays into rows of `stage` (final, sender, ...) and `codes`."""
    stage_names = {
        column: column.removesuffix("_error_codes")
        for column in model.ERROR_CODE_COLUMNS
    }
    unpivoted_df = transfers.withColumnsRenamed(stage_names).unpivot(
        list(id_cols), list(stage_names.values()), "stage", "codes"
    )
    return unpivoted_df.filter(F.array_size("codes") > 0)
