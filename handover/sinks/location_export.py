"""A CSV for each location of the records that its practices integrated late or not at all."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from handover.functions.outcomes import missed_target
from handover.model import SOURCE_ORDER_COLUMNS
from handover.operators.rows import received, select_and_rename
from handover.sinks.csv_files import read_csv, write_csv_per_group
from handover.storage.folder import Folder
from handover.storage.scratch import materialize

EXPORT_NAME = "late_integrations"

_MAX_FOLDER_CODE_LENGTH = 60
_COLUMN_HEADERS = {
    "source_row": "source_row",
    "requesting_practice_sicbl_ods_code": "location_code",
    "requesting_practice_ods_code": "practice_code",
    "requesting_practice_name": "practice_name",
    "requesting_practice_asid": "requesting_practice_asid",
    "sending_supplier": "sending_supplier",
    "conversation_id": "conversation_id",
    "date_requested": "date_requested",
    "failure_reason": "failure_reason",
    "sla_duration": "sla_duration",
}


def export_late_integrations(transfers: DataFrame, root: str) -> DataFrame:
    """Write `<root>/late_integrations/location=<code>/` in source order and read the export back.

    Large partitions are split into numbered part files. A rerun overwrites the whole export,
    removing the partitions of locations that no longer have matching records.
    """
    spark = transfers.sparkSession
    late_df = received(transfers).filter(missed_target())
    export_df = materialize(
        late_df.select(_location_partition_value(), "file_date", *_COLUMN_HEADERS)
    )
    folder = Folder(spark, root)
    with folder.staging() as staging_dir:
        staged_key = f"{staging_dir}/{EXPORT_NAME}"
        empty_groups_df = export_df.select("location").limit(0)
        write_csv_per_group(
            export_df,
            folder.uri(staged_key),
            _COLUMN_HEADERS,
            SOURCE_ORDER_COLUMNS,
            empty_groups_df,
        )
        folder.install({EXPORT_NAME: staged_key})
    return read_csv(
        spark,
        [folder.uri(EXPORT_NAME)],
        select_and_rename(export_df, _COLUMN_HEADERS).schema,
    )


def _location_partition_value() -> Column:
    """Build a path-safe partition value: `code-<code>`, or `none` if the code is null."""
    encoded = F.url_encode("requesting_practice_sicbl_ods_code")
    safe_code = F.when(
        F.length(encoded) > _MAX_FOLDER_CODE_LENGTH, F.sha2(encoded, 256)
    ).otherwise(encoded)
    return F.coalesce(F.concat(F.lit("code-"), safe_code), F.lit("none")).alias(
        "location"
    )
