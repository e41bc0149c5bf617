"""CSV exports of the tables in a data directory. Each query reads back and returns its output."""

from pyspark.sql import DataFrame, SparkSession

from handover.model import SOURCE_ORDER_COLUMNS
from handover.operators.rows import flatten
from handover.sinks.location_export import export_late_integrations
from handover.sources.tables import Tables
from handover.storage.scratch import new_scratch_uri


def export_location_csv_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Give each location a CSV of its records that were integrated late or not at all."""
    transfers = Tables(spark, data_dir).transfers
    return export_late_integrations(transfers, root or new_scratch_uri(spark, "export"))
