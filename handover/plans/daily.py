"""Backfill the hourly report for each day in a date range, and reprocess redelivered days.

Each batch of days shares one scan and one write. Only the final moves from staging run per day.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from handover.functions.literals import array_literal
from handover.functions.paths import extract_report_start_date
from handover.model import SETTLED_CUTOFF_DAYS
from handover.operators import deliveries
from handover.operators.aggregates import count_by_hour, compute_failure_metrics
from handover.plans.job import summarize
from handover.plans.reports import HOURLY_VOLUMES
from handover.plans.settings import RunMetrics, RunSettings
from handover.sinks.csv_files import write_csv_per_group
from handover.sinks.report_store import Metadata, ReportStore
from handover.sources.daily_files import DailyFiles
from handover.storage.folder import concurrently

DAYS_PER_BATCH = 128

# Extra metadata key set on reports that were built from a redelivered file.
_DELIVERED_AT_KEY = "delivered-at"


class DailyReports:
    """Publishes and reads the per-day hourly reports for one dataset."""

    def __init__(
        self,
        spark: SparkSession,
        input_root: str,
        output_root: str,
        build_tag: str,
        cutoff_days: int = SETTLED_CUTOFF_DAYS,
    ):
        self.files = DailyFiles(spark, input_root)
        self.store = ReportStore(spark, output_root)
        self._build_tag = build_tag
        self._cutoff_days = cutoff_days

    def key(self, day: date) -> str:
        """Return the storage key of the report for `day`."""
        return self._settings(day).report_key(HOURLY_VOLUMES.name)

    def backfill(
        self, days: Sequence[date], days_per_step: int = DAYS_PER_BATCH
    ) -> list[date]:
        """Publish reports for the days that are not yet complete, and return those days.

        A day is complete once its metadata exists. An interrupted run loses at most one batch.
        """
        existing_metadata = self._stored_metadata(days)
        pending_days = [day for day in days if day not in existing_metadata]
        for start in range(0, len(pending_days), days_per_step):
            self._publish(
                pending_days[start : start + days_per_step], extra_metadata={}
            )
        return pending_days

    def apply_redeliveries(self, redelivered_df: DataFrame) -> dict[date, bool]:
        """Overwrite the files and reports of redelivered days, and return whether each changed.

        Each report stores its delivery timestamp, so a duplicate or stale delivery is a no-op.
        """
        latest_deliveries = deliveries.get_latest_deliveries(redelivered_df)
        delivered_at: dict[date, datetime] = dict(latest_deliveries.collect())
        stored_delivered_at = {
            day: datetime.fromisoformat(metadata[_DELIVERED_AT_KEY])
            for day, metadata in self._stored_metadata(list(delivered_at)).items()
            if _DELIVERED_AT_KEY in metadata
        }
        updated_days = [
            day
            for day in delivered_at
            if delivered_at[day] > stored_delivered_at.get(day, datetime.min)
        ]
        if updated_days:
            updates_df = deliveries.filter_by_deliveries(
                redelivered_df.filter(F.col("file_date").isin(updated_days)),
                latest_deliveries,
            )
            self.files.write(
                updates_df.withColumn("cutoff_days", F.lit(self._cutoff_days))
            )
            delivery_metadata = {
                day: {_DELIVERED_AT_KEY: delivered_at[day].isoformat()}
                for day in updated_days
            }
            self._publish(updated_days, delivery_metadata)
        return {day: day in updated_days for day in delivered_at}

    def summary(self, days: Sequence[date]) -> DataFrame:
        """Return the published path, record count and stored metrics for each `report_date`."""
        summary_df = summarize(
            self.store, [self.key(day) for day in days], self._schema()
        )
        report_date = extract_report_start_date("report_path").alias("report_date")
        return summary_df.select(report_date, "*").drop("report_name")

    def read(self, days: Sequence[date]) -> DataFrame:
        """Read the published records for `days`, flagging redelivered days as `republished`."""
        keys = [self.key(day) for day in days]
        metadata_df = self.store.read_metadata(
            keys, {_DELIVERED_AT_KEY: "delivered_at"}
        )
        return (
            self.store.read(keys, self._schema())
            .join(metadata_df, "report_path")
            .select(
                extract_report_start_date("report_path").alias("file_date"),
                *HOURLY_VOLUMES.headings,
                F.isnotnull("delivered_at").alias("republished"),
            )
        )

    def _publish(
        self, days: Sequence[date], extra_metadata: Mapping[date, Metadata]
    ) -> None:
        transfers = self.files.scan(self._cutoff_days, days)
        metric_rows = compute_failure_metrics(transfers, "file_date").collect()
        metrics_by_day = {day: RunMetrics(*values) for day, *values in metric_rows}
        folder = self.store.folder
        headings = HOURLY_VOLUMES.headings
        order = HOURLY_VOLUMES.order

        with folder.staging() as staging_dir:
            hourly_counts = count_by_hour(transfers, "file_date")
            date_array = array_literal([day.isoformat() for day in days], "date")
            all_dates_df = self.files.spark.range(1).select(
                F.explode(date_array).alias("file_date")
            )
            staging_uri = folder.uri(f"{staging_dir}/days")
            write_csv_per_group(
                hourly_counts,
                staging_uri,
                headings,
                order,
                all_dates_df,
                in_parts=False,
            )

            def commit_report(day: date) -> None:
                staged_path = f"{staging_dir}/days/file_date={day}"
                metrics = metrics_by_day.get(day, RunMetrics())
                metadata = self._settings(day).metadata(HOURLY_VOLUMES.name, metrics)
                metadata.update(extra_metadata.get(day, {}))
                folder.install(
                    self.store.prepare(
                        self.key(day), staged_path, metadata, in_parts=False
                    )
                )

            concurrently(commit_report, days)

    def _stored_metadata(self, days: Sequence[date]) -> dict[date, Metadata]:
        results = concurrently(self.store.metadata, map(self.key, days))
        return {
            day: metadata
            for day, metadata in zip(days, results, strict=True)
            if metadata
        }

    def _settings(self, day: date) -> RunSettings:
        """Build the settings of the scheduled run that would cover only `day`."""
        return RunSettings(
            input_root=self.files.folder.root,
            output_root=self.store.folder.root,
            build_tag=self._build_tag,
            cutoff_days=self._cutoff_days,
            number_of_days=1,
            run_date=day + timedelta(days=1 + self._cutoff_days),
        )

    def _no_hours(self) -> DataFrame:
        return count_by_hour(self.files.scan(self._cutoff_days, []))

    def _schema(self) -> StructType:
        return self._no_hours().schema
