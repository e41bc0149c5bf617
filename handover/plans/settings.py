"""Report run settings and the metadata stored with each report."""

from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from typing import NamedTuple

from handover.functions.paths import report_key
from handover.plans.windows import InvalidSettingsError, ReportWindow

# Upper bound for cutoff_days, number_of_days and number_of_months.
MAX_LENGTH = 999

# Maps each stored metadata key to its column name when read back.
METADATA_COLUMNS = {
    "reports-generator-version": "version",
    "report-name": "report_name",
    "config-start-datetime": "config_start_datetime",
    "config-end-datetime": "config_end_datetime",
    "config-number-of-months": "config_number_of_months",
    "config-number-of-days": "config_number_of_days",
    "config-cutoff-days": "config_cutoff_days",
    "reporting-window-start-datetime": "reporting_window_start_datetime",
    "reporting-window-end-datetime": "reporting_window_end_datetime",
    "total-transfers": "total_transfers",
    "total-technical-failures": "total_technical_failures",
    "technical-failures-percentage": "technical_failures_percentage",
    "send-email-notification": "send_email_notification",
}


class RunMetrics(NamedTuple):
    """Metrics over all rows in a window, regardless of report. The percentage is None if empty."""

    total_transfers: int = 0
    total_technical_failures: int = 0
    technical_failures_percentage: float | None = None


@dataclass(frozen=True, kw_only=True)
class RunSettings:
    """Input and output paths and the reporting window of a run, validated on construction.

    The window is the custom range if a start is set, otherwise trailing days, otherwise trailing
    months. A length of 0 is treated as unset, and an end without a start is ignored. The alert and
    email flags have no effect here: they are passed through the log and metadata to downstream
    alerting and email services.
    """

    input_root: str
    output_root: str
    build_tag: str
    cutoff_days: int
    start_datetime: datetime | None = None
    end_datetime: datetime | None = None
    number_of_days: int | None = None
    number_of_months: int | None = None
    run_date: date = field(default_factory=lambda: datetime.now(UTC).date())
    alert_enabled: bool = False
    send_email_notification: bool = True
    window: ReportWindow = field(init=False)

    def __post_init__(self) -> None:
        for name in ("input_root", "output_root", "build_tag", "cutoff_days"):
            value = getattr(self, name)
            if value is None or (value == "" and name.endswith("_root")):
                raise InvalidSettingsError(f"{name} is required")
        for name in ("cutoff_days", "number_of_days", "number_of_months"):
            value = getattr(self, name)
            if value is not None and not (
                isinstance(value, int) and 0 <= value <= MAX_LENGTH
            ):
                raise InvalidSettingsError(
                    f"{name} must be from 0 to {MAX_LENGTH}, not {value!r}"
                )
        object.__setattr__(self, "window", self._choose_window())

    def report_key(self, report_name: str) -> str:
        """Return the report's output key, relative to `output_root`."""
        window = self.window
        return report_key(
            report_name,
            window.label,
            window.start_date,
            window.end_date,
            self.cutoff_days,
        )

    def metadata(self, report_name: str, metrics: RunMetrics) -> dict[str, str | None]:
        """Return the report metadata as strings. Unset settings are serialized as "None"."""
        values = {
            "version": self.build_tag,
            "report_name": report_name,
            "config_start_datetime": self.start_datetime,
            "config_end_datetime": self.end_datetime,
            "config_number_of_months": self.number_of_months,
            "config_number_of_days": self.number_of_days,
            "config_cutoff_days": self.cutoff_days,
            "reporting_window_start_datetime": self.window.start,
            "reporting_window_end_datetime": self.window.end,
            "send_email_notification": self.send_email_notification,
        }
        serialized: dict[str, str | None] = {
            name: value.isoformat() if isinstance(value, datetime) else str(value)
            for name, value in values.items()
        }
        for name, metric in metrics._asdict().items():
            serialized[name] = None if metric is None else str(metric)
        return {key: serialized[name] for key, name in METADATA_COLUMNS.items()}

    def _choose_window(self) -> ReportWindow:
        if self.start_datetime:
            if not self.end_datetime:
                raise InvalidSettingsError("start_datetime needs an end_datetime")
            return ReportWindow(self.start_datetime, self.end_datetime)
        if self.number_of_days:
            return ReportWindow.trailing_days(
                self.run_date, self.number_of_days, self.cutoff_days
            )
        if self.number_of_months:
            return ReportWindow.trailing_months(self.run_date, self.number_of_months)
        raise InvalidSettingsError("no window: set a start and an end, days or months")
