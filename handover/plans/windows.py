"""Reporting date ranges. A window selects daily files and does not filter individual rows."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta


class InvalidSettingsError(ValueError):
    """Raised when run settings are missing, out of range or inconsistent."""


@dataclass(frozen=True)
class ReportWindow:
    """A range of whole days from `start` (inclusive) to `end` (exclusive), both at midnight.

    Bounds use wall-clock time; any UTC offset is only passed through to the run metadata.
    """

    start: datetime
    end: datetime
    label: str = "custom"

    def __post_init__(self) -> None:
        for bound in (self.start, self.end):
            if bound.time() != time.min:
                raise InvalidSettingsError(
                    f"window bound {bound.isoformat()} is not at midnight"
                )
        if self.start_date > self.end_date:
            raise InvalidSettingsError(
                f"window starts on {self.start_date}, after its end"
            )

    @classmethod
    def between(cls, start: date, end: date, label: str = "custom") -> "ReportWindow":
        """Create a window from midnight UTC on `start` to midnight UTC on `end`."""
        return cls(
            *(datetime.combine(day, time.min, UTC) for day in (start, end)), label
        )

    @classmethod
    def trailing_days(
        cls, run_date: date, days: int, cutoff_days: int
    ) -> "ReportWindow":
        """Create a window of `days` days, ending `cutoff_days` ago so outcomes can mature."""
        end = run_date - timedelta(days=cutoff_days)
        return cls.between(end - timedelta(days=days), end, f"{days}-days")

    @classmethod
    def trailing_months(cls, run_date: date, months: int) -> "ReportWindow":
        """Create a window of full calendar months before the run month. No cutoff is applied."""
        year, month_index = divmod(run_date.year * 12 + run_date.month - 1 - months, 12)
        start = date(year, month_index + 1, 1)
        return cls.between(start, run_date.replace(day=1), f"{months}-months")

    @property
    def start_date(self) -> date:
        """The start date (inclusive)."""
        return self.start.date()

    @property
    def end_date(self) -> date:
        """The end date (exclusive)."""
        return self.end.date()

    @property
    def dates(self) -> list[date]:
        """All dates in the window in ascending order. Empty if the bounds are equal."""
        ordinals = range(self.start_date.toordinal(), self.end_date.toordinal())
        return [date.fromordinal(ordinal) for ordinal in ordinals]
