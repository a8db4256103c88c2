"""Calendar-month arithmetic. A month is represented by the date of its first day."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def format_month(month: Column | str) -> Column:
    """Format a month as `yyyy-MM`."""
    return F.date_format(month, "yyyy-MM")


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Count the calendar months between two dates or timestamps, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def shift_month(day: date, months: int) -> date:
    """Add `months` to a date and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def _date_literal(day: date | None) -> Column:
    return F.lit(day and day.isoformat()).cast("date")


@dataclass(frozen=True)
class MonthSpan:
    """An inclusive range of months from `first` to `last`. The span is empty for a history with no dates."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def covering(cls, dates: Iterable[date | None]) -> "MonthSpan":
        """Return the shortest span that contains all the given dates."""
        months = [shift_month(day, 0) for day in dates if day is not None]
        return cls(min(months, default=None), max(months, default=None))

    def __len__(self) -> int:
        if self.first is None:
            return 0
        return (
            (self.last.year - self.first.year) * 12
            + self.last.month
            - self.first.month
            + 1
        )

    def months(self) -> list[date]:
        """Return all months in the span in chronological order."""
        return [shift_month(self.first, offset) for offset in range(len(self))]

    def extended(self, months: int) -> "MonthSpan":
        """Return the span with its end extended by `months`. An empty span stays empty."""
        return MonthSpan(self.first, shift_month(self.last, months)) if self else self

    def from_first(self, offset: Column | int = 0) -> Column:
        """Return `first` plus `offset` months as a column, or null if the span is empty."""
        return F.add_months(_date_literal(self.first), offset)

    def from_last(self, offset: Column | int = 0) -> Column:
        """Return `last` plus `offset` months (may be negative) as a column, or null if the span is empty."""
        return F.add_months(_date_literal(self.last), offset)
