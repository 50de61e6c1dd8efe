"""The reporting period. Jobs take it as a parameter and never read the system clock."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """An inclusive time range from `start` to `present`. Naive datetimes are treated as UTC."""

    start: datetime
    present: datetime
    recent_days: int = 30

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", as_utc(self.start))
        object.__setattr__(self, "present", as_utc(self.present))

    def recent(self) -> Period:
        """Return the last `recent_days` * 24 hours of the period."""
        cutoff = self.present - timedelta(days=self.recent_days)
        return Period(max(self.start, cutoff), self.present, self.recent_days)

    def whole_months(self) -> Period:
        """Return the period expanded to full calendar months."""
        midnight = {"hour": 0, "minute": 0, "second": 0, "microsecond": 0}
        next_month = (self.present.replace(day=1) + timedelta(days=31)).replace(
            day=1, **midnight
        )
        end = next_month - timedelta(microseconds=1)
        return Period(self.start.replace(day=1, **midnight), end, self.recent_days)

    def contains(self, column: str = "published_at") -> Column:
        """Test whether a timestamp column is in the period. Supports predicate pushdown."""
        return F.col(column).between(F.lit(self.start), F.lit(self.present))

    def months(self) -> list[date]:
        """Return the first day of each calendar month that overlaps the period."""
        first, last = (dt.year * 12 + dt.month - 1 for dt in (self.start, self.present))
        return [
            date(month // 12, month % 12 + 1, 1) for month in range(first, last + 1)
        ]


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC, treating a naive datetime as already in UTC."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


DEFAULT_PERIOD = Period(start=datetime(2024, 9, 1), present=datetime(2025, 1, 15, 12))
