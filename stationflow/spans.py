"""Half-open time ranges used to bound scans and refreshes."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, datetime, timezone

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from stationflow.functions.instants import DAY, HOUR

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
HOURS_PER_DAY = DAY // HOUR


def utc(timestamp: datetime | str) -> datetime:
    """Convert an ISO string or datetime to an aware UTC datetime, treating naive values as UTC."""
    if isinstance(timestamp, str):
        timestamp = datetime.fromisoformat(timestamp)
    if timestamp.tzinfo is None:
        return timestamp.replace(tzinfo=timezone.utc)
    return timestamp.astimezone(timezone.utc)


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def subtract_months(timestamp: datetime, months: int) -> datetime:
    """Subtract ``months``, keeping the time of day and clamping to the last day of the month."""
    year, month = divmod(timestamp.year * 12 + timestamp.month - 1 - months, 12)
    last_day = calendar.monthrange(year, month + 1)[1]
    return timestamp.replace(
        year=year, month=month + 1, day=min(timestamp.day, last_day)
    )


def day_number(day: date | str) -> int:
    """Return days since the Unix epoch. Accepts Spark date strings outside Python's year range."""
    return int(np.datetime64(day, "D").astype(np.int64))


def _truncate_to_hour(timestamp: datetime) -> datetime:
    return timestamp.replace(minute=0, second=0, microsecond=0)


@dataclass(init=False)
class Span:
    """The half-open interval ``[start, end)``. A bound of ``None`` leaves that side unbounded."""

    start: datetime | None
    end: datetime | None

    def __init__(
        self, start: datetime | str | None = None, end: datetime | str | None = None
    ):
        self.start = None if start is None else utc(start)
        self.end = None if end is None else utc(end)

    def contains(self, column: str) -> Column:
        in_range = lit(True)
        if self.start:
            in_range &= col(column) >= self.start
        if self.end:
            in_range &= col(column) < self.end
        return in_range

    def whole_hours(self) -> Span:
        """Return the range trimmed to complete hours. Raises ``ValueError`` if there are none."""
        start = self.start and _truncate_to_hour(
            self.start + HOUR - datetime.resolution
        )
        end = self.end and _truncate_to_hour(self.end)
        if start and end and start >= end:
            raise ValueError(f"[{self.start}, {self.end}) holds no whole hour")
        return Span(start, end)

    def touches(self, day: date | str) -> bool:
        day_start = day_number(day) * DAY
        starts_after_day = self.start and self.start - EPOCH >= day_start + DAY
        ends_before_day = self.end and self.end - EPOCH <= day_start
        return not (starts_after_day or ends_before_day)

    def days(self) -> list[date]:
        """Return the days that overlap the range. Both bounds must be set."""
        first_day = self.start.date()
        last_day = (self.end - datetime.resolution).date()
        return [
            first_day + offset * DAY
            for offset in range((last_day - first_day).days + 1)
        ]

    def hours_of(self, day: date | str) -> range:
        """Return the zero-based hours of ``day`` that fall entirely within the range."""
        day_start = day_number(day) * DAY
        start = -((day_start - (self.start - EPOCH)) // HOUR) if self.start else 0
        end = (self.end - EPOCH - day_start) // HOUR if self.end else HOURS_PER_DAY
        return range(max(start, 0), min(end, HOURS_PER_DAY))


ALL_TIME = Span()
