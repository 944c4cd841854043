"""Time ranges that jobs process, derived from an explicit run time so runs can be replayed."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col

from tallywatch.functions.clock import BUCKET, DAY, EPOCH, time_literal


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of the day for a date or datetime."""
    return datetime(day.year, day.month, day.day, tzinfo=getattr(day, "tzinfo", None))


@dataclass(frozen=True)
class Period:
    """A half-open UTC time interval, ``[start, end)``."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start.tzinfo or self.end.tzinfo:
            raise ValueError("times must be naive datetimes that mean UTC")
        if self.end <= self.start:
            raise ValueError(
                f"a period must end after it starts, got {self.start} to {self.end}"
            )

    @classmethod
    def of_days(cls, first_day: date, last_day: date) -> Period:
        """Return the full days from ``first_day`` to ``last_day``, inclusive."""
        return cls(start_of_day(first_day), start_of_day(last_day) + DAY)

    @classmethod
    def days_before(cls, run_time: datetime, days: int) -> Period:
        """Return the last ``days`` complete days before the date of ``run_time``."""
        return cls(start_of_day(run_time) - days * DAY, start_of_day(run_time))

    @classmethod
    def closed_buckets(
        cls, run_time: datetime, days: int = 1, width: timedelta = BUCKET
    ) -> Period:
        """Return the period from midnight ``days`` days ago to the start of the bucket open at ``run_time``."""
        return cls(
            start_of_day(run_time) - days * DAY, run_time - (run_time - EPOCH) % width
        )

    @property
    def first_day(self) -> date:
        return self.start.date()

    @property
    def last_day(self) -> date:
        return (self.end - timedelta.resolution).date()

    @property
    def days(self) -> list[date]:
        """All dates that overlap the period."""
        return [
            self.first_day + n * DAY
            for n in range((self.last_day - self.first_day).days + 1)
        ]

    def holds(self, time_col: str = "time") -> Column:
        """Return whether a timestamp column falls within the period."""
        return (col(time_col) >= time_literal(self.start)) & (
            col(time_col) < time_literal(self.end)
        )
