"""Ranges of whole UTC hours, the unit in which the raw zone is processed."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

HOUR = timedelta(hours=1)

# Accepted formats for range bounds. The patterns are valid in both Python and Spark.
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
HOUR_PATTERN = "[01]?[0-9]|2[0-3]"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def epoch_ms(dt: datetime) -> int:
    return (as_utc(dt) - as_utc(datetime(1970, 1, 1))) // timedelta(milliseconds=1)


def _parse_bound(bound_name: str, day: str | None, hour: str | None) -> datetime:
    for name, value, pattern in (
        ("date", day, DATE_PATTERN),
        ("hour", hour, HOUR_PATTERN),
    ):
        if not value:
            raise ValueError(f"The {bound_name} {name} is not set")
        if not re.fullmatch(pattern, value):
            raise ValueError(f"{value!r} is not a valid {bound_name} {name}")
    return as_utc(datetime.fromisoformat(day)) + int(hour) * HOUR


def date_partitions_between(start_date: date, end_date: date) -> list[tuple[str]]:
    """Return the ``date`` partition values from ``start_date`` to ``end_date``, inclusive."""
    return [
        ((start_date + timedelta(n)).isoformat(),)
        for n in range((end_date - start_date).days + 1)
    ]


@dataclass(frozen=True)
class HourRange:
    """A range of UTC hours from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        for bound_name in ("start", "end"):
            bound = as_utc(getattr(self, bound_name))
            if bound.minute or bound.second or bound.microsecond:
                raise ValueError(
                    f"The {bound_name} of a range must be a whole hour, not {bound}"
                )
            object.__setattr__(self, bound_name, bound)
        if self.start >= self.end:
            raise ValueError(f"The range {self} holds no hour")

    def __str__(self) -> str:
        return f"[{self.start:%Y-%m-%d %H}:00, {self.end:%Y-%m-%d %H}:00)"

    @classmethod
    def parse(
        cls, start_date: str, start_hour: str, end_date: str, end_hour: str
    ) -> HourRange:
        """Parse a range from date and hour strings. Hours may be written as ``7`` or ``07``."""
        return cls(
            _parse_bound("start", start_date, start_hour),
            _parse_bound("end", end_date, end_hour),
        )

    @classmethod
    def last_complete(cls, as_of: datetime) -> HourRange:
        """Return the latest hour that ended at or before ``as_of``."""
        end = as_utc(as_of).replace(minute=0, second=0, microsecond=0)
        return cls(end - HOUR, end)

    @property
    def start_ms(self) -> int:
        return epoch_ms(self.start)

    @property
    def end_ms(self) -> int:
        return epoch_ms(self.end)

    @property
    def label(self) -> str:
        """The run label for this range: its start hour formatted as ``yyyyMMddHH``."""
        return f"{self.start:%Y%m%d%H}"

    def extended(self, hours: int) -> HourRange:
        return HourRange(self.start, self.end + hours * HOUR)

    def whole_days(self) -> HourRange:
        """Return the range expanded to UTC day boundaries."""
        return HourRange(
            self.start.replace(hour=0), (self.end + 23 * HOUR).replace(hour=0)
        )

    def hours(self) -> list[HourRange]:
        """Split the range into one-hour ranges."""
        starts = (self.start + n * HOUR for n in range((self.end - self.start) // HOUR))
        return [HourRange(start, start + HOUR) for start in starts]

    def periods(self) -> list[tuple[str, str]]:
        """Return the ``date`` and ``hour`` partition values for each hour in the range."""
        return [
            (hour.start.date().isoformat(), f"{hour.start:%H}") for hour in self.hours()
        ]
