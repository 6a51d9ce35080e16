"""UTC date and time arithmetic on epoch integers, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    create_map,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_add,
    timestamp_millis,
    try_element_at,
    unix_date,
    unix_micros,
    when,
)

from candlelake.hours import DATE_PATTERN, HOUR_PATTERN
from candlelake.schema import INTERVAL_MS

SECOND_US = 1_000_000
SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS
DAY_US = 86_400 * SECOND_US

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
TIMESTAMP_RANGE_MS = (-62_135_596_800_000, 253_402_300_799_999)


def _to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def floor_to(time: Column | str, interval: Column | int) -> Column:
    """Round ``time`` down to a multiple of ``interval``."""
    return _to_column(time) - pmod(time, lit(interval))


def steps(duration: Column, interval: Column | int) -> Column:
    """Return the number of whole intervals in ``duration``, using integer division."""
    return call_function("div", duration, lit(interval))


def is_aligned(time: Column | str, interval: Column | int) -> Column:
    return _to_column(time) % interval == 0


def interval_ms() -> Column:
    """Return the row's ``interval`` in milliseconds, or null if the interval is unknown."""
    durations = create_map(
        *(lit(item) for entry in INTERVAL_MS.items() for item in entry)
    )
    return try_element_at(durations, "interval")


def _null_if_out_of_range(ms: Column | str) -> Column:
    return when(_to_column(ms).between(*TIMESTAMP_RANGE_MS), _to_column(ms))


def to_second_timestamp(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to seconds, or null if out of range."""
    return timestamp_millis(floor_to(_null_if_out_of_range(ms), SECOND_MS))


def utc_date(ms: Column | str) -> Column:
    return date_from_unix_date(floor(_null_if_out_of_range(ms) / DAY_MS))


def hour_of_day(ms: Column | str) -> Column:
    return steps(pmod(_null_if_out_of_range(ms), lit(DAY_MS)), HOUR_MS).cast("int")


def date_hour_partitions(ms: Column | str) -> dict[str, Column]:
    """Return the ``date`` (yyyy-MM-dd) and ``hour`` (HH) partition columns for ``withColumns``."""
    return {
        "date": utc_date(ms).cast("string"),
        "hour": lpad(hour_of_day(ms).cast("string"), 2, "0"),
    }


def _null_unless_matches(text: Column | str, pattern: str) -> Column:
    return when(_to_column(text).rlike(rf"\A(?:{pattern})\z"), _to_column(text))


def parse_date_ms(date: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd`` date to epoch milliseconds at midnight UTC, or null if invalid."""
    return (
        unix_date(_null_unless_matches(date, DATE_PATTERN).try_cast("date")).cast(
            "long"
        )
        * DAY_MS
    )


def parse_hour_ms(date: Column | str, hour: Column | str) -> Column:
    """Parse ``date_hour_partitions`` values to epoch milliseconds, or null if either is invalid."""
    return (
        parse_date_ms(date)
        + _null_unless_matches(hour, HOUR_PATTERN).try_cast("long") * HOUR_MS
    )


def iso_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO-8601 with a ``+00:00`` offset and microseconds if nonzero."""
    micros = unix_micros(timestamp)
    fraction = pmod(micros, lit(SECOND_US))
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = timestamp_add("SECOND", steps(micros - fraction, SECOND_US), epoch)
    return concat(
        replace(utc_ntz.cast("string"), lit(" "), lit("T")),
        when(fraction == 0, "").otherwise(lpad(fraction.cast("string"), 7, ".00000")),
        lit("+00:00"),
    )
