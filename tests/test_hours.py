"""Tests for hour ranges and the date/time arithmetic used for partitioning."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlelake.functions import clock
from candlelake.hours import HOUR, HourRange, epoch_ms
from candlelake.schema import LONG, TIMESTAMP, build_schema
from tests.rows import at, make_df, values


def test_parse_accepts_hour_without_leading_zero():
    unpadded = HourRange.parse("2025-04-01", "7", "2025-04-01", "9")
    assert unpadded == HourRange.parse("2025-04-01", "07", "2025-04-01", "09")
    assert unpadded.periods() == [("2025-04-01", "07"), ("2025-04-01", "08")]


@pytest.mark.parametrize(
    ("bounds", "complaint"),
    [
        ((None, "1", "2025-04-01", "2"), "start date is not set"),
        (("2025-04-01", "1", "2025-04-01", ""), "end hour is not set"),
        (("2025-04-01", "24", "2025-04-02", "1"), "not a valid start hour"),
        (("2025-04-01", " 7", "2025-04-02", "1"), "not a valid start hour"),
        (("20250401", "1", "2025-04-02", "1"), "not a valid start date"),
        (("2025-02-30", "1", "2025-04-02", "1"), "day"),
        (("2025-04-01", "7", "2025-04-01", "07"), "holds no hour"),
        (("2025-04-02", "0", "2025-04-01", "23"), "holds no hour"),
    ],
)
def test_parse_rejects_invalid_bounds(bounds, complaint):
    with pytest.raises(ValueError, match=complaint):
        HourRange.parse(*bounds)


def test_bounds_must_be_whole_hours():
    with pytest.raises(ValueError, match="whole hour"):
        HourRange(at(0), at(90))


def test_last_complete_hour_after_utc_midnight_is_in_previous_day():
    assert HourRange.last_complete(at(7)).label == "2025033123"
    local_time = at(7).astimezone(timezone(timedelta(hours=5, minutes=30)))
    assert HourRange.last_complete(local_time).label == "2025033123"


def test_whole_days_does_not_extend_midnight_end_bound():
    assert HourRange(at(-60), at(0)).whole_days() == HourRange(at(-1440), at(0))
    assert HourRange(at(-60), at(60)).whole_days() == HourRange(at(-1440), at(1440))


@settings(database=None, deadline=None)
@given(
    st.datetimes(
        datetime(1971, 1, 1), datetime(2200, 1, 1), timezones=st.just(timezone.utc)
    )
)
def test_last_complete_hour_ends_within_past_hour(as_of):
    hour = HourRange.last_complete(as_of)
    assert hour.hours() == [hour]
    assert hour.end <= as_of < hour.end + HOUR


def test_datetime_columns_match_python(spark):
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    leap_day = datetime(2024, 2, 29, 7, 0, 0, 120000, tzinfo=timezone.utc)
    timestamps = [
        epoch - timedelta(milliseconds=1),
        epoch,
        leap_day,
        at(0, -1e-6),
        at(0, 1e-6),
    ]
    df = make_df(
        spark,
        build_schema(time=TIMESTAMP, ms=LONG),
        [{"time": t, "ms": epoch_ms(t)} for t in timestamps],
    )
    derived_columns = {
        "iso": clock.iso_utc("time"),
        "second": clock.to_second_timestamp("ms"),
    }
    result = df.withColumns(derived_columns | clock.date_hour_partitions("ms"))
    assert values(result, "iso", "second", "date", "hour") == [
        (t.isoformat(), t.replace(microsecond=0), f"{t:%Y-%m-%d}", f"{t:%H}")
        for t in timestamps
    ]


def test_out_of_range_timestamps_return_null(spark):
    df = make_df(
        spark, build_schema(ms=LONG), [{"ms": 2**63 - 1}, {"ms": -(2**63)}, {}]
    )
    result = df.withColumns(
        {"second": clock.to_second_timestamp("ms"), **clock.date_hour_partitions("ms")}
    )
    assert values(result, "second", "date", "hour") == [(None, None, None)] * 3
