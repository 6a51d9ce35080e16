"""Missing candles: gap detection, backfill planning, completeness metrics and forward filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    pmod,
    stack,
    when,
    zeroifnull,
)

from candlelake.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    floor_to,
    interval_ms,
    is_aligned,
    steps,
    utc_date,
)
from candlelake.functions.conditions import all_positive, all_not_null
from candlelake.operators.selection import expand
from candlelake.operators.series import MARKET, MINUTES, AssociativeAggregate, Series
from candlelake.operators.silver import (
    filter_closed,
    filter_fetched_after_close,
    filter_one_minute,
)
from candlelake.operators.timers import with_deadline
from candlelake.schema import CANDLE_KEY, MINUTE_KEY, PRICES, START
from candlelake.session import materialize

_CANDLE_SERIES = Series(("symbol", "interval"), START, DAY_MS)
_REQUEST_SERIES = Series(("symbol",), "start_ms", 30 * DAY_MS)


def _aligned_minute_candles(candles: DataFrame) -> DataFrame:
    return filter_one_minute(candles).where(
        all_not_null("symbol") & is_aligned(START, MINUTE_MS)
    )


def _closed_starts(updates: DataFrame) -> DataFrame:
    """Return the interval-aligned start times of closed updates, each with the ``previous`` one."""
    valid = filter_closed(updates).where(
        all_not_null(*CANDLE_KEY) & is_aligned(START, interval_ms())
    )
    return _CANDLE_SERIES.with_previous(
        _CANDLE_SERIES.blocks(valid.select(*CANDLE_KEY))
    )


def candle_gaps(updates: DataFrame) -> DataFrame:
    """Find each run of missing closed candles within a series. The gap end is exclusive."""
    first_missing = col(f"previous.{START}") + interval_ms()
    return (
        _closed_starts(updates)
        .where(first_missing < col(START))
        .select(
            "symbol",
            "interval",
            first_missing.alias("gap_start_ms"),
            col(START).alias("gap_end_ms"),
            steps(col(START) - first_missing, interval_ms()).alias("missing_count"),
        )
    )


def plan_backfill_requests(
    updates: DataFrame, fetched: DataFrame, request_minutes: int = 60
) -> DataFrame:
    """Plan the fewest requests of at most ``request_minutes`` that cover all minutes still missing.

    Each request starts at the earliest minute not yet covered.
    """
    request_ms = request_minutes * MINUTE_MS
    gaps = candle_gaps(filter_one_minute(updates))
    gap_minutes = expand(
        gaps, "time", col("gap_start_ms"), col("gap_end_ms") - MINUTE_MS, MINUTE_MS
    )
    backfilled = filter_fetched_after_close(filter_one_minute(fetched)).select(
        "symbol", col(START).alias("time")
    )
    missing = gap_minutes.select("symbol", "time").join(
        backfilled.distinct(), backfilled.columns, "left_anti"
    )

    time, deadline = col("time"), col("deadline")
    request_start = when(time < deadline, deadline - request_ms).otherwise(time)
    requests = (
        with_deadline(materialize(missing), ["symbol"], request_ms)
        .groupBy("symbol", request_start.alias("start_ms"))
        .agg(
            (F.max(time) + MINUTE_MS).alias("end_ms"), count("*").alias("missing_count")
        )
    )
    numbered = _REQUEST_SERIES.running(
        _REQUEST_SERIES.blocks(requests), request_no=AssociativeAggregate.sum(lit(1))
    )
    return numbered.select(
        "symbol", "request_no", "start_ms", "end_ms", "missing_count"
    )


def daily_completeness(updates: DataFrame, fetched: DataFrame) -> DataFrame:
    """Count the expected, live, backfilled, open-only and missing minutes per symbol and day.

    Each hour's minutes are encoded as a bitmask, so only one row per hour is shuffled.
    """

    def low_bits_mask(num_bits: Column) -> Column:
        return call_function("shiftleft", lit(1).cast("long"), num_bits.cast("int")) - 1

    def minutes_before_mask(time: Column) -> Column:
        minute_offset = steps(time - col("hour_ms"), MINUTE_MS)
        return low_bits_mask(least(greatest(minute_offset, lit(0)), lit(60)))

    is_live = col("is_closed")
    is_streamed = col("is_streamed")
    minute_bit = low_bits_mask(steps(pmod(START, lit(HOUR_MS)), MINUTE_MS)) + 1
    streamed = _aligned_minute_candles(updates).select(
        *MINUTE_KEY, is_live, lit(True).alias("is_streamed")
    )
    backfilled = _aligned_minute_candles(filter_fetched_after_close(fetched)).select(
        *MINUTE_KEY, lit(False).alias("is_closed"), lit(False).alias("is_streamed")
    )
    hourly_masks = (
        streamed.unionByName(backfilled)
        .groupBy("symbol", floor_to(START, HOUR_MS).alias("hour_ms"))
        .agg(
            bit_or(when(is_live, minute_bit).otherwise(0)).alias("live"),
            bit_or(when(is_live | ~is_streamed, minute_bit).otherwise(0)).alias(
                "usable"
            ),
            bit_or(minute_bit).alias("seen"),
        )
        .withColumn("day_ms", floor_to("hour_ms", DAY_MS))
    )
    begin = col("begin")
    end = col("end")
    day = col("day_ms")
    active_ranges = streamed.groupBy("symbol").agg(
        F.min(START).alias("begin"), (F.max(START) + MINUTE_MS).alias("end")
    )
    days = expand(
        active_ranges, "day_ms", floor_to(begin, DAY_MS), end - MINUTE_MS, DAY_MS
    )

    range_mask = minutes_before_mask(end) - minutes_before_mask(begin)
    live, usable, seen = (
        zeroifnull(F.sum(bit_count(col(name).bitwiseAND(range_mask))))
        for name in ("live", "usable", "seen")
    )
    expected = F.max(steps(least(end, day + DAY_MS) - greatest(begin, day), MINUTE_MS))
    counts = (
        days.join(hourly_masks, ["symbol", "day_ms"], "left")
        .groupBy("symbol", "day_ms")
        .agg(
            expected.alias("expected_count"),
            live.alias("live_count"),
            (usable - live).alias("backfilled_count"),
            (seen - usable).alias("open_only_count"),
            (expected - seen).alias("missing_count"),
            (usable / expected).alias("completeness"),
        )
    )
    return counts.select(
        "symbol", utc_date(day).alias("trade_date"), *counts.columns[2:]
    )


def shared_outages(updates: DataFrame) -> DataFrame:
    """Find runs of minutes missing for a majority of the active symbols, and for at least two.

    The counts of active and missing symbols change only at series and gap boundaries, so this
    uses a sweep line over those boundaries instead of evaluating every minute.
    """

    def to_deltas(
        df: DataFrame, start_col: str, end_col: str, active: int, missing: int
    ) -> DataFrame:
        boundaries = stack(lit(2), col(start_col), lit(1), col(end_col), lit(-1))
        return df.select(boundaries.alias(START, "sign")).select(
            START,
            (col("sign") * active).alias("active_change"),
            (col("sign") * missing).alias("lacking_change"),
        )

    def is_outage(missing: Column, active: Column) -> Column:
        return (missing >= 2) & (missing * 2 > active)

    def explode_hours(df: DataFrame, begin: Column, end: Column) -> DataFrame:
        return expand(df, "hour_ms", floor_to(begin, HOUR_MS), end - MINUTE_MS, HOUR_MS)

    gaps = materialize(candle_gaps(filter_one_minute(updates)))
    active_ranges = (
        _aligned_minute_candles(filter_closed(updates))
        .groupBy("symbol")
        .agg(F.min(START).alias("begin"), (F.max(START) + MINUTE_MS).alias("end"))
    )
    active_delta = col("active_change")
    missing_delta = col("lacking_change")
    timeline = (
        to_deltas(active_ranges, "begin", "end", active=1, missing=0)
        .unionByName(to_deltas(gaps, "gap_start_ms", "gap_end_ms", active=0, missing=1))
        .groupBy(START)
        .agg(*(F.sum(name).alias(name) for name in ("active_change", "lacking_change")))
    )
    counts = MARKET.running(
        MARKET.split(timeline),
        active=AssociativeAggregate.sum(active_delta),
        lacking=AssociativeAggregate.sum(missing_delta),
    )
    is_down = is_outage(col("lacking"), col("active"))
    was_down = is_outage(col("lacking") - missing_delta, col("active") - active_delta)
    transitions = counts.where(is_down != was_down).select(
        START, was_down.alias("is_recovery")
    )
    outages = (
        MARKET.with_previous(MARKET.split(materialize(transitions)))
        .where("is_recovery")
        .select(
            col(f"previous.{START}").alias("outage_start_ms"),
            col(START).alias("outage_end_ms"),
        )
    )

    # An hour has at most 30 outages, which bounds the fan-out of the join on hour buckets.
    begin = col("outage_start_ms")
    end = col("outage_end_ms")
    hour = col("hour_ms")
    overlap = least(end, "gap_end_ms", hour + HOUR_MS) - greatest(
        begin, "gap_start_ms", hour
    )
    return (
        explode_hours(gaps, col("gap_start_ms"), col("gap_end_ms"))
        .join(explode_hours(outages, begin, end), "hour_ms")
        .where(overlap > 0)
        .groupBy(begin, end, steps(end - begin, MINUTE_MS).alias("minute_count"))
        .agg(
            count_distinct("symbol").alias("symbols_affected"),
            F.sum(steps(overlap, MINUTE_MS)).alias("lost_candles"),
        )
    )


def fill_gaps(archive: DataFrame) -> DataFrame:
    """Forward-fill each symbol's missing minutes with the last close and zero volume and trades."""
    activity_cols = ("base_volume", "quote_volume", "trade_count")
    valid = archive.where(all_positive("close_price")).select(
        *MINUTE_KEY, *PRICES, *activity_cols
    )
    blocks = MINUTES.blocks(valid)
    observed = blocks.select(*valid.columns, lit(0).cast("long").alias("minutes_stale"))

    prev_start = col(f"previous.{START}")
    lagged = MINUTES.with_previous(
        blocks.select(*MINUTES.block_keys, START, "close_price")
    )
    first_missing = prev_start + MINUTE_MS
    last_missing = col(START) - MINUTE_MS
    filled = expand(lagged, "minute", first_missing, last_missing, MINUTE_MS).select(
        "symbol",
        col("minute").alias(START),
        *(col("previous.close_price").alias(name) for name in PRICES),
        *(
            lit(0).cast(archive.schema[name].dataType).alias(name)
            for name in activity_cols
        ),
        steps(col("minute") - prev_start, MINUTE_MS).alias("minutes_stale"),
    )
    is_filled = (col("minutes_stale") > 0).alias("is_filled")
    return observed.unionByName(filled).select(
        *valid.columns, is_filled, "minutes_stale"
    )
