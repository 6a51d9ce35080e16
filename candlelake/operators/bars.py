"""Resample minute candles into wider OHLCV bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    lit,
    max_by,
    min_by,
    timestamp_millis,
    zeroifnull,
)

from candlelake.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    WEEK_MS,
    floor_to,
    steps,
)
from candlelake.functions.conditions import all_positive
from candlelake.functions.prices import safe_divide
from candlelake.operators.series import BLOCK, MINUTES, AssociativeAggregate
from candlelake.schema import MEASURES, MINUTE_KEY, PRICES, START, VOLUMES

# Chart timeframes. Each is a multiple of the first.
TIMEFRAME_MS = {
    "5m": 5 * MINUTE_MS,
    "15m": 15 * MINUTE_MS,
    "1h": HOUR_MS,
    "4h": 4 * HOUR_MS,
    "1d": DAY_MS,
    "1w": WEEK_MS,
}

# Bars are aligned to Monday, 1970-01-05, so that weekly bars start on Mondays.
_FIRST_MONDAY_MS = 4 * DAY_MS


def _bar_start(width_ms: Column | int) -> Column:
    return floor_to(col(START) - _FIRST_MONDAY_MS, width_ms) + _FIRST_MONDAY_MS


def _bar_aggregates() -> list[Column]:
    return [
        min_by("open_price", START).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", START).alias("close_price"),
        *(
            F.sum(name).alias(name)
            for name in (*VOLUMES, "trade_count", "candle_count")
        ),
    ]


def _roll_up(df: DataFrame, width_ms: Column | int, *group_cols: str) -> DataFrame:
    """Aggregate candles or narrower bars into wider bars with the same OHLCV columns."""
    grouped = df.groupBy("symbol", *group_cols, _bar_start(width_ms).alias("bar"))
    return grouped.agg(*_bar_aggregates()).withColumnRenamed("bar", START)


def _select_priced_candles(candles: DataFrame) -> DataFrame:
    valid_df = candles.where(all_positive(*PRICES))
    return valid_df.select(*MINUTE_KEY, *MEASURES, lit(1).alias("candle_count"))


def _finalize_bars(bars_df: DataFrame) -> DataFrame:
    vwap = safe_divide(col("quote_volume"), col("base_volume"))
    result_df = bars_df.withColumns({START: timestamp_millis(START), "vwap": vwap})
    return result_df.withColumnRenamed(START, "bar_start")


def bars(candles: DataFrame, width_ms: int) -> DataFrame:
    """Build bars from deduplicated minute candles, using only those with four positive prices."""
    return _finalize_bars(_roll_up(_select_priced_candles(candles), width_ms))


def archive_bars(archive: DataFrame, width_ms: int) -> DataFrame:
    """Deduplicate candles and aggregate them like ``bars``. ``width_ms`` must divide a day."""
    if DAY_MS % width_ms:
        raise ValueError(f"Bars of {width_ms} ms do not divide a day")
    return _finalize_bars(
        _roll_up(MINUTES.blocks(_select_priced_candles(archive)), width_ms, BLOCK).drop(
            BLOCK
        )
    )


def chart_bars(archive: DataFrame) -> DataFrame:
    """Build bars for every chart timeframe, rolling up the longer ones from the shortest.

    No bar crosses a week boundary, so one shuffle by symbol and week covers all timeframes.
    """
    week_blocks_df = MINUTES.gather(
        _select_priced_candles(archive).withColumn(BLOCK, _bar_start(WEEK_MS))
    )
    base_bars_df = _roll_up(week_blocks_df, min(TIMEFRAME_MS.values()), BLOCK)
    timeframe_map = create_map(
        *(lit(item) for entry in TIMEFRAME_MS.items() for item in entry)
    )
    exploded_df = base_bars_df.select(
        "*", explode(timeframe_map).alias("timeframe", "width")
    )
    return _finalize_bars(
        _roll_up(exploded_df, col("width"), BLOCK, "timeframe").drop(BLOCK)
    )


def trade_bars(archive: DataFrame, trades_per_bar: int = 1000) -> DataFrame:
    """Build tick bars with roughly equal trade counts, so duration varies with trading activity.

    A bar ends with the candle where the symbol's cumulative trade count reaches or passes the next
    multiple of ``trades_per_bar``. ``bar_end`` is exclusive.
    """
    candles = MINUTES.blocks(
        _select_priced_candles(archive).where(col("trade_count") >= 0)
    )
    cumulative_df = MINUTES.running(
        candles, inclusive=False, earlier=AssociativeAggregate.sum(col("trade_count"))
    )
    bar_index = steps(zeroifnull("earlier"), trades_per_bar).alias("bar")
    bar_end = timestamp_millis(F.max(START) + MINUTE_MS).alias("bar_end")
    grouped = cumulative_df.groupBy("symbol", bar_index)
    return _finalize_bars(
        grouped.agg(F.min(START).alias(START), bar_end, *_bar_aggregates()).drop("bar")
    )
