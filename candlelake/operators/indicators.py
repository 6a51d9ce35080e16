"""Technical indicators: one row per minute candle, computed from that candle and earlier ones."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    lag,
    last,
    least,
    lit,
    pmod,
    row_number,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from candlelake.functions.clock import DAY_MS, MINUTE_MS, WEEK_MS, floor_to
from candlelake.functions.conditions import all_positive
from candlelake.functions.prices import UNITS_PER_PRICE, safe_divide, to_price_units
from candlelake.operators.series import BLOCK, MINUTES, Series
from candlelake.schema import MINUTE_KEY, PRICE, PRICES, START, TOTAL

FAST_PERIODS = 12
SLOW_PERIODS = 26
SIGNAL_PERIODS = 9
STRENGTH_PERIODS = 14

# Blocks with a one-day lookback span a week, so only a seventh of the rows are shuffled twice.
_WEEKS = Series(("symbol",), START, WEEK_MS)

# Target number of rows sorted per rolling ticker task, regardless of archive size.
TICKER_ROWS_PER_TASK = 400_000


def rolling_ticker(
    archive: DataFrame, window_minutes: Sequence[int] = (60, 1440)
) -> DataFrame:
    """Compute the trailing high, low, volume and price change over windows that divide a day.

    A sliding frame would cost O(window length) per row. Instead, time is split into periods of that
    length. Each window is then a suffix of one period plus a prefix of the next, and both are
    running aggregates (van Herk, 1992).

    This explodes each candle into two rows per window, which Spark cannot account for when sizing
    shuffle partitions. The archive is therefore counted first to derive the partition count.
    """
    if any(DAY_MS % (minutes * MINUTE_MS) for minutes in window_minutes):
        raise ValueError(f"Windows of {window_minutes} minutes do not all divide a day")
    volume_cols = ("base_volume", "quote_volume")
    candles = archive.where(all_positive(*PRICES)).select(
        *MINUTE_KEY, *PRICES, *volume_cols
    )
    window_ms = col("window_minutes") * MINUTE_MS
    is_carried = col("is_carried")
    num_partitions = (
        2 * len(window_minutes) * archive.count() // TICKER_ROWS_PER_TASK + 1
    )
    parallelism = archive.sparkSession.sparkContext.defaultParallelism
    exploded = (
        _WEEKS.blocks(candles, before=max(window_minutes) * MINUTE_MS)
        # Reverse the keys: if they matched the previous shuffle, Spark could optimize this one away.
        .repartition(max(num_partitions, parallelism), *reversed(_WEEKS.block_keys))
        .withColumn("window_minutes", explode(lit(list(window_minutes))))
        .withColumn("is_carried", explode(lit([False, True])))
        .withColumns(
            {
                "period": floor_to(START, window_ms)
                + when(is_carried, window_ms).otherwise(0),
                "offset": pmod(START, window_ms),
            }
        )
        .where(floor_to("period", _WEEKS.width) == col(BLOCK))
    )

    def aggregate_over(
        condition: Column, frame: WindowSpec, earliest_fn: Callable[..., Column]
    ) -> Column:
        return struct(
            count(when(condition, 1)).over(frame).alias("candle_count"),
            earliest_fn(when(condition, col("open_price")), True)
            .over(frame)
            .alias("open_price"),
            F.max(when(condition, col("high_price"))).over(frame).alias("high_price"),
            F.min(when(condition, col("low_price"))).over(frame).alias("low_price"),
            *(
                F.sum(when(condition, col(name))).over(frame).alias(name)
                for name in volume_cols
            ),
        )

    def combine_volume(name: str) -> Column:
        # Adding two maximum-precision decimals would lose one digit of scale.
        suffix_sum, prefix_sum = (
            col(side)[name].cast("decimal(37,8)") for side in ("old", "new")
        )
        return coalesce(suffix_sum + prefix_sum, prefix_sum).cast(TOTAL).alias(name)

    period_window = Window.partitionBy(*_WEEKS.block_keys, "window_minutes", "period")
    running_bounds = (Window.unboundedPreceding, Window.currentRow)
    suffix_frame = period_window.orderBy(desc("offset"), is_carried).rowsBetween(
        *running_bounds
    )
    prefix_frame = period_window.orderBy("offset").rowsBetween(*running_bounds)
    first_open = coalesce("old.open_price", "new.open_price")
    change = col("close_price") - first_open
    return (
        exploded.withColumn("old", aggregate_over(is_carried, suffix_frame, last))
        .where(~is_carried)
        .withColumn("new", aggregate_over(lit(True), prefix_frame, first))
        .select(
            *MINUTE_KEY,
            "window_minutes",
            (col("old.candle_count") + col("new.candle_count")).alias("candle_count"),
            greatest("old.high_price", "new.high_price").alias("high_price"),
            least("old.low_price", "new.low_price").alias("low_price"),
            *map(combine_volume, volume_cols),
            change.cast(PRICE).alias("price_change"),
            safe_divide(change, first_open).alias("change_ratio"),
        )
    )


def moving_average_bands(
    archive: DataFrame, candles: int = 20, num_stddevs: float = 2.0
) -> DataFrame:
    """Compute the moving average and Bollinger Bands over the last ``candles`` closes."""
    closes = archive.where(all_positive("close_price")).select(
        *MINUTE_KEY, "close_price"
    )
    frame = MINUTES.window.rowsBetween(1 - candles, 0)
    has_full_window = row_number().over(MINUTES.window) >= candles
    average = col("moving_average")
    margin = col("margin")
    return (
        MINUTES.blocks(closes, earlier=candles - 1)
        .withColumn("close", col("close_price").cast("double"))
        .withColumns(
            {
                "moving_average": when(has_full_window, avg("close").over(frame)),
                "margin": num_stddevs * stddev_pop("close").over(frame),
            }
        )
        .where(MINUTES.is_own)
        .select(
            *closes.columns,
            average,
            (average + margin).alias("upper_band"),
            (average - margin).alias("lower_band"),
        )
    )


def session_flow(archive: DataFrame) -> DataFrame:
    """Compute cumulative volume, VWAP and net taker volume since the last UTC midnight."""
    volume_cols = ("base_volume", "quote_volume", "taker_buy_base_volume")
    candles = archive.where(all_positive("close_price")).select(
        *MINUTE_KEY, *volume_cols
    )
    session_frame = MINUTES.window.rowsBetween(Window.unboundedPreceding, 0)
    net_taker_volume = (col("taker_buy_base_volume") * 2 - col("base_volume")).cast(
        TOTAL
    )
    running_totals = MINUTES.blocks(candles).select(
        *MINUTE_KEY,
        F.sum("base_volume").over(session_frame).alias("session_volume"),
        F.sum("quote_volume").over(session_frame).alias("turnover"),
        net_taker_volume.alias("net_taker_volume"),
        F.sum(zeroifnull(net_taker_volume))
        .over(session_frame)
        .alias("session_net_volume"),
    )
    vwap = safe_divide(col("turnover"), col("session_volume"))
    return running_totals.withColumn("turnover", vwap).withColumnRenamed(
        "turnover", "session_vwap"
    )


def macd(archive: DataFrame) -> DataFrame:
    """Compute exponential moving averages (EMAs) and MACD lines over each symbol's full history.

    An EMA of an EMA is a fixed linear combination of the two single EMAs.
    The signal line therefore needs no second pass, only a third EMA of the close.
    """
    periods = (FAST_PERIODS, SLOW_PERIODS, SIGNAL_PERIODS)
    alpha = {n: 2 / (n + 1) for n in periods}
    close = col("close")
    is_first = col("is_first")
    closes = archive.where(all_positive("close_price")).select(
        *MINUTE_KEY, col("close_price").cast("double").alias("close")
    )
    blocks = MINUTES.with_totals(MINUTES.blocks(closes), first_start=F.min(START))
    averages = MINUTES.recurrences(
        blocks.withColumn("is_first", col(START) == col("first_start")),
        **{
            f"ema_{n}": (
                1 - alpha[n],
                when(is_first, close).otherwise(alpha[n] * close),
            )
            for n in periods
        },
    )
    ema = {n: when(is_first, close).otherwise(col(f"ema_{n}")) for n in periods}

    def signal_term(n: int) -> Column:
        """Return the signal-period EMA of ``ema[n]`` minus the signal-period EMA of the close."""
        signal_alpha = alpha[SIGNAL_PERIODS]
        return (
            signal_alpha
            * (1 - alpha[n])
            / (signal_alpha - alpha[n])
            * (ema[n] - ema[SIGNAL_PERIODS])
        )

    return averages.select(
        *MINUTE_KEY,
        *(ema[n].alias(f"ema_{n}") for n in (FAST_PERIODS, SLOW_PERIODS)),
        (ema[FAST_PERIODS] - ema[SLOW_PERIODS]).alias("macd"),
        (signal_term(FAST_PERIODS) - signal_term(SLOW_PERIODS)).alias("macd_signal"),
    )


def strength_and_range(archive: DataFrame) -> DataFrame:
    """Compute Wilder's RSI and average true range (ATR) over each symbol's full history."""
    n = STRENGTH_PERIODS
    prices = [
        to_price_units(col(f"{name}_price")).alias(name)
        for name in ("high", "low", "close")
    ]
    candles = archive.where(all_positive(*PRICES)).select(*MINUTE_KEY, *prices)
    high, low, close, prev_close = (
        col(name) for name in ("high", "low", "close", "before")
    )
    metrics = {
        "gain": greatest(close - prev_close, lit(0.0)),
        "loss": greatest(prev_close - close, lit(0.0)),
        "true_range": greatest(
            high - low, F.abs(high - prev_close), F.abs(low - prev_close)
        ),
    }
    # With n + 1 lookback rows, `prior_count` is the exact number of earlier candles up to n.
    prior_count = col("seen")
    numbered = MINUTES.blocks(candles, earlier=n + 1).select(
        "*",
        lag(close).over(MINUTES.window).alias("before"),
        (row_number().over(MINUTES.window) - 1).alias("seen"),
    )
    running_frame = MINUTES.window.rowsBetween(Window.unboundedPreceding, 0)

    def smoothing_input(metric: Column) -> Column:
        seed_sum = F.sum(when(prior_count.between(1, n), metric)).over(running_frame)
        return (
            when(prior_count < n, 0.0)
            .when(prior_count == n, seed_sum)
            .otherwise(metric)
            / n
        )

    inputs = numbered.withColumns(
        {f"new_{name}": smoothing_input(metrics[name]) for name in metrics}
    )
    smoothed = MINUTES.recurrences(
        inputs.where(MINUTES.is_own),
        **{name: (1 - 1 / n, col(f"new_{name}")) for name in metrics},
    )
    gain_ratio = try_divide(col("gain"), col("gain") + col("loss"))
    return smoothed.select(
        *MINUTE_KEY,
        when(prior_count >= n, 100 * coalesce(gain_ratio, lit(0.5))).alias("rsi"),
        when(prior_count >= n, col("true_range") / UNITS_PER_PRICE).alias("atr"),
    )
