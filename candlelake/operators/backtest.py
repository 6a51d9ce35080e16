"""Backtest a trend-following strategy on minute candles, with fees and without look-ahead bias."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, row_number, struct, when

from candlelake.functions.clock import WEEK_MS
from candlelake.functions.conditions import all_positive
from candlelake.functions.prices import safe_divide
from candlelake.operators.series import MINUTES, AssociativeAggregate, Series
from candlelake.schema import MINUTE_KEY, PRICES, START

_TRADE_SERIES = Series(("symbol",), "entry_ms", WEEK_MS)


def crossover_trades(
    archive: DataFrame, fast: int = 20, slow: int = 60, fee: float = 0.001
) -> DataFrame:
    """Simulate a long position while the ``fast`` moving average of closes exceeds the ``slow``.

    Every order is filled at the next candle's open. A position still open at the end is sold at
    the last close and marked ``is_forced``. ``equity`` compounds a symbol's trades, net of fees.
    """
    if not 0 < fast < slow:
        raise ValueError("The fast mean must be shorter than the slow one")
    candle = struct(START, "is_held", "open_price", "close_price")
    is_forced = col("last.is_held")
    exit_price = when(is_forced, col("last.close_price")).otherwise(
        col("last.open_price")
    )
    trades_df = (
        _compute_positions(archive, fast, slow)
        .groupBy("symbol", "trade_no")
        .agg(F.min(candle).alias("first"), F.max(candle).alias("last"))
        .select(
            "symbol",
            "trade_no",
            col(f"first.{START}").alias("entry_ms"),
            col(f"last.{START}").alias("exit_ms"),
            col("first.open_price").alias("entry_price"),
            exit_price.alias("exit_price"),
            is_forced.alias("is_forced"),
            (safe_divide(exit_price, col("first.open_price")) * (1 - fee) ** 2).alias(
                "growth"
            ),
        )
    )
    equity_df = _TRADE_SERIES.running(
        _TRADE_SERIES.blocks(trades_df),
        equity=AssociativeAggregate.product(col("growth")),
    )
    return equity_df.select(*trades_df.columns, "equity")


def _compute_positions(archive: DataFrame, fast: int, slow: int) -> DataFrame:
    """Return the candles in which a position is held or exited, labeled with its ``trade_no``."""
    candles = archive.where(all_positive(*PRICES)).select(
        *MINUTE_KEY, "open_price", "close_price"
    )
    window = MINUTES.window
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)

    def rolling_sum(window_size: int) -> Column:
        return col("total") - lag("total", window_size, 0).over(window)

    # Compare the averages as cross-multiplied decimal sums so that rounding cannot break a tie.
    long_signal = (col("place") >= slow) & (
        rolling_sum(fast) * slow > rolling_sum(slow) * fast
    )
    is_held, was_held = (lag("is_on", offset, False).over(window) for offset in (1, 2))
    positions_df = (
        MINUTES.blocks(candles, earlier=slow + 1)
        .withColumn("total", F.sum("close_price").over(cumulative_window))
        .withColumn("place", row_number().over(window))
        .withColumn("is_on", long_signal)
        .withColumns({"is_held": is_held, "was_held": was_held})
        .where(MINUTES.is_own & (col("is_held") | col("was_held")))
    )
    entry_flag = (col("is_held") & ~col("was_held")).cast("long")
    return MINUTES.running(positions_df, trade_no=AssociativeAggregate.sum(entry_flag))
