"""Close-to-close returns, the input to most risk metrics and models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, log, log1p, max_by, when

from candlelake.functions.clock import MINUTE_MS, WEEK_MS, floor_to
from candlelake.functions.conditions import all_positive, all_not_null
from candlelake.functions.prices import to_price_units
from candlelake.operators.series import MINUTES, Series
from candlelake.schema import MINUTE_KEY, START

BUCKET_MS = 5 * MINUTE_MS
BUCKETS = Series(("symbol",), "bucket", WEEK_MS)


def _select_valid_closes(archive: DataFrame, *extra_cols: Column) -> DataFrame:
    close = col("close_price").alias("close")
    return archive.where(all_positive("close_price")).select(
        *MINUTE_KEY, close, *extra_cols
    )


def _with_growth(closes: DataFrame, series: Series, step: int) -> DataFrame:
    """Add exact ``change``, ``growth`` and ``log_return`` against the close one step earlier."""
    is_adjacent = lag(series.time).over(series.window) == col(series.time) - step
    close = col("close")
    prev_close = col("earlier_close")
    # The ratio loses changes in the last digits of a large price; the difference preserves them.
    simple_return = to_price_units(col("change")) / to_price_units(prev_close)
    log_return = when(F.abs(simple_return) < 1e-12, log1p(simple_return)).otherwise(
        log("growth")
    )
    return (
        series.blocks(closes, before=step)
        .withColumn(
            "earlier_close", when(is_adjacent, lag("close").over(series.window))
        )
        .where(series.is_own)
        .withColumns(
            {
                "change": close - prev_close,
                "growth": to_price_units(close) / to_price_units(prev_close),
            }
        )
        .withColumn("log_return", log_return)
        .drop("earlier_close")
    )


def with_minute_return(archive: DataFrame, *extra_cols: Column) -> DataFrame:
    """Add returns to deduplicated valid closes, in daily blocks. Returns are null after a gap."""
    return _with_growth(_select_valid_closes(archive, *extra_cols), MINUTES, MINUTE_MS)


def minute_returns(archive: DataFrame) -> DataFrame:
    """Compute one-minute returns, dropping candles whose return is null."""
    return with_minute_return(archive).where(all_not_null("growth"))


def bucket_returns(archive: DataFrame) -> DataFrame:
    """Compute returns between the last closes of adjacent five-minute buckets, in weekly blocks."""
    closes_by_bucket = _select_valid_closes(archive).groupBy(
        "symbol", floor_to(START, BUCKET_MS).alias("bucket")
    )
    last_closes = closes_by_bucket.agg(max_by("close", START).alias("close"))
    return _with_growth(last_closes, BUCKETS, BUCKET_MS).where(all_not_null("growth"))
