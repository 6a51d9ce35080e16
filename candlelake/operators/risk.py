"""Risk metrics per symbol: volatility, drawdown, tail losses and beta to the lead symbol."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from candlelake.functions.clock import utc_date
from candlelake.functions.conditions import all_positive
from candlelake.functions.prices import to_price_units
from candlelake.operators.returns import minute_returns, with_minute_return
from candlelake.operators.series import BLOCK, MINUTES, AssociativeAggregate
from candlelake.schema import MINUTE_KEY, START

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def realized_volatility(archive: DataFrame) -> DataFrame:
    """Compute daily volatility from squared minute returns and minute ranges (Parkinson, 1980)."""
    log_high_low = log(
        to_price_units(col("high_price")) / to_price_units(col("low_price"))
    )
    log_range = when(all_positive("high_price", "low_price"), log_high_low).alias(
        "log_range"
    )
    returns = col("log_return")
    ranges = col("log_range")
    daily_stats = (
        with_minute_return(archive, log_range)
        .groupBy("symbol", BLOCK)
        .agg(
            count(returns).alias("return_count"),
            sqrt(F.sum(returns * returns)).alias("realized_vol"),
            sqrt(F.sum(ranges * ranges) / (4 * math.log(2))).alias("range_vol"),
        )
    )
    return daily_stats.select(
        "symbol", utc_date(BLOCK).alias("trade_date"), *daily_stats.columns[2:]
    )


def max_drawdown(archive: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery times."""
    close, start = col("close_price"), col(START)
    closes = archive.where(all_positive("close_price")).select(*MINUTE_KEY, close)
    running_peaks = MINUTES.running(
        MINUTES.blocks(closes),
        inclusive=False,
        first_peak=AssociativeAggregate.max(struct(close, (-start).alias("earliness"))),
        last_peak=AssociativeAggregate.max(struct(close, start)),
    )
    # A drawdown episode runs from a close at the peak to the next close at or above it.
    peak = col("last_peak.close_price")
    drawdown = when(close < peak, to_price_units(peak - close) / to_price_units(peak))
    episodes = running_peaks.groupBy(
        "symbol", col(f"last_peak.{START}").alias("episode")
    ).agg(
        F.max(struct(drawdown.alias("fall"), (-start).alias("earliness"))).alias(
            "trough"
        ),
        (-F.max("first_peak.earliness")).alias("peak_ms"),
        F.max(when(close >= peak, start)).alias("recovery_ms"),
    )
    episode = when(
        col("trough.fall").isNotNull(), struct("trough", "peak_ms", "recovery_ms")
    )
    return (
        episodes.groupBy("symbol")
        .agg(F.max(episode).alias("worst"))
        .select(
            "symbol",
            coalesce("worst.trough.fall", lit(0.0)).alias("max_drawdown"),
            "worst.peak_ms",
            (-col("worst.trough.earliness")).alias("trough_ms"),
            "worst.recovery_ms",
        )
    )


def return_tails(archive: DataFrame) -> DataFrame:
    """Compute the 1% and 5% quantiles and 5% expected shortfall of each symbol's minute returns."""
    returns = col("log_return")
    returns_with_quantiles = MINUTES.with_totals(
        minute_returns(archive),
        tail=percentile_approx(returns, [0.01, 0.05], QUANTILE_ACCURACY),
    )
    q01, q05 = col("tail")[0], col("tail")[1]
    return returns_with_quantiles.groupBy("symbol").agg(
        count("*").alias("return_count"),
        F.min(returns).alias("worst_return"),
        F.min(q01).alias("q01"),
        F.min(q05).alias("q05"),
        avg(when(returns <= q05, returns)).alias("tail_mean"),
    )


def market_beta(archive: DataFrame, lead_symbol: str, min_pairs: int = 20) -> DataFrame:
    """Compute each symbol's daily beta and correlation to ``lead_symbol`` from minute returns."""
    is_lead = col("symbol") == lead_symbol
    symbol_return = col("log_return")
    lead_return = col("lead_return")
    lead_returns = minute_returns(archive.where(is_lead)).select(
        START, symbol_return.alias("lead_return")
    )
    # Detect constant series by comparing min and max, as a computed variance has rounding error.
    symbol_variance, lead_variance = (
        when(F.min(r) < F.max(r), var_pop(r)) for r in (symbol_return, lead_return)
    )
    covariance = covar_pop(symbol_return, lead_return)
    daily_stats = (
        minute_returns(archive.where(~is_lead))
        .join(lead_returns, START)
        .groupBy("symbol", BLOCK)
        .agg(
            count("*").alias("pair_count"),
            try_divide(covariance, lead_variance).alias("beta"),
            try_divide(covariance, sqrt(symbol_variance * lead_variance)).alias(
                "correlation"
            ),
        )
        .where(col("pair_count") >= min_pairs)
    )
    return daily_stats.select(
        "symbol", utc_date(BLOCK).alias("trade_date"), *daily_stats.columns[2:]
    )
