"""Queries for OHLCV bars and technical indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlelake.jobs import layers
from candlelake.operators import backtest, bars, indicators
from candlelake.operators.silver import final_candles
from candlelake.schema import MEASURES
from candlelake.sources.datasets import load
from candlelake.sources.lake import Lake
from candlelake.sources.raw_zone import create_lake_from_lines


def gold_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of hourly bars from the final one-minute candles, and return it."""
    lake = Lake.scratch(spark)
    layers.build_hourly_bars(
        lake, final_candles(load(spark, data_dir, "kline_updates"), MEASURES)
    )
    return lake.hourly_bars.read()


def raw_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw files to hourly bars, stopping after bronze and then resuming."""
    lake = create_lake_from_lines(load(spark, data_dir, "raw_lines"))
    layers.refine(lake, "rebuild", through="bronze")
    layers.refine(lake, "rebuild")
    return lake.hourly_bars.read()


def multi_timeframe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the archive to each timeframe from five minutes to one week and write the bars."""
    lake = Lake.scratch(spark)
    layers.build_chart_bars(lake, load(spark, data_dir, "candle_archive"))
    return lake.chart_bars.read()


def trade_count_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the archive into bars of about 1,000 trades each, regardless of duration."""
    return bars.trade_bars(load(spark, data_dir, "candle_archive"))


def rolling_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling one-hour and 24-hour high, low, volume and price change per minute."""
    return indicators.rolling_ticker(load(spark, data_dir, "candle_archive"))


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands on the close (20-candle moving average, two standard deviations)."""
    return indicators.moving_average_bands(load(spark, data_dir, "candle_archive"))


def session_vwap_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running VWAP and net taker volume within each trading day."""
    return indicators.session_flow(load(spark, data_dir, "candle_archive"))


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-candle EMAs of the close, the MACD and its signal line."""
    return indicators.macd(load(spark, data_dir, "candle_archive"))


def rsi_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-candle relative strength index (RSI) and average true range (ATR)."""
    return indicators.strength_and_range(load(spark, data_dir, "candle_archive"))


def strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades from going long while a symbol's 20-candle SMA exceeds its 60-candle SMA."""
    return backtest.crossover_trades(load(spark, data_dir, "candle_archive"))
