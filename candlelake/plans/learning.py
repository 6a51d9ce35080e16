"""Queries that fit a model on the candle archive and apply it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlelake.models import (
    anomalies,
    factors,
    forecasts,
    regimes,
    segments,
    volatility,
)
from candlelake.sources.datasets import load


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-minute turnover for the last 30% of the history, training on the first 70%."""
    return forecasts.forecast_turnover(load(spark, data_dir, "candle_archive"))


def direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict up-candle probability for the last 30% of the history, training on the first 70%."""
    return forecasts.classify_direction(load(spark, data_dir, "candle_archive"))


def volatility_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per symbol to predict the magnitude of the next return from recent returns."""
    return volatility.fit_volatility_model(load(spark, data_dir, "candle_archive"))


def trading_hour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbol-hours into four segments by range, activity and direction."""
    return segments.segment_hours(load(spark, data_dir, "candle_archive"))


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three common factors that explain the most variance in symbol returns."""
    return factors.compute_return_factors(load(spark, data_dir, "candle_archive"))


def candle_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each candle's distance from its symbol's typical return, range, volume and trades."""
    return anomalies.anomaly_scores(load(spark, data_dir, "candle_archive"))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each symbol's low- and high-volatility regimes with a hidden Markov model."""
    return regimes.volatility_regimes(load(spark, data_dir, "candle_archive"))
