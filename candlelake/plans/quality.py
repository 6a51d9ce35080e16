"""Data quality queries for candle validity, completeness and timeliness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlelake.jobs import layers
from candlelake.operators import arrivals, gaps, quality
from candlelake.sources.datasets import load
from candlelake.sources.lake import Lake


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze rows that violate each data quality rule."""
    return quality.rule_violations(load(spark, data_dir, "kline_updates"))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates, redeliveries and conflicting closed candles in bronze per stream."""
    return quality.duplicate_deliveries(load(spark, data_dir, "kline_updates"))


def trade_id_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trade ID breaks, which distinguish missing or duplicated trades from idle minutes."""
    return quality.trade_id_breaks(load(spark, data_dir, "kline_updates"))


def backfill_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that differ between the live feed and the backfill data."""
    updates = load(spark, data_dir, "kline_updates")
    return quality.reconcile_backfill(
        updates, load(spark, data_dir, "backfill_candles")
    )


def interval_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each five-minute candle against its five one-minute candles."""
    return quality.five_minute_check(load(spark, data_dir, "kline_updates"))


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the minutes captured live, available from backfill or missing, per symbol and day."""
    updates = load(spark, data_dir, "kline_updates")
    return gaps.daily_completeness(updates, load(spark, data_dir, "backfill_candles"))


def shared_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect collector or exchange outages: periods when most symbols are missing candles."""
    return gaps.shared_outages(load(spark, data_dir, "kline_updates"))


def listing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for unlisted symbols and prices that are not a multiple of the tick size."""
    updates = load(spark, data_dir, "kline_updates")
    return quality.check_listings(updates, load(spark, data_dir, "instruments"))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find close prices that deviate more than 1% from the centered 20-minute rolling median."""
    return quality.price_spikes(load(spark, data_dir, "candle_archive"))


def ingest_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail latency from exchange to collector, per stream and overall."""
    return arrivals.latency_quantiles(load(spark, data_dir, "kline_updates"))


def out_of_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-order update count and maximum lateness per stream."""
    return arrivals.disorder(load(spark, data_dir, "kline_updates"))


def distinct_candle_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly cardinality sketches and use them to estimate distinct candle counts."""
    lake = Lake.scratch(spark)
    layers.build_arrival_sketches(lake, load(spark, data_dir, "kline_updates"))
    return arrivals.estimate_distinct_candles(lake.sketches.read())
