"""Queries that deduplicate updates into candles, and detect and fill gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlelake.jobs import layers
from candlelake.operators import gaps, silver
from candlelake.schema import CANDLE, SILVER
from candlelake.sources.datasets import load
from candlelake.sources.lake import Lake


def closed_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed updates as received, including duplicates and corrections."""
    return silver.filter_closed(load(spark, data_dir, "kline_updates"))


def dedup_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate updates to one state per candle, including candles that never closed."""
    return silver.candle_states(load(spark, data_dir, "kline_updates"))


def silver_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the silver table: one final candle per symbol, interval and start time."""
    lake = Lake.scratch(spark)
    layers.build_silver(lake, load(spark, data_dir, "kline_updates"))
    return lake.silver.read().select(*SILVER.names)


def backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gaps in the silver table, merging twice to demonstrate idempotency."""
    lake = Lake.scratch(spark)
    layers.build_silver(lake, load(spark, data_dir, "kline_updates"))
    backfill_candles = load(spark, data_dir, "backfill_candles")
    for _ in range(2):
        layers.backfill_silver(lake, backfill_candles)
    return lake.silver.read().select(*CANDLE.names, "origin")


def quarantine_and_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid candles from silver and return them with their violation and repair."""
    lake = Lake.scratch(spark)
    updates = load(spark, data_dir, "kline_updates")
    layers.build_validated_silver(
        lake, updates, load(spark, data_dir, "backfill_candles")
    )
    return lake.quarantine.read()


def update_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume and trade count deltas for each cumulative update."""
    return silver.update_increments(load(spark, data_dir, "kline_updates"))


def price_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's point-in-time price every five minutes, ignoring later arrivals."""
    return silver.point_in_time_prices(load(spark, data_dir, "kline_updates"))


def candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous ranges of missing closed candles within each series."""
    return gaps.candle_gaps(load(spark, data_dir, "kline_updates"))


def backfill_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the fewest backfill requests, each up to an hour long, that cover all remaining gaps."""
    updates = load(spark, data_dir, "kline_updates")
    return gaps.plan_backfill_requests(
        updates, load(spark, data_dir, "backfill_candles")
    )


def gap_filled_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive as continuous minute series, forward-filling gaps with the last close."""
    return gaps.fill_gaps(load(spark, data_dir, "candle_archive"))
