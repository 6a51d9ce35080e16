"""Tests comparing sketch-based estimates with exact results."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, timestamp_millis

from candlelake.operators import arrivals
from candlelake.plans import market, quality
from candlelake.plans.shared_sql import HAS_KEY, MINUTE_RETURNS_SQL
from candlelake.schema import CANDLE_KEY, START
from tests.compare import run_sql
from tests.rows import ms


def _assert_quantile(
    estimate: float, sample: pd.Series, quantile: float, relative_error: float
) -> None:
    ranks = 1 + np.flatnonzero(
        np.isclose(np.sort(sample), estimate, rtol=1e-12, atol=0)
    )
    assert min(abs(ranks - quantile * len(sample))) <= relative_error * len(sample) + 1


def test_latency_quantiles_are_within_rank_tolerance(spark, any_dir):
    sql = "SELECT stream, epoch_us(ingestion_time) // 1000 - event_time_ms AS ms FROM kline_updates"
    latencies = run_sql(any_dir, sql).drop_null().to_pandas()
    samples = {"ALL": latencies.ms, **dict(iter(latencies.groupby("stream").ms))}
    rows = quality.ingest_latency_quantiles(spark, any_dir).collect()
    assert sorted(row.stream for row in rows) == sorted(samples)
    for row in rows:
        sample = samples[row.stream]
        assert (row.row_count, row.min_ms, row.max_ms) == (
            len(sample),
            sample.min(),
            sample.max(),
        )
        for name, quantile in arrivals.LATENCY_QUANTILES.items():
            _assert_quantile(row[name], sample, quantile, 0.002)


def test_return_tail_quantiles_are_within_rank_tolerance(spark, any_dir):
    returns = (
        run_sql(any_dir, MINUTE_RETURNS_SQL).to_pandas().groupby("symbol").log_return
    )
    rows = market.return_tail_quantiles(spark, any_dir).collect()
    assert {row.symbol: row.return_count for row in rows} == returns.size().to_dict()
    for row in rows:
        sample = returns.get_group(row.symbol)
        _assert_quantile(row.q01, sample, 0.01, 0.001)
        _assert_quantile(row.q05, sample, 0.05, 0.001)
        assert row.worst_return == pytest.approx(sample.min())
        assert row.tail_mean == pytest.approx(sample[sample <= row.q05 + 1e-17].mean())


def test_distinct_candle_estimates_are_within_tolerance_at_each_rollup_level(
    spark, any_dir
):
    sql = f"SELECT * FROM kline_updates WHERE {HAS_KEY} AND ingestion_time IS NOT NULL"
    updates = run_sql(any_dir, sql).to_pandas()
    exact_counts = {
        (level, period): (len(rows), len(rows.drop_duplicates(list(CANDLE_KEY))))
        for level, pattern in {
            "hour": "%Y-%m-%d %H",
            "day": "%Y-%m-%d",
            "all": "ALL",
        }.items()
        for period, rows in updates.groupby(updates.ingestion_time.dt.strftime(pattern))
    }
    rows = quality.distinct_candle_estimates(spark, any_dir).collect()
    assert sorted((row.level, row.period) for row in rows) == sorted(exact_counts)
    for row in rows:
        row_count, distinct_count = exact_counts[row.level, row.period]
        assert row.row_count == row_count
        assert row.candle_estimate == pytest.approx(distinct_count, rel=0.05, abs=2)


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    updates = spark.range(500_000).select(
        col("id").cast("string").alias("symbol"),
        lit("1m").alias("interval"),
        lit(ms()).alias(START),
        timestamp_millis(lit(ms())).alias("ingestion_time"),
    )
    sketches = arrivals.hourly_sketches(updates)
    assert len(sketches.first().sketch) < 40_000
    estimate = arrivals.estimate_distinct_candles(sketches).first().candle_estimate
    assert estimate == pytest.approx(500_000, rel=0.03)
