"""Boundary tests for reports and indicators, with hand-computed expected results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from candlelake.operators import (
    correlation,
    gaps,
    indicators,
    market,
    quality,
    risk,
    valuation,
)
from candlelake.operators.feed import compute_flush_batches
from candlelake.plans import market_sql
from candlelake.schema import ARCHIVE, BRONZE, FETCHED_CANDLE, INSTRUMENT, RATE, START
from candlelake.sources.datasets import load
from tests.compare import assert_matches_sql
from tests.rows import (
    MINUTES_PER_DAY,
    at,
    candle,
    feed,
    fetched,
    make_df,
    ms,
    update,
    values,
)


def _make_candles_df(spark, closes, first_minute=-3):
    return make_df(
        spark, ARCHIVE, [candle(n, c) for n, c in enumerate(closes, start=first_minute)]
    )


def test_rate_summary_is_sorted_in_byte_order(spark):
    quotes = [
        ("b", 1),
        ("é", None),
        ("B", 2),
        ("B", 2),
        ("B", 5),
        ("B", None),
        ("B ", 9),
    ]
    rates_df = make_df(
        spark, RATE, [{"currency_pair": pair, "rate": rate} for pair, rate in quotes]
    )
    summary = list(map(tuple, valuation.rate_summary(rates_df).collect()))
    assert summary == [("B", 4, 3.0), ("B ", 1, 9.0), ("b", 1, 1.0), ("é", 1, None)]


def test_batches_flush_on_interval_timeout_and_end_of_stream(spark):
    seconds = [0, 90, 180, 270, 300, 300, 390.000001, 400]
    batches_df = compute_flush_batches(feed(spark, ["{}"] * len(seconds), seconds))
    assert values(batches_df, "batch_no", "record_count", "flush_time", "reason") == [
        (1, 5, at(0, 300), "time_interval"),
        (2, 1, at(0, 390), "message_timeout"),
        (3, 2, at(0, 400), "cancelled"),
    ]


def test_backfill_request_starts_at_first_uncovered_minute(spark):
    missing = {1, 2, 60, 61, 62, 120, 121}
    updates_df = make_df(
        spark, BRONZE, [update(n) for n in range(130) if n not in missing]
    )
    plan_df = gaps.plan_backfill_requests(
        updates_df, make_df(spark, FETCHED_CANDLE, [fetched(61)])
    )
    assert values(plan_df, "request_no", "start_ms", "end_ms", "missing_count") == [
        (1, ms(1), ms(61), 3),
        (2, ms(62), ms(122), 3),
    ]


def test_outage_requires_more_than_half_of_symbols(spark):
    missing = {"A": {1, 3, 4}, "B": {1, 3, 4}, "C": {3}, "D": {4}}
    rows = [
        update(n, symbol=s) for s in missing for n in range(6) if n not in missing[s]
    ]
    outages_df = gaps.shared_outages(make_df(spark, BRONZE, rows))
    assert values(outages_df, *outages_df.columns) == [(ms(3), ms(5), 2, 4, 6)]


def test_spike_must_exceed_tolerance(spark):
    spikes_df = quality.price_spikes(
        _make_candles_df(spark, ["0.3", "0.303", "0.3", "0.30300001", "0.3"])
    )
    assert values(spikes_df, "close_price", "neighbour_count") == [
        (Decimal("0.30300001"), 5)
    ]


def test_tick_size_check_is_exact_at_any_magnitude(spark):
    prices = ["0.3", "0.30000001", "900000000000.3", "900000000000.30000001"]
    updates_df = make_df(
        spark, BRONZE, [update(n, price) for n, price in enumerate(prices)]
    )
    instruments_df = make_df(spark, INSTRUMENT, [{"symbol": "AAA", "tick_size": "0.1"}])
    result_df = quality.check_listings(updates_df, instruments_df)
    assert values(result_df, "off_tick_count", "first_off_tick_ms") == [(2, ms(2))]


def test_breakaways_exclude_move_exactly_at_threshold(spark):
    closes = {
        "LEAD": "100.1",
        "EVEN": "100.3",
        "OVER": "100.30000001",
        "UNDER": "99.89999999",
    }
    rows = [
        update(0, close, symbol, open_price=100) for symbol, close in closes.items()
    ]
    breakaways_df = market.breakaways(make_df(spark, BRONZE, rows), "LEAD")
    assert values(breakaways_df, "symbol") == ["OVER", "UNDER"]


def test_flat_series_has_zero_band_width_and_neutral_rsi(spark):
    flat_df = _make_candles_df(spark, ["0.1"] * 21)
    bands_df = indicators.moving_average_bands(flat_df).where(
        "moving_average IS NOT NULL"
    )
    assert [
        upper - lower for upper, lower in values(bands_df, "upper_band", "lower_band")
    ] == [0, 0]
    rsi_and_atr = values(indicators.strength_and_range(flat_df), "rsi", "atr")
    assert rsi_and_atr == [(None, None)] * 14 + [(50, 0)] * 7


def test_macd_matches_sequential_ema_across_days(spark):
    closes = [100 + (n * 37) % 23 for n in range(3 * MINUTES_PER_DAY)]
    fast, slow, signal, expected = closes[0], closes[0], 0, []
    for close in closes:
        fast = fast + (close - fast) * 2 / 13
        slow = slow + (close - slow) * 2 / 27
        signal += (fast - slow - signal) * 2 / 10
        expected.append(signal)
    actual = values(
        indicators.macd(_make_candles_df(spark, closes)), START, "macd_signal"
    )
    assert [signal for _, signal in actual] == pytest.approx(expected, rel=0, abs=1e-10)


def test_rolling_window_excludes_lower_bound(spark):
    rows = [
        candle(MINUTES_PER_DAY, 9),
        candle(MINUTES_PER_DAY + 1, 4),
        candle(2 * MINUTES_PER_DAY - 59, 3),
        candle(2 * MINUTES_PER_DAY, 5),
    ]
    ticker_df = indicators.rolling_ticker(make_df(spark, ARCHIVE, rows))
    latest_df = ticker_df.where(ticker_df[START] == ms(2 * MINUTES_PER_DAY))
    assert values(
        latest_df, "window_minutes", "candle_count", "high_price", "price_change"
    ) == [
        (60, 2, 5, 2),
        (1440, 3, 5, 1),
    ]


@pytest.mark.parametrize(
    ("closes", "expected"),
    [
        ([1, 1, 2], (0.0, None, None, None)),
        ([4, 3, 4, 2, 4, 8, 4], (0.5, ms(-3), ms(0), ms(1))),
        ([4, 3, 5, 1, 1, 2], (0.8, ms(-1), ms(0), None)),
    ],
)
def test_max_drawdown_reports_earliest_on_tie(spark, closes, expected):
    drawdown_df = risk.max_drawdown(_make_candles_df(spark, closes))
    assert values(
        drawdown_df, "max_drawdown", "peak_ms", "trough_ms", "recovery_ms"
    ) == [expected]


def test_median_is_exact_for_large_group(spark):
    minutes = [
        day * MINUTES_PER_DAY + minute for day in range(200) for minute in range(60)
    ]
    rows = [
        candle(minute, base_volume=index**2) for index, minute in enumerate(minutes)
    ]
    seasonality_df = market.intraday_seasonality(make_df(spark, ARCHIVE, rows))
    assert values(seasonality_df, "median_volume") == [(5999**2 + 6000**2) / 2]


def test_correlations_are_independent_of_tile_size(spark, odd_dir):
    archive_df = load(spark, odd_dir, "candle_archive")
    peers_df = correlation.find_top_peers(archive_df, tile_symbols=3)
    assert_matches_sql(peers_df, odd_dir, market_sql.CORRELATED_PEERS_SQL)
    clusters_df = correlation.cluster_symbols(archive_df, tile_symbols=3)
    assert max(values(clusters_df, "cluster_size")) > 1
    assert_matches_sql(clusters_df, odd_dir, market_sql.CORRELATION_CLUSTERS_SQL)


def test_ticker_partitions_scale_with_input_without_changing_results(
    spark, monkeypatch
):
    def make_archive_df(num_symbols: int):
        rows = (
            candle(n * 50, 1 + n % 7, f"S{s}")
            for s in range(num_symbols)
            for n in range(50)
        )
        return make_df(spark, ARCHIVE, rows)

    expected = sorted(indicators.rolling_ticker(make_archive_df(24)).collect())
    monkeypatch.setattr(indicators, "TICKER_ROWS_PER_TASK", 400)
    small_df, large_df = (
        indicators.rolling_ticker(make_archive_df(num_symbols))
        for num_symbols in (12, 24)
    )
    assert (small_df.rdd.getNumPartitions(), large_df.rdd.getNumPartitions()) == (7, 13)
    assert sorted(large_df.collect()) == expected
