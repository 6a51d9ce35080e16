"""Tests for reports across symbols, assets and intervals, using hand-computed expected values."""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal

import pytest

from candlelake.functions.prices import product_exceeds
from candlelake.operators.market import breakaways
from candlelake.plans import market, quality
from candlelake.plans.gold import strategy_backtest
from candlelake.schema import ARCHIVE
from tests.rows import (
    MINUTES_PER_DAY,
    at,
    candle,
    fetched,
    make_df,
    ms,
    update,
    values,
    write_dataset,
)

TODAY = date(2025, 4, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a query on the given tables and returns its sorted rows."""

    def run_query(query, **tables) -> list[tuple]:
        result = query(spark, write_dataset(tmp_path, tables))
        return values(result, *result.columns)

    return run_query


def make_instruments(*symbols: str) -> list[dict]:
    """Build instrument rows from symbols in ``BASE/QUOTE`` format."""
    asset_pairs = (
        dict(zip(("base_asset", "quote_asset"), symbol.split("/")))
        for symbol in symbols
    )
    return [
        {"symbol": symbol, "tick_size": 0.5, **pair}
        for symbol, pair in zip(symbols, asset_pairs)
    ]


def test_triangular_spreads_use_only_minutes_with_trades_in_all_three_pairs(run):
    archive = [candle(n, 10, "A/QUNO") for n in (0, 0, 1, 2)]
    archive += [candle(n, 2, "B/QUNO") for n in (0, 1)]
    archive += [candle(0, 5, "A/B"), candle(1, 6, "A/B"), candle(2, 9, "A/B")]
    archive.append(candle(2, 2, "B/QUNO", trade_count=0))
    instruments = make_instruments("A/QUNO", "B/QUNO", "A/B")
    (row,) = run(
        market.triangular_spreads, candle_archive=archive, instruments=instruments
    )
    assert row[:5] == ("A/B", "A/QUNO", "B/QUNO", at(0), 2) and row[
        5:
    ] == pytest.approx((0.1, 0.2))


def test_turnover_uses_last_known_price_and_fx_rate(run):
    archive = [candle(n, 1, "A/B") for n in (0, 1, 5)] + [
        candle(1, 3, "B/QUNO"),
        candle(0, 1, "X"),
    ]
    quotes = [
        ("2025-03-28", 1.0),
        ("2025-03-28", 3.0),
        ("2025-03-31", None),
        ("2025-04-02", 9.0),
    ]
    rates = [
        {"currency_pair": "QUNOZELM", "rate_date": day, "rate": rate}
        for day, rate in quotes
    ]
    tables = {
        "candle_archive": archive,
        "instruments": make_instruments("A/B", "B/QUNO"),
        "fx_rates": rates,
    }
    assert run(market.turnover_in_currency, **tables) == [
        ("A/B", TODAY, 3, 1, 2 * 20 * 3 * 2),
        ("B/QUNO", TODAY, 1, 0, 20 * 2),
        ("X", TODAY, 1, 1, None),
    ]


def test_turnover_rolls_up_by_quote_asset(run):
    archive = [
        candle(0, 1, "A/Q"),
        candle(0, 1, "A/Q"),
        candle(0, 1, "B/Q", quote_volume=60),
    ]
    archive += [candle(MINUTES_PER_DAY, 1, "A/Q"), candle(0, 1, "UNLISTED")]
    instruments = make_instruments("A/Q", "B/Q")
    assert run(
        market.turnover_rollup, candle_archive=archive, instruments=instruments
    ) == [
        ("asset", "Q", "ALL", "ALL", 100, 9, 2, None),
        ("day", "Q", "2025-04-01", "ALL", 80, 6, 2, 0.8),
        ("day", "Q", "2025-04-02", "ALL", 20, 3, 1, 0.2),
        ("symbol", "Q", "2025-04-01", "A/Q", 20, 3, 1, 0.25),
        ("symbol", "Q", "2025-04-01", "B/Q", 60, 3, 1, 0.75),
        ("symbol", "Q", "2025-04-02", "A/Q", 20, 3, 1, 1.0),
    ]


def test_asset_valuation_uses_shortest_conversion_path(run):
    closes = {"A/QUNO": 2, "B/QUNO": 7, "C/A": 3, "C/B": 100, "A/C": 9, "X/Y": 5}
    archive = [candle(1, close, symbol) for symbol, close in closes.items()] + [
        candle(0, 8, "C/A")
    ]
    result = run(
        market.asset_valuation,
        candle_archive=archive,
        instruments=make_instruments(*closes),
    )
    assert [row[1:] for row in result] == [
        ("A", 1, "A/QUNO", 2),
        ("B", 1, "B/QUNO", 7),
        ("C", 2, "C/A", 6),
        ("QUNO", 0, None, 1),
        ("X", None, None, None),
        ("Y", None, None, None),
    ]


def test_beta_equals_exponent_applied_to_benchmark_price(run):
    benchmark = [1, 2, 8, 4] * 5 + [1]
    exponents = {"VEXAQUNO": 1, "FLAT": 0, "INVERSE": -1, "SQUARE": 2}
    archive = [
        candle(n, c**exponent, s)
        for s, exponent in exponents.items()
        for n, c in enumerate(benchmark)
    ]
    archive += [candle(n, close, "SHORT") for n, close in enumerate(benchmark[:20])]
    result = run(market.market_beta, candle_archive=archive)
    assert [row[:3] for row in result] == [
        (s, TODAY, 20) for s in ("FLAT", "INVERSE", "SQUARE")
    ]
    assert [row[3:] for row in result] == [
        (0, None),
        pytest.approx((-1, -1)),
        pytest.approx((2, 1)),
    ]


def test_volume_profile_breaks_peak_ties_by_lowest_price(run):
    trades = [(10, 1), (19.99999999, 3), (20, 4), (35, 2), (40, 0)]
    archive = [
        candle(n, close, "A/Q", base_volume=volume)
        for n, (close, volume) in enumerate(trades)
    ]
    result = run(
        market.volume_profile,
        candle_archive=archive * 2,
        instruments=make_instruments("A/Q"),
    )
    expected_levels = [
        (10, 2, 4, 0.4, True),
        (20, 1, 4, 0.4, False),
        (30, 1, 2, 0.2, False),
    ]
    assert [row[2:] for row in result] == expected_levels


def test_daily_completeness_assigns_each_expected_minute_to_one_category(run):
    updates = [update(-2), update(1, sent=20), update(2, sent=20), update(3), update(3)]
    backfill_rows = [
        fetched(1),
        fetched(3, fetch_id=2),
        fetched(0, fetch_id=3, fetched_at=at(0, 30)),
    ]
    assert run(
        quality.daily_completeness,
        kline_updates=updates,
        backfill_candles=backfill_rows,
    ) == [
        ("AAA", date(2025, 3, 31), 2, 1, 0, 0, 1, 0.5),
        ("AAA", TODAY, 4, 1, 1, 1, 1, 0.5),
    ]


def test_five_minute_candles_are_reconciled_against_one_minute_candles(run):
    volumes = {0: 10, 5: 11, 10: 10, 15: None}
    updates = [
        update(n, interval="5m", base_volume=v, trade_count=15)
        for n, v in volumes.items()
    ]
    result = run(
        quality.interval_reconciliation,
        kline_updates=[*updates, *map(update, range(13))],
    )
    assert [row[1:] for row in result] == [
        (ms(0), 5, "match", 0),
        (ms(5), 5, "mismatch", 1),
        (ms(10), 3, "incomplete", 4),
        (ms(15), 0, "incomplete", None),
    ]


def test_detects_change_in_last_decimal_place_of_large_price(run):
    archive = [
        candle(0, Decimal("200000000")),
        candle(1, Decimal("200000000.00000001")),
    ]
    assert run(market.market_breadth_index, candle_archive=archive)[0][1:4] == (1, 0, 0)
    assert run(market.top_movers, candle_archive=archive) == [
        (at(0), "gainer", 1, "AAA", 5e-17, 2)
    ]


def test_breakaway_threshold_is_exclusive_for_large_prices(spark):
    open_price = Decimal(900_000_000_000)
    tick = Decimal("0.00000001")
    upper = open_price * Decimal("1.102")
    lower = open_price * Decimal("1.098")
    closes = {
        "LEAD": open_price * Decimal("1.1"),
        "AT": upper,
        "OVER": upper + tick,
        "UNDER": lower - tick,
    }
    rows = [
        candle(0, close, symbol, open_price=open_price)
        for symbol, close in closes.items()
    ]
    assert values(breakaways(make_df(spark, ARCHIVE, rows), "LEAD"), "symbol") == [
        "OVER",
        "UNDER",
    ]


def test_product_comparison_is_exact_beyond_max_decimal_precision(spark):
    rng, rows = random.Random(0), []
    for _ in range(300):
        a, b = rng.randrange(-(10**25), 10**25), rng.randrange(2, 10**19)
        right_factors = rng.randrange(10**26), rng.randrange(1, 10**20)
        rows += [(3 * a, b, a, 3 * b + rng.randint(-1, 1)), (a, b, *right_factors)]
    schema = "a decimal(26,0), b decimal(20,0), c decimal(26,0), d decimal(20,0)"
    factors = spark.createDataFrame([tuple(map(Decimal, row)) for row in rows], schema)
    result = factors.select(
        product_exceeds(*(factors[name] for name in "abcd"))
    ).collect()
    assert [row[0] for row in result] == [a * b > c * d for a, b, c, d in rows]


def test_backtest_trades_at_next_open_and_closes_final_position(run):
    closes = [10] * 60 + [12, 10, 5, 10, 30, 20]
    archive = [
        candle(50 * n, close, open_price=n + 1) for n, close in enumerate(closes)
    ]
    first_trade, second_trade = run(strategy_backtest, candle_archive=archive)
    assert first_trade[1:7] == (1, ms(50 * 61), ms(50 * 63), 62, 64, False)
    assert second_trade[1:7] == (2, ms(50 * 65), ms(50 * 65), 66, 20, True)
    assert second_trade[8] == pytest.approx(64 / 62 * 20 / 66 * 0.999**4)
