"""Queries for market-wide risk, trading activity and valuation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlelake.operators import correlation, market, risk, valuation
from candlelake.plans.settings import LEAD_SYMBOL, MAIN_ASSET, REPORTING_CURRENCY
from candlelake.sources.datasets import load


def _load_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "candle_archive")


def _load_archive_and_instruments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _load_archive(spark, data_dir), load(spark, data_dir, "instruments")


def rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and mean rate per currency pair, sorted by pair."""
    return valuation.rate_summary(load(spark, data_dir, "fx_rates"))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily volatility from one-minute returns and from high-low ranges."""
    return risk.realized_volatility(_load_archive(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery timestamp."""
    return risk.max_drawdown(_load_archive(spark, data_dir))


def return_tail_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's one-minute value at risk (VaR) and expected shortfall."""
    return risk.return_tails(_load_archive(spark, data_dir))


def market_beta(
    spark: SparkSession, data_dir: str, lead_symbol: str = LEAD_SYMBOL
) -> DataFrame:
    """Compute each symbol's daily beta against ``lead_symbol``."""
    return risk.market_beta(_load_archive(spark, data_dir), lead_symbol)


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each symbol's daily volume by price level."""
    return market.volume_profile(*_load_archive_and_instruments(spark, data_dir))


def intraday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's volume statistics by hour of day."""
    return market.intraday_seasonality(_load_archive(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and top five losers per hour."""
    return market.top_movers(_load_archive(spark, data_dir))


def market_breadth_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancers and decliners per minute and compute an equal-weighted market index."""
    return market.breadth_index(_load_archive(spark, data_dir))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's top three peers by return correlation."""
    return correlation.find_top_peers(_load_archive(spark, data_dir))


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into connected components of the return correlation graph."""
    return correlation.cluster_symbols(_load_archive(spark, data_dir))


def triangular_spreads(
    spark: SparkSession, data_dir: str, main_asset: str = MAIN_ASSET
) -> DataFrame:
    """Compute hourly spreads between cross prices and those implied by their main-asset legs."""
    return valuation.triangular_spreads(
        *_load_archive_and_instruments(spark, data_dir), main_asset
    )


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up turnover by quote asset, day and symbol, with subtotals and shares."""
    return valuation.turnover_rollup(*_load_archive_and_instruments(spark, data_dir))


def turnover_in_currency(
    spark: SparkSession,
    data_dir: str,
    main_asset: str = MAIN_ASSET,
    currency: str = REPORTING_CURRENCY,
) -> DataFrame:
    """Compute each symbol's daily turnover in the reporting currency."""
    archive, instruments = _load_archive_and_instruments(spark, data_dir)
    rates = load(spark, data_dir, "fx_rates")
    return valuation.turnover_in_currency(
        archive, instruments, rates, main_asset, currency
    )


def asset_valuation(
    spark: SparkSession, data_dir: str, main_asset: str = MAIN_ASSET
) -> DataFrame:
    """Compute each asset's daily value in the main asset via the shortest path of traded pairs."""
    return valuation.asset_values(
        *_load_archive_and_instruments(spark, data_dir), main_asset
    )
