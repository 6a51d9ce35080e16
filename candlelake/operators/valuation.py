"""Prices and turnover across assets and currencies."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bit_count,
    coalesce,
    col,
    count_distinct,
    explode,
    get,
    grouping_id,
    lit,
    max_by,
    size,
    struct,
    timestamp_millis,
    try_divide,
    when,
)

from candlelake.functions.barriers import allow_skew_join
from candlelake.functions.clock import (
    DAY_MS,
    HOUR_MS,
    floor_to,
    parse_date_ms,
    utc_date,
)
from candlelake.functions.conditions import all_positive, all_not_null
from candlelake.operators.series import BLOCK, MINUTES, Series
from candlelake.schema import MINUTE_KEY, START
from candlelake.session import broadcast_if_small, materialize

ALL = "ALL"

_LEG_PRICES = Series(("leg",), START, DAY_MS)
_RATE_DAYS = Series((), "day_ms", 365 * DAY_MS)


def rate_summary(rates: DataFrame) -> DataFrame:
    """Return the record count and mean rate per currency pair, sorted by pair."""
    return (
        rates.groupBy("currency_pair")
        .agg(F.count("*").alias("record_count"), avg("rate").alias("avg_rate"))
        .orderBy("currency_pair")
    )


def triangular_spreads(
    archive: DataFrame, instruments: DataFrame, main_asset: str
) -> DataFrame:
    """Compute hourly spreads between cross prices and those implied by their main-asset legs."""
    symbol_columns = ("cross_symbol", "base_leg", "quote_leg")
    legs = instruments.where(col("quote_asset") == main_asset)
    candidates = instruments.select(
        col("symbol").alias(symbol_columns[0]), "base_asset", "quote_asset"
    )
    for side in ("base", "quote"):
        leg = legs.select("symbol", "base_asset").toDF(f"{side}_leg", f"{side}_asset")
        candidates = candidates.join(leg, f"{side}_asset")
    has_distinct_symbols = size(array_distinct(array(*symbol_columns))) == len(
        symbol_columns
    )
    triangles = broadcast_if_small(
        candidates.where(has_distinct_symbols).select(*symbol_columns)
    )
    triangle_symbols = triangles.select(explode(array(*symbol_columns)).alias("symbol"))
    traded_closes = materialize(
        archive.where(all_positive("close_price", "trade_count"))
        .join(triangle_symbols, "symbol", "left_semi")
        .select(*MINUTE_KEY, col("close_price").cast("double"))
        .distinct()
    )
    cross, base, quote = (
        traded_closes.toDF(name, START, f"{name}_close") for name in symbol_columns
    )
    implied_base_price = col("cross_symbol_close") * col("quote_leg_close")
    spread = F.abs(implied_base_price / col("base_leg_close") - 1)
    return (
        cross.join(triangles, "cross_symbol")
        .join(base, ["base_leg", START])
        .join(quote, ["quote_leg", START])
        .groupBy(
            *symbol_columns,
            timestamp_millis(floor_to(START, HOUR_MS)).alias("hour_start"),
        )
        .agg(
            F.count("*").alias("minute_count"),
            avg(spread).alias("mean_spread"),
            F.max(spread).alias("max_spread"),
        )
    )


def turnover_rollup(archive: DataFrame, instruments: DataFrame) -> DataFrame:
    """Roll up turnover by quote asset, day and symbol, with each row's share of its parent."""
    measures = ("quote_volume", "trade_count")
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    daily_totals = (
        MINUTES.blocks(archive.select(*MINUTE_KEY, *measures))
        .groupBy("symbol", BLOCK)
        .agg(*sum_exprs)
    )
    with_quote_asset = daily_totals.join(
        instruments.select("symbol", "quote_asset"), "symbol"
    )
    # `depth` is the number of rolled-up columns: 0 at symbol level, 2 at asset level.
    totals = materialize(
        with_quote_asset.withColumn("member", col("symbol"))
        .groupingSets(
            [["quote_asset", BLOCK, "symbol"], ["quote_asset", BLOCK], ["quote_asset"]],
            "quote_asset",
            BLOCK,
            "symbol",
        )
        .agg(
            *sum_exprs,
            count_distinct("member").alias("symbol_count"),
            bit_count(grouping_id()).alias("depth"),
        )
        .withColumn("trade_date", coalesce(utc_date(BLOCK).cast("string"), lit(ALL)))
    )
    depth = col("depth")
    parent_totals = totals.where(depth > 0).select(
        "quote_asset",
        col("trade_date").alias("parent"),
        col("quote_volume").alias("whole"),
    )
    share = try_divide(col("quote_volume").cast("double"), col("whole").cast("double"))
    return (
        totals.withColumn(
            "parent", when(depth == 0, col("trade_date")).when(depth == 1, ALL)
        )
        .join(parent_totals, ["quote_asset", "parent"], "left")
        .select(
            get(lit(["symbol", "day", "asset"]), depth).alias("level"),
            "quote_asset",
            "trade_date",
            coalesce("symbol", lit(ALL)).alias("symbol"),
            *measures,
            "symbol_count",
            share.alias("share"),
        )
    )


def turnover_in_currency(
    archive: DataFrame,
    instruments: DataFrame,
    rates: DataFrame,
    main_asset: str,
    currency: str,
) -> DataFrame:
    """Compute daily turnover per symbol in ``currency``, using as-of prices and FX rates.

    Turnover in any other quote asset is first converted to the main asset at the latest close of
    the pair linking the two assets (the symbol's *leg*).
    """
    is_direct = col("quote_asset") == main_asset
    legs = (
        instruments.where(is_direct & (col("base_asset") != main_asset))
        .groupBy(col("base_asset").alias("quote_asset"))
        .agg(F.min("symbol").alias("leg"))
    )
    routes = instruments.join(legs, "quote_asset", "left").select(
        "symbol", "leg", when(is_direct, 1.0).alias("price")
    )
    priced_candles = archive.where(all_positive("close_price"))
    volumes = priced_candles.select(
        *MINUTE_KEY, col("quote_volume").cast("double").alias("volume")
    )
    routed_volumes = volumes.join(routes, "symbol", "left")
    cross_volumes = routed_volumes.where(all_not_null("leg")).drop("price")
    leg_closes = priced_candles.select(
        col("symbol").alias("leg"),
        START,
        col("close_price").cast("double").alias("price"),
    ).join(allow_skew_join(routes.select("leg").distinct()), "leg", "left_semi")
    candles = MINUTES.blocks(routed_volumes.where(~all_not_null("leg"))).unionByName(
        MINUTES.blocks(cross_volumes).join(
            _LEG_PRICES.latest_at(cross_volumes, leg_closes), ["leg", START]
        )
    )
    daily_totals = materialize(
        candles.groupBy("symbol", col(BLOCK).alias("day_ms")).agg(
            F.count("*").alias("candle_count"),
            F.count("price").alias("priced_count"),
            F.sum(col("volume") * col("price")).alias("value"),
        )
    )
    daily_rates = (
        rates.where(col("currency_pair") == main_asset + currency)
        .withColumn("day_ms", parse_date_ms("rate_date"))
        .where(all_not_null("day_ms", "rate"))
        .groupBy("day_ms")
        .agg(avg("rate").alias("rate"))
    )
    converted_count = when(all_not_null("rate"), col("priced_count")).otherwise(0)
    return daily_totals.join(
        _RATE_DAYS.latest_at(daily_totals, daily_rates), "day_ms"
    ).select(
        "symbol",
        utc_date("day_ms").alias("trade_date"),
        "candle_count",
        (col("candle_count") - converted_count).alias("unpriced_count"),
        (col("value") * col("rate")).alias("turnover"),
    )


def asset_values(
    archive: DataFrame, instruments: DataFrame, main_asset: str
) -> DataFrame:
    """Compute each asset's daily value in the main asset via the shortest path of traded pairs.

    Runs a breadth-first search over all days at once, expanding by one hop per iteration.
    """
    asset_day_key = ["trade_date", "asset"]
    edges = materialize(
        archive.where(all_positive("close_price"))
        .groupBy("symbol", utc_date(START).alias("trade_date"))
        .agg(max_by("close_price", START).cast("double").alias("close"))
        .join(instruments, "symbol")
        .select(
            "trade_date",
            "symbol",
            col("base_asset").alias("asset"),
            "quote_asset",
            "close",
        )
    )
    non_main_edges = edges.where(col("asset") != main_asset)
    candidates = non_main_edges.where(col("quote_asset") == main_asset).withColumn(
        "worth", lit(1.0)
    )
    valuations = None
    for hops in count(1):
        route = struct("symbol", (col("close") * col("worth")).alias("unit_value"))
        new_valuations = (
            candidates.groupBy(*asset_day_key)
            .agg(F.min(route).alias("route"))
            .select(
                *asset_day_key,
                lit(hops).alias("hops"),
                col("route.symbol").alias("via_symbol"),
                "route.unit_value",
            )
        )
        valuations = materialize(
            new_valuations
            if valuations is None
            else valuations.unionByName(new_valuations)
        )
        frontier = valuations.where(col("hops") == hops).select(
            "trade_date",
            col("asset").alias("quote_asset"),
            col("unit_value").alias("worth"),
        )
        if frontier.isEmpty():
            break
        candidates = non_main_edges.join(frontier, ["trade_date", "quote_asset"])
        candidates = candidates.join(valuations, asset_day_key, "left_anti")

    assets = edges.select(
        "trade_date", explode(array("asset", "quote_asset")).alias("asset")
    )
    is_main = col("asset") == main_asset
    return (
        assets.distinct()
        .join(valuations, asset_day_key, "left")
        .withColumns(
            {
                "hops": when(is_main, 0).otherwise(col("hops")),
                "unit_value": when(is_main, 1.0).otherwise(col("unit_value")),
            }
        )
    )
