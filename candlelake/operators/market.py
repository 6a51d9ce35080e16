"""Market analytics: volume profile, seasonality, top movers, breadth and divergence."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    max_by,
    median,
    min_by,
    percentile_approx,
    row_number,
    timestamp_millis,
    when,
)

from candlelake.functions.clock import HOUR_MS, floor_to, hour_of_day, utc_date
from candlelake.functions.conditions import all_positive
from candlelake.functions.prices import (
    UNITS_PER_PRICE,
    safe_divide,
    product_exceeds,
    to_price_units,
)
from candlelake.operators.returns import minute_returns
from candlelake.operators.risk import QUANTILE_ACCURACY
from candlelake.operators.series import BLOCK, MARKET, MINUTES, AssociativeAggregate
from candlelake.schema import MINUTE_KEY, PRICE, PRICES, START


def volume_profile(
    archive: DataFrame, instruments: DataFrame, level_ticks: int = 20
) -> DataFrame:
    """Aggregate each symbol's daily volume by price level and flag the highest-volume level."""
    value_cols = ("close_price", "base_volume")
    candles = MINUTES.blocks(
        archive.where(all_positive(*value_cols)).select(*MINUTE_KEY, *value_cols)
    )
    tick_sizes = instruments.where(all_positive("tick_size")).select(
        "symbol", "tick_size"
    )
    price_level = col("close_price") - col("close_price") % (
        col("tick_size") * level_ticks
    )
    levels = (
        candles.join(tick_sizes, "symbol")
        .groupBy("symbol", BLOCK, price_level.cast(PRICE).alias("price_level"))
        .agg(
            count("*").alias("candle_count"), F.sum("base_volume").alias("base_volume")
        )
    )
    rank_window = Window.partitionBy("symbol", BLOCK).orderBy(
        desc("base_volume"), "price_level"
    )
    day_frame = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    day_volume = F.sum("base_volume").over(day_frame)
    return levels.select(
        "symbol",
        utc_date(BLOCK).alias("trade_date"),
        *levels.columns[2:],
        safe_divide(col("base_volume"), day_volume).alias("volume_share"),
        (row_number().over(rank_window) == 1).alias("is_peak"),
    )


def intraday_seasonality(archive: DataFrame) -> DataFrame:
    """Compute each symbol's mean and exact median volume by hour of day.

    An exact median holds all distinct values in memory, so a quantile sketch first bounds it.
    Clamping volumes to those bounds preserves the median and leaves few distinct values.
    """
    volume = col("volume")
    volumes = archive.where(all_positive("close_price")).select(
        *MINUTE_KEY, col("base_volume").cast("double").alias("volume")
    )
    # In a group this large, the margin exceeds the sketch's rank error by more than two rows.
    margin = 10 / QUANTILE_ACCURACY
    is_large_group = count("*") >= QUANTILE_ACCURACY // 2
    median_bounds = percentile_approx(
        volume, [0.5 - margin, 0.5 + margin], QUANTILE_ACCURACY
    )
    with_bounds = MINUTES.with_totals(
        MINUTES.blocks(volumes).withColumn("hour_of_day", hour_of_day(START)),
        "hour_of_day",
        bracket=when(is_large_group, median_bounds),
    )
    clamped = least(greatest(volume, col("bracket")[0]), col("bracket")[1])
    hourly_stats = with_bounds.groupBy("symbol", "hour_of_day").agg(
        count("*").alias("candle_count"),
        avg(volume).alias("mean_volume"),
        median(clamped).alias("median_volume"),
    )
    # Each window partition has at most 24 rows.
    symbol_window = Window.partitionBy("symbol")
    total_volume = F.sum(col("mean_volume") * col("candle_count")).over(symbol_window)
    overall_mean = total_volume / F.sum("candle_count").over(symbol_window)
    return hourly_stats.withColumn(
        "relative_volume", safe_divide(col("mean_volume"), overall_mean)
    )


def top_movers(archive: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank the top gainers and losers in each hour."""
    first_open = min_by("open_price", START)
    last_close = max_by("close_price", START)
    minute = ((col(START) - floor_to(START, HOUR_MS)) / 60_000).cast("int")
    minute_bit = call_function("shiftleft", lit(1).cast("long"), minute)
    # Duplicate candles do not affect these aggregates, so no deduplication is needed.
    hourly_returns = (
        archive.where(all_positive(*PRICES))
        .groupBy(
            "symbol", timestamp_millis(floor_to(START, HOUR_MS)).alias("hour_start")
        )
        .agg(
            (
                to_price_units(last_close - first_open) / to_price_units(first_open)
            ).alias("change_ratio"),
            bit_count(bit_or(minute_bit)).cast("long").alias("candle_count"),
        )
    )
    change = col("change_ratio")
    rank_window = Window.partitionBy("hour_start", "side").orderBy(
        F.abs(change).desc(), "symbol"
    )
    return (
        hourly_returns.where(change != 0)
        .withColumn("side", when(change > 0, "gainer").otherwise("loser"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select("hour_start", "side", "place", "symbol", change, "candle_count")
    )


def breadth_index(archive: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Count advancing and declining symbols per minute and compute an equal-weighted index."""
    growth, change = col("growth"), col("change")
    breadth = (
        minute_returns(archive)
        .groupBy(START)
        .agg(
            count_if(change > 0).alias("advancers"),
            count_if(change < 0).alias("decliners"),
            count_if(change == 0).alias("unchanged"),
            avg(growth).alias("mean_growth"),
        )
    )
    compounded = MARKET.running(
        MARKET.blocks(breadth), growth=AssociativeAggregate.product(col("mean_growth"))
    )
    return compounded.select(
        *breadth.columns, (base_level * growth).alias("index_level")
    )


def breakaways(
    candles: DataFrame, lead_symbol: str, threshold: Decimal = Decimal("0.002")
) -> DataFrame:
    """Find minute candles whose return differs from the lead symbol's by more than ``threshold``."""

    def to_integer_units(name: str) -> Column:
        return (col(name) * UNITS_PER_PRICE).cast("decimal(20,0)")

    def select_price_changes(df: DataFrame, side: str) -> DataFrame:
        return df.where(all_positive("open_price", "close_price")).select(
            *MINUTE_KEY,
            to_integer_units("open_price").alias(f"{side}_open"),
            (to_integer_units("close_price") - to_integer_units("open_price")).alias(
                f"{side}_change"
            ),
        )

    symbol_return, lead_return = (
        safe_divide(col(f"{side}_change"), col(f"{side}_open"))
        for side in ("own", "lead")
    )
    numerator, denominator = threshold.as_integer_ratio()

    def exceeds_threshold(scale: int) -> Column:
        """Compare returns by integer cross-multiplication, which is exact even at the threshold."""
        excess_change = col("own_change") * scale - col("own_open") * numerator
        lead_change = col("lead_change") * scale
        return product_exceeds(
            excess_change, col("lead_open"), lead_change, col("own_open")
        )

    lead = select_price_changes(
        candles.where(col("symbol") == lead_symbol), "lead"
    ).drop("symbol")
    return (
        select_price_changes(candles, "own")
        .join(lead, START)
        .where(exceeds_threshold(denominator) | exceeds_threshold(-denominator))
        .select(
            *MINUTE_KEY, symbol_return.alias("own_move"), lead_return.alias("lead_move")
        )
    )
