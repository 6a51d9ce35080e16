"""Deduplication of candle updates into one silver row per candle.

The exchange sends cumulative open updates and then a closed one, which it may resend or correct.
The *final* candle is the latest closed update. A *backfill* candle is the latest one fetched from
the exchange's history after the candle closed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    greatest,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    unix_millis,
    when,
    zeroifnull,
)

from candlelake.functions.barriers import allow_skew_join
from candlelake.functions.clock import MINUTE_MS, floor_to
from candlelake.functions.conditions import any_of, all_positive, all_not_null
from candlelake.operators.selection import deduplicate_by_rank, expand
from candlelake.operators.series import AssociativeAggregate, Series
from candlelake.schema import CANDLE, CANDLE_KEY, SILVER, START, TOTAL

# Ordering columns that determine the latest update of a candle.
UPDATE_RANK = ("event_time_ms", "last_trade_id", "ingestion_time")

_CANDLE_UPDATES = Series(CANDLE_KEY, "event_time_ms", 15 * MINUTE_MS)


def filter_closed(updates: DataFrame) -> DataFrame:
    return updates.where("is_closed")


def filter_one_minute(candles: DataFrame) -> DataFrame:
    return candles.where(col("interval") == "1m")


def select_closed_updates(
    updates: DataFrame, columns: Sequence[str] = tuple(SILVER.names)
) -> DataFrame:
    """Select the key, ``columns`` and rank columns from closed updates with a non-null key."""
    output_cols = dict.fromkeys((*CANDLE_KEY, *columns, *UPDATE_RANK))
    return filter_closed(updates).where(all_not_null(*CANDLE_KEY)).select(*output_cols)


def newest_candles(candles: DataFrame) -> DataFrame:
    return deduplicate_by_rank(candles, CANDLE_KEY, UPDATE_RANK)


def final_candles(
    updates: DataFrame, columns: Sequence[str] = tuple(SILVER.names)
) -> DataFrame:
    """Return the latest closed update per candle, pruned to the key and ``columns``."""
    output_cols = dict.fromkeys((*CANDLE_KEY, *columns))
    return newest_candles(select_closed_updates(updates, columns)).select(*output_cols)


def select_keyed_updates(updates: DataFrame) -> DataFrame:
    """Return updates with a non-null key as silver rows, defaulting null ``is_closed`` to false."""
    is_closed = coalesce("is_closed", lit(False)).alias("is_closed")
    return updates.where(all_not_null(*CANDLE_KEY)).select(*SILVER.names, is_closed)


def candle_states(updates: DataFrame) -> DataFrame:
    """Return each candle's current state: its final update if closed, otherwise its latest."""
    rank_cols = ("is_closed", *UPDATE_RANK)
    return deduplicate_by_rank(
        select_keyed_updates(updates), CANDLE_KEY, rank_cols, count_as="update_count"
    )


def drop_superseded_updates(updates: DataFrame, cutoff_ms: int) -> DataFrame:
    """Compact each closed candle that starts before the cutoff to its final update."""
    compacted = final_candles(updates.where(col(START) < cutoff_ms), updates.columns)
    uncompacted = updates.join(
        allow_skew_join(compacted.select(*CANDLE_KEY)), list(CANDLE_KEY), "left_anti"
    )
    return compacted.unionByName(uncompacted).select(*updates.columns)


def filter_fetched_after_close(backfill: DataFrame) -> DataFrame:
    """Drop candles that were still open when they were fetched."""
    fetched_us = unix_micros("fetched_at")
    return backfill.where(ceil(fetched_us / 1000) > col("kline_close_time_ms"))


def latest_backfill_candles(backfill: DataFrame) -> DataFrame:
    """Return the latest candle fetched after close for each key, with its ``fetch_id``."""
    rank_cols = ("fetched_at", "fetch_id")
    candidates = filter_fetched_after_close(backfill).select(*CANDLE.names, *rank_cols)
    return deduplicate_by_rank(
        candidates.where(all_not_null(*CANDLE_KEY)), CANDLE_KEY, rank_cols
    ).drop("fetched_at")


def with_origin(candles: DataFrame, origin: str) -> DataFrame:
    """Conform candles to the silver schema and add an ``origin`` column.

    Missing columns are set to null: backfill candles have no trade IDs, event or ingestion time.
    """
    missing_cols = {
        c.name: lit(None).cast(c.dataType)
        for c in SILVER
        if c.name not in candles.columns
    }
    return candles.withColumns(missing_cols).select(
        *SILVER.names, lit(origin).alias("origin")
    )


def update_increments(updates: DataFrame) -> DataFrame:
    """Compute per-update deltas of each candle's cumulative totals and flag any decrease."""
    total_cols = ("base_volume", "quote_volume", "trade_count")
    key_cols = (*CANDLE_KEY, "event_time_ms")
    rank_cols = UPDATE_RANK[1:]
    valid_updates = updates.where(all_not_null(*key_cols, *total_cols)).select(
        *key_cols, *rank_cols, *total_cols
    )
    deduplicated = deduplicate_by_rank(valid_updates, key_cols, rank_cols).drop(
        *rank_cols
    )
    base_delta, quote_delta, trades_delta = (
        col(name) - zeroifnull(f"previous.{name}") for name in total_cols
    )
    deltas = _CANDLE_UPDATES.with_previous(_CANDLE_UPDATES.split(deduplicated)).select(
        *key_cols,
        base_delta.cast(TOTAL).alias("base_added"),
        quote_delta.cast(TOTAL).alias("quote_added"),
        trades_delta.alias("trades_added"),
    )
    return deltas.withColumn(
        "is_regression", any_of(col(n) < 0 for n in deltas.columns[-3:])
    )


def point_in_time_prices(updates: DataFrame, step_ms: int = 5 * MINUTE_MS) -> DataFrame:
    """Return a snapshot of each symbol's latest known price every ``step_ms``.

    Each snapshot excludes updates ingested after it, which avoids look-ahead bias in backtests.
    """
    step_us = step_ms * 1000
    valid_updates = filter_one_minute(updates).where(
        all_not_null("symbol", START, "event_time_ms", "ingestion_time")
        & all_positive("close_price")
    )
    received_us = unix_micros("ingestion_time")
    quote = struct("event_time_ms", START, "ingestion_time", "close_price")
    # Pre-aggregate updates by the first snapshot time at or after their ingestion.
    bucketed = valid_updates.groupBy(
        "symbol", floor_to(received_us + (step_us - 1), step_us).alias("mark")
    ).agg(F.max(quote).alias("quote"), F.max(received_us).alias("received"))
    snapshot_series = Series(("symbol",), "mark", 2048 * step_us)
    running_quotes = snapshot_series.running(
        snapshot_series.blocks(bucketed),
        inclusive=False,
        earlier_quote=AssociativeAggregate.max(col("quote")),
        earlier_received=AssociativeAggregate.max(col("received")),
    )
    # Each row generates the snapshots that have fallen due since the previous row's last update.
    first_snapshot = coalesce(floor_to("earlier_received", step_us) + step_us, "mark")
    current_quote = when(col("as_of") == col("mark"), col("quote"))
    snapshots = expand(
        running_quotes, "as_of", first_snapshot, floor_to("received", step_us), step_us
    ).withColumn("quote", greatest("earlier_quote", current_quote))
    as_of = timestamp_micros("as_of")
    return snapshots.select(
        "symbol",
        as_of.alias("as_of"),
        "quote.close_price",
        "quote.event_time_ms",
        (unix_millis(as_of) - col("quote.event_time_ms")).alias("age_ms"),
    )
