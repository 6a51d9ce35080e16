"""Streaming monitors for feed throughput, sessions and the latest quote per symbol."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from candlelake.functions.clock import SECOND_MS
from candlelake.operators import feed
from candlelake.operators.messages import FLUSH_SECONDS, IDLE_TIMEOUT_SECONDS, quotes
from candlelake.operators.selection import deduplicate_by_rank
from candlelake.session import shuffle_partitions
from candlelake.sources.lake import Lake
from candlelake.streaming.runner import start

QUOTE_ORDER_COLUMNS = ("event_time_ms", "received_at", "message_id")
QUOTE_BOARD_SHARDS = 4


def track_throughput(
    lake: Lake,
    messages: DataFrame,
    every_seconds: int | None = None,
    flush_seconds: int = FLUSH_SECONDS,
) -> StreamingQuery:
    """Maintain message and byte counts per stream and flush window in ``lake.windows``."""

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        lake.windows.upsert(batch_df, feed.add_up_windows, batch_name)

    contributions_df = feed.window_contributions(messages, flush_seconds)
    return start(
        contributions_df, lake.checkpoint("throughput"), process_batch, every_seconds
    )


def track_sessions(
    lake: Lake,
    messages: DataFrame,
    every_seconds: int | None = None,
    silence_seconds: int = IDLE_TIMEOUT_SECONDS,
) -> StreamingQuery:
    """Maintain each stream's sessions in ``lake.sessions``. A late message can merge two sessions.

    Sessions are stored by day; ``feed.merge_daily_sessions`` merges them across midnight.
    """
    merge_sessions = partial(feed.daily_sessions, silence_seconds=silence_seconds)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        lake.sessions.upsert(
            feed.build_partial_sessions(batch_df, silence_seconds),
            merge_sessions,
            batch_name,
        )

    arrivals_df = messages.select("stream", "received_at")
    return start(arrivals_df, lake.checkpoint("sessions"), process_batch, every_seconds)


def track_quotes(
    lake: Lake,
    messages: DataFrame,
    every_seconds: int | None = None,
    shards: int = QUOTE_BOARD_SHARDS,
) -> StreamingQuery:
    """Maintain the latest quote for each symbol in ``lake.quotes``.

    State is bounded at one row per symbol, so it lives in Spark's state store and every batch
    rewrites the full quote board. ``shards`` cannot be changed after the first run.
    """
    latest_df = deduplicate_by_rank(quotes(messages), ["symbol"], QUOTE_ORDER_COLUMNS)
    shard = pmod(F.hash("symbol"), lit(shards)).cast("string")

    def process_batch(quotes_df: DataFrame, _batch_name: str) -> None:
        lake.quotes.replace_partitions(
            quotes_df.withColumn("shard", shard), rebalance=False
        )

    with shuffle_partitions(messages.sparkSession, shards):
        return start(
            latest_df,
            lake.checkpoint("quotes"),
            process_batch,
            every_seconds,
            "complete",
        )


def read_quote_board(
    lake: Lake, stale_seconds: int = IDLE_TIMEOUT_SECONDS
) -> DataFrame:
    """Read the stored quotes, flagging those that lag the latest by more than ``stale_seconds``."""
    quotes_df = lake.quotes.read().drop("shard")
    stale_cutoff_ms = (
        quotes_df.agg(F.max("event_time_ms")).scalar() - stale_seconds * SECOND_MS
    )
    return quotes_df.withColumn("is_stale", col("event_time_ms") < stale_cutoff_ms)
