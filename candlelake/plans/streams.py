"""Queries that replay a table through a streaming job and return what the job has stored.

A job that keeps state gets the table in portions, and is restarted from its checkpoint for each.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_trunc
from pyspark.sql.streaming import StreamingQuery

from candlelake.jobs.conversion import convert_all
from candlelake.jobs.landing import Flush
from candlelake.operators.bronze import ENVELOPE_FIELDS, to_envelope_table
from candlelake.operators.feed import merge_daily_sessions
from candlelake.operators.messages import FLUSH_SECONDS, IDLE_TIMEOUT_SECONDS
from candlelake.operators.raw_reports import landing_report
from candlelake.plans.settings import LEAD_SYMBOL
from candlelake.schema import CANDLE_KEY, PARTITION_COLUMNS, SILVER
from candlelake.sources.datasets import load, load_stream
from candlelake.sources.lake import Lake
from candlelake.sources.raw_zone import restore_files
from candlelake.sources.replay import stream_batches, split_into_batches, replay
from candlelake.streaming import candles, collector_log, ingest, monitors

Job = Callable[[Lake, DataFrame], StreamingQuery]


class RehearsedFailure(RuntimeError):
    """Stops the collector on purpose, between storing a batch and marking it as done."""


def _collect_feed(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    ingest.collect(
        lake, load_stream(spark, data_dir, "feed_messages")
    ).awaitTermination()
    return lake


def _replay_feed(
    spark: SparkSession, data_dir: str, job: Job, columns: Sequence[str] = ("*",)
) -> Lake:
    lake = Lake.scratch(spark)
    messages = load(spark, data_dir, "feed_messages").select(*columns)
    replay(messages, "received_at", partial(job, lake))
    return lake


def _replay_updates(
    spark: SparkSession,
    data_dir: str,
    job: Job,
    columns: Sequence[str] = tuple(SILVER.names),
) -> Lake:
    lake = Lake.scratch(spark)
    updates = load(spark, data_dir, "kline_updates").select(*columns, "is_closed")
    replay(updates, "ingestion_time", partial(job, lake))
    return lake


def stream_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collector: land every JSON message in an envelope, and return the stored envelopes."""
    lake = _collect_feed(spark, data_dir)
    return to_envelope_table(lake.raw.read()).select(
        *ENVELOPE_FIELDS, "payload", *PARTITION_COLUMNS
    )


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rehearse a stop, a failure and an idle restart of the collector, and count what it stored."""
    lake = Lake.scratch(spark)
    arriving = stream_batches(
        load(spark, data_dir, "feed_messages"), "received_at", count=3
    )

    def fail(flush: Flush) -> None:
        raise RehearsedFailure(flush)

    ingest.collect(lake, next(arriving)).awaitTermination()
    try:
        ingest.collect(lake, next(arriving), on_flush=fail).awaitTermination()
    except StreamingQueryException as error:
        if RehearsedFailure.__name__ not in str(error):
            raise
    else:
        raise RuntimeError("The rehearsed failure did not happen")
    everything = next(arriving)
    ingest.collect(lake, everything).awaitTermination()
    ingest.collect(lake, everything).awaitTermination()
    return landing_report(lake.raw.read(), lake.rejected_messages.read())


def stream_collector_log(
    spark: SparkSession,
    data_dir: str,
    flush_seconds: int = FLUSH_SECONDS,
    silence_seconds: int = IDLE_TIMEOUT_SECONDS,
) -> DataFrame:
    """The collector's own log: each flush with its files' name, and each silence of a feed."""
    job = partial(
        ingest.collect, flush_seconds=flush_seconds, silence_seconds=silence_seconds
    )
    return collector_log.read_log(_replay_feed(spark, data_dir, job))


def feed_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole way in: collect the feed, convert the raw zone, and return the bronze table."""
    lake = _collect_feed(spark, data_dir)
    convert_all(lake)
    return lake.bronze.read()


def stream_raw_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw files as they appear, not once an hour, and return the bronze table."""
    lake = Lake.scratch(spark)
    lines = load(spark, data_dir, "raw_lines")
    for half in split_into_batches(lines, date_trunc("hour", "flushed_at"), count=2):
        restore_files(half, lake.raw)
        if lake.raw.is_written():
            ingest.start_bronze_ingest(lake).awaitTermination()
    return lake.bronze.read()


def stream_flush_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stream's messages and bytes per five-minute window."""
    return _replay_feed(spark, data_dir, monitors.track_throughput).windows.read()


def feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stream's connections, where more than 90 seconds of silence ends one."""
    lake = _replay_feed(
        spark, data_dir, monitors.track_sessions, ("stream", "received_at")
    )
    return merge_daily_sessions(lake.sessions.read())


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The board of each symbol's newest price, showing which symbols have gone stale."""
    return monitors.read_quote_board(
        _replay_feed(spark, data_dir, monitors.track_quotes)
    )


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best known state of every candle, kept current as updates arrive."""
    return _replay_updates(spark, data_dir, candles.track_candles).candle_states.read()


def stream_gold_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live 15-minute bars that count every candle once, also when its close is corrected."""
    return _replay_updates(spark, data_dir, candles.track_bars).live_bars.read()


def stream_unclosed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candles whose closed update came more than 90 seconds after their end, or never."""
    lake = _replay_updates(
        spark, data_dir, candles.track_closings, (*CANDLE_KEY, "ingestion_time")
    )
    return lake.overdue.read()


def stream_relative_moves(
    spark: SparkSession, data_dir: str, lead_symbol: str = LEAD_SYMBOL
) -> DataFrame:
    """The candles whose move is more than 0.2% away from the lead symbol's in the same minute."""

    def track(lake: Lake, updates: DataFrame) -> StreamingQuery:
        return candles.track_breakaways(lake, updates, updates, lead_symbol)

    return _replay_updates(spark, data_dir, track).breakaways.read()
