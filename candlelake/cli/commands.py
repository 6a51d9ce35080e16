"""CLI command handlers. Each handler's docstring is used as the command's help text."""

from __future__ import annotations

import inspect
import logging
import signal
import threading
from argparse import Namespace
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from candlelake import schema
from candlelake.jobs import (
    conversion,
    layers,
    maintenance,
    reprocessing,
    retention,
    revisions,
)
from candlelake.jobs import hourly as hourly_runs
from candlelake.operators import arrivals, feed, gaps, quality, raw_reports
from candlelake.operators.bronze import to_envelope_table, partition_summary
from candlelake.plans.catalog import all_queries
from candlelake.session import build_session
from candlelake.sources.feed import read_feed
from candlelake.sources.lake import Lake
from candlelake.sources.raw_zone import read_raw_lines, scan_hours
from candlelake.streaming import candles, collector_log, ingest, monitors

log = logging.getLogger(__name__)

TRACKERS = {
    "candles": candles.track_candles,
    "closings": candles.track_closings,
    "bars": candles.track_bars,
}
RAW_REPORTS = {
    "manifest": raw_reports.manifest,
    "drift": raw_reports.schema_drift,
    "casts": raw_reports.cast_failures,
    "copies": raw_reports.duplicate_files,
    "misfiled": raw_reports.misfiled_lines,
    "lag": raw_reports.flush_lags,
}
BRONZE_REPORTS = {
    "partitions": partition_summary,
    "quality": quality.rule_violations,
    "duplicates": quality.duplicate_deliveries,
    "trade-ids": quality.trade_id_breaks,
    "intervals": quality.five_minute_check,
    "gaps": gaps.candle_gaps,
    "outages": gaps.shared_outages,
    "latency": arrivals.latency_quantiles,
    "disorder": arrivals.disorder,
}


class JobFailed(RuntimeError):
    """Raised when a command runs to completion but part of its work failed."""


def collect(settings: Namespace) -> None:
    """Wrap feed messages in envelopes and stream them to the raw zone exactly once."""
    lake = _open_lake(settings)
    messages_df = _read_feed(lake, settings)
    trigger_seconds = _get_trigger_seconds(settings)
    # Messages are only observed once per micro-batch, so add the trigger interval to the timeout.
    watchdog = collector_log.Watchdog(settings.flush_seconds + settings.silence_seconds)
    ingest_args = settings.flush_seconds, settings.source_system
    stream = ingest.collect(
        lake,
        messages_df,
        trigger_seconds,
        *ingest_args,
        watchdog.note,
        settings.silence_seconds,
    )
    _await_termination(stream, every_second=watchdog.check)


def convert(settings: Namespace) -> None:
    """Rebuild the bronze partitions for an hour range from the raw zone."""
    lake = _open_lake(settings)
    conversion.convert_range(
        lake, settings.hours, settings.symbols, settings.lookahead_hours
    )


def hourly(settings: Namespace) -> None:
    """Convert the last complete UTC hour. Schedule it after the next hour's first flush."""
    run_args = settings.symbols, settings.lookahead_hours
    hour = hourly_runs.run_last_complete_hour(
        _open_lake(settings), _now(settings), *run_args
    )
    log.info("Run %s has converted %s", hour.label, hour)


def catch_up(settings: Namespace) -> None:
    """Run the hourly conversion for each hour in a range that has no successful run."""
    run_args = (
        settings.max_runs,
        settings.at_once,
        settings.symbols,
        settings.lookahead_hours,
    )
    statuses = hourly_runs.catch_up(_open_lake(settings), settings.hours, *run_args)
    if failed := [
        label for label, status in statuses.items() if status == hourly_runs.FAILED
    ]:
        raise JobFailed(f"These runs found no input: {', '.join(failed)}")


def reprocess(settings: Namespace) -> None:
    """Reprocess the hours listed in a request table and report results per symbol and hour."""
    lake = _open_lake(settings)
    requests_df = _read_parquet(lake, settings.requests, schema.RUN_REQUEST)
    _write_or_show(
        reprocessing.reprocess(lake, requests_df, settings.lookahead_hours), settings
    )


def follow(settings: Namespace) -> None:
    """Stream raw files into bronze as they arrive, instead of in hourly batches."""
    _await_termination(
        ingest.start_bronze_ingest(
            _open_lake(settings), _get_trigger_seconds(settings), settings.max_files
        )
    )


def monitor(settings: Namespace) -> None:
    """Maintain a live monitoring view of the feed. Use the ``status`` command to display it."""
    lake = _open_lake(settings)
    messages_df = _read_feed(lake, settings)
    trigger_seconds = _get_trigger_seconds(settings)
    if settings.view == "throughput":
        _await_termination(
            monitors.track_throughput(
                lake, messages_df, trigger_seconds, settings.flush_seconds
            )
        )
    elif settings.view == "sessions":
        _await_termination(
            monitors.track_sessions(
                lake, messages_df, trigger_seconds, settings.silence_seconds
            )
        )
    else:
        _await_termination(monitors.track_quotes(lake, messages_df, trigger_seconds))


def refine(settings: Namespace) -> None:
    """Process an hour range, or the entire raw zone, through bronze and silver to hourly bars."""
    layers.refine(
        _open_lake(settings), settings.run_id, settings.hours, settings.through
    )


def backfill(settings: Namespace) -> None:
    """Backfill gaps in silver with fetched candles."""
    lake = _open_lake(settings)
    layers.backfill_silver(
        lake, _read_parquet(lake, settings.fetched, schema.FETCHED_CANDLE)
    )


def screen(settings: Namespace) -> None:
    """Quarantine final candles that fail validation and repair them from fetched candles."""
    lake = _open_lake(settings)
    fetched_df = _read_parquet(lake, settings.fetched, schema.FETCHED_CANDLE)
    layers.build_validated_silver(lake, _read_bronze(lake, settings), fetched_df)


def load_archive(settings: Namespace) -> None:
    """Load downloaded minute history and build hourly bars and bars for every chart timeframe."""
    lake = _open_lake(settings)
    revisions.load_archive(
        lake, _read_parquet(lake, settings.archive, schema.ARCHIVE), settings.buckets
    )


def revise(settings: Namespace) -> None:
    """Apply revisions to the loaded history and its bars, committing one version per batch."""
    lake = _open_lake(settings)
    revisions_df = _read_parquet(lake, settings.revisions, schema.REVISION)
    revisions.apply_revisions(lake, revisions_df)
    revisions.commit_versions(
        lake, _read_parquet(lake, settings.archive, schema.ARCHIVE), revisions_df
    )


def track(settings: Namespace) -> None:
    """Incrementally update a live table from the bronze files appended by ``follow``."""
    lake = _open_lake(settings)
    _await_termination(
        TRACKERS[settings.view](
            lake, lake.bronze.read_stream(), _get_trigger_seconds(settings)
        )
    )


def track_breakaways(settings: Namespace) -> None:
    """Maintain a live table of candles whose price moves diverge from the lead symbol's."""
    lake = _open_lake(settings)
    updates_df = lake.bronze.read_stream()
    _await_termination(
        candles.track_breakaways(
            lake,
            updates_df,
            updates_df,
            settings.lead_symbol,
            _get_trigger_seconds(settings),
        )
    )


def compact(settings: Namespace) -> None:
    """Write a compacted copy of the small files in each raw partition."""
    maintenance.compact_raw(_open_lake(settings), settings.hours)


def repair(settings: Namespace) -> None:
    """Rebuild and list the bronze partitions missing records from late-arriving raw files."""
    report_df = maintenance.repair_late_hours(_open_lake(settings), settings.since)
    _write_or_show(report_df.where("was_rebuilt"), settings)


def expire(settings: Namespace) -> None:
    """Retain only the final update of each closed candle in old bronze partitions."""
    retention.expire_updates(_open_lake(settings), settings.cutoff, settings.since)


def scan(settings: Namespace) -> None:
    """Read the envelopes flushed during an hour range."""
    lines_df = scan_hours(
        _open_lake(settings).raw, settings.hours, settings.symbols
    ).lines
    _write_or_show(to_envelope_table(lines_df), settings)


def coverage(settings: Namespace) -> None:
    """List the existing and missing raw partitions for the symbols seen in an hour range."""
    lines_df = read_raw_lines(_open_lake(settings).raw, settings.hours)
    _write_or_show(raw_reports.coverage(lines_df, settings.hours), settings)


def report(settings: Namespace) -> None:
    """Run a report on the raw zone or bronze, optionally limited to an hour range."""
    lake = _open_lake(settings)
    if settings.name in RAW_REPORTS:
        _write_or_show(
            RAW_REPORTS[settings.name](read_raw_lines(lake.raw, settings.hours)),
            settings,
        )
    else:
        _write_or_show(
            BRONZE_REPORTS[settings.name](_read_bronze(lake, settings)), settings
        )


def status(settings: Namespace) -> None:
    """Show the run history, rejected records, the collector log or a live view."""
    lake = _open_lake(settings)
    idle_timeout_seconds = settings.silence_seconds
    views = {
        "runs": lambda: lake.runs.read().orderBy("finished_at", ascending=False),
        "rejects": lambda: conversion.rejected_lines(lake),
        "collector": lambda: collector_log.read_log(lake).orderBy(
            "logged_at", ascending=False
        ),
        "throughput": lambda: lake.windows.read().orderBy(
            "window_start", ascending=False
        ),
        "sessions": lambda: feed.merge_daily_sessions(
            lake.sessions.read(), idle_timeout_seconds
        ),
        "quotes": lambda: monitors.read_quote_board(lake, idle_timeout_seconds),
        "overdue": lambda: lake.overdue.read().where(col("deadline") < _now(settings)),
    }
    _write_or_show(views[settings.view](), settings)


def query(settings: Namespace) -> None:
    """Run a predefined query on a directory of Parquet tables, passing the options it accepts."""
    query_fn = all_queries()[settings.name]
    params = inspect.signature(query_fn).parameters
    kwargs = {
        name: value
        for name, value in vars(settings).items()
        if name in params and value
    }
    _write_or_show(query_fn(_get_spark(settings), settings.data, **kwargs), settings)


def list_queries(_settings: Namespace) -> None:
    """List the predefined queries with a summary of each."""
    for name, query_fn in all_queries().items():
        print(f"{name:27}{inspect.getdoc(query_fn).splitlines()[0]}")


def _get_spark(settings: Namespace) -> SparkSession:
    app_name = f"candlelake-{settings.command.__name__}"
    return SparkSession.getActiveSession() or build_session(app_name)


def _open_lake(settings: Namespace) -> Lake:
    return Lake(_get_spark(settings), settings.lake, settings.raw, settings.bronze)


def _read_feed(lake: Lake, settings: Namespace) -> DataFrame:
    return read_feed(
        lake.spark, settings.source, settings.format, dict(settings.option)
    )


def _read_bronze(lake: Lake, settings: Namespace) -> DataFrame:
    return lake.bronze.read(settings.hours.periods() if settings.hours else None)


def _read_parquet(lake: Lake, path: str, read_schema: StructType) -> DataFrame:
    return lake.spark.read.schema(read_schema).parquet(path)


def _now(settings: Namespace) -> datetime:
    return settings.as_of or datetime.now(timezone.utc)


def _get_trigger_seconds(settings: Namespace) -> int | None:
    return None if settings.once else settings.flush_seconds


def _write_or_show(df: DataFrame, settings: Namespace) -> None:
    if settings.output:
        df.write.parquet(settings.output)
    else:
        df.show(settings.show, truncate=False)


def _await_termination(
    stream: StreamingQuery, every_second: Callable[[], None] | None = None
) -> None:
    """Block until the query terminates, stopping it on SIGINT or SIGTERM. Restarts lose no data."""
    stop_requested = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not stream.awaitTermination(1):
            if every_second:
                every_second()
            if stop_requested.is_set():
                log.info("Stopping; a restart goes on from the checkpoint")
                stream.stop()
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
