"""Tests for streaming jobs under restarts, failures and out-of-order data."""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from candlelake.jobs.landing import Flush, land_messages
from candlelake.operators.feed import merge_daily_sessions
from candlelake.schema import BRONZE, START
from candlelake.sources.feed import read_feed
from candlelake.sources.replay import split_into_batches
from candlelake.sources.table import Table
from candlelake.streaming import candles, collector_log, ingest, monitors
from tests.rows import (
    at,
    make_candle_file,
    list_data_files,
    feed,
    make_df,
    ms,
    payload,
    make_raw_file,
    store_raw,
    update,
    values,
)

# Synthetic test data: a truncated JSON message.
TRUNCATED_JSON = '{"e":"kli'


@pytest.fixture
def deliver(spark, lake, tmp_path) -> Callable:
    """Return a helper that appends rows to a file source and restarts a job to process them all."""
    source_dir = str(tmp_path / "inbox")

    def append_and_run(job: Callable, df: DataFrame, **job_kwargs) -> None:
        df.write.parquet(source_dir, mode="append")
        stream_df = spark.readStream.schema(df.schema).parquet(source_dir)
        job(lake, stream_df, **job_kwargs).awaitTermination()

    return append_and_run


def _fail_after(monkeypatch, method_name: str) -> None:
    original_method = getattr(Table, method_name)

    def write_then_fail(*args) -> None:
        original_method(*args)
        raise RuntimeError("lost before the checkpoint")

    monkeypatch.setattr(Table, method_name, write_then_fail)


@pytest.mark.parametrize("count", [1, 3, 20])
def test_split_into_batches_preserves_rows_and_order(spark, count):
    df = make_df(spark, BRONZE, [{}, {}, *(update(n // 2) for n in range(9))])
    batches = [
        values(batch_df, START)
        for batch_df in split_into_batches(df, df.ingestion_time, count)
    ]
    assert len(batches) == count and sum(batches, []) == values(df, START)


def test_backlog_is_ingested_in_multiple_batches(spark, lake, tmp_path, monkeypatch):
    monkeypatch.setattr("candlelake.session.BATCH_BYTES_PER_TASK", 1)
    for second in range(2):
        feed(spark, ["{}"], [second]).coalesce(1).write.json(
            f"{tmp_path}/feed", mode="append"
        )
    flushes = []
    messages_df = read_feed(spark, f"{tmp_path}/feed", "json")
    ingest.collect(lake, messages_df, on_flush=flushes.append).awaitTermination()
    assert flushes == [Flush(landed=1, rejected=0)] * 2


def test_empty_batch_writes_no_files(spark, lake, deliver):
    flushes = []
    deliver(ingest.collect, feed(spark, []))
    deliver(ingest.collect, feed(spark, [TRUNCATED_JSON]), on_flush=flushes.append)
    assert flushes == [Flush(landed=0, rejected=1)]
    assert list_data_files(lake.raw.path) == set()


def test_collector_rejects_zero_flush_interval(spark, lake):
    with pytest.raises(ValueError, match="flush interval"):
        ingest.collect(lake, feed(spark, []), flush_seconds=0)


def test_collector_replay_is_idempotent_and_keeps_source_duplicates(
    spark, lake, deliver, monkeypatch
):
    messages_df = feed(spark, ["{}", "{}", TRUNCATED_JSON], [0, 0, 0])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        _fail_after(patch, "append")
        deliver(ingest.collect, messages_df)
    deliver(ingest.collect, messages_df)
    assert (lake.raw.read().count(), lake.rejected_messages.read().count()) == (4, 2)


def test_files_are_named_by_flush_time_and_large_flushes_are_split(
    spark, lake, monkeypatch
):
    monkeypatch.setattr("candlelake.jobs.landing.FILE_LINES", 20)
    for _ in range(2):
        land_messages(lake, feed(spark, ['{"s":"A"}'] * 61, [*range(60), 300]), "batch")
    pattern = (
        r"symbol=A/date=2025-04-01/hour=00/part-20250401T(\d{6})-[0-9a-f]{32}\.jsonl"
    )
    flush_times = sorted(
        re.fullmatch(pattern, path)[1] for path in list_data_files(lake.raw.path)
    )
    assert flush_times == ["000500"] * 3 + ["001000"] and lake.raw.read().count() == 61


def test_silence_is_logged_immediately_and_retracted_by_late_data(
    spark, lake, deliver, caplog
):
    def ingest_and_get_silences(stream_name: str, *seconds: float) -> list[tuple]:
        messages_df = feed(spark, ["{}"] * len(seconds), seconds).replace(
            "feed", stream_name
        )
        deliver(ingest.collect, messages_df, silence_seconds=90)
        silences_df = collector_log.read_log(lake).where("event = 'silence'")
        return values(silences_df, "subject", "logged_at")

    assert ingest_and_get_silences("quiet", -30) == []
    assert ingest_and_get_silences("busy", 3 * 86_400) == [("quiet", at(0, 60))]
    assert "quiet was silent" in caplog.text
    assert ingest_and_get_silences("quiet", 60) == [("quiet", at(0, 150))]


def test_watchdog_warns_when_no_messages_arrive(caplog):
    now = 0
    watchdog = collector_log.Watchdog(90, clock=lambda: now)
    for now, landed, expected_warnings in [
        (80, 1, 0),
        (170, 0, 0),
        (171, 0, 1),
        (200, 0, 1),
        (300, 0, 2),
    ]:
        watchdog.note(Flush(landed, rejected=0))
        watchdog.check()
        assert caplog.text.count("no message") == expected_warnings


def test_bronze_ingest_processes_each_raw_file_exactly_once(lake, monkeypatch):
    store_raw(lake, make_candle_file(5, [0, 0]), make_raw_file(6, [TRUNCATED_JSON]))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        _fail_after(patch, "append")
        ingest.start_bronze_ingest(lake).awaitTermination()
    store_raw(lake, make_candle_file(900, [0, 1]))
    ingest.start_bronze_ingest(lake).awaitTermination()
    assert values(lake.bronze.read(), START) == [ms(0), ms(0), ms(0), ms(1)]
    assert values(lake.rejected_lines.read(), "line", "hour") == [
        (TRUNCATED_JSON, "00")
    ]


def test_replayed_batch_is_counted_once(spark, lake, deliver, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        _fail_after(patch, "upsert")
        deliver(monitors.track_throughput, feed(spark, ["é", "ab"], [299, 300]))
    deliver(monitors.track_throughput, feed(spark, ["abc"], [0]))
    windows = values(lake.windows.read(), "window_start", "message_count", "byte_count")
    assert windows == [(at(0), 2, 5), (at(5), 1, 2)]


def test_late_message_merges_sessions_across_midnight(spark, lake, deliver):
    deliver(monitors.track_sessions, feed(spark, ["{}"] * 3, [-100, 80, 170.000001]))
    assert merge_daily_sessions(lake.sessions.read()).count() == 3
    deliver(monitors.track_sessions, feed(spark, ["{}"], [-10]))
    sessions_df = merge_daily_sessions(lake.sessions.read())
    assert values(
        sessions_df, "connection_number", "session_start", "message_count"
    ) == [
        (1, at(0, -100), 3),
        (2, at(0, 170.000001), 1),
    ]


def test_late_quote_does_not_overwrite_newer_quote(spark, lake, deliver):
    def make_quotes_df(*messages: dict) -> DataFrame:
        return feed(spark, [json.dumps(message) for message in messages])

    deliver(
        monitors.track_quotes,
        make_quotes_df(payload(5, "A", c="1"), payload(4, "B", 30, c="2")),
    )
    deliver(
        monitors.track_quotes,
        make_quotes_df(payload(0, "A", c="9"), payload(4, "C", 29.999, c="3")),
    )
    latest_quotes = values(
        monitors.read_quote_board(lake), "symbol", "close_price", "is_stale"
    )
    assert latest_quotes == [("A", 1, False), ("B", 2, False), ("C", 3, True)]


def test_open_update_does_not_reopen_closed_candle(spark, lake, deliver):
    deliver(
        candles.track_candles,
        make_df(spark, BRONZE, [update(0, 1), update(1, 2, sent=20)]),
    )
    later_updates = [
        update(0, 3, sent=99, is_closed=None),
        update(1, 4, sent=30, is_closed=None),
    ]
    deliver(candles.track_candles, make_df(spark, BRONZE, later_updates))
    assert values(lake.candle_states.read(), "close_price", "is_closed") == [
        (1, True),
        (4, False),
    ]


def test_correction_replaces_closed_candle_contribution_to_bar(spark, lake, deliver):
    deliver(
        candles.track_bars,
        make_df(spark, BRONZE, [update(0, 9), update(1, 2), update(60, 5)]),
    )
    corrections = [update(0, 3, sent=70), update(60, 0, sent=70)]
    deliver(candles.track_bars, make_df(spark, BRONZE, corrections))
    live_bars = values(
        lake.live_bars.read(), "bar_start", "high_price", "base_volume", "candle_count"
    )
    assert live_bars == [(at(0), 3, 4, 2)]


def test_alert_is_raised_by_late_lead_candle_and_retracted_by_correction(
    spark, lake, deliver
):
    def ingest_and_get_alerts(row: dict) -> list[str]:
        def start_job(lake, updates_df):
            return candles.track_breakaways(lake, updates_df, updates_df, "LEAD")

        deliver(start_job, make_df(spark, BRONZE, [row]))
        return values(lake.breakaways.read(), "symbol")

    assert ingest_and_get_alerts(update(0, 11, open_price=10)) == []
    assert ingest_and_get_alerts(update(0, 10, "LEAD")) == ["AAA"]
    assert ingest_and_get_alerts(update(0, 11, "LEAD", sent=70, open_price=10)) == []


def test_candle_is_overdue_only_after_deadline(spark, lake, deliver):
    deliver(
        candles.track_closings,
        make_df(spark, BRONZE, [update(n, sent=20) for n in range(3)]),
    )
    closing_updates = [update(0, sent=150), update(1, sent=151)]
    deliver(candles.track_closings, make_df(spark, BRONZE, closing_updates))
    assert values(lake.overdue.read(), "deadline", "status") == [
        (at(1, 150), "late"),
        (at(2, 150), "never"),
    ]
