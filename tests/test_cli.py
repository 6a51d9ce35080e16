"""End-to-end CLI tests, from option parsing to output tables."""

from __future__ import annotations

import json
import os
import signal
import threading
import time

import pytest

from candlelake.cli import main
from candlelake.cli.options import parse
from candlelake.hours import HourRange
from candlelake.schema import ARCHIVE, FETCHED_CANDLE, REVISION
from tests.rows import (
    at,
    candle,
    make_candle_file,
    list_data_files,
    feed,
    fetched,
    make_df,
    payload,
    make_revision,
    store_raw,
    values,
)

FIRST_HOUR_ARGS = (
    "--start-date 2025-04-01 --start-hour 0 --end-date 2025-04-01 --end-hour 1"
)


@pytest.fixture
def command(lake, monkeypatch, capsys):
    """Provide a CLI runner for the test lake that asserts the exit status and returns stdout."""
    monkeypatch.setenv("LAKE_URI", lake.root)

    def run(line: str, status: int = 0) -> str:
        assert main(line.split()) == status
        return capsys.readouterr().out

    return run


@pytest.fixture
def source(spark, tmp_path) -> str:
    """Write feed messages and return their directory. The last one is deliberately malformed."""
    texts = [
        json.dumps(payload(minute, sent=sent)) for minute in (0, 2) for sent in (20, 60)
    ]
    feed(spark, [*texts, "{torn"], [20, 60, 140, 180, 181]).write.parquet(
        f"{tmp_path}/feed"
    )
    return f"{tmp_path}/feed"


def test_option_overrides_environment_variable(monkeypatch):
    env_vars = {"START_DATE": "2025-04-01", "START_HOUR": "0", "END_DATE": "2025-04-01"}
    for name, value in {
        **env_vars,
        "END_HOUR": "9",
        "LAKE_URI": "s3a://bucket/lake",
    }.items():
        monkeypatch.setenv(name, value)
    settings = parse(["convert", "--end-hour", "2"])
    assert (settings.lake, settings.hours) == (
        "s3a://bucket/lake",
        HourRange(at(0), at(120)),
    )


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        (f"convert {FIRST_HOUR_ARGS}", "--lake"),
        ("convert --lake x --start-date 2025-04-01", "--start-hour"),
        (f"convert --lake x {FIRST_HOUR_ARGS} --end-hour 0", "holds no hour"),
        ("compact --lake x --start-date 2025-04-01", "start hour is not set"),
        ("collect --lake x", "--source"),
        ("collect --lake x --source y --flush-seconds 0", "at least 1"),
        ("query no_such_query --data x", "invalid choice"),
    ],
)
def test_invalid_arguments_exit_with_usage_error(line, complaint, monkeypatch, capsys):
    monkeypatch.setenv("LAKE_URI", "")
    with pytest.raises(SystemExit, match="2"):
        main(line.split())
    assert complaint in capsys.readouterr().err.splitlines()[-1]


def test_range_without_input_fails(command):
    command(f"convert {FIRST_HOUR_ARGS}", status=1)
    command(f"catch-up {FIRST_HOUR_ARGS}", status=1)
    assert "failed" in command("status runs")


def test_mistyped_symbol_fails(lake, command):
    store_raw(lake, make_candle_file(5, [0], "UNKNOWN"))
    command(f"convert {FIRST_HOUR_ARGS} --symbol TYPO", status=1)
    command(
        "hourly --as-of 2025-04-01T01:07 --symbol TYPO --lookahead-hours 2", status=1
    )


def test_feed_to_hourly_bars_end_to_end(spark, lake, command, source, tmp_path):
    command(f"collect --source {source} --once --source-system venue")
    command("hourly --as-of 2025-04-01T01:07")
    assert values(lake.bronze.read(), "source_system") == ["venue"] * 4
    assert "part-20250401T000500" in command("status collector")
    assert "venue" in command(f"scan {FIRST_HOUR_ARGS} --symbol AAA")
    assert "found" in command(f"coverage {FIRST_HOUR_ARGS}")
    assert "symbol=AAA/date=2025-04-01/hour=00/" in command("report manifest")

    command(f"report gaps {FIRST_HOUR_ARGS} --output {tmp_path}/gaps")
    assert values(spark.read.parquet(f"{tmp_path}/gaps"), "missing_count") == [1]

    make_df(spark, FETCHED_CANDLE, [fetched(1)]).write.parquet(f"{tmp_path}/fetched")
    command(f"refine --run-id night {FIRST_HOUR_ARGS} --through silver")
    command(f"backfill --fetched {tmp_path}/fetched")
    command(f"refine --run-id night {FIRST_HOUR_ARGS}")
    assert values(lake.hourly_bars.read(), "candle_count") == [3]
    command(f"screen --fetched {tmp_path}/fetched")
    assert lake.sound_silver.read().count() == 2


def test_streaming_commands_update_live_tables(lake, command, source):
    command(f"collect --source {source} --once")
    command("follow --once")
    command("track bars --once")
    assert values(lake.live_bars.read(), "candle_count") == [2]
    command(f"monitor sessions --source {source} --once --silence-seconds 60")
    assert command("status sessions --silence-seconds 60").count("|feed") == 2


def test_collector_shuts_down_gracefully_on_sigterm(spark, lake, command, source):
    def send_sigterm_after_first_commit() -> None:
        deadline = time.monotonic() + 120
        while not list_data_files(f"{lake.checkpoint('collect')}/commits"):
            if time.monotonic() > deadline:
                return
            time.sleep(0.1)
        os.kill(os.getpid(), signal.SIGTERM)

    threading.Thread(target=send_sigterm_after_first_commit, daemon=True).start()
    command(f"collect --source {source}")
    assert spark.streams.active == []
    assert lake.raw.read().count() == 4


def test_maintenance_commands_support_external_zone_paths(
    spark, lake, command, tmp_path
):
    store_raw(lake, make_candle_file(300, [0, 0]), make_candle_file(305, [1]))
    path_args = (
        f"--lake {tmp_path}/other --raw {lake.raw.path} --bronze {lake.bronze.path}"
    )
    assert "AAA" in command(f"repair {path_args} --since 2025-04-01")
    command(f"expire {path_args} --cutoff 2025-04-02")
    command("compact")
    assert len(list_data_files(lake.compacted_raw.path)) == 1
    assert lake.bronze.read().count() == 2


def test_loads_archive_and_applies_revisions(spark, lake, command, tmp_path):
    make_df(spark, ARCHIVE, [candle(0, 1)]).write.parquet(f"{tmp_path}/archive")
    make_df(spark, REVISION, [make_revision(0, 2, 1)]).write.parquet(
        f"{tmp_path}/revisions"
    )
    command(f"load-archive --archive {tmp_path}/archive --buckets 1000")
    command(f"revise --archive {tmp_path}/archive --revisions {tmp_path}/revisions")
    assert values(lake.archive.read(), "close_price") == [2]
    assert values(lake.archive_bars.read(), "close_price") == [2]
    assert lake.archive_versions.newest_version() == 1


def test_builtin_query_applies_supported_options(command, odd_dir):
    assert "market_beta" in command("list-queries")
    output = command(
        f"query market_beta --data {odd_dir} --lead-symbol AAAQUNO {FIRST_HOUR_ARGS}"
    )
    assert "|VEXAQUNO" in output and "|AAAQUNO " not in output
