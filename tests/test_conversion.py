"""Tests for the raw zone and its conversion jobs. Truncated lines are synthetic test data."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from candlelake.hours import HourRange
from candlelake.jobs import hourly
from candlelake.schema import BRONZE, RUN_REQUEST
from candlelake.sources.raw_files import arrow_uri
from candlelake.sources.raw_zone import NoRawInputError, scan_hours
from candlelake.sources.storage import Storage
from tests.rows import (
    at,
    make_candle_file,
    list_data_files,
    ms,
    make_raw_file,
    store_raw,
    update,
    values,
)


def hours(start: int, end: int) -> HourRange:
    return HourRange(at(60 * start), at(60 * end))


def with_symbol(symbol: str, rows: list[dict]) -> list[dict]:
    return [{**row, "symbol": symbol} for row in rows]


def test_arrow_uri_converts_each_storage_scheme():
    paths = ["file:/a b/c", "hdfs://node:8020/raw", "s3a://bucket/raw"]
    assert list(map(arrow_uri, paths)) == [
        "file:///a%20b/c",
        paths[1],
        "s3://bucket/raw",
    ]


def test_raw_write_preserves_file_names_and_line_order(lake):
    store_raw(lake, make_raw_file(427, ["b", "a", "é"])[::-1])
    path = "symbol=AAA/date=2025-04-01/hour=07/part427.jsonl"
    assert list_data_files(lake.raw.path) == {path}
    assert Path(lake.raw.path, path).read_bytes() == "b\na\né\n".encode()


def test_scan_prunes_partitions_and_reports_missing_hours(lake):
    store_raw(
        lake,
        *(make_raw_file(n, [f"{s} {n}"], s) for n in (-1, 0, 120, 180) for s in "AB"),
    )
    scan = scan_hours(lake.raw, hours(0, 3), ["A"])
    assert values(scan.lines, "line", "hour") == [("A 0", "00"), ("A 120", "02")]
    assert len(scan.lines.inputFiles()) == 2
    assert scan.missing_hours == {"A": [hours(1, 2)]}
    with pytest.raises(NoRawInputError):
        scan_hours(lake.raw, hours(1, 2))
    with pytest.raises(NoRawInputError):
        scan_hours(lake.raw, hours(0, 3), ["C"])


def test_run_lists_each_directory_once_and_reports_inactive_symbol(
    lake, monkeypatch, caplog
):
    store_raw(
        lake,
        make_candle_file(5, [0]),
        make_candle_file(65, [59]),
        make_candle_file(-100, [-101], "DEAD"),
    )
    glob_counts = Counter()
    original_glob = Storage.glob

    def counting_glob(storage: Storage, pattern: str) -> list[str]:
        glob_counts[pattern] += pattern.startswith(lake.raw.path)
        return original_glob(storage, pattern)

    monkeypatch.setattr(Storage, "glob", counting_glob)
    hourly.run_hour(lake, hours(0, 1))
    assert sorted((+glob_counts).values()) == [1, 1, 1]
    assert values(lake.runs.read(), "missing_hours") == [[f"DEAD {hours(0, 2)}"]]
    assert "DEAD has no raw folder" in caplog.text


def test_single_symbol_run_leaves_hour_pending_for_other_symbols(lake):
    store_raw(lake, make_candle_file(5, [0], "A"), make_candle_file(5, [0], "B"))
    hourly.run_hour(lake, hours(0, 1), ["A"])
    pending = [
        hourly.get_pending_hours(lake, hours(0, 1), list(symbols))
        for symbols in ("A", "AB", "")
    ]
    assert list(map(len, pending)) == [0, 1, 1]


def test_catch_up_resumes_and_retries_only_failed_hours(lake):
    store_raw(lake, make_candle_file(5, [0]), make_candle_file(185, [179]))
    assert hourly.catch_up(lake, hours(0, 3), max_runs=1) == {"2025040100": "succeeded"}
    assert hourly.catch_up(lake, hours(0, 3)) == {
        "2025040101": "failed",
        "2025040102": "succeeded",
    }
    store_raw(lake, make_candle_file(65, [60, 61]))
    assert hourly.catch_up(lake, hours(0, 3)) == {"2025040101": "succeeded"}
    assert hourly.catch_up(lake, hours(0, 3)) == {}
    assert values(lake.runs.read(), "run_label", "status", "row_count") == [
        ("2025040100", "succeeded", 1),
        ("2025040101", "failed", None),
        ("2025040101", "succeeded", 2),
        ("2025040102", "succeeded", 1),
    ]
