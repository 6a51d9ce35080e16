"""Tests for compaction, repair and retention of the raw and bronze zones."""

from __future__ import annotations
from candlelake.jobs import hourly, maintenance
from candlelake.schema import BRONZE, START
from tests.compare import assert_same_rows
from tests.rows import (
    at,
    make_candle_file,
    ms,
    payload,
    make_raw_file,
    store_raw,
    update,
    values,
)


def test_compaction_preserves_all_lines_and_splits_only_large_partitions(lake):
    large_files = [
        make_raw_file(n, [f"{n:02} {line:06}" for line in range(30)], "LARGE")
        for n in range(10)
    ]
    store_raw(
        lake,
        *large_files,
        make_raw_file(1, ["same", "same"]),
        make_raw_file(2, ["same"]),
    )
    for _ in range(2):
        maintenance.compact_raw(lake, file_bytes=1000)
    assert_same_rows(lake.compacted_raw.read(), lake.raw.read())
    symbols = values(lake.compacted_raw.files(), "symbol")
    assert symbols.count("AAA") == 1 and 1 < symbols.count("LARGE") <= 3


def test_repair_rebuilds_hour_with_late_arriving_data(lake):
    store_raw(lake, make_candle_file(5, [0, 1, 2]))
    hourly.run_last_complete_hour(lake, at(67))
    store_raw(lake, make_candle_file(90, [59]))
    assert values(
        maintenance.repair_late_hours(lake), "rows_before", "was_rebuilt"
    ) == [(3, True)]
    assert values(lake.bronze.read(), START) == [ms(0), ms(1), ms(2), ms(59)]
