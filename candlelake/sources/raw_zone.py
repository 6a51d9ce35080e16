"""Read hour ranges from the raw zone, and restore the zone from a DataFrame of raw lines."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import timestamp_millis, unix_millis

from candlelake.functions.clock import date_hour_partitions, parse_hour_ms
from candlelake.hours import HOUR, HourRange, as_utc
from candlelake.operators.messages import UNKNOWN_SYMBOL
from candlelake.sources.folders import folder_values
from candlelake.sources.lake import Lake
from candlelake.sources.raw_files import write_files
from candlelake.sources.table import Table

log = logging.getLogger(__name__)


class NoRawInputError(FileNotFoundError):
    """Raised when a range has no raw partitions, or no lines for a requested symbol."""


@dataclass(frozen=True)
class RawScan:
    """The raw lines in an hour range, and the ranges of missing partitions per symbol."""

    lines: DataFrame
    missing_hours: dict[str, list[HourRange]]


def scan_hours(
    raw_table: Table,
    hours: HourRange,
    symbols: Sequence[str] = (),
    scan_all_symbols: bool = False,
) -> RawScan:
    """Read the lines flushed in ``hours``, optionally filtered to ``symbols``.

    With ``scan_all_symbols``, ``symbols`` filters only the missing-hours report. Missing partitions
    are reported and skipped. A range with no partitions at all raises an error, because either the
    collector is down or the range or location is wrong. Each directory is listed once.
    """
    scanned_symbols = (
        raw_table.symbols() if scan_all_symbols or not symbols else symbols
    )
    partitions = raw_table.partitions(hours.periods(), scanned_symbols)
    if not partitions:
        raise NoRawInputError(f"{raw_table.path} has no folder for {hours}")
    hour_starts = defaultdict(list)
    for symbol, date, hour in map(folder_values, partitions):
        hour_starts[symbol].append(as_utc(datetime.fromisoformat(f"{date}T{hour}")))
    expected = symbols or [
        symbol for symbol in scanned_symbols if symbol != UNKNOWN_SYMBOL
    ]
    missing = {
        symbol: gaps
        for symbol in expected
        if (gaps := _find_missing_ranges(hours, hour_starts[symbol]))
    }
    for symbol, gaps in missing.items():
        log.warning("%s has no raw folder for %s", symbol, ", ".join(map(str, gaps)))
    return RawScan(raw_table.read_partitions(partitions), missing)


def _find_missing_ranges(
    hours: HourRange, hour_starts: list[datetime]
) -> list[HourRange]:
    adjacent_hours = pairwise([hours.start - HOUR, *sorted(hour_starts), hours.end])
    return [
        HourRange(prev + HOUR, curr)
        for prev, curr in adjacent_hours
        if curr - prev > HOUR
    ]


def partition_start_time() -> Column:
    """Return the start timestamp of a raw partition's hour."""
    return timestamp_millis(parse_hour_ms("date", "hour"))


def read_raw_lines(raw_table: Table, hours: HourRange | None = None) -> DataFrame:
    """Read raw lines in the schema reports expect. ``flushed_at`` is the partition's hour."""
    lines_df = raw_table.read(hours.periods() if hours else None, with_file_name=True)
    return lines_df.select(
        "file_name", "symbol", partition_start_time().alias("flushed_at"), "line"
    )


def with_partition_columns(lines_df: DataFrame) -> DataFrame:
    """Add the ``date`` and ``hour`` partition columns, derived from ``flushed_at``."""
    return lines_df.withColumns(date_hour_partitions(unix_millis("flushed_at")))


def restore_files(lines_df: DataFrame, raw_table: Table) -> None:
    """Write lines (file_name, line_no, symbol, flushed_at, line) to the raw zone as files."""
    write_files(with_partition_columns(lines_df), raw_table)


def create_lake_from_lines(lines_df: DataFrame) -> Lake:
    """Create a scratch lake and populate its raw zone from ``lines_df``."""
    lake = Lake.scratch(lines_df.sparkSession)
    restore_files(lines_df, lake.raw)
    return lake
