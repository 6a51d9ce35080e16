"""Scheduled raw-to-bronze conversion, with one labelled run per hour and a run history."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime, timezone
from functools import partial

from pyspark.sql.functions import array_except, col, from_json, lit, size

from candlelake.hours import HourRange
from candlelake.jobs.conversion import LOOKAHEAD_HOURS, convert_range
from candlelake.session import run_concurrently
from candlelake.sources.datasets import create_literal_df
from candlelake.sources.lake import Lake
from candlelake.sources.raw_zone import NoRawInputError

log = logging.getLogger(__name__)

SUCCEEDED, FAILED = "succeeded", "failed"

# One hour of data rarely saturates a cluster, and much of a run is spent listing and moving files.
MAX_CONCURRENT_RUNS = 3


def run_hour(
    lake: Lake,
    hour: HourRange,
    symbols: Sequence[str] = (),
    lookahead_hours: int = LOOKAHEAD_HOURS,
) -> None:
    """Convert one hour and record the result in the run history."""
    try:
        result = convert_range(lake, hour, symbols, lookahead_hours)
    except Exception as error:
        _record_run(lake, hour, symbols=list(symbols), status=FAILED, error=str(error))
        raise
    _record_run(lake, hour, symbols=list(symbols), status=SUCCEEDED, **asdict(result))


def run_last_complete_hour(
    lake: Lake,
    as_of: datetime,
    symbols: Sequence[str] = (),
    lookahead_hours: int = LOOKAHEAD_HOURS,
) -> HourRange:
    """Convert the latest hour that ended at or before ``as_of`` and return its range."""
    hour = HourRange.last_complete(as_of)
    run_hour(lake, hour, symbols, lookahead_hours)
    return hour


def catch_up(
    lake: Lake,
    hours: HourRange,
    max_runs: int | None = None,
    max_concurrent_runs: int = MAX_CONCURRENT_RUNS,
    symbols: Sequence[str] = (),
    lookahead_hours: int = LOOKAHEAD_HOURS,
) -> dict[str, str]:
    """Concurrently convert the hours in the range that have no successful run, oldest first.

    An hour with no raw input fails without affecting the others and is retried on the next call.
    Returns a mapping of run label to status.
    """

    def try_run_hour(hour: HourRange) -> tuple[str, str]:
        try:
            run_hour(lake, hour, symbols, lookahead_hours)
        except NoRawInputError as error:
            log.error("Run %s failed: %s", hour.label, error)
            return hour.label, FAILED
        return hour.label, SUCCEEDED

    runs = (
        partial(try_run_hour, hour)
        for hour in get_pending_hours(lake, hours, symbols)[:max_runs]
    )
    return dict(run_concurrently(lake.spark, *runs, at_once=max_concurrent_runs))


def get_pending_hours(
    lake: Lake, hours: HourRange, symbols: Sequence[str] = ()
) -> list[HourRange]:
    """Return the hours with no successful run that covers ``symbols`` (all symbols if empty)."""
    covers_symbols = size("symbols") == 0
    if symbols:
        covers_symbols |= size(array_except(lit(list(symbols)), "symbols")) == 0
    succeeded_df = lake.runs.read(hours.periods()).where(
        covers_symbols & (col("status") == SUCCEEDED)
    )
    succeeded_labels = {
        row.run_label for row in succeeded_df.select("run_label").distinct().collect()
    }
    return [hour for hour in hours.hours() if hour.label not in succeeded_labels]


def _record_run(
    lake: Lake,
    hour: HourRange,
    missing_hours: list[str] | None = None,
    **run_fields: object,
) -> None:
    """Write each run attempt to its own partition so that concurrent runs do not conflict."""
    record = {
        "run_label": hour.label,
        "hour_start": hour.start,
        "attempt": uuid.uuid4().hex,
    }
    record |= {"finished_at": datetime.now(timezone.utc), **run_fields}
    # The list can have an entry for every symbol, so building one literal per entry would be slow.
    missing_hours_col = from_json(lit(json.dumps(missing_hours)), "array<string>")
    run_df = create_literal_df(lake.spark, lake.runs.schema, [record]).withColumn(
        "missing_hours", missing_hours_col
    )
    lake.runs.replace_partitions(run_df, rebalance=False)
