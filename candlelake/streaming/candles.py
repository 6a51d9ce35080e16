"""Live tables maintained from a stream of bronze updates.

Every merge here keeps the highest-ranked row per key, so replaying a batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from candlelake.functions.clock import HOUR_MS, MINUTE_MS
from candlelake.operators.arrivals import closings, overdue, candle_arrivals
from candlelake.operators.bars import bars
from candlelake.operators.market import breakaways
from candlelake.operators.silver import (
    candle_states,
    select_closed_updates,
    select_keyed_updates,
    newest_candles,
    filter_one_minute,
)
from candlelake.sources.lake import Lake
from candlelake.sources.table import Table
from candlelake.streaming.runner import start


def track_candles(
    lake: Lake, updates: DataFrame, every_seconds: int | None = None
) -> StreamingQuery:
    """Maintain the best known state of each candle in ``lake.candle_states``."""

    def process_batch(batch_df: DataFrame, _batch_name: str) -> None:
        lake.candle_states.upsert(batch_df, candle_states)

    return start(
        select_keyed_updates(updates),
        lake.checkpoint("candles"),
        process_batch,
        every_seconds,
    )


def track_closings(
    lake: Lake, updates: DataFrame, every_seconds: int | None = None
) -> StreamingQuery:
    """Maintain alerts in ``lake.overdue`` for candles that closed late or are still open.

    An alert is due once its ``deadline`` has passed. ``lake.closings`` records when each candle
    first closed, and each batch recomputes alerts only for the affected hours.
    """

    def process_batch(batch_df: DataFrame, _batch_name: str) -> None:
        if hours := lake.closings.upsert(batch_df, closings):
            lake.overdue.replace_partitions(
                overdue(lake.closings.read(hours)), covering=hours
            )

    return start(
        candle_arrivals(updates),
        lake.checkpoint("closings"),
        process_batch,
        every_seconds,
    )


def track_bars(
    lake: Lake,
    updates: DataFrame,
    every_seconds: int | None = None,
    width_ms: int = 15 * MINUTE_MS,
) -> StreamingQuery:
    """Aggregate final one-minute candles into bars in ``lake.live_bars``."""
    if HOUR_MS % width_ms:
        raise ValueError(f"Live bars of {width_ms} ms do not divide an hour")
    transform = partial(bars, width_ms=width_ms)
    return _start_derived_stream(
        lake, "bars", updates, transform, lake.live_bars, every_seconds
    )


def track_breakaways(
    lake: Lake,
    updates: DataFrame,
    lead_updates: DataFrame,
    lead_symbol: str,
    every_seconds: int | None = None,
) -> StreamingQuery:
    """Maintain the candles that diverge from the lead symbol in ``lake.breakaways``.

    Both inputs may be the same stream. For a given minute, either side may arrive first.
    """
    is_lead = col("symbol") == lead_symbol
    combined_df = updates.where(~is_lead).unionByName(lead_updates.where(is_lead))
    transform = partial(breakaways, lead_symbol=lead_symbol)
    return _start_derived_stream(
        lake, "breakaways", combined_df, transform, lake.breakaways, every_seconds
    )


def _start_derived_stream(
    lake: Lake,
    job_name: str,
    updates: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    target_table: Table,
    every_seconds: int | None,
) -> StreamingQuery:
    """Upsert each batch into the job's final candles, then recompute the affected hours.

    A corrected close therefore supersedes the earlier one and can retract a previous result.
    """
    final_candles = lake.final_minutes(job_name)

    def process_batch(batch_df: DataFrame, _batch_name: str) -> None:
        hours = final_candles.upsert(batch_df, newest_candles)
        if hours:
            target_table.replace_partitions(
                transform(final_candles.read(hours)), covering=hours
            )

    return start(
        select_closed_updates(filter_one_minute(updates)),
        lake.checkpoint(job_name),
        process_batch,
        every_seconds,
    )
