"""The collector's event log of completed flushes and stream silences (idle timeouts)."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    desc,
    lit,
    timestamp_micros,
    unix_micros,
)

from candlelake.functions.clock import SECOND_US
from candlelake.functions.conditions import all_not_null
from candlelake.jobs.landing import Flush, file_prefix
from candlelake.operators import feed
from candlelake.session import cached
from candlelake.sources.folders import folder_values
from candlelake.sources.lake import Lake
from candlelake.sources.table import PartitionValues

log = logging.getLogger(__name__)

# Maximum warnings written to the application log per batch. The table stores all of them.
MAX_DETAILED_WARNINGS = 20


def read_log(lake: Lake) -> DataFrame:
    """Return the event log, with one row per symbol flush and one per stream silence."""
    grouped_flushes = lake.flushes.read().groupBy("symbol", "flushed_at")
    flushes_df = grouped_flushes.agg(
        F.sum("record_count").alias("record_count")
    ).select(
        lit("flush").alias("event"),
        col("symbol").alias("subject"),
        col("flushed_at").alias("logged_at"),
        "record_count",
        file_prefix().alias("file_prefix"),
    )
    silences_df = lake.silences.read().select(
        lit("silence").alias("event"), col("stream").alias("subject"), "logged_at"
    )
    return flushes_df.unionByName(silences_df, allowMissingColumns=True)


def record_silences(
    lake: Lake, messages: DataFrame, batch_name: str, silence_seconds: int
) -> None:
    """Update ``lake.silences`` from a batch of messages.

    The latest message across all streams defines the current time, so a warning can fire before
    the idle stream resumes. A late message can invalidate a warning on its own day or the day
    before, and warnings that were not yet due fall at the end of the stored data. Only those days
    are recomputed.
    """
    sessions = lake.collector_sessions
    arrivals_df = messages.where(all_not_null("stream", "received_at"))
    merge_sessions = partial(feed.daily_sessions, silence_seconds=silence_seconds)
    affected_days = set(
        sessions.upsert(
            feed.build_partial_sessions(arrivals_df, silence_seconds),
            merge_sessions,
            batch_name,
        )
    )
    if not affected_days:
        return
    unaffected_days = sorted(
        set(map(folder_values, sessions.partitions())) - affected_days
    )
    days = _with_adjacent_days([*affected_days, *unaffected_days[-1:]], -1)
    sessions_df = sessions.read(_with_adjacent_days(days, 1))

    latest_us = sessions_df.agg(F.max(unix_micros("session_end"))).first()[0]
    deadline_us = unix_micros("session_end") + silence_seconds * SECOND_US
    is_in_days = date_format("session_end", "yyyy-MM-dd").isin([day for (day,) in days])
    timed_out_df = feed.merge_daily_sessions(sessions_df, silence_seconds).where(
        is_in_days & (deadline_us < latest_us)
    )
    with cached(
        timed_out_df.withColumn("logged_at", timestamp_micros(deadline_us))
    ) as warnings_df:
        new_df = warnings_df.join(
            lake.silences.read(days), list(lake.silences.key), "left_anti"
        )
        log_df = new_df.select(
            "stream", col("session_end").cast("string").alias("since")
        )
        for stream, since in log_df.orderBy(desc("since")).take(MAX_DETAILED_WARNINGS):
            log.warning(
                "%s was silent for over %d s after %s", stream, silence_seconds, since
            )
        lake.silences.replace_partitions(warnings_df, covering=days)


def _with_adjacent_days(
    days: Iterable[PartitionValues], offset_days: int
) -> list[PartitionValues]:
    dates = [date.fromisoformat(day) for (day,) in days]
    return sorted(
        {((day + timedelta(n)).isoformat(),) for day in dates for n in (0, offset_days)}
    )


class Watchdog:
    """Warns of a full feed outage, which per-batch checks miss because no batch is triggered."""

    def __init__(
        self, seconds: float, clock: Callable[[], float] = time.monotonic
    ) -> None:
        self._seconds, self._clock = seconds, clock
        self._last_sign = clock()

    def note(self, flush_result: Flush) -> None:
        if flush_result.landed or flush_result.rejected:
            self._last_sign = self._clock()

    def check(self) -> None:
        """Warn once for every ``seconds`` without a message."""
        if self._clock() - self._last_sign > self._seconds:
            log.warning("The feed has sent no message for %d seconds", self._seconds)
            self._last_sign = self._clock()
