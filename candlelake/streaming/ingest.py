"""Streaming ingestion of feed messages into the raw zone, and of raw files into bronze."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from candlelake.functions.clock import DAY_MS, SECOND_MS
from candlelake.jobs.landing import Flush, land_messages
from candlelake.operators.bronze import to_valid_bronze, rejected
from candlelake.operators.messages import FLUSH_SECONDS, SOURCE_SYSTEM
from candlelake.sources.lake import Lake
from candlelake.streaming.collector_log import record_silences
from candlelake.streaming.runner import start


def collect(
    lake: Lake,
    messages: DataFrame,
    every_seconds: int | None = None,
    flush_seconds: int = FLUSH_SECONDS,
    source_system: str = SOURCE_SYSTEM,
    on_flush: Callable[[Flush], object] | None = None,
    silence_seconds: int | None = None,
) -> StreamingQuery:
    """Land every message of a replayable stream in the raw zone exactly once.

    ``on_flush`` receives each batch's counts after it is written but before it is committed. If it
    raises, the collector stops and reprocesses that batch on restart. Setting ``silence_seconds``
    also enables the flush and silence log (see ``collector_log``).
    """
    if not flush_seconds or flush_seconds < 0:
        raise ValueError("The flush interval must be a positive number of seconds")
    log_enabled = silence_seconds is not None
    if log_enabled and not 0 < silence_seconds * SECOND_MS < DAY_MS:
        raise ValueError("The silence timeout must be positive and shorter than a day")

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        flush_result = land_messages(
            lake, batch_df, batch_name, flush_seconds, source_system, log_enabled
        )
        if log_enabled:
            record_silences(lake, batch_df, batch_name, silence_seconds)
        if on_flush:
            on_flush(flush_result)

    return start(messages, lake.checkpoint("collect"), process_batch, every_seconds)


def start_bronze_ingest(
    lake: Lake, every_seconds: int | None = None, max_files: int | None = None
) -> StreamingQuery:
    """Append each raw file to bronze once, as it arrives. Use this instead of the hourly runs."""

    def process_batch(lines_df: DataFrame, batch_name: str) -> None:
        lake.bronze.append(to_valid_bronze(lines_df), batch_name)
        lake.rejected_lines.append(
            rejected(lines_df).withColumn("run", lit("follow")), batch_name
        )

    return start(
        lake.raw.read_stream(max_files),
        lake.checkpoint("convert"),
        process_batch,
        every_seconds,
    )
