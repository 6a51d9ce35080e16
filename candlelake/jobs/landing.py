"""Ingest a batch of feed messages into the raw zone."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    date_format,
    lit,
    md5,
    pmod,
    when,
    xxhash64,
)

from candlelake.operators.messages import (
    FLUSH_SECONDS,
    SOURCE_SYSTEM,
    with_reject_reason,
    wrap_in_envelopes,
)
from candlelake.session import (
    broadcast_if_small,
    cached,
    run_concurrently,
    repartition_if_small,
)
from candlelake.sources.lake import Lake
from candlelake.sources.raw_files import write_files

log = logging.getLogger(__name__)

# A symbol's flush is split across multiple files when it exceeds this many lines.
FILE_LINES = 250_000

_FLUSH_KEY = ["symbol", "flushed_at"]


@dataclass(frozen=True)
class Flush:
    landed: int
    rejected: int


def land_messages(
    lake: Lake,
    messages: DataFrame,
    batch_name: str | None = None,
    flush_seconds: int = FLUSH_SECONDS,
    source_system: str = SOURCE_SYSTEM,
    log_flushes: bool = False,
) -> Flush:
    """Append valid JSON messages to the raw zone and invalid ones to the rejected messages table.

    Files are named ``part-<flush time>-<unique>.jsonl``. Passing ``batch_name`` makes retries
    idempotent. An empty batch writes no files. ``log_flushes`` appends counts to ``lake.flushes``.
    """
    is_valid = col("line").isNotNull()
    envelopes = wrap_in_envelopes(
        repartition_if_small(messages), flush_seconds, source_system
    )
    with cached(
        envelopes.withColumn("message", when(~is_valid, col("message")))
    ) as batch:
        counts = map(count_if, (is_valid, ~is_valid, "is_too_long"))
        landed_count, rejected_count, too_long_count = batch.agg(*counts).first()
        result = Flush(landed_count, rejected_count)
        lines = batch.where(is_valid)
        writes = []
        flush_counts = lines.groupBy(*_FLUSH_KEY).agg(count("*").alias("record_count"))
        if too_long_count:
            log.warning(
                "Filing %d messages as unknown: their symbol is too long",
                too_long_count,
            )
        if result.landed:
            log.info("Landing %d messages in %s", result.landed, lake.raw.path)
            counts_for_split = flush_counts if landed_count > FILE_LINES else None
            assigned_lines = _assign_files(
                lines, batch_name or uuid.uuid4().hex, counts_for_split
            )
            writes.append(partial(write_files, assigned_lines, lake.raw))
        if result.rejected:
            log.warning("Setting aside %d messages that are not JSON", result.rejected)
            rejects = batch.where(~is_valid).withColumn("reason", lit("invalid_json"))
            writes.append(partial(lake.rejected_messages.append, rejects, batch_name))
        run_concurrently(lake.spark, *writes)
        if log_flushes and result.landed:
            lake.flushes.append(flush_counts, batch_name)
    return result


def file_prefix() -> Column:
    """Return the file name prefix derived from ``flushed_at``."""
    return concat_ws("-", lit("part"), date_format("flushed_at", "yyyyMMdd'T'HHmmss"))


def _assign_files(
    lines: DataFrame, batch_name: str, flush_counts: DataFrame | None
) -> DataFrame:
    """Add ``file_name`` and ``line_no`` deterministically, so a replay produces identical files."""
    file_key = [lit(batch_name), *_FLUSH_KEY]
    if flush_counts is not None:
        lines = lines.join(broadcast_if_small(flush_counts), _FLUSH_KEY, "left")
        num_files = ceil(col("record_count") / FILE_LINES)
        file_key.append(pmod(xxhash64("message_id", "line"), num_files))
    file_name = concat(
        file_prefix(), lit("-"), md5(concat_ws(" ", *file_key)), lit(".jsonl")
    )
    return lines.withColumns({"file_name": file_name, "line_no": col("message_id")})


def split_messages(lake: Lake, messages: DataFrame) -> None:
    """Write full days of messages to two tables: usable candle updates and rejects with reasons."""
    is_usable = col("reason").isNull()
    with cached(with_reject_reason(repartition_if_small(messages))) as classified:
        days = lake.accepted_messages.periods_of(classified)
        run_concurrently(
            lake.spark,
            lambda: lake.accepted_messages.replace_partitions(
                classified.where(is_usable), days
            ),
            lambda: lake.unusable_messages.replace_partitions(
                classified.where(~is_usable), days
            ),
        )
