"""Feed activity metrics: throughput, connection sessions and collector flush batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_interval,
    octet_length,
    session_window,
    stack,
    timestamp_micros,
    unix_micros,
    when,
)

from candlelake.functions.clock import DAY_US, SECOND_US, floor_to
from candlelake.operators.messages import FLUSH_SECONDS, IDLE_TIMEOUT_SECONDS
from candlelake.operators.series import AssociativeAggregate, Series
from candlelake.operators.timers import with_deadline

_STREAM_SERIES = Series(("stream",), "time", DAY_US)


def window_contributions(
    messages: DataFrame, flush_seconds: int = FLUSH_SECONDS
) -> DataFrame:
    """Return each message's contribution to the totals of its stream's tumbling window."""
    window_start = floor_to(unix_micros("received_at"), flush_seconds * SECOND_US)
    return messages.select(
        "stream",
        timestamp_micros(window_start).alias("window_start"),
        lit(1).alias("message_count"),
        octet_length("message").alias("byte_count"),
        col("received_at").alias("first_received"),
        col("received_at").alias("last_received"),
    )


def add_up_windows(windows: DataFrame) -> DataFrame:
    """Aggregate ``window_contributions`` rows or earlier totals by stream and window."""
    return windows.groupBy("stream", "window_start").agg(
        F.sum("message_count").alias("message_count"),
        F.sum("byte_count").alias("byte_count"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )


def _session_aggregates() -> list[Column]:
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("message_count").alias("message_count"),
    ]


def build_partial_sessions(
    messages: DataFrame, silence_seconds: int = IDLE_TIMEOUT_SECONDS
) -> DataFrame:
    """Pre-aggregate messages into partial sessions, one per stream and time bucket.

    Buckets are only as wide as the idle timeout, so a session cannot time out within one.
    """
    start_us = unix_micros("session_start")
    return (
        messages.select(
            "stream",
            col("received_at").alias("session_start"),
            col("received_at").alias("session_end"),
            lit(1).alias("message_count"),
        )
        .groupBy(
            "stream",
            floor_to(start_us, DAY_US).alias("day"),
            floor_to(start_us, silence_seconds * SECOND_US).alias("slot"),
        )
        .agg(*_session_aggregates())
        .drop("day", "slot")
    )


def daily_sessions(
    pieces: DataFrame, silence_seconds: int = IDLE_TIMEOUT_SECONDS
) -> DataFrame:
    """Merge partial sessions not separated by an idle timeout, per stream and UTC day."""
    duration_us = unix_micros("session_end") - unix_micros("session_start")
    gap_seconds = duration_us.cast("decimal(18,0)") / SECOND_US + silence_seconds
    return (
        pieces.groupBy(
            "stream",
            floor_to(unix_micros("session_start"), DAY_US).alias("day"),
            session_window("session_start", make_interval(secs=gap_seconds)),
        )
        .agg(*_session_aggregates())
        .select(*pieces.columns)
    )


def merge_daily_sessions(
    sessions: DataFrame, silence_seconds: int = IDLE_TIMEOUT_SECONDS
) -> DataFrame:
    """Merge daily sessions across midnight and number each stream's connections from 1."""
    idle_us = col("time") - unix_micros("previous.session_end")
    is_new_session = coalesce(idle_us > silence_seconds * SECOND_US, lit(True))
    with_time = sessions.withColumn("time", unix_micros("session_start"))
    lagged = _STREAM_SERIES.with_previous(_STREAM_SERIES.blocks(with_time))
    return (
        _STREAM_SERIES.running(
            lagged,
            connection_number=AssociativeAggregate.sum(is_new_session.cast("long")),
        )
        .groupBy("stream", "connection_number")
        .agg(*_session_aggregates())
        .select(*sessions.columns, "connection_number")
    )


def compute_flush_batches(
    messages: DataFrame,
    flush_seconds: int = FLUSH_SECONDS,
    silence_seconds: int = IDLE_TIMEOUT_SECONDS,
) -> DataFrame:
    """Compute the batches of a collector that checks its flush timer only when a message arrives.

    A batch ends with the first message after the timer expires, with an idle timeout that drops the
    connection, or with the end of the stream.
    """
    flush_us = flush_seconds * SECOND_US
    timeout_us = silence_seconds * SECOND_US
    arrival_counts = messages.groupBy(
        "stream", unix_micros("received_at").alias("time")
    ).count()
    with_deadlines = with_deadline(arrival_counts, ["stream"], flush_us, timeout_us)

    # When messages share the timestamp that resets the timer, the first closes the current batch
    # and the rest start the next one. A batch is keyed by its deadline.
    time, count = col("time"), col("count")
    current_count = when(col("deadline").isNull(), 0).when(time >= col("deadline"), 1)
    current_count = current_count.otherwise(count)
    batch_counts = stack(
        lit(2), col("deadline"), current_count, time + flush_us, count - current_count
    )
    batches = (
        with_deadlines.select(
            "stream", time.alias("received"), batch_counts.alias("time", "messages")
        )
        .where(col("messages") > 0)
        .groupBy("stream", "time")
        .agg(
            F.sum("messages").alias("record_count"),
            F.min("received").alias("first"),
            F.max("received").alias("last"),
        )
    )
    blocks = _STREAM_SERIES.with_totals(
        _STREAM_SERIES.blocks(batches), final_deadline=F.max("time")
    )
    reason = (
        when(col("last") >= time, "time_interval")
        .when(time == col("final_deadline"), "cancelled")
        .otherwise("message_timeout")
    )
    flush_delay = when(reason == "message_timeout", timeout_us).otherwise(0)
    return _STREAM_SERIES.running(
        blocks, batch_no=AssociativeAggregate.sum(lit(1))
    ).select(
        "stream",
        "batch_no",
        "record_count",
        timestamp_micros("first").alias("first_received"),
        timestamp_micros("last").alias("last_received"),
        timestamp_micros(col("last") + flush_delay).alias("flush_time"),
        reason.alias("reason"),
    )
