"""Ingestion metrics: latency, out-of-order updates, row counts and late candle closes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    timestamp_millis,
    try_subtract,
    unix_micros,
    unix_millis,
    when,
    xxhash64,
)

from candlelake.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    SECOND_US,
    date_hour_partitions,
    floor_to,
)
from candlelake.functions.conditions import all_not_null
from candlelake.operators.messages import IDLE_TIMEOUT_SECONDS
from candlelake.operators.risk import QUANTILE_ACCURACY
from candlelake.operators.series import AssociativeAggregate, Series
from candlelake.operators.silver import filter_one_minute
from candlelake.schema import CANDLE_KEY, MINUTE_KEY, START

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# Each HyperLogLog sketch has 2 ** 15 buckets: 32 KiB at most, with a standard error of 0.6%.
SKETCH_BITS = 15

_RECEIPT_SERIES = Series(("stream",), "time", 60 * SECOND_US)


def latency_ms() -> Column:
    """Return ingestion time minus exchange event time. Clock skew can make it negative."""
    return try_subtract(unix_millis("ingestion_time"), col("event_time_ms"))


def latency_quantiles(updates: DataFrame) -> DataFrame:
    """Compute the min, max and approximate quantiles of latency, per stream and overall."""
    quantiles = percentile_approx(
        "latency", list(LATENCY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    rollup_df = (
        updates.select("stream", latency_ms().alias("latency"))
        .where(all_not_null("stream", "latency"))
        .rollup("stream")
        .agg(
            count("*").alias("row_count"),
            F.min("latency").alias("min_ms"),
            F.max("latency").alias("max_ms"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(LATENCY_QUANTILES)
            ),
        )
    )
    return rollup_df.select(
        when(all_not_null("stream"), "stream").otherwise("all").alias("level"),
        coalesce("stream", lit("ALL")).alias("stream"),
        *rollup_df.columns[1:],
    )


def disorder(updates: DataFrame) -> DataFrame:
    """Count the updates received out of event-time order per stream, with their maximum lateness.

    The maximum lateness is the watermark delay a downstream reader needs to avoid dropping rows.
    """
    valid_df = updates.where(all_not_null("stream", "ingestion_time", "event_time_ms"))
    ingestion_us = unix_micros("ingestion_time").alias("time")
    arrivals_df = valid_df.groupBy("stream", ingestion_us, "event_time_ms").count()
    running_max_df = _RECEIPT_SERIES.running(
        _RECEIPT_SERIES.split(arrivals_df),
        inclusive=False,
        newest=AssociativeAggregate.max(col("event_time_ms")),
    )
    lateness = greatest(try_subtract("newest", "event_time_ms"), lit(0))
    return running_max_df.groupBy("stream").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(lateness > 0, col("count")).otherwise(0)).alias("overtaken_count"),
        F.max(lateness).alias("max_lateness_ms"),
    )


def hourly_sketches(updates: DataFrame) -> DataFrame:
    """Compute the row count and a mergeable HLL sketch of distinct candles per ingestion hour."""
    hour = floor_to(unix_millis("ingestion_time"), HOUR_MS)
    return (
        updates.where(all_not_null(*CANDLE_KEY, "ingestion_time"))
        .groupBy(hour.alias("hour_start_ms"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64(*CANDLE_KEY), SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_candles(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct candles per hour, per day and overall by merging the hourly sketches."""
    rollup_df = (
        sketches_df.withColumns(date_hour_partitions("hour_start_ms"))
        .rollup("date", "hour")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("candle_estimate"),
        )
    )
    level = (
        when(all_not_null("hour"), "hour")
        .when(all_not_null("date"), "day")
        .otherwise("all")
    )
    return rollup_df.select(
        level.alias("level"),
        when(all_not_null("date"), concat_ws(" ", "date", "hour"))
        .otherwise("ALL")
        .alias("period"),
        "row_count",
        "candle_estimate",
    )


def candle_arrivals(updates: DataFrame) -> DataFrame:
    """Return each one-minute update's candle key and, for closed updates, the ingestion time."""
    valid_df = filter_one_minute(updates).where(
        all_not_null(*MINUTE_KEY, "ingestion_time")
    )
    closed_at = when(col("is_closed"), col("ingestion_time"))
    return valid_df.select(*MINUTE_KEY, closed_at.alias("first_closed_at"))


def closings(seen: DataFrame) -> DataFrame:
    """Reduce ``candle_arrivals`` to each candle's earliest closed-update arrival time, if any."""
    return seen.groupBy(*MINUTE_KEY).agg(
        F.min("first_closed_at").alias("first_closed_at")
    )


def overdue(candles: DataFrame, grace_seconds: int = IDLE_TIMEOUT_SECONDS) -> DataFrame:
    """Filter ``closings`` to candles that closed after their deadline or have not closed yet."""
    deadline = timestamp_millis(col(START) + (MINUTE_MS + grace_seconds * SECOND_MS))
    closed_at = col("first_closed_at")
    return candles.where(closed_at.isNull() | (closed_at > deadline)).select(
        *MINUTE_KEY,
        deadline.alias("deadline"),
        closed_at,
        when(closed_at.isNull(), "never").otherwise("late").alias("status"),
    )
