"""Replay a stored table through a streaming job, for backfills or to test restarts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from candlelake.session import new_scratch_path

NUM_BATCHES = 3


def split_into_batches(
    df: DataFrame, arrival_time: Column, count: int
) -> list[DataFrame]:
    """Split ``df`` into ``count`` batches of roughly equal size, ordered by ``arrival_time``.

    Rows with the same timestamp share a batch; rows with a null timestamp go in the first.
    """
    fractions = [i / count for i in range(1, count + 1)]
    quantiles = df.agg(
        percentile_approx(unix_micros(arrival_time), fractions, 100)
    ).first()[0]
    bounds = [timestamp_micros(lit(bound)) for bound in (quantiles or [0] * count)[:-1]]
    lower_filters = [lit(True), *(arrival_time > bound for bound in bounds)]
    upper_filters = [
        *((arrival_time <= bound) | arrival_time.isNull() for bound in bounds),
        lit(True),
    ]
    return [
        df.where(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]


def stream_batches(
    df: DataFrame, arrival_col: str, count: int = NUM_BATCHES
) -> Iterator[DataFrame]:
    """Append ``df`` to a file source one batch at a time, yielding the stream after each batch."""
    spark = df.sparkSession
    source_path = new_scratch_path(spark)
    for batch_df in split_into_batches(df, col(arrival_col), count):
        batch_df.write.parquet(source_path, mode="append")
        yield spark.readStream.schema(df.schema).parquet(source_path)


def replay(
    df: DataFrame,
    arrival_col: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    count: int = NUM_BATCHES,
) -> None:
    """Run a streaming job over all of ``df``, restarting it from its checkpoint for each batch."""
    for stream_df in stream_batches(df, arrival_col, count):
        start_query(stream_df).awaitTermination()
