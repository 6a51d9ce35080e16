"""Start streaming queries that merge their micro-batches into tables.

A watermark bounds streaming state by dropping late rows, but corrections here arrive hours late.
Unbounded state is therefore stored in partitioned tables, and each batch reads and rewrites only
the affected periods. Memory use stays constant and late data is never dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(
    stream_df: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, str], object],
    every_seconds: int | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, batch_name)`` for each micro-batch.

    A batch replayed after a failure keeps its name. Without ``every_seconds``, the query processes
    all available data and then stops. Apply filters and projections to ``stream_df`` itself:
    operations inside ``process_batch`` are not pushed down to the scan.
    """

    def process_named_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"batch-{query_id}-{batch_id}")

    writer = stream_df.writeStream.foreachBatch(process_named_batch).outputMode(
        output_mode
    )
    if every_seconds:
        writer = writer.trigger(processingTime=f"{every_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start(checkpointLocation=checkpoint_path)
