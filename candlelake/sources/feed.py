"""Streaming sources of feed messages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, shiftleft

from candlelake.schema import FEED_MESSAGE
from candlelake.session import rate_limit_options

FEED_FORMATS = ("parquet", "json", "kafka")

# Kafka offsets are only unique per partition, so message IDs store the partition above these bits.
_OFFSET_BITS = 48


def read_feed(
    spark: SparkSession,
    source: str,
    source_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the feed as a stream of (message_id, stream, received_at, message).

    ``source`` is either a directory of incoming files with these columns or a Kafka topic.
    """
    if not source:
        raise ValueError("The source of the feed is not set")
    reader = spark.readStream.format(source_format)
    options = dict(options or {})
    if source_format == "kafka":
        return from_kafka_records(reader.load(subscribe=source, **options))
    rate_limit = {} if "maxFilesPerTrigger" in options else rate_limit_options(spark)
    return reader.schema(FEED_MESSAGE).load(source, **(rate_limit | options))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to feed messages. ``stream`` is the key, falling back to the topic."""
    partition_bits = shiftleft(col("partition").cast("long"), _OFFSET_BITS)
    return records.select(
        (partition_bits + col("offset")).alias("message_id"),
        coalesce(col("key").cast("string"), "topic").alias("stream"),
        col("timestamp").alias("received_at"),
        coalesce(col("value").cast("string"), lit("")).alias("message"),
    )
