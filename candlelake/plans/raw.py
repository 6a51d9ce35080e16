"""Queries on feed messages and on the raw zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, octet_length

from candlelake.hours import HourRange
from candlelake.jobs import landing, maintenance
from candlelake.operators import feed, messages, raw_reports
from candlelake.operators.bronze import to_envelope_table
from candlelake.plans.settings import COVERED_HOURS, SCANNED_HOURS, SCHEDULED_AT
from candlelake.schema import PARTITION_COLUMNS
from candlelake.session import repartition_if_small
from candlelake.sources.datasets import load
from candlelake.sources.lake import Lake
from candlelake.sources.raw_zone import (
    create_lake_from_lines,
    scan_hours,
    with_partition_columns,
)


def envelope_wrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSONL envelope for each message, or null if the message is not valid JSON."""
    envelopes = messages.wrap_in_envelopes(
        repartition_if_small(load(spark, data_dir, "feed_messages"))
    )
    return envelopes.select("message_id", "line")


def raw_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each JSON message's raw partition keys and path from its symbol and flush time."""
    envelopes = messages.wrap_in_envelopes(
        repartition_if_small(load(spark, data_dir, "feed_messages"))
    )
    valid = envelopes.where(col("line").isNotNull())
    return valid.select(
        "message_id", *PARTITION_COLUMNS, raw_reports.folder_path().alias("path")
    )


def raw_jsonl_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land a recorded feed in the raw zone in one batch, and return the stored lines."""
    lake = Lake.scratch(spark)
    landing.land_messages(lake, load(spark, data_dir, "feed_messages"))
    return lake.raw.read()


def malformed_message_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and malformed messages separately; return the malformed ones with reasons."""
    lake = Lake.scratch(spark)
    landing.split_messages(lake, load(spark, data_dir, "feed_messages"))
    return lake.unusable_messages.read()


def flush_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each stream into batches using a drifting flush timer and an idle timeout."""
    return feed.compute_flush_batches(load(spark, data_dir, "feed_messages"))


def raw_jsonl_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw zone files into an envelope table, flagging corrupt records."""
    return to_envelope_table(
        create_lake_from_lines(load(spark, data_dir, "raw_lines")).raw.read()
    )


def partition_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw partition's symbol, date, hour and size using only the file listing."""
    files = create_lake_from_lines(load(spark, data_dir, "raw_lines")).raw.files()
    return files.groupBy(*PARTITION_COLUMNS).agg(F.sum("file_size").alias("byte_count"))


def hour_range_scan(
    spark: SparkSession,
    data_dir: str,
    hours: HourRange = SCANNED_HOURS,
    symbols: Sequence[str] = (),
) -> DataFrame:
    """Read only the raw files flushed within the hour range into an envelope table."""
    lake = create_lake_from_lines(load(spark, data_dir, "raw_lines"))
    return to_envelope_table(scan_hours(lake.raw, hours, symbols).lines)


def previous_hour_scan(
    spark: SparkSession, data_dir: str, as_of: datetime = SCHEDULED_AT
) -> DataFrame:
    """Read envelopes flushed in the last complete hour before ``as_of`` and add a run label."""
    lake = create_lake_from_lines(load(spark, data_dir, "raw_lines"))
    hour = HourRange.last_complete(as_of)
    envelopes = to_envelope_table(scan_hours(lake.raw, hour).lines)
    return envelopes.withColumn("run_label", lit(hour.label))


def partition_coverage(
    spark: SparkSession, data_dir: str, hours: HourRange = COVERED_HOURS
) -> DataFrame:
    """Report whether a raw partition exists for each symbol and hour in the range."""
    return raw_reports.coverage(load(spark, data_dir, "raw_lines"), hours)


def range_request_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each reprocessing request and report how much raw input it covers."""
    requests = load(spark, data_dir, "run_requests")
    return raw_reports.check_requests(requests, load(spark, data_dir, "raw_lines"))


def raw_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the path, size and ingestion time range of every raw file."""
    return raw_reports.manifest(
        repartition_if_small(load(spark, data_dir, "raw_lines"))
    )


def duplicate_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw files that duplicate an earlier file's lines, with the original file's path."""
    return raw_reports.duplicate_files(load(spark, data_dir, "raw_lines"))


def misfiled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's lines stored in another symbol's raw partitions."""
    return raw_reports.misfiled_lines(
        repartition_if_small(load(spark, data_dir, "raw_lines"))
    )


def flush_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag in hours from candle start to flush, to size the lookahead for runs."""
    return raw_reports.flush_lags(
        repartition_if_small(load(spark, data_dir, "raw_lines"))
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types observed in payloads, including keys that bronze drops."""
    return raw_reports.schema_drift(
        repartition_if_small(load(spark, data_dir, "raw_lines"))
    )


def cast_failure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute bronze nulls to either missing raw values or failed casts."""
    return raw_reports.cast_failures(
        repartition_if_small(load(spark, data_dir, "raw_lines"))
    )


def raw_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small files in each raw partition and return the resulting partition stats."""
    lines = load(spark, data_dir, "raw_lines")
    lake = create_lake_from_lines(lines)
    maintenance.compact_raw(lake)
    files_before = count_distinct("file_name").alias("files_before")
    before = with_partition_columns(lines).groupBy(*PARTITION_COLUMNS).agg(files_before)
    after = (
        lake.compacted_raw.files()
        .groupBy(*PARTITION_COLUMNS)
        .agg(count("*").alias("files_after"))
    )
    line_stats = (
        lake.compacted_raw.read()
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count("*").alias("line_count"),
            count_distinct("line").alias("distinct_lines"),
            F.sum(octet_length("line") + 1).alias("byte_count"),
        )
    )
    return before.join(after, list(PARTITION_COLUMNS)).join(
        line_stats, list(PARTITION_COLUMNS)
    )
