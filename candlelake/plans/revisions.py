"""Queries that apply late, corrected and withdrawn candles to the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, sequence, struct

from candlelake.jobs import revisions as jobs
from candlelake.operators.revisions import change_feed, drop_withdrawn
from candlelake.schema import START
from candlelake.sources.datasets import load
from candlelake.sources.lake import Lake


def _load_archive_and_revisions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "candle_archive"), load(
        spark, data_dir, "candle_revisions"
    )


def candle_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive, upsert each revision batch, and return the non-withdrawn candles."""
    archive, revisions = _load_archive_and_revisions(spark, data_dir)
    lake = Lake.scratch(spark)
    jobs.upsert_archive(lake, archive)
    jobs.merge_revisions(lake, revisions)
    return drop_withdrawn(lake.archive.read())


def candle_time_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit a version per batch of revisions, then summarise every version by symbol."""
    lake = Lake.scratch(spark)
    jobs.commit_versions(lake, *_load_archive_and_revisions(spark, data_dir))
    # Pre-aggregate by version range so that only the subtotals are exploded per version.
    subtotals = (
        jobs.read_candle_history(lake)
        .groupBy("symbol", "version", "last_version")
        .agg(
            count("*").alias("candle_count"),
            count("revision_id").alias("revised_count"),
            F.sum("base_volume").alias("base_volume"),
            F.max(struct(START, "close_price")).alias("last"),
        )
    )
    sums = (
        F.sum(name).alias(name)
        for name in ("candle_count", "revised_count", "base_volume")
    )
    return (
        subtotals.withColumn("version", explode(sequence("version", "last_version")))
        .groupBy("version", "symbol")
        .agg(*sums, F.max("last")["close_price"].alias("last_close"))
    )


def candle_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candle inserts, updates and deletes per revision batch, excluding no-ops."""
    return change_feed(*_load_archive_and_revisions(spark, data_dir))


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the archive's hourly bars, refresh only those with revisions, and return all bars."""
    archive, revisions = _load_archive_and_revisions(spark, data_dir)
    lake = Lake.scratch(spark)
    jobs.build_archive_bars(lake, archive)
    jobs.refresh_archive_bars(lake, archive, revisions)
    return lake.archive_bars.read()
