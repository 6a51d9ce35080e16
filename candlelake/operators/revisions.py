"""Revision handling for late, corrected and withdrawn candles.

The most recently issued revision of a candle takes precedence, regardless of arrival order.
Withdrawals are kept as tombstones so that a late-arriving older revision cannot restore the candle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, struct, when

from candlelake.functions.barriers import allow_skew_join
from candlelake.operators.selection import deduplicate_by_rank
from candlelake.schema import ARCHIVE, LONG, MEASURES, MINUTE_KEY, REVISED, TIMESTAMP

REVISION_RANK = ("issued_at", "revision_id")


def as_base_revisions(archive: DataFrame) -> DataFrame:
    """Convert archive candles to base revisions, which rank below any issued revision."""
    return archive.select(
        *ARCHIVE.names,
        lit(None).cast(LONG).alias("revision_id"),
        lit(None).cast(TIMESTAMP).alias("issued_at"),
        lit(False).alias("is_withdrawn"),
    )


def winners(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each candle, including tombstones."""
    return deduplicate_by_rank(
        revisions.select(*REVISED.names), MINUTE_KEY, REVISION_RANK
    )


def drop_withdrawn(candles: DataFrame) -> DataFrame:
    """Drop tombstones and select the columns exposed to readers."""
    return candles.where(~col("is_withdrawn")).select(*ARCHIVE.names, "revision_id")


def revise(candles: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply ``revisions`` to already deduplicated candles from ``as_base_revisions``."""
    latest_revisions = winners(revisions)
    return drop_withdrawn(
        candles.join(latest_revisions, list(MINUTE_KEY), "left_anti").unionByName(
            latest_revisions
        )
    )


def absorb(stored: DataFrame, revisions: DataFrame) -> DataFrame:
    """Merge new revisions into the stored ones, keeping the latest per candle."""
    return winners(stored.unionByName(revisions.select(*REVISED.names)))


def add_downloads(stored: DataFrame, downloaded: DataFrame) -> DataFrame:
    """Upsert downloaded base revisions, replacing earlier downloads but never issued revisions."""
    candidates = stored.withColumn("is_new", lit(False))
    candidates = candidates.unionByName(downloaded.withColumn("is_new", lit(True)))
    return deduplicate_by_rank(candidates, MINUTE_KEY, (*REVISION_RANK, "is_new")).drop(
        "is_new"
    )


def with_version_ranges(
    downloaded: DataFrame, revisions: DataFrame, latest_version: int
) -> DataFrame:
    """Return the full candle history, with each row valid from ``version`` to ``last_version``.

    ``downloaded`` is version 0. ``revisions`` holds the latest revision per candle within each
    later version's batch.
    """
    key_cols = list(MINUTE_KEY)
    rank = struct(*REVISION_RANK)
    # A candle has at most one row per version here.
    version_window = Window.partitionBy(*key_cols).orderBy("version")
    ranked = revisions.withColumn(
        "to_beat", F.max(rank).over(version_window.rowsBetween(-latest_version - 1, -1))
    )
    effective_revisions = ranked.where(
        col("to_beat").isNull() | (rank > col("to_beat"))
    ).drop("to_beat")
    first_revisions = revisions.groupBy(*key_cols).agg(F.min("version").alias("until"))
    version_ranges = downloaded.join(first_revisions, key_cols, "left").unionByName(
        effective_revisions.withColumn("until", lead("version").over(version_window))
    )
    last_version = coalesce(col("until") - 1, lit(latest_version)).alias("last_version")
    output_cols = *ARCHIVE.names, "revision_id", "version", last_version
    return version_ranges.where(~col("is_withdrawn")).select(*output_cols)


def change_feed(archive: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the net inserts, updates and deletes caused by each batch of revisions."""
    measures = struct(*MEASURES)
    candle = when(~col("is_withdrawn"), measures).alias("candle")
    latest_per_batch = revisions.groupBy(*MINUTE_KEY, "batch_no").agg(
        F.max(struct(*REVISION_RANK, candle)).alias("winner")
    )
    revised_keys = allow_skew_join(revisions.select(*MINUTE_KEY).distinct())
    originals = (
        archive.join(revised_keys, list(MINUTE_KEY), "left_semi")
        .select(*ARCHIVE.names)
        .distinct()
        .select(*MINUTE_KEY, measures.alias("original"))
    )
    # A candle has one row per batch here, regardless of how many revisions it received.
    batch_window = Window.partitionBy(*MINUTE_KEY).orderBy("batch_no")

    def get_latest_revision(end_offset: int) -> Column:
        return F.max("winner").over(
            batch_window.rowsBetween(Window.unboundedPreceding, end_offset)
        )

    states = latest_per_batch.join(originals, list(MINUTE_KEY), "left").withColumns(
        {"before": get_latest_revision(-1), "after": get_latest_revision(0)}
    )
    old = when(col("before").isNull(), col("original")).otherwise(col("before.candle"))
    new = col("after.candle")
    change_type = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return states.where(~old.eqNullSafe(new)).select(
        "batch_no",
        *MINUTE_KEY,
        change_type.alias("change_type"),
        "after.revision_id",
        old["close_price"].alias("old_close"),
        new["close_price"].alias("new_close"),
        old["base_volume"].alias("old_base_volume"),
        new["base_volume"].alias("new_base_volume"),
    )
