"""Load downloads and apply revisions to the archive, its versions and its derived bars."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_millis

from candlelake.functions.barriers import allow_skew_join
from candlelake.functions.clock import DAY_MS, HOUR_MS, floor_to
from candlelake.hours import as_utc, date_partitions_between, epoch_ms
from candlelake.jobs.layers import build_chart_bars
from candlelake.operators.bars import archive_bars, bars
from candlelake.operators.revisions import (
    absorb,
    add_downloads,
    revise,
    drop_withdrawn,
    as_base_revisions,
    winners,
    with_version_ranges,
)
from candlelake.schema import ARCHIVE, REVISED, START
from candlelake.session import cached
from candlelake.sources.lake import BAR_KEY, Lake
from candlelake.sources.table import SYMBOL_BUCKETS, PartitionValues


def load_archive(
    lake: Lake, archive: DataFrame, num_buckets: int = SYMBOL_BUCKETS
) -> None:
    """Upsert a download into the stored archive and rebuild the affected bars from the result.

    Incremental loads therefore produce the same tables as a single full load. The first load
    fixes ``num_buckets``: more buckets mean less data rewritten per revision.
    """
    if not lake.archive.is_written() and not lake.archive.markers("buckets"):
        lake.archive.set_marker("buckets", str(num_buckets))
    periods = upsert_archive(lake, archive)
    candles = drop_withdrawn(lake.archive.read(periods)).withColumn(
        "bar_start", _bar_start()
    )
    build_archive_bars(
        lake, candles.join(_distinct_bar_keys(archive), list(BAR_KEY), "left_semi")
    )
    _rebuild_chart_bars(lake, periods)


def apply_revisions(lake: Lake, revisions: DataFrame) -> None:
    """Merge revisions into the stored archive and refresh the affected bars."""
    periods = merge_revisions(lake, revisions)
    refresh_archive_bars(lake, drop_withdrawn(lake.archive.read(periods)), revisions)
    _rebuild_chart_bars(lake, periods)


def upsert_archive(lake: Lake, archive: DataFrame) -> list[PartitionValues]:
    """Merge downloaded candles into the archive by key. Returns the affected periods."""
    return lake.archive.merge(as_base_revisions(archive), add_downloads)


def iter_revision_batches(revisions: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(batch_no, batch)`` for each revision batch, in ascending order.

    The input is read once and cached sorted by batch, so each scan can skip the other batches.
    """
    with cached(revisions.sortWithinPartitions("batch_no")) as sorted_revisions:
        batch_numbers = (
            sorted_revisions.select("batch_no").distinct().orderBy("batch_no")
        )
        for (batch_no,) in batch_numbers.toLocalIterator():
            yield batch_no, sorted_revisions.where(col("batch_no") == batch_no)


def merge_revisions(lake: Lake, revisions: DataFrame) -> list[PartitionValues]:
    """Merge revisions into the stored archive, batch by batch. Returns the rewritten periods."""
    rewritten_periods = set()
    for _, batch in iter_revision_batches(revisions):
        rewritten_periods.update(lake.archive.amend(batch, absorb))
    return list(rewritten_periods)


def commit_versions(lake: Lake, archive: DataFrame, revisions: DataFrame) -> None:
    """Commit the archive as version 0 and each uncommitted batch as a new version.

    A version stores only its batch's winning revisions, so the full history adds little storage.
    """
    lake.archive_versions.commit(
        as_base_revisions(archive.select(*ARCHIVE.names).distinct()), "archive"
    )
    for batch_no, batch in iter_revision_batches(revisions):
        lake.archive_versions.commit(winners(batch), f"batch {batch_no}")


def read_archive_version(lake: Lake, version: int | None = None) -> DataFrame:
    """Read the archive snapshot as of ``version``, defaulting to the latest."""
    versions = lake.archive_versions
    return revise(versions.read(0).drop("version"), versions.read(version, since=1))


def read_candle_history(lake: Lake) -> DataFrame:
    """Read every current and past candle with the version range in which it was valid."""
    versions = lake.archive_versions
    latest_version = versions.newest_version()
    return with_version_ranges(
        versions.read(0), versions.read(latest_version, since=1), latest_version
    )


def build_archive_bars(lake: Lake, archive: DataFrame) -> None:
    """Upsert hourly bars. The input must contain all candles for each symbol and hour it covers."""
    new_bars = archive_bars(archive, HOUR_MS).withColumn("is_refreshed", lit(False))
    lake.archive_bars.replace_rows(new_bars)


def refresh_archive_bars(lake: Lake, archive: DataFrame, revisions: DataFrame) -> None:
    """Recompute the stored bars affected by revisions, and delete bars with no remaining candles.

    ``revisions`` must contain the full revision history for every hour it affects.
    """
    join_key = list(BAR_KEY)
    affected_keys = _distinct_bar_keys(revisions)
    pruned_archive = archive.where(
        starts_on(lake.archive_bars.periods_of(affected_keys))
    )

    def recompute(existing: DataFrame, bar_keys: DataFrame) -> DataFrame:
        originals = pruned_archive.withColumn("bar_start", _bar_start()).join(
            bar_keys, join_key, "left_semi"
        )
        candles = winners(
            as_base_revisions(originals).unionByName(revisions.select(*REVISED.names))
        )
        refreshed = bars(drop_withdrawn(candles), HOUR_MS).withColumn(
            "is_refreshed", lit(True)
        )
        return existing.join(bar_keys, join_key, "left_anti").unionByName(refreshed)

    lake.archive_bars.merge(affected_keys, recompute)


def starts_on(days: Sequence[PartitionValues]) -> Column:
    """Match candles starting on any of ``days``, using range predicates to allow file skipping."""

    def build_predicate(starts_ms: list[int]) -> Column:
        if starts_ms[-1] - starts_ms[0] < len(starts_ms) * DAY_MS:
            return col(START).between(starts_ms[0], starts_ms[-1] + DAY_MS - 1)
        mid = len(starts_ms) // 2
        return build_predicate(starts_ms[:mid]) | build_predicate(starts_ms[mid:])

    day_starts_ms = sorted(
        {epoch_ms(as_utc(datetime.fromisoformat(day))) for day, *_ in days}
    )
    return build_predicate(day_starts_ms) if day_starts_ms else lit(False)


def _bar_start() -> Column:
    return timestamp_millis(floor_to(START, HOUR_MS))


def _distinct_bar_keys(candles: DataFrame) -> DataFrame:
    return allow_skew_join(
        candles.select("symbol", _bar_start().alias("bar_start")).distinct()
    )


def _rebuild_chart_bars(lake: Lake, periods: Sequence[PartitionValues]) -> None:
    """Rebuild chart bars for each affected week in full, since the longest bar spans a week."""
    days = (date.fromisoformat(day) for day, *_ in periods)
    mondays = {day - timedelta(day.weekday()) for day in days}
    partitions = [
        day
        for monday in mondays
        for day in date_partitions_between(monday, monday + timedelta(6))
    ]
    build_chart_bars(lake, drop_withdrawn(lake.archive.read(partitions)))
