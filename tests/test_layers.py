"""Tests for the silver and gold layers: candle deduplication and incremental updates."""

from __future__ import annotations

from itertools import permutations

from candlelake.hours import HourRange
from candlelake.jobs import layers, revisions
from candlelake.operators import bars, silver
from candlelake.operators.revisions import change_feed, drop_withdrawn
from candlelake.schema import ARCHIVE, BRONZE, FETCHED_CANDLE, REVISION, START
from candlelake.sources.lake import Lake
from tests.compare import assert_same_rows
from tests.rows import (
    MINUTES_PER_DAY,
    at,
    candle,
    make_candle_file,
    list_data_files,
    fetched,
    make_df,
    ms,
    make_revision,
    store_raw,
    update,
    values,
)


def test_deduplication_keeps_latest_closed_update_regardless_of_arrival_order(spark):
    history = [
        {"close": 1, "sent": 60},
        {"close": 2, "sent": 70, "ingestion_time": at(0), "base_volume": None},
        {"close": 3, "sent": 80, "is_closed": False},
        {"close": 4, "event_time_ms": None},
    ]
    orderings = enumerate(permutations(history))
    rows = [
        update(0, symbol=str(index), **fields)
        for index, ordering in orderings
        for fields in ordering
    ]
    states = silver.candle_states(make_df(spark, BRONZE, rows))
    assert (
        values(states, "close_price", "base_volume", "update_count")
        == [(2, None, 4)] * 24
    )


def test_point_in_time_prices_use_only_already_ingested_updates(spark):
    rows = [
        update(0, 1, ingestion_time=at(1)),
        update(3, 2, ingestion_time=at(5, 1e-6)),
        update(2, 3, ingestion_time=at(12)),
        update(19, 4, ingestion_time=at(20)),
    ]
    prices = silver.point_in_time_prices(make_df(spark, BRONZE, rows))
    as_of_times = [at(5), at(10), at(15), at(20)]
    assert values(prices, "as_of", "close_price") == list(
        zip(as_of_times, [1, 2, 2, 4])
    )


def test_weekly_bars_start_on_monday_and_ignore_duplicates(spark):
    monday = -MINUTES_PER_DAY
    rows = [candle(monday - 1, 1), *[candle(monday, 2)] * 3, candle(5, 0), candle(6, 3)]
    weekly_bars = bars.chart_bars(make_df(spark, ARCHIVE, rows)).where(
        "timeframe = '1w'"
    )
    assert values(
        weekly_bars, "bar_start", "open_price", "close_price", "base_volume", "vwap"
    ) == [
        (at(monday - 7 * MINUTES_PER_DAY), 1, 1, 2, 10.0),
        (at(monday), 2, 3, 4, 10.0),
    ]


def test_silver_and_gold_rebuilds_are_idempotent(spark, lake):
    updates = make_df(
        spark, BRONZE, [update(0), update(0), update(1, sent=20), update(2, 3)]
    )
    for _ in range(2):
        layers.build_silver(lake, updates)
        layers.build_hourly_bars(lake, lake.silver.read())
        assert values(lake.hourly_bars.read(), "close_price", "base_volume") == [(3, 4)]


def test_trade_bars_close_at_trade_count_threshold(spark):
    trade_counts = [4, 6, 0, 25, 4, 1, 1]
    archive = make_df(
        spark,
        ARCHIVE,
        [candle(n - 3, trade_count=c) for n, c in enumerate(trade_counts)],
    )
    assert values(
        bars.trade_bars(archive, 10), "bar_start", "bar_end", "trade_count"
    ) == [
        (at(-3), at(-1), 10),
        (at(-1), at(1), 25),
        (at(1), at(3), 5),
        (at(3), at(4), 1),
    ]


def test_backfill_inserts_only_missing_candles_and_is_idempotent(spark, lake):
    layers.build_silver(
        lake, make_df(spark, BRONZE, [update(0, 1), update(1, 2, sent=20)])
    )
    backfill_rows = [
        fetched(0, 5),
        fetched(1, 6),
        fetched(1, 7, 2),
        fetched(2, 8, fetched_at=at(2, 30)),
    ]
    layers.backfill_silver(lake, make_df(spark, FETCHED_CANDLE, backfill_rows))
    assert values(lake.silver.read(), "close_price", "origin") == [
        (1, "live"),
        (7, "backfill"),
    ]
    files = list_data_files(lake.silver.path)
    layers.backfill_silver(lake, make_df(spark, FETCHED_CANDLE, backfill_rows))
    assert list_data_files(lake.silver.path) == files


def test_rebuild_keeps_backfilled_candles_until_live_data_arrives(spark, lake):
    layers.backfill_silver(
        lake, make_df(spark, FETCHED_CANDLE, [fetched(1, 6), fetched(2, 7)])
    )
    layers.build_silver(lake, make_df(spark, BRONZE, [update(0, 1), update(2, 3)]))
    silver_rows = values(lake.silver.read(), "close_price", "origin")
    assert silver_rows == [(1, "live"), (3, "live"), (6, "backfill")]


def test_incremental_archive_load_matches_full_load(spark, lake, tmp_path):
    batches = [
        [candle(0, 1), candle(1, 2)],
        [candle(0, 3, "B"), candle(1, 2), candle(MINUTES_PER_DAY, 4)],
    ]
    for batch in batches:
        revisions.load_archive(lake, make_df(spark, ARCHIVE, batch))
    full_load_lake = Lake(spark, str(tmp_path / "joint"))
    revisions.load_archive(full_load_lake, make_df(spark, ARCHIVE, sum(batches, [])))
    for table in ("archive", "archive_bars", "chart_bars"):
        assert_same_rows(
            getattr(lake, table).read(), getattr(full_load_lake, table).read()
        )
    weekly_bars = lake.chart_bars.read().where("timeframe = '1w'")
    assert values(weekly_bars, "symbol", "candle_count") == [("AAA", 3), ("B", 1)]


def test_archive_upsert_overwrites_downloads_but_preserves_revisions(spark, lake):
    revisions.upsert_archive(
        lake, make_df(spark, ARCHIVE, [candle(0, 8), candle(1, 9)])
    )
    revisions.merge_revisions(lake, make_df(spark, REVISION, [make_revision(0, 5, 1)]))
    revisions.upsert_archive(
        lake, make_df(spark, ARCHIVE, [candle(0, 1), candle(1, 2)])
    )
    assert values(drop_withdrawn(lake.archive.read()), "close_price") == [2, 5]


def test_validation_repairs_from_valid_backfill_and_unquarantines_corrected_candles(
    spark, lake
):
    rows = [update(0, 1), update(1, 0), update(2, 3, low_price=4)]
    backfill_df = make_df(
        spark, FETCHED_CANDLE, [fetched(1, 7), fetched(2, 8), fetched(2, 0, 2)]
    )
    layers.build_validated_silver(lake, make_df(spark, BRONZE, rows), backfill_df)
    assert values(lake.sound_silver.read(), "close_price", "origin") == [
        (1, "live"),
        (7, "repair"),
    ]
    assert values(lake.quarantine.read(), "fault", "repaired_close") == [
        ("non_positive_price", 7),
        ("outside_range", None),
    ]
    corrected_rows = [*rows, update(1, 2, sent=70), update(2, 3, sent=70)]
    layers.build_validated_silver(
        lake, make_df(spark, BRONZE, corrected_rows), backfill_df
    )
    assert lake.quarantine.read().isEmpty()


def test_refine_resumes_and_preserves_other_hours_of_same_day(lake):
    store_raw(lake, make_candle_file(5, [0, 1]), make_candle_file(65, [59, 60]))
    first_hour, second_hour = HourRange(at(0), at(120)).hours()
    assert layers.refine(lake, "first", first_hour, through="bronze") == ["bronze"]
    assert layers.refine(lake, "first", first_hour) == ["silver", "gold"]
    assert layers.refine(lake, "first", first_hour) == []
    layers.refine(lake, "second", second_hour)
    assert values(lake.hourly_bars.read(), "bar_start", "candle_count") == [
        (at(0), 3),
        (at(60), 1),
    ]


def test_stale_revision_does_not_restore_deleted_candle(spark, lake):
    archive = make_df(spark, ARCHIVE, [candle(0, 1), candle(1, 2)])
    revisions.upsert_archive(
        lake, make_df(spark, ARCHIVE, [candle(MINUTES_PER_DAY, 3), candle(0, 4, "B")])
    )
    other_partition_files = list_data_files(lake.archive.path)
    revisions.upsert_archive(lake, archive)
    changes = make_df(
        spark, REVISION, [make_revision(0, None, 9), make_revision(0, 5, 1, batch_no=2)]
    )
    for _ in range(2):
        revisions.merge_revisions(lake, changes)
    assert values(drop_withdrawn(lake.archive.read()), "close_price") == [2, 3, 4]
    assert other_partition_files < list_data_files(lake.archive.path)


def test_new_batch_adds_version_without_modifying_earlier_versions(spark, lake):
    archive = make_df(spark, ARCHIVE, [candle(0, 1), candle(0, 1), candle(1, 2)])
    changes = [
        make_revision(0, 5, 1, batch_no=3),
        make_revision(1, None, 2, batch_no=8),
    ]
    revisions.commit_versions(lake, archive, make_df(spark, REVISION, changes[:1]))
    revisions.commit_versions(lake, archive, make_df(spark, REVISION, changes))
    closes = [
        values(revisions.read_archive_version(lake, n), "close_price")
        for n in (0, 1, None)
    ]
    assert closes == [[1, 2], [2, 5], [5]]


def test_change_feed_skips_no_op_and_stale_revisions(spark):
    changes = [
        make_revision(0, 1, 1),
        make_revision(1, None, 2),
        make_revision(0, 2, 5, batch_no=2),
        make_revision(1, 7, 6, batch_no=2),
        make_revision(0, 9, 3, batch_no=3),
        make_revision(1, None, 8, batch_no=3),
    ]
    result = change_feed(
        make_df(spark, ARCHIVE, [candle(0, 1)]), make_df(spark, REVISION, changes)
    )
    assert values(
        result, "batch_no", START, "change_type", "old_close", "new_close"
    ) == [
        (2, ms(0), "update", 1, 2),
        (2, ms(1), "insert", None, 7),
        (3, ms(1), "delete", 7, None),
    ]


def test_refresh_deletes_last_remaining_bar_of_day(spark, lake):
    archive = make_df(
        spark, ARCHIVE, [candle(-1, 1), candle(0, 2), candle(1, 3), candle(60, 4)]
    )
    revisions.build_archive_bars(lake, archive)
    changes = make_df(
        spark, REVISION, [make_revision(-1, None, 1), make_revision(1, 9, 2)]
    )
    revisions.refresh_archive_bars(lake, archive, changes)
    refreshed_bars = values(
        lake.archive_bars.read(), "open_price", "close_price", "is_refreshed"
    )
    assert refreshed_bars == [(2, 9, True), (4, 4, False)]
