"""Build the silver and gold layers. Each job overwrites only the data its input covers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from candlelake.functions.clock import HOUR_MS
from candlelake.hours import HourRange
from candlelake.jobs.conversion import convert_all, convert_range
from candlelake.operators.arrivals import hourly_sketches
from candlelake.operators.bars import bars, chart_bars
from candlelake.operators.quality import screen
from candlelake.operators.silver import (
    final_candles,
    filter_one_minute,
    latest_backfill_candles,
    with_origin,
)
from candlelake.session import cached, run_concurrently
from candlelake.sources.lake import Lake
from candlelake.sources.storage import Storage

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")


def build_silver(lake: Lake, updates: DataFrame) -> None:
    """Upsert final candles into silver. A backfilled candle is kept until a live one replaces it."""
    lake.silver.replace_rows(with_origin(final_candles(updates), "live"))


def backfill_silver(lake: Lake, backfill: DataFrame) -> None:
    """Append backfill candles that are missing from silver, without rewriting existing files."""
    lake.silver.recover()
    candidates = with_origin(latest_backfill_candles(backfill), "backfill")
    existing = lake.silver.read(lake.silver.periods_of(backfill))
    lake.silver.append(candidates.join(existing, list(lake.silver.key), "left_anti"))


def build_validated_silver(lake: Lake, updates: DataFrame, backfill: DataFrame) -> None:
    """Quarantine invalid final candles and write the rest, using backfill candles as repairs."""
    with cached(final_candles(updates)) as candles, cached(
        latest_backfill_candles(backfill)
    ) as replacements:
        hours = lake.sound_silver.periods_of(candles)
        valid, quarantined = screen(candles, replacements)
        run_concurrently(
            lake.spark,
            lambda: lake.quarantine.replace_partitions(quarantined, hours),
            lambda: lake.sound_silver.replace_partitions(valid, hours),
        )


def build_hourly_bars(lake: Lake, candles: DataFrame) -> None:
    """Write hourly bars aggregated from full days of final candles."""
    lake.hourly_bars.replace_partitions(bars(filter_one_minute(candles), HOUR_MS))


def build_chart_bars(lake: Lake, archive: DataFrame) -> None:
    """Write bars for every chart interval from full weeks of minute candles for all symbols."""
    lake.chart_bars.replace_partitions(chart_bars(archive))


def build_arrival_sketches(lake: Lake, updates: DataFrame) -> None:
    """Write hourly sketches from full days of updates, for counting distinct candles later."""
    lake.sketches.replace_partitions(hourly_sketches(updates))


def refine(
    lake: Lake, run_id: str, hours: HourRange | None = None, through: str = "gold"
) -> list[str]:
    """Run the bronze, silver and gold jobs for an hour range or the entire raw zone.

    Each layer reads the stored output of the previous one. A rerun with the same ``run_id``
    resumes after the last completed layer. Returns the layers built by this call.
    """
    periods = hours.periods() if hours else None
    whole_days = hours.whole_days().periods() if hours else None
    builders = {
        "bronze": lambda: convert_range(lake, hours) if hours else convert_all(lake),
        "silver": lambda: build_silver(lake, lake.bronze.read(periods)),
        "gold": lambda: build_hourly_bars(lake, lake.silver.read(whole_days)),
    }
    checkpoint_dir = lake.checkpoint(f"refine/{run_id}")
    storage = Storage(lake.spark, checkpoint_dir)
    requested = LAYERS[: LAYERS.index(through) + 1]
    pending = [
        layer for layer in requested if not storage.exists(f"{checkpoint_dir}/{layer}")
    ]
    for layer in pending:
        builders[layer]()
        storage.write_text(f"{checkpoint_dir}/{layer}")
        log.info("Run %s has built %s", run_id, layer)
    return pending
