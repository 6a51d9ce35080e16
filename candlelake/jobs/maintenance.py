"""Maintenance jobs for the raw and bronze zones: compaction and late-arriving data repair."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    flatten,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from candlelake.functions.conditions import all_not_null
from candlelake.hours import HourRange, date_partitions_between
from candlelake.jobs.retention import retained, stored_cutoff_ms
from candlelake.operators.bronze import to_valid_bronze, with_lag
from candlelake.operators.silver import UPDATE_RANK
from candlelake.schema import CANDLE_KEY, PARTITION_COLUMNS, START
from candlelake.session import broadcast_if_small, materialize, target_parallelism
from candlelake.sources.lake import Lake

COMPACTED_FILE_BYTES = 128 * 2**20
DAY = timedelta(days=1)


def compact_raw(
    lake: Lake, hours: HourRange | None = None, file_bytes: int = COMPACTED_FILE_BYTES
) -> None:
    """Compact raw hours into ``lake.compacted_raw``, one file per ``file_bytes`` of a partition.

    Line contents and partitioning are preserved. Source files are never modified, so an
    interrupted compaction loses no data, and the next run overwrites its partial output.
    """
    periods = hours.periods() if hours else None
    size = F.sum("file_size")
    partition_stats = (
        lake.raw.files(periods)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            size.alias("size"),
            least(ceil(size / file_bytes), count("*")).alias("parts"),
        )
    )
    total_bytes, max_parts = partition_stats.agg(F.sum("size"), F.max("parts")).first()
    if not total_bytes:
        return
    lines = lake.raw.read(periods, with_file_name=True)
    file_key = list(PARTITION_COLUMNS)
    if max_parts > 1:
        lines = lines.join(
            broadcast_if_small(partition_stats.where("parts > 1")),
            list(PARTITION_COLUMNS),
            "left",
        )
        file_key.append(pmod(xxhash64("file_name", "line"), col("parts")))
    num_tasks = max(target_parallelism(lake.spark), total_bytes // file_bytes)
    lake.compacted_raw.replace_partitions(
        lines.repartition(num_tasks, *file_key), rebalance=False
    )


def repair_late_hours(lake: Lake, since: date | None = None) -> DataFrame:
    """Reconcile bronze with the raw zone using ``rebuild_late_partitions``.

    If ``since`` is set, only candles on or after that date are checked. Raw is then read from one
    day earlier, because a collector with a lagging clock writes lines to earlier partitions.
    """
    return rebuild_late_partitions(
        lake, lake.raw.read(since and _date_partitions_since(since - DAY)), since
    )


def rebuild_late_partitions(
    lake: Lake, lines: DataFrame, since: date | None = None
) -> DataFrame:
    """Rebuild bronze partitions that are missing any raw ``lines``, regardless of flush time.

    Lines that retention has dropped, or would drop, do not count as missing. Only raw partitions
    that feed a stale partition are fully converted. Returns one row per partition that the lines
    map to, with its previous row count, its maximum lag and whether it was rebuilt.
    """
    lake.bronze.recover()
    raw = with_lag(lines)
    bronze = lake.bronze.read(since and _date_partitions_since(since))
    if since:
        raw = raw.where(col("date") >= since.isoformat())
    report = materialize(_compare_partitions(raw, bronze, stored_cutoff_ms(lake)))

    stale_partitions = report.where("was_rebuilt")
    source_partitions = stale_partitions.select(inline("raw_folders")).distinct()
    if raw_hours := [
        " ".join(period) for period in lake.raw.periods_of(source_partitions)
    ]:
        pruned_lines = lines.where(concat_ws(" ", "date", "hour").isin(raw_hours))
        source_lines = pruned_lines.join(
            broadcast_if_small(source_partitions), list(PARTITION_COLUMNS), "left_semi"
        )
        target_partitions = broadcast_if_small(
            stale_partitions.select(*PARTITION_COLUMNS)
        )
        rebuilt = to_valid_bronze(source_lines).join(
            target_partitions, list(PARTITION_COLUMNS), "left_semi"
        )
        lake.bronze.replace_partitions(retained(lake, rebuilt))
    return report.drop("raw_folders")


def _compare_partitions(
    raw: DataFrame, bronze: DataFrame, cutoff_ms: int | None
) -> DataFrame:
    """Compare partitions by row count, or by final update for closed candles before the cutoff."""
    is_before_cutoff = all_not_null(*CANDLE_KEY) & (col(START) < lit(cutoff_ms))
    candle_key = struct(
        *(when(is_before_cutoff, col(name)).alias(name) for name in ("interval", START))
    )
    final_rank = F.max(when(is_before_cutoff & col("is_closed"), struct(*UPDATE_RANK)))

    def summarize(df: DataFrame, prefix: str, *extra_aggs: Column) -> DataFrame:
        aggs = count("*").alias(f"{prefix}_rows"), final_rank.alias(f"{prefix}_final")
        return df.groupBy(*PARTITION_COLUMNS, candle_key.alias("candle")).agg(
            *aggs, *extra_aggs
        )

    raw_aggs = F.max("lag_hours").alias("lag"), collect_set("raw_folder").alias(
        "folders"
    )
    joined = summarize(raw, "raw", *raw_aggs).join(
        summarize(bronze, "stored"), [*PARTITION_COLUMNS, "candle"], "left"
    )
    stored_rows = zeroifnull("stored_rows")
    stored_final = col("stored_final")
    is_outdated = coalesce(stored_final < col("raw_final"), lit(False))
    needs_rebuild = when(
        stored_final.isNull(), stored_rows < col("raw_rows")
    ).otherwise(is_outdated)
    return joined.groupBy(*PARTITION_COLUMNS).agg(
        F.sum(stored_rows).alias("rows_before"),
        F.max("lag").alias("max_lag_hours"),
        bool_or(needs_rebuild).alias("was_rebuilt"),
        array_distinct(flatten(collect_set("folders"))).alias("raw_folders"),
    )


def _date_partitions_since(start_date: date) -> list[tuple[str]]:
    return date_partitions_between(start_date, datetime.now(timezone.utc).date() + DAY)
