"""Deduplication by key and expansion of ranges into rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, sequence

from candlelake.functions.barriers import pack_columns
from candlelake.session import target_parallelism

STEPS_PER_CHUNK = 4096


def deduplicate_by_rank(
    df: DataFrame,
    key_cols: Sequence[str],
    rank_cols: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Keep the row with the greatest ``rank_cols`` for each key; nulls rank lowest.

    Uses an aggregate instead of a window, so each task shuffles at most one row per key regardless
    of the number of duplicates. ``count_as`` names an optional column for each key's row count.
    """
    value_cols = [name for name in df.columns if name not in (*key_cols, *rank_cols)]
    candidates = df.select(
        *key_cols, pack_columns(*rank_cols, *value_cols).alias("row")
    )
    deduplicated = candidates.groupBy(*key_cols).agg(
        F.max("row").alias("best"), count("*").alias("count")
    )
    output_cols = [name if name in key_cols else f"best.{name}" for name in df.columns]
    return deduplicated.select(
        *output_cols, *([col("count").alias(count_as)] if count_as else [])
    )


def expand(
    ranges: DataFrame, output_col: str, start: Column, end: Column, step: int
) -> DataFrame:
    """Explode each row over ``output_col`` = start, start + step, ... up to ``end`` inclusive.

    Empty ranges produce no rows. Long ranges are chunked and repartitioned across the cluster.
    """
    chunk_span = step * STEPS_PER_CHUNK
    chunks = ranges.where(start <= end).withColumn(
        "piece", explode(sequence(start, end, lit(chunk_span)))
    )
    repartitioned = chunks.repartition(
        target_parallelism(ranges.sparkSession), *chunks.columns
    )
    values = sequence(
        "piece", least(end, col("piece") + (chunk_span - step)), lit(step)
    )
    return repartitioned.withColumn(output_col, explode(values)).drop("piece")
