"""Pairwise symbol statistics, computed as a block matrix product.

Symbols are hash-partitioned into tiles of about ``TILE_SYMBOLS``. Each task multiplies the returns
of two tiles for one week, and a second stage sums the weekly results per tile pair. Symbol pairs
exist only as matrix cells, never as rows, so task memory is independent of the number of symbols
and the length of their history.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
)

from candlelake.functions.clock import steps
from candlelake.operators.returns import BUCKET_MS, BUCKETS, bucket_returns
from candlelake.operators.series import BLOCK
from candlelake.session import materialize

TILE_SYMBOLS = 256

_SUMS_SCHEMA = "left_tile int, right_tile int, left array<string>, right array<string>, moments binary"
_MOMENTS = 6


@dataclass(frozen=True)
class PairSums:
    """Pairwise sums of returns between the sorted symbol arrays ``left`` and ``right``.

    ``moments`` stacks six matrices, summed over the buckets where both symbols have a return:
    1, x, y, x^2, y^2 and xy.
    """

    left_tile: int
    right_tile: int
    left: np.ndarray
    right: np.ndarray
    moments: np.ndarray

    @property
    def is_diagonal(self) -> bool:
        return self.left_tile == self.right_tile


def weekly_returns(archive: DataFrame) -> DataFrame:
    """Pack five-minute returns into one row per symbol and week, materialized for reuse."""
    slot = steps(col("bucket") - col(BLOCK), BUCKET_MS).cast("int").alias("slot")
    returns_by_week = bucket_returns(archive).groupBy("symbol", BLOCK)
    packed = returns_by_week.agg(
        collect_list(struct(slot, "log_return")).alias("returns")
    )
    return materialize(
        packed.select("symbol", BLOCK, "returns.slot", "returns.log_return")
    )


def map_tile_pairs(
    returns_by_week: DataFrame,
    finalize: Callable[[PairSums], pd.DataFrame],
    schema: str,
    tile_size: int = TILE_SYMBOLS,
) -> DataFrame:
    """Aggregate each tile pair's sums over the full history and apply ``finalize`` to them."""
    symbol_count = returns_by_week.agg(approx_count_distinct("symbol")).first()[0]
    tile_count = max(1, math.ceil(symbol_count / tile_size))
    paired = (
        returns_by_week.withColumn("tile", pmod(F.hash("symbol"), lit(tile_count)))
        .withColumn("partner", explode(sequence(lit(0), lit(tile_count - 1))))
        .withColumn("left_tile", least("tile", "partner"))
        .withColumn("right_tile", greatest("tile", "partner"))
    )

    def merge_and_finalize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = reduce(
            _merge_pair_sums,
            (
                _pair_sums_from_row(row)
                for batch in batches
                for row in batch.itertuples()
            ),
        )
        if sums.moments.size:
            rows = finalize(sums)
            if len(rows):
                yield rows

    weekly_sums = paired.groupBy("left_tile", "right_tile", BLOCK).applyInPandas(
        _compute_pair_sums, _SUMS_SCHEMA
    )
    return weekly_sums.groupBy("left_tile", "right_tile").applyInPandas(
        merge_and_finalize, schema
    )


def dense_returns(rows: pd.DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return a tile's sorted symbols, zero-filled returns matrix and mask of observed values."""
    rows = rows.sort_values("symbol")
    values = np.zeros((len(rows), BUCKETS.width // BUCKET_MS))
    mask = np.zeros_like(values)
    for i, (slots, returns) in enumerate(zip(rows["slot"], rows["log_return"])):
        values[i, slots] = returns
        mask[i, slots] = 1
    return list(rows["symbol"]), values, mask


def _compute_pair_sums(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    left_tile, right_tile, _ = key
    left, x, x_mask = dense_returns(rows[rows["tile"] == left_tile])
    right, y, y_mask = dense_returns(rows[rows["tile"] == right_tile])
    factors = (
        (x_mask, y_mask),
        (x, y_mask),
        (x_mask, y),
        (x * x, y_mask),
        (x_mask, y * y),
        (x, y),
    )
    moments = np.stack([a @ b.T for a, b in factors])
    return pd.DataFrame([(left_tile, right_tile, left, right, moments.tobytes())])


def _pair_sums_from_row(row) -> PairSums:
    return PairSums(
        row.left_tile,
        row.right_tile,
        np.asarray(row.left, dtype=object),
        np.asarray(row.right, dtype=object),
        np.frombuffer(row.moments).reshape(_MOMENTS, len(row.left), len(row.right)),
    )


def _merge_pair_sums(one: PairSums, other: PairSums) -> PairSums:
    """Merge the sums of two periods, which may cover different sets of symbols."""
    left = np.union1d(one.left, other.left)
    right = np.union1d(one.right, other.right)
    moments = np.zeros((_MOMENTS, len(left), len(right)))
    for partial in (one, other):
        row_indices = np.searchsorted(left, partial.left)
        col_indices = np.searchsorted(right, partial.right)
        moments[:, row_indices[:, None], col_indices] += partial.moments
    return PairSums(one.left_tile, one.right_tile, left, right, moments)
