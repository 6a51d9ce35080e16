"""Pairwise comparison within groups of any size, using tiles of bounded size.

Each group is hash-partitioned into blocks, and each pair of blocks forms a tile. The tiles of a
large group are distributed across the cluster. Member pairs exist only inside a kernel and are
never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from candlelake.functions.barriers import allow_skew_join
from candlelake.llm.arrays import RaggedArray

OUTPUT_BATCH_ROWS = 50_000


@dataclass(frozen=True)
class Tile:
    """Two blocks to compare: the ``left`` and ``right`` slices of ``rows``, which may be equal."""

    group: int
    rows: pa.RecordBatch
    left: slice
    right: slice

    def numbers(self, name: str) -> np.ndarray:
        return self.rows.column(name).to_numpy()

    def lists(self, name: str) -> RaggedArray:
        return RaggedArray.from_arrow(self.rows.column(name))


Kernel = Callable[[Tile], Iterator[Sequence[np.ndarray]]]


def compare_in_tiles(
    memberships: DataFrame,
    members: DataFrame,
    block_rows: Column,
    kernel: Kernel,
    schema: str,
    is_active: Column | bool = True,
) -> DataFrame:
    """Run ``kernel`` on tiles that cover every pair of members of a group exactly once.

    ``memberships`` holds distinct integer (``id``, ``group``) pairs, and ``members`` holds one row
    per ``id`` with the kernel's input columns. ``block_rows`` may depend on ``group``. Pairs where
    neither membership ``is_active`` are skipped. The kernel yields one array per output column.
    """
    memberships = memberships.select("id", "group", lit(is_active).alias("is_active"))
    active_blocks, passive_blocks = (
        ceil(count_if(col("is_active") == flag) / block_rows) for flag in (True, False)
    )
    group_sizes = memberships.groupBy("group").agg(
        count("*").alias("size"),
        active_blocks.alias("active"),
        passive_blocks.alias("passive"),
    )
    layouts = group_sizes.where((col("size") > 1) & (col("active") > 0))

    # Active blocks come first and pair with all blocks; passive blocks pair only with active ones.
    num_blocks = col("active") + col("passive")
    id_hash = xxhash64("id")
    other_block = col("other")
    block = when(col("is_active"), pmod(id_hash, "active"))
    block = block.otherwise(col("active") + pmod(id_hash, "passive"))
    num_paired_blocks = when(col("is_active"), num_blocks).otherwise(col("active"))
    tile_assignments = (
        memberships.join(allow_skew_join(layouts), "group")
        .withColumn("other", explode(sequence(lit(0), num_paired_blocks - 1)))
        .select(
            "id",
            "group",
            (
                least(block, other_block) * num_blocks + greatest(block, other_block)
            ).alias("tile"),
            signum(block - other_block).cast("byte").alias("side"),
        )
    )
    column_names = StructType.fromDDL(schema).names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _coalesce_batches(
            (chunk for tile in _iter_tiles(batches) for chunk in kernel(tile)),
            column_names,
        )

    tile_rows = tile_assignments.join(members, "id").repartition("group", "tile")
    return tile_rows.sortWithinPartitions("group", "tile", "side", "id").mapInArrow(
        process_partition, schema
    )


def _split_batches_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Split sorted batches at tile boundaries."""
    for batch in batches:
        keys = np.column_stack(
            [batch.column(name).to_numpy() for name in ("group", "tile")]
        )
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield keys[start].tolist(), batch.slice(start, end - start)


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Tile]:
    for (group, _), keyed_chunks in groupby(
        _split_batches_by_tile(batches), itemgetter(0)
    ):
        chunks = [chunk for _, chunk in keyed_chunks]
        rows = chunks[0] if len(chunks) == 1 else pa.concat_batches(chunks)
        sides = rows.column("side").to_numpy()
        left = slice(0, int(np.searchsorted(sides, 0, "right")))
        right = slice(int(np.searchsorted(sides, 0, "left")), len(rows))
        if left.stop > 0 and right.start < right.stop:
            yield Tile(group, rows, left, right)


def _coalesce_batches(
    chunks: Iterator[Sequence[np.ndarray]], column_names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Coalesce the outputs of many small tiles into fewer, larger record batches."""

    def build_batch() -> pa.RecordBatch:
        return pa.record_batch(
            [np.concatenate(column) for column in zip(*buffer)], column_names
        )

    buffer, buffered_rows = [], 0
    for chunk in chunks:
        if len(chunk[0]):
            buffer.append(chunk)
            buffered_rows += len(chunk[0])
        if buffered_rows >= OUTPUT_BATCH_ROWS:
            yield build_batch()
            buffer, buffered_rows = [], 0
    if buffer:
        yield build_batch()
