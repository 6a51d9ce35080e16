"""Compute deadlines for a timer that is restarted by the first event at or after its expiry.

Each restart depends on all previous restarts, so a hierarchical prefix scan is used to avoid
processing a whole series in one task. A timer carried into a time block can only restart at one of
the block's first few events, so each block is reduced to those candidate events and the deadline
each would produce at the end of the block. These summaries have the same structure as events and
are reduced recursively over wider blocks. The resolved deadlines are then propagated back down. No
task processes more than ``FAN_IN`` periods' worth of events.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from candlelake.functions.clock import floor_to
from candlelake.schema import LONG, build_schema

FAN_IN = 8


def with_deadline(
    events: DataFrame, keys: Sequence[str], period: int, max_gap: int | None = None
) -> DataFrame:
    """Add a ``deadline`` column with the expiry time of the timer active when each event arrives.

    ``events`` must have one row per ``keys`` and integer ``time``. An event at or after its
    deadline restarts the timer for ``period``. At the start of a series, or after a gap longer
    than ``max_gap``, the deadline is null and the event starts a new timer.
    """
    span = events.agg(F.max("time") - F.min("time")).first()[0] or 0
    # `until` is the resulting deadline if the timer restarts at this row. `last` is the time of
    # the last event the row covers.
    df = events.withColumns({"until": col("time") + period, "last": col("time")})
    return _assign_deadlines(
        df, list(keys), period * FAN_IN, span, period, max_gap
    ).drop("until", "last")


def _assign_deadlines(
    df: DataFrame,
    keys: list[str],
    width: int,
    span: int,
    period: int,
    max_gap: int | None,
) -> DataFrame:
    output_schema = build_schema(*df.schema, deadline=LONG)
    if span <= width:
        return df.groupBy(*keys).applyInArrow(
            lambda group: _compute_block_deadlines(group, None, max_gap), output_schema
        )

    summary_columns = [*keys, "time", "until", "last"]

    def summarise(block: pa.Table) -> pa.Table:
        return _summarise_block(block, period, max_gap).select(summary_columns)

    def compute_deadlines(block: pa.Table, incoming: pa.Table) -> pa.Table:
        return _compute_block_deadlines(
            block.drop_columns("block"), incoming["deadline"][0].as_py(), max_gap
        )

    blocks = df.withColumn("block", floor_to("time", width)).groupBy(*keys, "block")
    summaries = blocks.applyInArrow(summarise, df.select(*summary_columns).schema)
    incoming_deadlines = (
        _assign_deadlines(summaries, keys, width * FAN_IN, span, period, max_gap)
        .groupBy(*keys, floor_to("time", width).alias("block"))
        .agg(min_by("deadline", "time").alias("deadline"))
    )
    return blocks.cogroup(incoming_deadlines.groupBy(*keys, "block")).applyInArrow(
        compute_deadlines, output_schema
    )


def _links(block: pa.Table, max_gap: int | None) -> tuple[np.ndarray, ...]:
    """Return arrays of each row's time, restart deadline, gap flag and next restart index."""
    time, until, last = (block[name].to_numpy() for name in ("time", "until", "last"))
    follows_gap = np.zeros(len(time), dtype=bool)
    if max_gap is not None:
        follows_gap[1:] = time[1:] - last[:-1] > max_gap
    next_gap = np.append(np.flatnonzero(follows_gap), len(time))[np.cumsum(follows_gap)]
    return time, until, follows_gap, np.minimum(np.searchsorted(time, until), next_gap)


def _find_first_restart(
    time: np.ndarray, follows_gap: np.ndarray, deadline: int
) -> int:
    return int(np.argmax(np.append(follows_gap | (time >= deadline), True)))


def _summarise_block(block: pa.Table, period: int, max_gap: int | None) -> pa.Table:
    """Return the rows where an incoming timer can restart, each with its end-of-block deadline."""
    block = block.sort_by("time")
    time, until, follows_gap, next_restart = _links(block, max_gap)
    num_candidates = min(
        _find_first_restart(time, follows_gap, time[0] + period) + 1, len(time)
    )
    last_restart = np.arange(num_candidates)
    while (has_next := next_restart[last_restart] < len(time)).any():
        last_restart[has_next] = next_restart[last_restart[has_next]]
    last = block["last"].to_numpy()
    return (
        block.slice(0, num_candidates)
        .drop_columns(["until", "last"])
        .append_column("until", pa.array(until[last_restart]))
        .append_column(
            "last", pa.array(np.append(last[: num_candidates - 1], last[-1]))
        )
    )


def _compute_block_deadlines(
    block: pa.Table, incoming_deadline: int | None, max_gap: int | None
) -> pa.Table:
    """Compute each row's deadline, given the deadline carried into the block."""
    block = block.sort_by("time")
    time, until, follows_gap, next_restart = _links(block, max_gap)
    follows_gap[0] = incoming_deadline is None
    deadline = np.full(len(time), incoming_deadline or 0, dtype=np.int64)
    restart = _find_first_restart(time, follows_gap, deadline[0])
    while restart < len(time):
        deadline[restart + 1 : next_restart[restart] + 1] = until[restart]
        restart = next_restart[restart]
    return block.append_column("deadline", pa.array(deadline, mask=follows_gap))
