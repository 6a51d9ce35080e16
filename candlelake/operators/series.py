"""Ordered computations over time series of any length, without a task per series.

A window partitioned by symbol sends a symbol's whole history through one task. Here a series is
cut into blocks of time instead. Windows run inside a block, and what a block must know of the
others reaches it as a few borrowed rows or as one summary row per block. Results are exactly those
of a window over the whole series. Only the summaries are ever ordered per series, and their number
follows the calendar, not the volume of data.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    greatest,
    inline,
    lag,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
)

from candlelake.functions.barriers import pack_columns
from candlelake.functions.clock import DAY_MS, floor_to
from candlelake.functions.conditions import all_not_null
from candlelake.schema import START

# The column that holds the start time of a row's block.
BLOCK = "block"

# exp(-746) is zero in double precision.
_UNDERFLOW_EXPONENT = 746


@dataclass(frozen=True)
class AssociativeAggregate:
    """An associative aggregate of ``value``; ``merge`` combines two partial results or nulls."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: Column) -> AssociativeAggregate:
        return cls(
            value, F.sum, lambda left, right: coalesce(left + right, left, right)
        )

    @classmethod
    def product(cls, value: Column) -> AssociativeAggregate:
        return cls(
            value, F.product, lambda left, right: coalesce(left * right, left, right)
        )

    @classmethod
    def max(cls, value: Column) -> AssociativeAggregate:
        return cls(value, F.max, greatest)


@dataclass(frozen=True)
class Series:
    """Rows identified by ``keys`` and ordered by the integer ``time``, in blocks of ``width``.

    Start with ``split`` for rows that are distinct, or with ``blocks`` for rows that have copies.
    The other methods take the result of either.
    """

    keys: tuple[str, ...]
    time: str
    width: int

    @property
    def block_keys(self) -> list[str]:
        return [*self.keys, BLOCK]

    @property
    def window(self) -> WindowSpec:
        """The rows of one block in time order."""
        return Window.partitionBy(*self.block_keys).orderBy(self.time)

    @property
    def is_own(self) -> Column:
        """False for a row that its block has only borrowed."""
        return floor_to(self.time, self.width) == col(BLOCK)

    def split(self, rows: DataFrame, before: int = 0, after: int = 0) -> DataFrame:
        """Assign rows to blocks. A block borrows the rows up to ``before`` and ``after`` it.

        A row with a null key or time belongs to no series.
        """
        block = floor_to(self.time, self.width)
        if before or after:
            first = floor_to(col(self.time) - after, self.width)
            last = floor_to(col(self.time) + before, self.width)
            block = explode(sequence(first, last, lit(self.width)))
        # Joining the summaries would infer this filter for one side only. With it on both, rows
        # and summaries come from one scan and one shuffle.
        return rows.withColumn(BLOCK, block).where(all_not_null(*self.block_keys))

    def gather(self, blocks: DataFrame, earlier: int = 0) -> DataFrame:
        """Bring each block together without copies, and lend it the ``earlier`` rows before it.

        Copies are dropped ahead of the shuffle, and windows, joins and aggregates on the block keys
        need no further one. Rows of a series that share a time must be copies, which bounds a block
        by its width: a day of minute candles has 1,440 rows.
        """
        sets = self._per_block(blocks, collect_set("row").alias("own"))
        if not earlier:
            return sets.select(*self.block_keys, inline("own"))

        def newest(rows: Column) -> Column:
            return F.slice(sort_array(rows, asc=False), 1, earlier)

        # No block is empty, so the last n rows lie within the last n blocks.
        tails = collect_list("tail").over(self._across_blocks.rowsBetween(-earlier, -1))
        loans = sets.select(*self.block_keys, newest(col("own")).alias("tail")).select(
            *self.block_keys, newest(flatten(tails)).alias("lent")
        )
        all_rows = coalesce(concat("lent", "own"), "own")
        return self._join(sets, loans).select(*self.block_keys, inline(all_rows))

    def blocks(
        self, rows: DataFrame, before: int = 0, after: int = 0, earlier: int = 0
    ) -> DataFrame:
        """``split`` and ``gather``. Borrow either by time or by count, not both."""
        if earlier and (before or after):
            raise ValueError(
                "Rows can be borrowed by time or by count, not both at once"
            )
        return self.gather(self.split(rows, before, after), earlier)

    def with_previous(self, blocks: DataFrame) -> DataFrame:
        """Add the struct ``previous``: the row before each row in its series, however far back."""
        row = struct(*self._fields(blocks))
        tails = self._per_block(blocks, F.max("row").alias("carried"))
        carries = tails.withColumn("carried", lag("carried").over(self._across_blocks))
        previous = coalesce(lag(row).over(self.window), "carried")
        joined = self._join(blocks, carries.where(all_not_null("carried")))
        return joined.withColumn("previous", previous).drop("carried")

    def running(
        self, blocks: DataFrame, inclusive: bool = True, **folds: AssociativeAggregate
    ) -> DataFrame:
        """Add each fold over all rows of the series up to, or strictly before, a row's time."""
        earlier_blocks = self._across_blocks.rowsBetween(Window.unboundedPreceding, -1)
        so_far = self.window.rangeBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )
        totals, carried, results = [], [], {}
        for name, fold in folds.items():
            total = fold.aggregate(fold.value)
            totals.append(total.alias(name))
            carried.append(fold.aggregate(col(name)).over(earlier_blocks).alias(name))
            results[name] = fold.merge(col(f"carried.{name}"), total.over(so_far))
        summaries = blocks.groupBy(*self.block_keys).agg(*totals)
        carries = summaries.select(*self.block_keys, struct(*carried).alias("carried"))
        return self._join(blocks, carries).withColumns(results).drop("carried")

    def recurrences(
        self, blocks: DataFrame, **terms: tuple[float, Column]
    ) -> DataFrame:
        """Add, for each ``(decay, value)``, the state ``decay * previous state + value``.

        Inside a block the state is a running sum of the values, weighted by powers of the decay.
        What earlier blocks leave behind is added from their summaries. The weights must stay in the
        range of a double: a block of 1,440 rows allows decays from 0.65 up.
        """
        so_far = self.window.rowsBetween(Window.unboundedPreceding, 0)
        end_states, sums, states = [], {}, {}
        for name, (decay, value) in terms.items():
            faded = F.pow(lit(decay), "place")
            total = F.sum(value / faded)
            end_states.append((total * F.min(faded)).alias(name))
            sums[name] = total.over(so_far)
            states[name] = (col(f"carried.{name}") + col(name)) * faded
        numbered = blocks.withColumn("place", row_number().over(self.window))
        summaries = numbered.groupBy(*self.block_keys).agg(
            count("*").alias("size"), *end_states
        )
        carries = self._inherited(
            summaries, {name: decay for name, (decay, _) in terms.items()}
        )
        joined = self._join(numbered.withColumns(sums), carries)
        return joined.withColumns(states).drop("carried", "place")

    def with_totals(
        self, blocks: DataFrame, *by: str, **aggregates: Column
    ) -> DataFrame:
        """Add aggregates over each whole series, or over its groups ``by`` further columns.

        The aggregates are repeated for every block, so the join back has no hot key.
        """
        totals = blocks.groupBy(*self.keys, *by).agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
            collect_set(BLOCK).alias(BLOCK),
        )
        return self._join(blocks, totals.withColumn(BLOCK, explode(BLOCK)), *by)

    def latest_at(self, probes: DataFrame, facts: DataFrame) -> DataFrame:
        """An as-of lookup: for each distinct probe, the newest fact at or before its time.

        The fact's columns are null where there is none. There is no limit on a fact's age.
        """
        place = [*self.keys, self.time]
        timeline = facts.select(
            *place, struct(*self._fields(facts)).alias("fact")
        ).unionByName(probes.select(*place), allowMissingColumns=True)
        known = self.running(
            self.blocks(timeline), latest=AssociativeAggregate.max(col("fact"))
        )
        values = (f"latest.{name}" for name in facts.columns if name not in place)
        return known.where(col("fact").isNull()).select(*place, *values)

    @property
    def _across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(BLOCK)

    def _fields(self, rows: DataFrame) -> list[str]:
        """A row's time and then its values, so that a struct of them compares by time."""
        values = (
            name for name in rows.columns if name not in (*self.block_keys, self.time)
        )
        return [self.time, *values]

    def _per_block(self, blocks: DataFrame, aggregate: Column) -> DataFrame:
        """Aggregate each block's rows, which are given as the struct ``row``."""
        rows = blocks.select(
            *self.block_keys, pack_columns(*self._fields(blocks)).alias("row")
        )
        return rows.groupBy(*self.block_keys).agg(aggregate)

    def _join(self, blocks: DataFrame, summaries: DataFrame, *by: str) -> DataFrame:
        """As a left join, this can broadcast the summaries but never the rows."""
        return blocks.join(summaries, [*self.block_keys, *by], "left")

    def _inherited(self, summaries: DataFrame, decays: dict[str, float]) -> DataFrame:
        """The states that each block starts with, from the states that earlier ones leave alone."""
        # A block further back than this many rows has a weight of exactly zero.
        reach = 2 * math.ceil(_UNDERFLOW_EXPONENT / -math.log(max(decays.values())))
        within_reach = (
            Window.partitionBy(*self.keys).orderBy("offset").rangeBetween(-reach, -1)
        )

        def state(name: str) -> Column:
            def add(total: Column, block: Column) -> Column:
                rows_since = col("offset") - block["end"]
                return total + block[name] * F.pow(lit(decays[name]), rows_since)

            return F.aggregate("earlier", lit(0.0), add).alias(name)

        return (
            summaries.withColumn("end", F.sum("size").over(self._across_blocks))
            .withColumn("offset", col("end") - col("size"))
            .withColumn(
                "earlier", collect_list(struct("end", *decays)).over(within_reach)
            )
            .select(*self.block_keys, struct(*map(state, decays)).alias("carried"))
        )


# Each symbol's minute candles, and figures for the whole market, in blocks of one UTC day.
MINUTES = Series(("symbol",), START, DAY_MS)
MARKET = Series((), START, DAY_MS)
