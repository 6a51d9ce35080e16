"""Optimization barriers for Spark query plans.

Spark inlines expressions into the filters and aggregates that use them, and eliminates redundant
shuffles. This usually helps, but not in the cases below. Neither optimization crosses an explode,
so each helper explodes a single-element array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, struct


def once(expr: Column) -> Column:
    """Evaluate an expensive expression once instead of in every downstream filter."""
    return explode(array(expr))


def pack_columns(*columns: str) -> Column:
    """Pack columns into a binary struct that aggregates hash and store without decoding decimals."""
    return once(struct(*columns))


def allow_skew_join(lookup_df: DataFrame) -> DataFrame:
    """Enable skew join handling for an aggregate that will be joined on its grouping key.

    AQE splits a skewed partition only if both sides of the join come directly from a shuffle.
    """
    return lookup_df.select(inline(array(struct(*lookup_df.columns))))
