"""Helpers for building multi-column predicates and classifications."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnotnull, when


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def all_positive(*columns: str) -> Column:
    return all_of(col(column) > 0 for column in columns)


def all_not_null(*columns: str) -> Column:
    """Check that no column is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return all_of(isnotnull(column) for column in columns)


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none match."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))
