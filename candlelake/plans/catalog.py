"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from candlelake.plans import (
    bronze,
    gold,
    learning,
    market,
    quality,
    raw,
    revisions,
    silver,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (raw, bronze, silver, revisions, quality, gold, market, learning, streams)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules by name, in definition order."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
