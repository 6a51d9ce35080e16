"""Dataset readers. A dataset is a directory with one ``<name>.parquet`` table per input."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

from candlelake import schema
from candlelake.session import rate_limit_options, configure_session

TABLES = {
    "feed_messages": schema.FEED_MESSAGE,
    "raw_lines": schema.RAW_FILE_LINE,
    "kline_updates": schema.BRONZE,
    "backfill_candles": schema.FETCHED_CANDLE,
    "candle_archive": schema.ARCHIVE,
    "candle_revisions": schema.REVISION,
    "run_requests": schema.RUN_REQUEST,
    "fx_rates": schema.RATE,
    "instruments": schema.INSTRUMENT,
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a dataset."""
    return (
        configure_session(spark)
        .read.schema(TABLES[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a dataset as a file stream."""
    reader = (
        configure_session(spark)
        .readStream.schema(TABLES[name])
        .options(**rate_limit_options(spark))
    )
    # Use a glob so the path can be a single file; file streams otherwise require a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def create_literal_df(
    spark: SparkSession, row_schema: StructType, rows: Sequence[Mapping[str, Any]] = ()
) -> DataFrame:
    """Create a small or empty DataFrame without starting a Python worker. Omitted values are null."""

    def to_literals(row: Mapping[str, Any]) -> list[Column]:
        return [lit(row.get(c.name)).cast(c.dataType).alias(c.name) for c in row_schema]

    single_row_df = spark.range(1, numPartitions=1)
    if not rows:
        return single_row_df.select(*to_literals({})).limit(0)
    return single_row_df.select(
        inline(array(*(struct(*to_literals(row)) for row in rows)))
    )
