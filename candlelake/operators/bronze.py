"""Parse raw envelope lines into typed bronze rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, struct, to_json, when
from pyspark.sql.types import DataType, VariantType

from candlelake.functions.barriers import once
from candlelake.functions.clock import (
    HOUR_MS,
    date_hour_partitions,
    floor_to,
    parse_hour_ms,
    steps,
    utc_date,
    to_second_timestamp,
)
from candlelake.functions.conditions import first_matching_name
from candlelake.functions.jsontext import (
    quote_long_numbers,
    escape_numbers,
    unescape_numbers,
    with_parsed_json,
)
from candlelake.operators.messages import (
    NON_STRING_KEYS,
    PAYLOAD_COLUMNS,
    is_non_empty,
    payload_schemas,
    payload_value,
)
from candlelake.schema import (
    BRONZE,
    CANDLE_KEY,
    PARTITION_COLUMNS,
    MINUTE_KEY,
    START,
    STRING,
    build_schema,
)
from candlelake.sources.folders import is_too_long

ENVELOPE_FIELDS = ("ingestion_time", "source_system", "stream")

# Columns that identify an update's candle and determine whether it is that candle's final update.
IDENTIFYING_COLUMNS = (*CANDLE_KEY, "is_closed", "event_time_ms", "last_trade_id")


def _parse_envelope_json(
    lines: DataFrame, json_text: Column, wire_type: DataType, renamed_type: DataType
) -> DataFrame:
    field_types = dict.fromkeys(ENVELOPE_FIELDS, STRING)
    parsed_df = with_parsed_json(
        lines,
        json_text,
        "envelope",
        build_schema(**field_types, payload=wire_type),
        build_schema(**field_types, payload=renamed_type),
    )
    return parsed_df.select(*lines.columns, "is_json", "envelope.*")


def parse_envelopes(lines: DataFrame) -> DataFrame:
    """Add ``is_json``, the envelope's string fields and ``payload`` as a schemaless variant."""
    return _parse_envelope_json(lines, col("line"), VariantType(), VariantType())


def parse_candle_envelopes(
    lines: DataFrame, columns: Sequence[str] = PAYLOAD_COLUMNS
) -> DataFrame:
    """Like ``parse_envelopes``, with ``payload`` as a struct of the keys needed for ``columns``."""
    json_text = quote_long_numbers(col("line"), NON_STRING_KEYS)
    return _parse_envelope_json(lines, json_text, *payload_schemas(columns))


def to_envelope_table(lines: DataFrame) -> DataFrame:
    """Convert raw lines to their partition columns, envelope fields and payload JSON string.

    Numbers are preserved exactly, regardless of length.
    """
    escape_tag = f"~{uuid.uuid4().hex}"
    json_text = escape_numbers(col("line"), escape_tag)
    fields = {name: col(name) for name in ENVELOPE_FIELDS} | {
        "payload": col("payload_text")
    }
    parsed_df = _parse_envelope_json(
        lines.select(*PARTITION_COLUMNS, "line"),
        json_text,
        VariantType(),
        VariantType(),
    )
    return parsed_df.withColumn("payload_text", once(to_json("payload"))).select(
        *PARTITION_COLUMNS,
        *(
            unescape_numbers(value, escape_tag).alias(name)
            for name, value in fields.items()
        ),
        (~col("is_json")).alias("is_corrupt"),
    )


def _with_route(
    lines: DataFrame, columns: Sequence[str] = PAYLOAD_COLUMNS
) -> DataFrame:
    """Parse the envelopes and add ``route``: the symbol and start time used to filter rows."""
    route = struct(*(payload_value(name).alias(name) for name in MINUTE_KEY))
    return parse_candle_envelopes(lines, columns).withColumn("route", once(route))


@lru_cache(maxsize=1)
def _conversion_columns(
    _context: SparkContext,
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Return the typed columns for a routed envelope and the columns derived from them.

    Building this many expressions takes longer than query planning, so they are cached per context.
    """
    typed_cols = {
        name: payload_value(name) for name in PAYLOAD_COLUMNS if name not in MINUTE_KEY
    }
    typed_cols |= {name: col(f"route.{name}") for name in MINUTE_KEY}
    typed_cols["ingestion_time"] = col("ingestion_time").try_cast("timestamp")
    time_fields = ("event_time", "kline_start_time", "kline_close_time")
    derived_cols = {
        name: to_second_timestamp(f"{name}_ms") for name in time_fields
    } | date_hour_partitions(START)
    return typed_cols, derived_cols


def to_bronze(lines: DataFrame, *keep: str) -> DataFrame:
    """Convert each ``line`` to a bronze row plus the ``keep`` columns, in batch or streaming.

    No rows are dropped: unconvertible values become null, as do all values of a malformed line.
    """
    typed_cols, derived_cols = _conversion_columns(lines.sparkSession.sparkContext)
    routed_df = _with_route(lines.select("line", *keep))
    return (
        routed_df.withColumns(typed_cols)
        .withColumns(derived_cols)
        .select(*BRONZE.names, *keep)
    )


def identify(lines: DataFrame, *keep: str) -> DataFrame:
    """Parse only the identifying columns and ingestion time. Much cheaper than ``to_bronze``."""
    typed_cols, _ = _conversion_columns(lines.sparkSession.sparkContext)
    columns = (
        typed_cols[name].alias(name)
        for name in (*IDENTIFYING_COLUMNS, "ingestion_time")
    )
    return _with_route(lines.select("line", *keep), IDENTIFYING_COLUMNS).select(
        *columns, *keep
    )


def to_valid_bronze(lines: DataFrame) -> DataFrame:
    """Return bronze rows for lines with valid partition keys. ``rejected`` returns the rest."""
    return filter_partitionable(to_bronze(lines))


def _with_reject_reason(routed_df: DataFrame) -> DataFrame:
    """Add the ``reason`` a routed line cannot be partitioned, or null if the line is valid."""
    symbol = col("route.symbol")
    reason = first_matching_name(
        {
            "invalid_json": ~col("is_json"),
            "no_symbol": ~is_non_empty(symbol),
            "no_start": utc_date(f"route.{START}").isNull(),
            "long_symbol": is_too_long(symbol),
        }
    )
    return routed_df.withColumn("reason", once(reason))


def rejected(lines: DataFrame) -> DataFrame:
    """Return lines that cannot be partitioned, with their raw partition and rejection reason.

    Only two payload keys are parsed: the symbol and the start time.
    """
    routed_df = _with_reject_reason(
        _with_route(lines.select("line", *PARTITION_COLUMNS), MINUTE_KEY)
    )
    return routed_df.where(col("reason").isNotNull()).select(
        "line", *PARTITION_COLUMNS, "reason"
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Combine ``to_valid_bronze`` and ``rejected`` in a single pass.

    Every line yields a bronze row with its ``raw_folder``. Rejected rows have a ``reason`` and keep
    their original ``line``; both are null for valid rows.
    """
    typed_cols, derived_cols = _conversion_columns(lines.sparkSession.sparkContext)
    routed_df = _with_reject_reason(
        _with_route(
            lines.select("line", struct(*PARTITION_COLUMNS).alias("raw_folder"))
        )
    )
    rejected_line = when(col("reason").isNotNull(), col("line")).alias("line")
    typed_df = routed_df.withColumns(typed_cols).withColumns(derived_cols)
    return typed_df.select(*BRONZE.names, "raw_folder", "reason", rejected_line)


def filter_partitionable(updates: DataFrame) -> DataFrame:
    """Add ``date`` and ``hour``, keeping updates whose symbol and start form a valid partition."""
    dated_df = updates.withColumns(date_hour_partitions(START))
    symbol = col("symbol")
    return dated_df.where(
        (symbol != "") & ~is_too_long(symbol) & col("date").isNotNull()
    )


def lag_hours() -> Column:
    """Return the hour of a line's ``raw_folder`` minus the start hour of its candle."""
    flush_hour_ms = parse_hour_ms("raw_folder.date", "raw_folder.hour")
    return steps(flush_hour_ms - floor_to(START, HOUR_MS), HOUR_MS)


def with_lag(lines: DataFrame, parse: Callable[..., DataFrame] = identify) -> DataFrame:
    """Parse lines and return the partitionable rows with ``raw_folder`` and ``lag_hours``."""
    with_folder_df = lines.withColumn("raw_folder", struct(*PARTITION_COLUMNS))
    return filter_partitionable(parse(with_folder_df, "raw_folder")).withColumn(
        "lag_hours", lag_hours()
    )


def partition_summary(bronze: DataFrame, *by: str, **aggregates: Column) -> DataFrame:
    """Count the total and closed rows in each bronze partition."""
    return bronze.groupBy(*PARTITION_COLUMNS, *by).agg(
        count("*").alias("row_count"),
        count_if("is_closed").alias("closed_count"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
