"""Parse and validate feed messages, and wrap them in envelopes for the raw zone."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    regexp_replace,
    struct,
    timestamp_millis,
    to_json,
    unix_millis,
    when,
)
from pyspark.sql.types import StructType, VariantType

from candlelake.functions.clock import (
    SECOND_MS,
    date_hour_partitions,
    floor_to,
    iso_utc,
)
from candlelake.functions.conditions import first_matching_name
from candlelake.functions.jsontext import (
    compact,
    convert,
    quote_long_numbers,
    string_value,
    with_parsed_json,
)
from candlelake.schema import (
    BRONZE,
    CANDLE_PAYLOAD_KEYS,
    MESSAGE_KEYS,
    PAYLOAD_KEYS,
    START,
    STRING,
    build_schema,
)
from candlelake.sources.folders import is_too_long

SOURCE_SYSTEM = "exchange"
UNKNOWN_SYMBOL = "UNKNOWN"
FLUSH_SECONDS = 300
IDLE_TIMEOUT_SECONDS = 90

# Values are parsed as strings and cast afterwards, so one malformed value does not affect the rest.
# The symbol is a variant because only a JSON string is a valid partition value.
_MESSAGE_FIELD_TYPES = {
    name: VariantType() if name == "symbol" else STRING
    for name in MESSAGE_KEYS.values()
}

PAYLOAD_COLUMNS = tuple(PAYLOAD_KEYS.values())
NON_STRING_KEYS = "".join(
    key for key, name in PAYLOAD_KEYS.items() if BRONZE[name].dataType != STRING
)


def payload_schemas(
    columns: Collection[str] = PAYLOAD_COLUMNS,
) -> tuple[StructType, StructType]:
    """Build two payload schemas for ``columns``: one with JSON keys, one with bronze names."""
    message_fields = {
        key: name for key, name in MESSAGE_KEYS.items() if name in columns
    }
    candle_fields = {
        key: name for key, name in CANDLE_PAYLOAD_KEYS.items() if name in columns
    }
    raw_schema, renamed_schema = (
        build_schema(**dict.fromkeys(names, STRING))
        for names in (candle_fields, candle_fields.values())
    )
    return (
        build_schema(
            **{key: _MESSAGE_FIELD_TYPES[name] for key, name in message_fields.items()},
            k=raw_schema,
        ),
        build_schema(
            **{name: _MESSAGE_FIELD_TYPES[name] for name in message_fields.values()},
            candle=renamed_schema,
        ),
    )


def with_payload(messages: DataFrame) -> DataFrame:
    """Add ``is_json`` and the struct ``payload``, parsed from ``message``."""
    json_text = quote_long_numbers(col("message"), NON_STRING_KEYS)
    return with_parsed_json(messages, json_text, "payload", *payload_schemas())


def payload_text(column: str) -> Column:
    """Return the raw payload value for a bronze column, or null if it is missing or JSON null."""
    return col(
        f"payload.{column}"
        if column in _MESSAGE_FIELD_TYPES
        else f"payload.candle.{column}"
    )


def payload_value(column: str) -> Column:
    """Return the payload value cast to its bronze type, or null if it is missing or invalid."""
    raw_value = payload_text(column)
    return (
        string_value(raw_value)
        if column == "symbol"
        else convert(raw_value, BRONZE[column].dataType)
    )


def is_non_empty(symbol: Column) -> Column:
    return coalesce(symbol != "", lit(False))


def with_reject_reason(messages: DataFrame) -> DataFrame:
    """Add ``reason``: why a message is rejected from bronze, or null if it is valid."""
    reason = first_matching_name(
        {
            "invalid_json": ~col("is_json"),
            "not_object": col("payload").isNull(),
            "no_symbol": ~is_non_empty(payload_value("symbol")),
            "no_candle": col("payload.candle").isNull(),
            "no_start": payload_value(START).isNull(),
        }
    )
    return with_payload(messages).select(*messages.columns, reason.alias("reason"))


def wrap_in_envelopes(
    messages: DataFrame,
    flush_seconds: int = FLUSH_SECONDS,
    source_system: str = SOURCE_SYSTEM,
) -> DataFrame:
    """Add the envelope ``line`` and the ``symbol``, ``date`` and ``hour`` partition columns.

    The message is embedded verbatim, apart from whitespace between tokens. The line is null if the
    message is not valid JSON. The date and hour come from ``flushed_at``, the time of the next
    flush after the message. A symbol that is missing, or ``is_too_long`` for a directory name, is
    replaced with ``UNKNOWN_SYMBOL``.
    """
    metadata_json = to_json(
        struct(
            iso_utc("received_at").alias("ingestion_time"),
            lit(source_system).alias("source_system"),
            "stream",
        ),
        {"ignoreNullFields": "false"},
    )
    envelope_prefix = regexp_replace(metadata_json, r"\}\z", ',"payload":')
    line = concat(envelope_prefix, compact(col("message")), lit("}"))
    flush_ms = flush_seconds * SECOND_MS
    flush_time = floor_to(unix_millis("received_at"), flush_ms) + flush_ms
    return (
        with_parsed_json(
            messages, col("message"), "payload", build_schema(s=VariantType())
        )
        .withColumn("symbol", nullif(string_value(col("payload.s")), lit("")))
        .withColumn("is_too_long", is_too_long(col("symbol")))
        .withColumns(
            {
                "line": when(col("is_json"), line),
                "symbol": when(~col("is_too_long"), col("symbol")).otherwise(
                    UNKNOWN_SYMBOL
                ),
                "flushed_at": timestamp_millis(flush_time),
                **date_hour_partitions(flush_time),
            }
        )
        .drop("is_json", "payload")
    )


def quotes(messages: DataFrame) -> DataFrame:
    """Extract the symbol, event time and price from every message that has all three."""
    fields = {
        name: payload_value(name) for name in ("symbol", "event_time_ms", "close_price")
    }
    return (
        with_payload(messages)
        .withColumns(fields)
        .where((col("symbol") != "") & col("event_time_ms").isNotNull())
        .where(col("close_price") > 0)
        .select("symbol", "message_id", "event_time_ms", "close_price", "received_at")
    )
