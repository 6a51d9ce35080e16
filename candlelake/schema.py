"""Table schemas for the lake and field mappings for the exchange's candle message."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
PRICE = DecimalType(20, 8)
VOLUME = DecimalType(28, 8)
TOTAL = DecimalType(38, 8)

START = "kline_start_time_ms"
CANDLE_KEY = ("symbol", "interval", START)
MINUTE_KEY = ("symbol", START)
PARTITION_COLUMNS = ("symbol", "date", "hour")

PRICES = ("open_price", "high_price", "low_price", "close_price")
VOLUMES = (
    "base_volume",
    "quote_volume",
    "taker_buy_base_volume",
    "taker_buy_quote_volume",
)
MEASURES = (*PRICES, *VOLUMES, "trade_count")

# Length in milliseconds of the candle intervals that the exchange streams.
INTERVAL_MS = {"1m": 60_000, "5m": 300_000}

# Map the JSON keys of the exchange message and its nested candle object ("k") to bronze
# column names. Keys are case-sensitive.
MESSAGE_KEYS = {"e": "event_type", "E": "event_time_ms", "s": "symbol"}
CANDLE_PAYLOAD_KEYS = {
    "t": "kline_start_time_ms",
    "T": "kline_close_time_ms",
    "i": "interval",
    "o": "open_price",
    "h": "high_price",
    "l": "low_price",
    "c": "close_price",
    "v": "base_volume",
    "q": "quote_volume",
    "n": "trade_count",
    "x": "is_closed",
    "f": "first_trade_id",
    "L": "last_trade_id",
    "V": "taker_buy_base_volume",
    "Q": "taker_buy_quote_volume",
}
PAYLOAD_KEYS = MESSAGE_KEYS | CANDLE_PAYLOAD_KEYS


def build_schema(*fields: StructField, **column_types: DataType) -> StructType:
    """Build a schema from ``fields``, followed by a nullable column per keyword argument."""
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in column_types.items())]
    )


FEED_MESSAGE = build_schema(
    message_id=LONG, stream=STRING, received_at=TIMESTAMP, message=STRING
)

# RAW_LINE is a line read from the raw zone; RAW_FILE_LINE is a line in a table of raw file contents.
RAW_LINE = build_schema(line=STRING, symbol=STRING, date=STRING, hour=STRING)
RAW_FILE_LINE = build_schema(
    file_name=STRING, line_no=LONG, symbol=STRING, flushed_at=TIMESTAMP, line=STRING
)

BRONZE = build_schema(
    ingestion_time=TIMESTAMP,
    source_system=STRING,
    stream=STRING,
    event_type=STRING,
    event_time_ms=LONG,
    event_time=TIMESTAMP,
    kline_start_time_ms=LONG,
    kline_start_time=TIMESTAMP,
    kline_close_time_ms=LONG,
    kline_close_time=TIMESTAMP,
    interval=STRING,
    open_price=PRICE,
    high_price=PRICE,
    low_price=PRICE,
    close_price=PRICE,
    base_volume=VOLUME,
    quote_volume=VOLUME,
    trade_count=LONG,
    is_closed=BOOLEAN,
    first_trade_id=LONG,
    last_trade_id=LONG,
    taker_buy_base_volume=VOLUME,
    taker_buy_quote_volume=VOLUME,
    symbol=STRING,
    date=STRING,
    hour=STRING,
)

# Columns shared by streamed and backfilled candles.
CANDLE = build_schema(
    *(BRONZE[name] for name in (*CANDLE_KEY, "kline_close_time_ms", *MEASURES))
)

SILVER = build_schema(
    *CANDLE,
    first_trade_id=LONG,
    last_trade_id=LONG,
    event_time_ms=LONG,
    ingestion_time=TIMESTAMP,
)

FETCHED_CANDLE = build_schema(*CANDLE, fetch_id=LONG, fetched_at=TIMESTAMP)

ARCHIVE = build_schema(*(BRONZE[name] for name in (*MINUTE_KEY, *MEASURES)))

# An archive candle together with the revision that last changed it, if any.
REVISED = build_schema(
    *ARCHIVE, revision_id=LONG, issued_at=TIMESTAMP, is_withdrawn=BOOLEAN
)
REVISION = build_schema(*REVISED, batch_no=INT)

RUN_REQUEST = build_schema(
    request_id=LONG,
    symbol=STRING,
    start_date=STRING,
    start_hour=STRING,
    end_date=STRING,
    end_hour=STRING,
)
RATE = build_schema(currency_pair=STRING, rate_date=STRING, rate=DOUBLE)
INSTRUMENT = build_schema(
    symbol=STRING, base_asset=STRING, quote_asset=STRING, tick_size=PRICE
)

BAR = build_schema(
    symbol=STRING,
    bar_start=TIMESTAMP,
    **dict.fromkeys(PRICES, PRICE),
    **dict.fromkeys(VOLUMES, TOTAL),
    trade_count=LONG,
    candle_count=LONG,
    vwap=DOUBLE,
)
