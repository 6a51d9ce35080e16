"""Builders for small test inputs. All symbols, prices and messages are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from candlelake.hours import epoch_ms
from candlelake.schema import FEED_MESSAGE, RAW_FILE_LINE, PRICES, START
from candlelake.sources.datasets import TABLES
from candlelake.sources.lake import Lake
from candlelake.sources.raw_zone import restore_files

MIDNIGHT = datetime(2025, 4, 1, tzinfo=timezone.utc)
MINUTES_PER_DAY = 1440


def at(minute: float = 0, seconds: float = 0) -> datetime:
    """Return a timestamp offset from ``MIDNIGHT``, the origin for all minute arguments here."""
    return MIDNIGHT + timedelta(minutes=minute, seconds=seconds)


def ms(minute: float = 0, seconds: float = 0) -> int:
    return epoch_ms(at(minute, seconds))


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    decimal_columns = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }

    def cast_decimals(row: Mapping) -> dict:
        non_null_columns = (
            name for name in decimal_columns if row.get(name) is not None
        )
        return {**row, **{name: Decimal(str(row[name])) for name in non_null_columns}}

    return pa.Table.from_pylist(
        [cast_decimals(row) for row in rows], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from row mappings. Missing fields default to null."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_dataset(output_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values (one column) or tuples (multiple columns), with nulls first."""
    rows = [tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def list_data_files(table_dir: str) -> set[str]:
    """Return the paths of the files Spark would read, relative to ``table_dir``."""
    paths = (
        path.relative_to(table_dir)
        for path in Path(table_dir).rglob("*")
        if path.is_file()
    )
    return {
        str(path) for path in paths if not any(part[0] in "._" for part in path.parts)
    }


def candle(
    minute: int, close: float | Decimal = 10, symbol: str = "AAA", **changes
) -> dict:
    """Build a one-minute archive candle whose OHLC prices all default to ``close``."""
    return {
        "symbol": symbol,
        START: ms(minute),
        **dict.fromkeys(PRICES, close),
        "base_volume": 2,
        "quote_volume": 20,
        "taker_buy_base_volume": 1,
        "taker_buy_quote_volume": 10,
        "trade_count": 3,
        **changes,
    }


def update(
    minute: int, close: float = 10, symbol: str = "AAA", sent: float = 60, **changes
) -> dict:
    """Build a bronze row with event and ingestion times ``sent`` seconds after the candle start.

    The candle is closed when ``sent`` is at least 60.
    """
    return {
        **candle(minute, close, symbol),
        "stream": f"{symbol.lower()}@kline_1m",
        "interval": "1m",
        "kline_close_time_ms": ms(minute + 1) - 1,
        "event_time_ms": ms(minute, sent),
        "ingestion_time": at(minute, sent),
        "is_closed": sent >= 60,
        "date": f"{at(minute):%Y-%m-%d}",
        "hour": f"{at(minute):%H}",
        **changes,
    }


def fetched(minute: int, close: float = 10, fetch_id: int = 1, **changes) -> dict:
    return {
        **update(minute, close),
        "fetch_id": fetch_id,
        "fetched_at": at(minute + 30),
        **changes,
    }


def make_revision(
    minute: int, close: float | None, revision_id: int, batch_no: int = 1, **changes
) -> dict:
    """Build a revision issued in ``revision_id`` order. ``close=None`` withdraws the candle."""
    fields = (
        {"symbol": "AAA", START: ms(minute)} if close is None else candle(minute, close)
    )
    metadata = {
        "revision_id": revision_id,
        "issued_at": at(MINUTES_PER_DAY + revision_id),
        "batch_no": batch_no,
    }
    return {**fields, **metadata, "is_withdrawn": close is None, **changes}


def payload(minute: int, symbol: str = "AAA", sent: float = 60, **changes) -> dict:
    """Build an exchange kline message. Keys that differ only by case have different values."""
    times = {"t": ms(minute), "T": ms(minute + 1) - 1, "i": "1m", "x": sent >= 60}
    prices = {"o": "10.5", "h": "12.25", "l": "9.75", "c": "11.0"}
    trades = {
        "v": "4.0",
        "q": "43.5",
        "V": "1.5",
        "Q": "16.5",
        "n": 5,
        "f": 100,
        "L": 104,
    }
    kline = {**times, **prices, **trades, **changes}
    return {"e": "kline", "E": ms(minute, sent), "s": symbol, "k": kline}


def envelope(message: object, received_at: datetime = MIDNIGHT) -> str:
    metadata = {
        "ingestion_time": received_at.isoformat(),
        "source_system": "exchange",
        "stream": "feed",
    }
    return json.dumps({**metadata, "payload": message}, separators=(",", ":"))


def feed(
    spark: SparkSession, texts: Sequence[str], seconds: Sequence[float] = ()
) -> DataFrame:
    """Build a single-stream feed DataFrame with IDs from 0, received a second apart by default."""
    offsets = seconds or range(len(texts))
    rows = (
        {
            "message_id": message_id,
            "stream": "feed",
            "received_at": at(0, second),
            "message": text,
        }
        for message_id, (text, second) in enumerate(zip(texts, offsets))
    )
    return make_df(spark, FEED_MESSAGE, rows)


def make_raw_file(
    flush_minute: int, lines: Sequence[str], symbol: str = "AAA"
) -> list[dict]:
    metadata = {
        "file_name": f"part{flush_minute}.jsonl",
        "flushed_at": at(flush_minute),
    }
    numbered_lines = enumerate(lines, start=1)
    return [
        {**metadata, "symbol": symbol, "line_no": n, "line": line}
        for n, line in numbered_lines
    ]


def make_candle_file(
    flush_minute: int, minutes: Iterable[int], symbol: str = "AAA"
) -> list[dict]:
    return make_raw_file(
        flush_minute, [envelope(payload(n, symbol)) for n in minutes], symbol
    )


def store_raw(lake: Lake, *files: list[dict]) -> None:
    restore_files(make_df(lake.spark, RAW_FILE_LINE, sum(files, [])), lake.raw)
