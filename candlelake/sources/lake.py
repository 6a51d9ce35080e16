"""Lake layout: the location, schema and partitioning of each table under one root URI."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import ArrayType, BinaryType, StructType

from candlelake.schema import (
    BAR,
    BRONZE,
    CANDLE_KEY,
    DOUBLE,
    FEED_MESSAGE,
    BOOLEAN,
    PARTITION_COLUMNS,
    LONG,
    MINUTE_KEY,
    PRICE,
    RAW_LINE,
    REVISED,
    RUN_REQUEST,
    SILVER,
    STRING,
    TIMESTAMP,
    build_schema,
)
from candlelake.session import configure_session, new_scratch_path
from candlelake.sources.table import Table
from candlelake.sources.versioned import VersionedTable

DAY = ("date",)
HOUR = ("date", "hour")
BUCKET_DAY = ("date", "bucket")
BAR_KEY = ("symbol", "bar_start")
SESSION_KEY = ("stream", "session_start")

REJECTED_MESSAGE = build_schema(*FEED_MESSAGE, reason=STRING)
REJECTED_LINE = build_schema(*RAW_LINE, reason=STRING, run=STRING)
REJECTED_REQUEST = build_schema(*RUN_REQUEST, reason=STRING, run=STRING)
FLUSH = build_schema(symbol=STRING, flushed_at=TIMESTAMP, record_count=LONG)
IDLE_EVENT = build_schema(stream=STRING, session_end=TIMESTAMP, logged_at=TIMESTAMP)
RUN = build_schema(
    run_label=STRING,
    hour_start=TIMESTAMP,
    attempt=STRING,
    symbols=ArrayType(STRING),
    status=STRING,
    row_count=LONG,
    rejected_count=LONG,
    missing_hours=ArrayType(STRING),
    error=STRING,
    finished_at=TIMESTAMP,
)
CANDLE_WITH_ORIGIN = build_schema(*SILVER, origin=STRING)
CANDLE_STATE = build_schema(*SILVER, is_closed=BOOLEAN)
QUARANTINED_CANDLE = build_schema(
    *(BRONZE[name] for name in CANDLE_KEY),
    fault=STRING,
    live_close=PRICE,
    is_repaired=BOOLEAN,
    fetch_id=LONG,
    repaired_close=PRICE,
)
ARRIVAL_SKETCH = build_schema(hour_start_ms=LONG, row_count=LONG, sketch=BinaryType())
FLUSH_WINDOW = build_schema(
    stream=STRING,
    window_start=TIMESTAMP,
    message_count=LONG,
    byte_count=LONG,
    first_received=TIMESTAMP,
    last_received=TIMESTAMP,
)
SESSION = build_schema(
    stream=STRING, session_start=TIMESTAMP, session_end=TIMESTAMP, message_count=LONG
)
QUOTE = build_schema(
    symbol=STRING,
    message_id=LONG,
    event_time_ms=LONG,
    close_price=PRICE,
    received_at=TIMESTAMP,
)
CANDLE_CLOSE_EVENT = build_schema(
    symbol=STRING, kline_start_time_ms=LONG, first_closed_at=TIMESTAMP
)
UNCLOSED_ALERT = build_schema(
    symbol=STRING,
    kline_start_time_ms=LONG,
    deadline=TIMESTAMP,
    first_closed_at=TIMESTAMP,
    status=STRING,
)
RELATIVE_MOVE = build_schema(
    symbol=STRING, kline_start_time_ms=LONG, own_move=DOUBLE, lead_move=DOUBLE
)
REFRESHED_BAR = build_schema(*BAR, is_refreshed=BOOLEAN)
CHART_BAR = build_schema(*build_schema(symbol=STRING, timeframe=STRING), *BAR[1:])


class Lake:
    """The tables under ``root``. Raw and bronze can use external locations, such as existing zones.

    Raw and bronze are partitioned by symbol and hour. Downstream layers hold about sixty rows per
    symbol and hour, so they are partitioned by time only and sorted by symbol within each file.
    Revisions are skewed toward some symbols, so the archive is partitioned by day and symbol bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        raw_uri: str | None = None,
        bronze_uri: str | None = None,
    ) -> None:
        if not root:
            raise ValueError("The root of the lake is not set")
        self.spark = configure_session(spark)
        self.root = root = root.rstrip("/")

        self.raw = self._lines(raw_uri or f"{root}/raw/landed")
        self.compacted_raw = self._lines(f"{root}/raw/compacted")
        self.accepted_messages = self._log("raw/messages", FEED_MESSAGE, "received_at")

        self.bronze = Table(
            spark, bronze_uri or f"{root}/bronze/updates", BRONZE, PARTITION_COLUMNS
        )

        self.silver = self._keyed(
            "silver/candles", CANDLE_WITH_ORIGIN, HOUR, CANDLE_KEY
        )
        self.sound_silver = self._keyed(
            "silver/sound_candles", CANDLE_WITH_ORIGIN, HOUR, CANDLE_KEY
        )
        self.candle_states = self._keyed(
            "silver/states", CANDLE_STATE, HOUR, CANDLE_KEY
        )
        self.archive = self._keyed("silver/archive", REVISED, BUCKET_DAY, MINUTE_KEY)
        self.archive_versions = VersionedTable(
            spark, f"{root}/silver/archive_versions", REVISED
        )

        self.hourly_bars = self._keyed("gold/hourly_bars", BAR, DAY, BAR_KEY)
        self.archive_bars = self._keyed(
            "gold/archive_bars", REFRESHED_BAR, DAY, BAR_KEY
        )
        self.chart_bars = self._keyed(
            "gold/chart_bars", CHART_BAR, ("timeframe", *DAY), BAR_KEY
        )
        self.live_bars = self._keyed("gold/live_bars", BAR, HOUR, BAR_KEY)
        self.breakaways = self._keyed(
            "gold/breakaways", RELATIVE_MOVE, HOUR, MINUTE_KEY
        )
        self.quotes = Table(
            spark, f"{root}/gold/quotes", build_schema(*QUOTE, shard=STRING), ("shard",)
        )

        self.rejected_messages = self._log(
            "audit/not_json", REJECTED_MESSAGE, "received_at"
        )
        self.unusable_messages = self._log(
            "audit/not_candles", REJECTED_MESSAGE, "received_at"
        )
        self.rejected_lines = self._audit(
            "rejected_lines", REJECTED_LINE, (*HOUR, "run")
        )
        self.refused_requests = self._audit(
            "refused_requests", REJECTED_REQUEST, ("run",)
        )
        self.runs = self._audit("runs", RUN, (*HOUR, "attempt"), "hour_start")
        self.flushes = self._log("audit/flushes", FLUSH, "flushed_at")
        self.silences = self._keyed(
            "audit/silences", IDLE_EVENT, DAY, ("stream", "session_end")
        )
        self.quarantine = self._keyed(
            "audit/quarantine", QUARANTINED_CANDLE, HOUR, CANDLE_KEY
        )
        self.sketches = self._keyed(
            "audit/sketches", ARRIVAL_SKETCH, DAY, ("hour_start_ms",)
        )
        self.windows = self._keyed(
            "audit/windows", FLUSH_WINDOW, HOUR, ("stream", "window_start")
        )
        self.sessions = self._keyed("audit/sessions", SESSION, DAY, SESSION_KEY)
        self.collector_sessions = self._keyed(
            "audit/collector_sessions", SESSION, DAY, SESSION_KEY
        )
        self.closings = self._keyed(
            "audit/closings", CANDLE_CLOSE_EVENT, HOUR, MINUTE_KEY
        )
        self.overdue = self._keyed("audit/overdue", UNCLOSED_ALERT, HOUR, MINUTE_KEY)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty scratch lake under the shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark))

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a restartable job."""
        return f"{self.root}/checkpoints/{job_name}"

    def final_minutes(self, job_name: str) -> Table:
        """Return a streaming job's private table of the final one-minute candles it has seen."""
        return self._keyed(f"silver/final_minutes/{job_name}", SILVER, HOUR, CANDLE_KEY)

    def _lines(self, path: str) -> Table:
        return Table(self.spark, path, RAW_LINE, PARTITION_COLUMNS, file_format="text")

    def _log(self, name: str, schema: StructType, time_column: str) -> Table:
        return Table(self.spark, f"{self.root}/{name}", schema, DAY, time_column)

    def _audit(
        self,
        name: str,
        schema: StructType,
        partition_by: tuple[str, ...],
        time_column: str | None = None,
    ) -> Table:
        return Table(
            self.spark, f"{self.root}/audit/{name}", schema, partition_by, time_column
        )

    def _keyed(
        self,
        name: str,
        schema: StructType,
        partition_by: tuple[str, ...],
        key: tuple[str, ...],
    ) -> Table:
        """Define a table with a unique key, using the last key column for time partitioning."""
        return Table(
            self.spark, f"{self.root}/{name}", schema, partition_by, key[-1], key
        )
