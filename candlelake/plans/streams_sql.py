"""DuckDB reference SQL for the final results of the queries in ``streams``."""

from candlelake.plans.raw_sql import WRAPPED_MESSAGES_SQL
from candlelake.plans.shared_sql import (
    FINAL_MINUTES_SQL,
    HAS_KEY,
    PARSED_MESSAGES_SQL,
    PLACED_LINES_SQL,
    bars,
    ms_to_timestamp,
    payload_columns,
)
from candlelake.plans.silver_sql import DEDUP_CANDLES_SQL

_TYPED_MESSAGES = f"""
    SELECT message_id, received_at AS ingestion_time, 'exchange' AS source_system, stream,
        {payload_columns("payload")}
    FROM ({PARSED_MESSAGES_SQL})"""

STREAM_RAW_INGEST_SQL = f"""
    SELECT ingestion_time, source_system, stream, payload, symbol, date, hour
    FROM ({WRAPPED_MESSAGES_SQL}) WHERE payload IS NOT NULL"""

STREAM_RESUME_SQL = f"""
    SELECT stream, count(landed_at) AS landed_count, count(*) - count(landed_at) AS rejected_count,
        count(DISTINCT landed_at) AS distinct_times,
        min(landed_at) AS first_ingestion, max(landed_at) AS last_ingestion
    FROM (
        SELECT stream, CASE WHEN payload IS NOT NULL THEN received_at END AS landed_at
        FROM ({PARSED_MESSAGES_SQL})
    ) GROUP BY stream"""

STREAM_COLLECTOR_LOG_SQL = f"""
    WITH flushes AS (
        SELECT symbol, count(*) AS record_count,
            (epoch_us(ingestion_time::TIMESTAMPTZ) // 300000000 + 1) * 300000 AS flush_ms
        FROM ({STREAM_RAW_INGEST_SQL}) GROUP BY ALL
    ), arrivals AS (
        SELECT stream, received_at + INTERVAL 90 SECONDS AS due, max(received_at) OVER () AS newest,
            lead(received_at) OVER (PARTITION BY stream ORDER BY received_at) AS following
        FROM (SELECT DISTINCT stream, received_at FROM feed_messages)
    )
    SELECT 'flush' AS event, symbol AS subject, {ms_to_timestamp("flush_ms")} AS logged_at, record_count,
        strftime(epoch_ms(flush_ms), 'part-%Y%m%dT%H%M%S') AS file_prefix
    FROM flushes
    UNION ALL
    SELECT 'silence', stream, due, NULL, NULL FROM arrivals
    WHERE due < newest AND (following IS NULL OR following > due)"""

FEED_TO_BRONZE_SQL = f"""
    SELECT * EXCLUDE (message_id) FROM ({_TYPED_MESSAGES})
    WHERE symbol <> '' AND kline_start_time_ms IS NOT NULL"""

STREAM_RAW_TO_BRONZE_SQL = (
    f"SELECT * EXCLUDE (flush_hour, lag_hours) FROM ({PLACED_LINES_SQL})"
)

STREAM_FLUSH_WINDOWS_SQL = f"""
    SELECT stream, {ms_to_timestamp("epoch_us(received_at) // 300000000 * 300000")} AS window_start,
        count(*) AS message_count, sum(strlen(message))::BIGINT AS byte_count,
        min(received_at) AS first_received, max(received_at) AS last_received
    FROM feed_messages GROUP BY ALL"""

FEED_SESSIONS_SQL = """
    WITH pauses AS (
        SELECT *, epoch_us(received_at) - epoch_us(lag(received_at) OVER arrival) AS pause
        FROM feed_messages WINDOW arrival AS (PARTITION BY stream ORDER BY received_at, message_id)
    ), numbered AS (
        SELECT *, count(*) FILTER (pause IS NULL OR pause > 90000000)
            OVER (PARTITION BY stream ORDER BY received_at) AS connection_number
        FROM pauses
    )
    SELECT stream, min(received_at) AS session_start, max(received_at) AS session_end,
        count(*) AS message_count, connection_number
    FROM numbered GROUP BY ALL"""

STREAM_LATEST_QUOTES_SQL = f"""
    SELECT *, max(event_time_ms) OVER () - event_time_ms > 90000 AS is_stale
    FROM (
        SELECT symbol, message_id, event_time_ms, close_price, ingestion_time AS received_at
        FROM ({_TYPED_MESSAGES})
        WHERE symbol <> '' AND event_time_ms IS NOT NULL AND close_price > 0
        QUALIFY row_number() OVER (
            PARTITION BY symbol ORDER BY event_time_ms DESC, ingestion_time DESC, message_id DESC
        ) = 1
    )"""

STREAM_SILVER_UPSERT_SQL = f"SELECT * EXCLUDE (update_count) FROM ({DEDUP_CANDLES_SQL})"

STREAM_GOLD_BARS_SQL = bars(FINAL_MINUTES_SQL, "15 minutes")

STREAM_UNCLOSED_ALERTS_SQL = f"""
    SELECT *, if(first_closed_at IS NULL, 'never', 'late') AS status
    FROM (
        SELECT symbol, kline_start_time_ms, {ms_to_timestamp("kline_start_time_ms + 150000")} AS deadline,
            min(ingestion_time) FILTER (is_closed) AS first_closed_at
        FROM kline_updates WHERE "interval" = '1m' AND {HAS_KEY} AND ingestion_time IS NOT NULL
        GROUP BY ALL
    ) WHERE (first_closed_at <= deadline) IS NOT TRUE"""

STREAM_RELATIVE_MOVES_SQL = f"""
    WITH moves AS (
        SELECT symbol, kline_start_time_ms, (open_price * 100000000)::HUGEINT AS opening,
            ((close_price - open_price) * 100000000)::HUGEINT AS change
        FROM ({FINAL_MINUTES_SQL}) WHERE open_price > 0 AND close_price > 0
    )
    SELECT own.symbol, kline_start_time_ms, own.change / own.opening AS own_move,
        leader.change / leader.opening AS lead_move
    FROM moves own JOIN moves leader USING (kline_start_time_ms)
    WHERE leader.symbol = 'VEXAQUNO'
        AND 500 * abs(own.change * leader.opening - leader.change * own.opening)
            > own.opening * leader.opening"""
