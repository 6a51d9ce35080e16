"""DuckDB reference SQL for the queries in ``bronze``."""

from candlelake.plans.raw_sql import RANGE_REQUEST_CHECK_SQL
from candlelake.plans.shared_sql import (
    CANDLE_KEY,
    NEWEST_FIRST,
    PARSED_MESSAGES_SQL,
    PLACED_LINES_SQL,
    RAW_ENVELOPES_SQL,
    ROUTED_LINES_SQL,
    TYPED_LINES_SQL,
    date_and_hour,
    payload_columns,
)

_COUNTS = "count(*) AS row_count, count(*) FILTER (is_closed) AS closed_count"
_IN_CONVERTED_HOURS = "date || ' ' || hour BETWEEN '2025-03-31 21' AND '2025-04-01 02'"

KLINE_FLATTEN_SQL = f"""
    SELECT message_id, event_type, event_time_ms, symbol,
        * EXCLUDE (message_id, event_type, event_time_ms, symbol,
            event_time, kline_start_time, kline_close_time, date, hour)
    FROM (SELECT message_id, {payload_columns("payload")} FROM ({PARSED_MESSAGES_SQL}))"""

BRONZE_TRANSFORM_SQL = f"SELECT * EXCLUDE (flush_hour) FROM ({TYPED_LINES_SQL})"

BRONZE_PARTITION_KEYS_SQL = f"""
    WITH lines AS (
        SELECT json_extract(envelope, '$.payload') AS payload,
            'symbol=' || symbol || '/date=' || date || '/hour=' || hour AS raw_folder
        FROM ({RAW_ENVELOPES_SQL})
    )
    SELECT symbol, date, hour, raw_folder, count(*) AS line_count
    FROM (SELECT raw_folder, {payload_columns("payload")} FROM lines)
    WHERE symbol <> '' AND date IS NOT NULL GROUP BY ALL"""

CONVERSION_REJECTS_SQL = f"""
    SELECT line, symbol, date, hour,
        CASE WHEN envelope IS NULL THEN 'invalid_json' WHEN own_symbol IS NULL THEN 'no_symbol'
            WHEN start_ms IS NULL THEN 'no_start' END AS reason
    FROM ({ROUTED_LINES_SQL}) WHERE reason IS NOT NULL"""

BRONZE_PARQUET_SINK_SQL = f"""
    SELECT * EXCLUDE (date, hour), {date_and_hour("kline_start_time_ms")}
    FROM kline_updates WHERE symbol <> '' AND kline_start_time_ms IS NOT NULL"""

# Assumes no partition is large enough to be split across multiple files.
BRONZE_FILE_LAYOUT_SQL = f"""
    SELECT symbol, date, hour, {_COUNTS}, 1::BIGINT AS file_count
    FROM ({BRONZE_PARQUET_SINK_SQL}) GROUP BY 1, 2, 3"""

PARTITION_OVERWRITE_SQL = f"""
    WITH converted AS (SELECT symbol, date, hour, {_COUNTS} FROM ({PLACED_LINES_SQL}) GROUP BY ALL)
    SELECT * FROM converted
    UNION ALL
    SELECT symbol, date, hour, {_COUNTS}
    FROM ({BRONZE_PARQUET_SINK_SQL}) ANTI JOIN converted USING (symbol, date, hour) GROUP BY ALL"""

RAW_TO_BRONZE_SQL = f"""
    SELECT * EXCLUDE (flush_hour, lag_hours) FROM ({PLACED_LINES_SQL})
    WHERE {_IN_CONVERTED_HOURS} AND epoch_ms(flush_hour * 3600000)
        BETWEEN TIMESTAMP '2025-03-31 21:00:00' AND TIMESTAMP '2025-04-01 03:00:00'"""

HOURLY_BRONZE_RUN_SQL = f"""
    WITH converted AS (
        SELECT symbol, date, hour, {_COUNTS}, max(event_time_ms) AS last_event_time_ms,
            '2025033123' AS run_label
        FROM ({PLACED_LINES_SQL})
        WHERE date = '2025-03-31' AND hour = '23' AND lag_hours IN (0, 1) GROUP BY 1, 2, 3
    )
    SELECT * FROM converted
    UNION ALL
    SELECT symbol, date, hour, {_COUNTS}, max(event_time_ms), NULL
    FROM ({BRONZE_PARQUET_SINK_SQL}) ANTI JOIN converted USING (symbol, date, hour)
    GROUP BY 1, 2, 3"""

HOURLY_BRONZE_CATCHUP_SQL = f"""
    SELECT symbol, date, hour, replace(date, '-', '') || hour AS run_label, {_COUNTS},
        count(DISTINCT kline_start_time_ms) AS candle_count,
        min(kline_start_time_ms) AS first_start_ms, max(kline_start_time_ms) AS last_start_ms
    FROM ({PLACED_LINES_SQL}) WHERE {_IN_CONVERTED_HOURS} AND lag_hours IN (0, 1)
    GROUP BY 1, 2, 3"""

LATE_ARRIVAL_REPAIR_SQL = f"""
    SELECT symbol, date, hour, count(*) FILTER (lag_hours IN (0, 1)) AS rows_before,
        count(*) AS rows_after, max(lag_hours) AS max_lag_hours,
        bool_or(lag_hours NOT IN (0, 1)) AS was_rebuilt
    FROM ({PLACED_LINES_SQL}) GROUP BY ALL"""

BRONZE_RETENTION_SQL = f"""
    WITH judged AS (
        SELECT *,
            date >= '2025-03-30' OR "interval" IS NULL
            OR bool_or(is_closed) OVER (PARTITION BY {CANDLE_KEY}) IS NOT TRUE
            OR row_number() OVER (
                PARTITION BY {CANDLE_KEY} ORDER BY is_closed DESC NULLS LAST, {NEWEST_FIRST}
            ) = 1 AS stays
        FROM ({BRONZE_PARQUET_SINK_SQL})
    )
    SELECT symbol, date, hour, count(*) AS rows_before, count(*) FILTER (stays) AS rows_after,
        count(*) FILTER (stays AND is_closed IS NOT TRUE) AS open_rows_after
    FROM judged GROUP BY ALL"""

REQUESTED_REPROCESSING_SQL = f"""
    WITH hours AS (
        SELECT symbol, unnest(range(epoch_ms(start_time), epoch_ms(end_time), 3600000)) AS hour_ms
        FROM ({RANGE_REQUEST_CHECK_SQL}) JOIN run_requests USING (request_id) WHERE status = 'ok'
    ), covered AS (
        SELECT symbol, {date_and_hour("hour_ms")}, count(*) AS request_count FROM hours GROUP BY ALL
    ), folders AS (
        SELECT DISTINCT symbol, {date_and_hour("epoch_us(flushed_at) // 1000")}, 'found' AS found
        FROM raw_lines
    ), written AS (
        SELECT symbol, date, hour, count(*) AS new_rows FROM ({PLACED_LINES_SQL})
        WHERE lag_hours BETWEEN 0 AND 3 GROUP BY ALL
    ), earlier AS (
        SELECT symbol, date, hour, count(*) AS old_rows
        FROM ({BRONZE_PARQUET_SINK_SQL}) GROUP BY ALL
    )
    SELECT symbol, date, hour, request_count, coalesce(found, 'missing') AS folder_status,
        new_rows IS NOT NULL AS was_written, coalesce(new_rows, old_rows, 0) AS row_count
    FROM covered LEFT JOIN folders USING (symbol, date, hour)
        LEFT JOIN written USING (symbol, date, hour) LEFT JOIN earlier USING (symbol, date, hour)"""

SCHEDULED_LAKE_UPKEEP_SQL = f"""
    WITH scheduled AS (
        SELECT own_symbol AS symbol, {date_and_hour("start_ms")}, count(*) AS scheduled_rows
        FROM ({ROUTED_LINES_SQL})
        WHERE epoch_us(flushed_at) - start_ms::HUGEINT // 3600000 * 3600000000
            BETWEEN 0 AND 67 * 60000000::BIGINT
        GROUP BY 1, 2, 3
    ), candles AS (
        SELECT symbol, date, hour, count(*) AS lines,
            date < '2025-04-01' AND "interval" IS NOT NULL AND bool_or(is_closed) AS is_settled
        FROM ({PLACED_LINES_SQL}) GROUP BY date, hour, {CANDLE_KEY}
    )
    SELECT symbol, date, hour, coalesce(max(scheduled_rows), 0) AS scheduled_rows,
        sum(lines)::BIGINT AS repaired_rows, sum(if(is_settled, 1, lines))::BIGINT AS final_rows
    FROM candles LEFT JOIN scheduled USING (symbol, date, hour) GROUP BY 1, 2, 3"""
