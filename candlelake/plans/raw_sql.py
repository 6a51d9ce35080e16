"""DuckDB reference SQL for the queries in ``raw``."""

from candlelake.plans.shared_sql import (
    PARSED_MESSAGES_SQL,
    PLACED_LINES_SQL,
    RAW_ENVELOPES_SQL,
    ROUTED_LINES_SQL,
    date_and_hour,
)

_FOLDER_PATH = "'symbol=' || symbol || '/date=' || date || '/hour=' || hour"

# Every message with its envelope fields, serialized JSONL line and partition columns.
WRAPPED_MESSAGES_SQL = rf"""
    SELECT message_id, stream, payload, 'exchange' AS source_system,
        replace(strftime(timezone('UTC', received_at), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
            || '+00:00' AS ingestion_time,
        '{{"ingestion_time":"' || ingestion_time || '","source_system":"exchange","stream":'
            || to_json(stream)::VARCHAR || ',"payload":'
            || regexp_replace(payload, '("(?:[^"\\]|\\.)*")|\s+', '\1', 'g') || '}}' AS line,
        CASE WHEN json_type(payload, '$.s') = 'VARCHAR'
            AND json_extract_string(payload, '$.s') <> ''
            THEN json_extract_string(payload, '$.s') ELSE 'UNKNOWN' END AS symbol,
        {date_and_hour("(epoch_us(received_at) // 300000000 + 1) * 300000")}
    FROM ({PARSED_MESSAGES_SQL})"""

ENVELOPE_WRAP_SQL = f"SELECT message_id, line FROM ({WRAPPED_MESSAGES_SQL})"

RAW_PARTITION_KEYS_SQL = f"""
    SELECT message_id, symbol, date, hour, {_FOLDER_PATH} AS path
    FROM ({WRAPPED_MESSAGES_SQL}) WHERE line IS NOT NULL"""

RAW_JSONL_SINK_SQL = f"""
    SELECT line, symbol, date, hour FROM ({WRAPPED_MESSAGES_SQL}) WHERE line IS NOT NULL"""

MALFORMED_MESSAGE_SPLIT_SQL = f"""
    SELECT message_id, stream, received_at, message,
        CASE WHEN payload IS NULL THEN 'invalid_json'
            WHEN json_type(payload) <> 'OBJECT' THEN 'not_object'
            WHEN json_type(payload, '$.s') IS DISTINCT FROM 'VARCHAR'
                OR json_extract_string(payload, '$.s') = '' THEN 'no_symbol'
            WHEN json_type(payload, '$.k') IS DISTINCT FROM 'OBJECT' THEN 'no_candle'
            WHEN TRY_CAST(json_extract_string(payload, '$.k.t') AS BIGINT) IS NULL THEN 'no_start'
        END AS reason
    FROM ({PARSED_MESSAGES_SQL}) WHERE reason IS NOT NULL"""

FLUSH_BATCHES_SQL = """
    WITH RECURSIVE ordered AS (
        SELECT stream, received_at, row_number() OVER arrival AS place,
            lead(received_at) OVER arrival AS next_at,
            epoch_us(next_at) - epoch_us(received_at) > 90000000 AS falls_silent
        FROM feed_messages WINDOW arrival AS (PARTITION BY stream ORDER BY received_at, message_id)
    ), walk AS (
        SELECT *, received_at AS timer, 1::BIGINT AS batch_no, false AS is_due
        FROM ordered WHERE place = 1
        UNION ALL
        SELECT ordered.*,
            CASE WHEN walk.falls_silent THEN ordered.received_at
                WHEN walk.is_due THEN walk.received_at ELSE walk.timer END AS started,
            walk.batch_no + (walk.falls_silent OR walk.is_due)::INT,
            epoch_us(ordered.received_at) - epoch_us(started) >= 300000000
        FROM walk JOIN ordered ON ordered.stream = walk.stream AND ordered.place = walk.place + 1
    )
    SELECT * EXCLUDE (reason),
        last_received + to_seconds(if(reason = 'message_timeout', 90, 0)) AS flush_time, reason
    FROM (
        SELECT stream, batch_no, count(*) AS record_count,
            min(received_at) AS first_received, max(received_at) AS last_received,
            CASE WHEN bool_or(is_due) THEN 'time_interval'
                WHEN bool_or(next_at IS NULL) THEN 'cancelled' ELSE 'message_timeout' END AS reason
        FROM walk GROUP BY stream, batch_no
    )"""

RAW_JSONL_SCAN_SQL = f"""
    SELECT symbol, date, hour,
        json_extract_string(envelope, '$.ingestion_time') AS ingestion_time,
        json_extract_string(envelope, '$.source_system') AS source_system,
        json_extract_string(envelope, '$.stream') AS stream,
        json_extract(envelope, '$.payload')::VARCHAR AS payload,
        envelope IS NULL AS is_corrupt
    FROM ({RAW_ENVELOPES_SQL})"""

HOUR_RANGE_SCAN_SQL = f"""
    {RAW_JSONL_SCAN_SQL} WHERE date || ' ' || hour BETWEEN '2025-03-31 22' AND '2025-04-01 01'"""

PREVIOUS_HOUR_SCAN_SQL = f"""
    SELECT *, '2025033123' AS run_label
    FROM ({RAW_JSONL_SCAN_SQL}) WHERE date = '2025-03-31' AND hour = '23'"""

# Only valid for partitions under 128 MiB, which are compacted into a single file.
RAW_COMPACTION_SQL = f"""
    SELECT symbol, date, hour, count(DISTINCT file_name) AS files_before, 1::BIGINT AS files_after,
        count(*) AS line_count, count(DISTINCT line) AS distinct_lines,
        sum(strlen(line) + 1)::BIGINT AS byte_count
    FROM ({RAW_ENVELOPES_SQL}) GROUP BY symbol, date, hour"""

PARTITION_DISCOVERY_SQL = (
    f"SELECT symbol, date, hour, byte_count FROM ({RAW_COMPACTION_SQL})"
)

PARTITION_COVERAGE_SQL = f"""
    WITH wanted AS (
        SELECT symbol, {date_and_hour("epoch_ms(TIMESTAMP '2025-03-31 20:00:00') + n * 3600000")}
        FROM (SELECT symbol, unnest(range(9)) AS n FROM (SELECT DISTINCT symbol FROM raw_lines))
    )
    SELECT symbol, date, hour, {_FOLDER_PATH} AS path,
        if(line_count > 0, 'found', 'missing') AS status,
        coalesce(files_before, 0) AS file_count, coalesce(line_count, 0) AS line_count
    FROM wanted LEFT JOIN ({RAW_COMPACTION_SQL}) USING (symbol, date, hour)"""


def _parse_bound(bound: str) -> str:
    return f"""
        CASE WHEN regexp_full_match({bound}_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            AND {bound}_date >= '0001' AND regexp_full_match({bound}_hour, '[0-9]{{1,2}}')
            AND TRY_CAST({bound}_hour AS INT) < 24
        THEN timezone('UTC', TRY_CAST({bound}_date AS DATE) + to_hours(TRY_CAST({bound}_hour AS INT)))
        END"""


RANGE_REQUEST_CHECK_SQL = f"""
    WITH parsed AS (
        SELECT request_id, symbol, {_parse_bound("start")} AS lower, {_parse_bound("end")} AS upper,
            CASE WHEN (start_date <> '' AND start_hour <> '' AND end_date <> '' AND end_hour <> '')
                    IS NOT TRUE THEN 'missing_setting'
                WHEN lower IS NULL OR upper IS NULL THEN 'bad_format'
                WHEN lower >= upper THEN 'empty_range' END AS fault
        FROM run_requests
    ), sizes AS (
        SELECT request_id, count(DISTINCT epoch_us(flushed_at) // 3600000000) AS hours_found,
            count(flushed_at) AS line_count
        FROM parsed LEFT JOIN raw_lines
            ON raw_lines.symbol = parsed.symbol AND flushed_at >= lower AND flushed_at < upper
        WHERE fault IS NULL GROUP BY request_id
    )
    SELECT request_id, coalesce(fault, if(hours_found = 0, 'no_input', 'ok')) AS status,
        CASE WHEN upper IS NOT NULL THEN lower END AS start_time,
        CASE WHEN lower IS NOT NULL THEN upper END AS end_time,
        hours_found, (epoch_ms(upper) - epoch_ms(lower)) // 3600000 - hours_found AS hours_missing,
        line_count
    FROM parsed LEFT JOIN sizes USING (request_id)"""

RAW_MANIFEST_SQL = f"""
    SELECT {_FOLDER_PATH} || '/' || file_name AS path, count(*) AS record_count,
        count(*) - count(envelope) AS corrupt_count, sum(strlen(line) + 1)::BIGINT AS byte_count,
        min(ingested) AS first_ingestion, max(ingested) AS last_ingestion
    FROM (
        SELECT *,
            TRY_CAST(json_extract_string(envelope, '$.ingestion_time') AS TIMESTAMPTZ) AS ingested
        FROM ({RAW_ENVELOPES_SQL})
    ) GROUP BY 1"""

DUPLICATE_RAW_FILES_SQL = f"""
    SELECT path, first_value(path) OVER (PARTITION BY lines ORDER BY flush, path) AS original_path,
        len(lines) AS record_count
    FROM (
        SELECT {_FOLDER_PATH} || '/' || file_name AS path, min(flushed_at) AS flush,
            list(line ORDER BY line) AS lines
        FROM ({RAW_ENVELOPES_SQL}) GROUP BY 1
    ) QUALIFY path <> original_path"""

MISFILED_LINES_SQL = f"""
    SELECT own_symbol AS symbol, lines.symbol AS folder_symbol, count(*) AS line_count,
        min(flushed_at) AS first_flush, max(flushed_at) AS last_flush
    FROM ({ROUTED_LINES_SQL}) lines
    WHERE own_symbol <> lines.symbol AND start_ms IS NOT NULL GROUP BY 1, 2"""

FLUSH_LAG_PROFILE_SQL = f"""
    SELECT lag_hours, count(*) AS line_count, count(*) FILTER (is_closed) AS closed_count,
        count(DISTINCT (symbol, date, hour)) AS partition_count
    FROM ({PLACED_LINES_SQL}) GROUP BY ALL"""

PAYLOAD_SCHEMA_DRIFT_SQL = f"""
    WITH objects AS (
        SELECT flushed_at, unnest(['payload', 'k']) AS level,
            unnest([json_extract(envelope, '$.payload'), json_extract(envelope, '$.payload.k')])
                AS body
        FROM ({RAW_ENVELOPES_SQL})
    ), members AS (
        SELECT *, unnest(json_keys(body)) AS key_name FROM objects WHERE json_type(body) = 'OBJECT'
    )
    SELECT level, key_name,
        CASE json_type(body, '/' || key_name) WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
            ELSE 'number' END AS json_type,
        count(*) AS line_count, min(flushed_at) AS first_flush, max(flushed_at) AS last_flush,
        regexp_full_match(key_name, if(level = 'k', '[tTifLohlcvqVQnx]', '[eEsk]')) AS is_known
    FROM members GROUP BY 1, 2, 3"""

CAST_FAILURE_AUDIT_SQL = f"""
    WITH fields AS (
        SELECT symbol, envelope, unnest([
            ['event_time_ms', 'E'], ['kline_start_time_ms', 'k.t'], ['kline_close_time_ms', 'k.T'],
            ['open_price', 'k.o'], ['high_price', 'k.h'], ['low_price', 'k.l'],
            ['close_price', 'k.c'],
            ['base_volume', 'k.v'], ['quote_volume', 'k.q'], ['taker_buy_base_volume', 'k.V'],
            ['taker_buy_quote_volume', 'k.Q'], ['trade_count', 'k.n'], ['first_trade_id', 'k.f'],
            ['last_trade_id', 'k.L'], ['is_closed', 'k.x']
        ]) AS field
        FROM ({RAW_ENVELOPES_SQL}) WHERE json_type(envelope, '$.payload.k') = 'OBJECT'
    ), judged AS (
        SELECT symbol, field[1] AS column_name,
            json_extract_string(envelope, '$.payload.' || field[2]) AS given,
            CASE WHEN column_name LIKE '%price' THEN TRY_CAST(given AS DECIMAL(20,8)) IS NOT NULL
                WHEN column_name LIKE '%volume' THEN TRY_CAST(given AS DECIMAL(28,8)) IS NOT NULL
                WHEN column_name = 'is_closed' THEN TRY_CAST(given AS BOOLEAN) IS NOT NULL
                ELSE TRY_CAST(given AS BIGINT) IS NOT NULL END AS converts
        FROM fields
    )
    SELECT symbol, column_name, count(*) - count(given) AS absent_count,
        count(*) FILTER (converts) AS converted_count,
        count(given) FILTER (NOT converts) AS failed_count
    FROM judged GROUP BY ALL"""
