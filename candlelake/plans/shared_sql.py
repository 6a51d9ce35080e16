"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The queries use simple windows and self-joins. They are meant to be easy to verify, not to scale.
"""

PRICES = "open_price, high_price, low_price, close_price"
VOLUMES = "base_volume, quote_volume, taker_buy_base_volume, taker_buy_quote_volume"
MEASURES = f"{PRICES}, {VOLUMES}, trade_count"
CANDLE_KEY = 'symbol, "interval", kline_start_time_ms'
HAS_KEY = (
    'symbol IS NOT NULL AND "interval" IS NOT NULL AND kline_start_time_ms IS NOT NULL'
)
HAS_POSITIVE_PRICES = (
    "open_price > 0 AND high_price > 0 AND low_price > 0 AND close_price > 0"
)
NEWEST_FIRST = "event_time_ms DESC NULLS LAST, last_trade_id DESC NULLS LAST, ingestion_time DESC NULLS LAST"
BY_START = "PARTITION BY symbol ORDER BY kline_start_time_ms"
TRADE_DATE = "CAST(epoch_ms(kline_start_time_ms) AS DATE)"
BAR_MEASURES = """
    arg_min(open_price, kline_start_time_ms) AS open_price,
    max(high_price) AS high_price,
    min(low_price) AS low_price,
    arg_max(close_price, kline_start_time_ms) AS close_price,
    sum(base_volume) AS base_volume,
    sum(quote_volume) AS quote_volume,
    sum(taker_buy_base_volume) AS taker_buy_base_volume,
    sum(taker_buy_quote_volume) AS taker_buy_quote_volume,
    sum(trade_count)::BIGINT AS trade_count,
    count(*) AS candle_count"""
VWAP = "CASE WHEN base_volume > 0 THEN quote_volume::DOUBLE / base_volume::DOUBLE END AS vwap"


def date_and_hour(ms: str) -> str:
    return f"strftime(epoch_ms({ms}), '%Y-%m-%d') AS date, strftime(epoch_ms({ms}), '%H') AS hour"


def ms_to_timestamp(ms: str) -> str:
    return f"timezone('UTC', epoch_ms(CAST({ms} AS BIGINT)))"


def ratio(price: str, divisor: str) -> str:
    """Build a SQL expression that divides two prices, rounding only once."""
    return f"(CAST(({price}) * 100000000 AS HUGEINT) / CAST(({divisor}) * 100000000 AS HUGEINT))"


def payload_columns(payload: str) -> str:
    """Build a select list that parses a JSON payload into typed columns, in bronze schema order."""

    def extract_field(path: str, sql_type: str) -> str:
        return f"TRY_CAST(json_extract_string({payload}, '$.{path}') AS {sql_type})"

    return f"""
        {extract_field("e", "VARCHAR")} AS event_type,
        {extract_field("E", "BIGINT")} AS event_time_ms,
        {ms_to_timestamp("event_time_ms // 1000 * 1000")} AS event_time,
        {extract_field("k.t", "BIGINT")} AS kline_start_time_ms,
        {ms_to_timestamp("kline_start_time_ms // 1000 * 1000")} AS kline_start_time,
        {extract_field("k.T", "BIGINT")} AS kline_close_time_ms,
        {ms_to_timestamp("kline_close_time_ms // 1000 * 1000")} AS kline_close_time,
        {extract_field("k.i", "VARCHAR")} AS "interval",
        {extract_field("k.o", "DECIMAL(20,8)")} AS open_price,
        {extract_field("k.h", "DECIMAL(20,8)")} AS high_price,
        {extract_field("k.l", "DECIMAL(20,8)")} AS low_price,
        {extract_field("k.c", "DECIMAL(20,8)")} AS close_price,
        {extract_field("k.v", "DECIMAL(28,8)")} AS base_volume,
        {extract_field("k.q", "DECIMAL(28,8)")} AS quote_volume,
        {extract_field("k.n", "BIGINT")} AS trade_count,
        {extract_field("k.x", "BOOLEAN")} AS is_closed,
        {extract_field("k.f", "BIGINT")} AS first_trade_id,
        {extract_field("k.L", "BIGINT")} AS last_trade_id,
        {extract_field("k.V", "DECIMAL(28,8)")} AS taker_buy_base_volume,
        {extract_field("k.Q", "DECIMAL(28,8)")} AS taker_buy_quote_volume,
        CASE WHEN json_type({payload}, '$.s') = 'VARCHAR' THEN {extract_field("s", "VARCHAR")} END
            AS symbol,
        {date_and_hour("kline_start_time_ms")}"""


def final_candles(updates: str = "kline_updates") -> str:
    return f"""
        SELECT * FROM {updates} WHERE is_closed AND {HAS_KEY}
        QUALIFY row_number() OVER (PARTITION BY {CANDLE_KEY} ORDER BY {NEWEST_FIRST}) = 1"""


def bars(candles_sql: str, interval: str) -> str:
    return f"""
        SELECT *, {VWAP} FROM (
            SELECT symbol,
                timezone('UTC', time_bucket(INTERVAL '{interval}', epoch_ms(kline_start_time_ms)))
                    AS bar_start, {BAR_MEASURES}
            FROM ({candles_sql}) WHERE {HAS_POSITIVE_PRICES} GROUP BY 1, 2
        )"""


# Raw lines with their partition columns and parsed envelope (null for corrupt records).
RAW_ENVELOPES_SQL = f"""
    SELECT *, {date_and_hour("epoch_us(flushed_at) // 1000")},
        CASE WHEN json_valid(line) THEN line END AS envelope
    FROM raw_lines"""

# Raw lines with the symbol and start time that determine their bronze partition (null if invalid).
ROUTED_LINES_SQL = f"""
    SELECT *,
        CASE WHEN json_type(envelope, '$.payload.s') = 'VARCHAR'
            THEN nullif(json_extract_string(envelope, '$.payload.s'), '') END AS own_symbol,
        TRY_CAST(json_extract_string(envelope, '$.payload.k.t') AS BIGINT) AS start_ms
    FROM ({RAW_ENVELOPES_SQL})"""

# The flush hour of each raw line, followed by its bronze columns.
TYPED_LINES_SQL = f"""
    SELECT flush_hour,
        TRY_CAST(json_extract_string(envelope, '$.ingestion_time') AS TIMESTAMPTZ)
            AS ingestion_time,
        json_extract_string(envelope, '$.source_system') AS source_system,
        json_extract_string(envelope, '$.stream') AS stream,
        {payload_columns("json_extract(envelope, '$.payload')")}
    FROM (SELECT envelope, epoch_us(flushed_at) // 3600000000 AS flush_hour
        FROM ({RAW_ENVELOPES_SQL}))"""

# Typed lines with valid bronze partition keys, plus the lag in hours from candle start to flush.
PLACED_LINES_SQL = f"""
    SELECT *, flush_hour - kline_start_time_ms // 3600000 AS lag_hours
    FROM ({TYPED_LINES_SQL}) WHERE symbol <> '' AND kline_start_time_ms IS NOT NULL"""

# Feed messages with their JSON payload (null for invalid JSON).
PARSED_MESSAGES_SQL = """
    SELECT *, CASE WHEN json_valid(message) THEN message END AS payload FROM feed_messages"""

FINAL_CANDLES_SQL = final_candles()

FINAL_MINUTES_SQL = f"""SELECT * FROM ({FINAL_CANDLES_SQL}) WHERE "interval" = '1m'"""

FETCHED_AFTER_CLOSE_SQL = """
    SELECT * FROM backfill_candles WHERE epoch_us(fetched_at) > kline_close_time_ms * 1000"""

SUPPLIED_CANDLES_SQL = f"""
    {FETCHED_AFTER_CLOSE_SQL}
    QUALIFY row_number() OVER (PARTITION BY {CANDLE_KEY}
        ORDER BY fetched_at DESC, fetch_id DESC) = 1"""

# One row per symbol and minute-aligned start time with updates, flagged if any update was closed.
SEEN_MINUTES_SQL = """
    SELECT symbol, kline_start_time_ms AS minute, coalesce(bool_or(is_closed), false) AS is_live
    FROM kline_updates
    WHERE "interval" = '1m' AND symbol IS NOT NULL AND kline_start_time_ms % 60000 = 0
    GROUP BY ALL"""

FETCHED_MINUTES_SQL = f"""
    SELECT DISTINCT symbol, kline_start_time_ms AS minute, true AS is_fetched
    FROM ({FETCHED_AFTER_CLOSE_SQL}) WHERE "interval" = '1m'"""

# Every minute from each symbol's first closed candle to its last.
ACTIVE_MINUTES_SQL = f"""
    SELECT symbol, minute, coalesce(is_live, false) AS is_live
    FROM (
        SELECT symbol, unnest(generate_series(min(minute), max(minute), 60000)) AS minute
        FROM ({SEEN_MINUTES_SQL}) WHERE is_live GROUP BY symbol
    ) LEFT JOIN ({SEEN_MINUTES_SQL}) USING (symbol, minute)"""

CLOSES_SQL = "SELECT DISTINCT * FROM candle_archive WHERE close_price > 0"

PRICED_CANDLES_SQL = (
    f"SELECT DISTINCT * FROM candle_archive WHERE {HAS_POSITIVE_PRICES}"
)

GROWTH_SQL = f"""
    SELECT this.*, {ratio("this.close_price", "earlier.close_price")} AS growth,
        ln(growth) AS log_return
    FROM ({CLOSES_SQL}) this LEFT JOIN ({CLOSES_SQL}) earlier
        ON earlier.symbol = this.symbol
        AND earlier.kline_start_time_ms = this.kline_start_time_ms - 60000"""

MINUTE_RETURNS_SQL = f"SELECT * FROM ({GROWTH_SQL}) WHERE growth IS NOT NULL"

BUCKET_RETURNS_SQL = f"""
    WITH buckets AS (
        SELECT symbol, kline_start_time_ms // 300000 AS bucket,
            arg_max(close_price, kline_start_time_ms) AS price
        FROM ({CLOSES_SQL}) GROUP BY ALL
    )
    SELECT this.symbol, this.bucket, ln({ratio("this.price", "earlier.price")}) AS log_return
    FROM buckets this JOIN buckets earlier
        ON earlier.symbol = this.symbol AND earlier.bucket = this.bucket - 1"""
