"""DuckDB reference SQL for the queries in ``silver``."""

from candlelake.plans.shared_sql import (
    ACTIVE_MINUTES_SQL,
    CANDLE_KEY,
    CLOSES_SQL,
    FETCHED_MINUTES_SQL,
    FINAL_CANDLES_SQL,
    HAS_KEY,
    MEASURES,
    NEWEST_FIRST,
    HAS_POSITIVE_PRICES,
    SUPPLIED_CANDLES_SQL,
    ms_to_timestamp,
)

_CANDLE_COLUMNS = f"{CANDLE_KEY}, kline_close_time_ms, {MEASURES}"
_SILVER_COLUMNS = (
    f"{_CANDLE_COLUMNS}, first_trade_id, last_trade_id, event_time_ms, ingestion_time"
)
_REJECT_REASON = f"""
    CASE WHEN open_price + high_price + low_price + close_price IS NULL THEN 'null_price'
        WHEN NOT ({HAS_POSITIVE_PRICES}) THEN 'non_positive_price'
        WHEN least(open_price, close_price) < low_price
            OR greatest(open_price, close_price) > high_price THEN 'outside_range'
        WHEN (base_volume >= 0 AND quote_volume >= 0) IS NOT TRUE THEN 'bad_volume' END"""

CLOSED_CANDLES_SQL = "SELECT * FROM kline_updates WHERE is_closed"

DEDUP_CANDLES_SQL = f"""
    SELECT {_SILVER_COLUMNS}, is_closed IS TRUE AS is_closed,
        count(*) OVER (PARTITION BY {CANDLE_KEY}) AS update_count
    FROM kline_updates WHERE {HAS_KEY}
    QUALIFY row_number() OVER (
        PARTITION BY {CANDLE_KEY} ORDER BY kline_updates.is_closed IS TRUE DESC, {NEWEST_FIRST}
    ) = 1"""

SILVER_CANDLES_SQL = f"SELECT {_SILVER_COLUMNS} FROM ({FINAL_CANDLES_SQL})"

BACKFILL_MERGE_SQL = f"""
    SELECT {_CANDLE_COLUMNS}, 'live' AS origin FROM ({FINAL_CANDLES_SQL})
    UNION ALL
    SELECT {_CANDLE_COLUMNS}, 'backfill'
    FROM ({SUPPLIED_CANDLES_SQL}) ANTI JOIN ({FINAL_CANDLES_SQL}) USING ({CANDLE_KEY})"""

QUARANTINE_AND_REPAIR_SQL = f"""
    SELECT {CANDLE_KEY}, fault, live.close_price AS live_close, fetch_id IS NOT NULL AS is_repaired,
        fetch_id, spare.close_price AS repaired_close
    FROM (SELECT *, {_REJECT_REASON} AS fault FROM ({FINAL_CANDLES_SQL})) live
    LEFT JOIN (SELECT * FROM ({SUPPLIED_CANDLES_SQL}) WHERE {_REJECT_REASON} IS NULL) spare
        USING ({CANDLE_KEY})
    WHERE fault IS NOT NULL"""

UPDATE_INCREMENTS_SQL = f"""
    WITH kept AS (
        SELECT * FROM kline_updates
        WHERE {HAS_KEY} AND event_time_ms IS NOT NULL AND base_volume IS NOT NULL
            AND quote_volume IS NOT NULL AND trade_count IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {CANDLE_KEY}, event_time_ms
            ORDER BY {NEWEST_FIRST}) = 1
    )
    SELECT {CANDLE_KEY}, event_time_ms,
        (base_volume - lag(base_volume, 1, 0) OVER candle)::DECIMAL(38,8) AS base_added,
        (quote_volume - lag(quote_volume, 1, 0) OVER candle)::DECIMAL(38,8) AS quote_added,
        trade_count - lag(trade_count, 1, 0) OVER candle AS trades_added,
        base_added < 0 OR quote_added < 0 OR trades_added < 0 AS is_regression
    FROM kept WINDOW candle AS (PARTITION BY {CANDLE_KEY} ORDER BY event_time_ms)"""

PRICE_AS_KNOWN_SQL = f"""
    WITH usable AS (
        SELECT *, epoch_us(ingestion_time) AS received FROM kline_updates
        WHERE "interval" = '1m' AND close_price > 0 AND {HAS_KEY}
            AND event_time_ms IS NOT NULL AND ingestion_time IS NOT NULL
    ), marks AS (
        SELECT symbol, 300000 * unnest(generate_series(
            (min(received) + 299999999) // 300000000, max(received) // 300000000
        )) AS mark_ms
        FROM usable GROUP BY symbol
    )
    SELECT marks.symbol, {ms_to_timestamp("mark_ms")} AS as_of, close_price, event_time_ms,
        mark_ms - event_time_ms AS age_ms
    FROM marks JOIN usable ON usable.symbol = marks.symbol AND received <= mark_ms * 1000
    QUALIFY row_number() OVER (
        PARTITION BY marks.symbol, mark_ms
        ORDER BY event_time_ms DESC, kline_start_time_ms DESC, ingestion_time DESC
    ) = 1"""

CANDLE_GAPS_SQL = f"""
    WITH starts AS (
        SELECT DISTINCT {CANDLE_KEY},
            CASE "interval" WHEN '1m' THEN 60000 WHEN '5m' THEN 300000 END AS step
        FROM kline_updates WHERE is_closed AND symbol IS NOT NULL AND kline_start_time_ms % step = 0
    )
    SELECT symbol, "interval", kline_start_time_ms + step AS gap_start_ms,
        lead(kline_start_time_ms) OVER (PARTITION BY symbol, "interval"
            ORDER BY kline_start_time_ms)
            AS gap_end_ms,
        (gap_end_ms - gap_start_ms) // step AS missing_count
    FROM starts QUALIFY missing_count > 0"""

BACKFILL_REQUEST_PLAN_SQL = f"""
    WITH RECURSIVE missing AS (
        SELECT symbol, minute
        FROM ({ACTIVE_MINUTES_SQL}) ANTI JOIN ({FETCHED_MINUTES_SQL}) USING (symbol, minute)
        WHERE NOT is_live
    ), requests AS (
        SELECT symbol, 1::BIGINT AS request_no, min(minute) AS start_ms FROM missing GROUP BY symbol
        UNION ALL
        SELECT symbol, request_no + 1, min(minute)
        FROM requests JOIN missing USING (symbol) WHERE minute >= start_ms + 3600000 GROUP BY 1, 2
    )
    SELECT symbol, request_no, start_ms, max(minute) + 60000 AS end_ms, count(*) AS missing_count
    FROM requests JOIN missing USING (symbol)
    WHERE minute >= start_ms AND minute < start_ms + 3600000 GROUP BY ALL"""

GAP_FILLED_CANDLES_SQL = f"""
    WITH closes AS ({CLOSES_SQL}), minutes AS (
        SELECT symbol,
            unnest(generate_series(min(kline_start_time_ms), max(kline_start_time_ms), 60000))
                AS minute
        FROM closes GROUP BY symbol
    ), matched AS (
        SELECT closes.*, minute, (minute - kline_start_time_ms) // 60000 AS stale
        FROM minutes ASOF JOIN closes
            ON closes.symbol = minutes.symbol AND minute >= kline_start_time_ms
    )
    SELECT symbol, minute AS kline_start_time_ms,
        if(stale > 0, close_price, open_price) AS open_price,
        if(stale > 0, close_price, high_price) AS high_price,
        if(stale > 0, close_price, low_price) AS low_price, close_price,
        if(stale > 0, 0, base_volume) AS base_volume,
        if(stale > 0, 0, quote_volume) AS quote_volume,
        if(stale > 0, 0, trade_count) AS trade_count, stale > 0 AS is_filled, stale AS minutes_stale
    FROM matched"""
