"""DuckDB reference SQL for the exact (non-approximate) queries in ``quality``."""

from candlelake.plans.shared_sql import (
    ACTIVE_MINUTES_SQL,
    BY_START,
    CANDLE_KEY,
    CLOSES_SQL,
    FETCHED_MINUTES_SQL,
    FINAL_CANDLES_SQL,
    FINAL_MINUTES_SQL,
    HAS_KEY,
    MEASURES,
    HAS_POSITIVE_PRICES,
    SEEN_MINUTES_SQL,
    SUPPLIED_CANDLES_SQL,
)

_INTERVAL_MS = """CASE "interval" WHEN '1m' THEN 60000 WHEN '5m' THEN 300000 END"""
_RULES = {
    "null_key": f"NOT ({HAS_KEY})",
    "null_price": "open_price + high_price + low_price + close_price IS NULL",
    "outside_range": (
        "least(open_price, close_price) < low_price"
        " OR greatest(open_price, close_price) > high_price"
    ),
    "non_positive_price": f"NOT ({HAS_POSITIVE_PRICES})",
    "negative_volume": (
        "least(base_volume, quote_volume, taker_buy_base_volume, taker_buy_quote_volume) < 0"
    ),
    "taker_above_total": (
        "taker_buy_base_volume > base_volume OR taker_buy_quote_volume > quote_volume"
    ),
    "start_off_grid": f"kline_start_time_ms % {_INTERVAL_MS} <> 0",
    "wrong_close_time": f"kline_close_time_ms <> kline_start_time_ms + {_INTERVAL_MS} - 1",
}

QUALITY_REPORT_SQL = " UNION ALL ".join(f"""
    SELECT '{rule}' AS rule, count(*) FILTER ({violation_predicate}) AS violation_count,
        count(*) AS checked_count
    FROM kline_updates""" for rule, violation_predicate in _RULES.items())

DUPLICATE_DELIVERY_REPORT_SQL = f"""
    WITH everything AS (SELECT stream, count(*) AS row_count FROM kline_updates GROUP BY ALL),
    deliveries AS (
        SELECT stream, count(*) AS delivered FROM (SELECT DISTINCT * FROM kline_updates)
        GROUP BY ALL
    ), contents AS (
        SELECT stream, count(*) AS sent
        FROM (SELECT DISTINCT * EXCLUDE (ingestion_time) FROM kline_updates) GROUP BY ALL
    ), candles AS (
        SELECT stream, count(DISTINCT struct_pack({MEASURES})) FILTER (is_closed) AS closes
        FROM kline_updates WHERE {HAS_KEY} GROUP BY stream, {CANDLE_KEY}
    )
    SELECT stream, row_count, row_count - delivered AS copy_count,
        delivered - sent AS redelivery_count,
        count(closes) AS candle_count, count(*) FILTER (closes > 1) AS conflict_count
    FROM everything JOIN deliveries USING (stream) JOIN contents USING (stream)
        LEFT JOIN candles USING (stream)
    GROUP BY ALL"""

TRADE_ID_CONTINUITY_SQL = f"""
    SELECT symbol, kline_start_time_ms,
        lag(kline_start_time_ms) OVER ({BY_START}) AS previous_start_ms,
        first_trade_id - lag(last_trade_id) OVER ({BY_START}) - 1 AS id_difference,
        if(id_difference > 0, 'missing_trades', 'overlap') AS kind
    FROM ({FINAL_MINUTES_SQL})
    WHERE trade_count > 0 AND first_trade_id IS NOT NULL AND last_trade_id IS NOT NULL
    QUALIFY id_difference <> 0"""

BACKFILL_RECONCILIATION_SQL = (
    f"WITH live AS ({FINAL_CANDLES_SQL}), supplied AS ({SUPPLIED_CANDLES_SQL})"
) + " UNION ALL ".join(
    f"""
    SELECT {CANDLE_KEY}, '{measure}' AS measure, live.{measure}::DECIMAL(28,8) AS live_value,
        supplied.{measure}::DECIMAL(28,8) AS supplied_value
    FROM live JOIN supplied USING ({CANDLE_KEY}) WHERE live_value IS DISTINCT FROM supplied_value"""
    for measure in MEASURES.split(", ")
)

INTERVAL_RECONCILIATION_SQL = f"""
    WITH parts AS (
        SELECT symbol AS part_symbol, kline_start_time_ms AS t, open_price AS o, high_price AS h,
            low_price AS l, close_price AS c, base_volume AS v, trade_count AS n
        FROM ({FINAL_MINUTES_SQL}) WHERE o + h + l + c + v + n IS NOT NULL
    )
    SELECT symbol, kline_start_time_ms, count(t)::INT AS minute_count,
        CASE WHEN count(t) < 5 THEN 'incomplete'
            WHEN arg_min(o, t) = open_price AND max(h) = high_price AND min(l) = low_price
                AND arg_max(c, t) = close_price AND sum(v) = base_volume AND sum(n) = trade_count
            THEN 'match' ELSE 'mismatch' END AS status,
        base_volume - coalesce(sum(v), 0) AS volume_difference
    FROM ({FINAL_CANDLES_SQL}) LEFT JOIN parts
        ON part_symbol = symbol AND t - kline_start_time_ms IN (0, 60000, 120000, 180000, 240000)
    WHERE "interval" = '5m' GROUP BY symbol, kline_start_time_ms, {MEASURES}"""

DAILY_COMPLETENESS_SQL = f"""
    WITH seen AS ({SEEN_MINUTES_SQL}), expected AS (
        SELECT symbol, unnest(generate_series(min(minute), max(minute), 60000)) AS minute
        FROM seen GROUP BY symbol
    ), classed AS (
        SELECT symbol, CAST(epoch_ms(minute) AS DATE) AS trade_date,
            CASE WHEN is_live THEN 1 WHEN is_fetched THEN 2 WHEN NOT is_live THEN 3 ELSE 4 END
                AS class
        FROM expected LEFT JOIN seen USING (symbol, minute)
            LEFT JOIN ({FETCHED_MINUTES_SQL}) USING (symbol, minute)
    )
    SELECT symbol, trade_date, count(*) AS expected_count,
        count(*) FILTER (class = 1) AS live_count,
        count(*) FILTER (class = 2) AS backfilled_count,
        count(*) FILTER (class = 3) AS open_only_count,
        count(*) FILTER (class = 4) AS missing_count,
        count(*) FILTER (class <= 2) / count(*) AS completeness
    FROM classed GROUP BY ALL"""

SHARED_OUTAGES_SQL = f"""
    WITH active AS ({ACTIVE_MINUTES_SQL}), down AS (
        SELECT minute, minute // 60000 - row_number() OVER (ORDER BY minute) AS run
        FROM active GROUP BY minute
        HAVING count(*) FILTER (NOT is_live) >= 2 AND 2 * count(*) FILTER (NOT is_live) > count(*)
    )
    SELECT min(minute) AS outage_start_ms, max(minute) + 60000 AS outage_end_ms,
        count(DISTINCT minute) AS minute_count, count(DISTINCT symbol) AS symbols_affected,
        count(*) AS lost_candles
    FROM down JOIN active USING (minute) WHERE NOT is_live GROUP BY run"""

LISTING_CHECK_SQL = """
    WITH judged AS (
        SELECT symbol, event_time_ms, tick_size, CASE WHEN tick_size > 0 THEN tick_size END AS tick,
            open_price % tick <> 0 OR high_price % tick <> 0 OR low_price % tick <> 0
                OR close_price % tick <> 0 AS is_off
        FROM kline_updates LEFT JOIN instruments USING (symbol) WHERE symbol IS NOT NULL
    )
    SELECT symbol, count(*) AS row_count, tick_size IS NOT NULL AS is_listed,
        CASE WHEN tick_size > 0 THEN count(*) FILTER (is_off) END AS off_tick_count,
        min(event_time_ms) FILTER (is_off) AS first_off_tick_ms
    FROM judged GROUP BY symbol, tick_size"""

PRICE_SPIKES_SQL = f"""
    WITH closes AS ({CLOSES_SQL}), neighbourhoods AS (
        SELECT this.symbol, this.kline_start_time_ms, this.close_price, count(*)::INT AS n,
            list(near.close_price ORDER BY near.close_price) AS prices
        FROM closes this JOIN closes near ON near.symbol = this.symbol
            AND abs(near.kline_start_time_ms - this.kline_start_time_ms) <= 600000
        GROUP BY ALL
    )
    SELECT symbol, kline_start_time_ms, close_price, n AS neighbour_count,
        twice::DOUBLE / 2 AS median_close, close_price::DOUBLE / median_close - 1 AS deviation
    FROM (SELECT *, prices[(n + 1) // 2] + prices[n // 2 + 1] AS twice FROM neighbourhoods)
    WHERE n >= 5 AND abs(2 * close_price - twice) * 100 > twice"""

OUT_OF_ORDER_UPDATES_SQL = """
    SELECT stream, count(*) AS row_count, count(*) FILTER (lateness > 0) AS overtaken_count,
        greatest(max(lateness), 0) AS max_lateness_ms
    FROM (
        SELECT stream, max(event_time_ms) OVER (
            PARTITION BY stream ORDER BY epoch_us(ingestion_time)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - event_time_ms AS lateness
        FROM kline_updates
        WHERE stream IS NOT NULL AND ingestion_time IS NOT NULL AND event_time_ms IS NOT NULL
    ) GROUP BY stream"""
