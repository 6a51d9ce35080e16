"""DuckDB reference SQL for the queries in ``gold``."""

from candlelake.plans.shared_sql import (
    BAR_MEASURES,
    BY_START,
    CLOSES_SQL,
    FINAL_MINUTES_SQL,
    PLACED_LINES_SQL,
    PRICED_CANDLES_SQL,
    TRADE_DATE,
    VWAP,
    bars,
    final_candles,
    ms_to_timestamp,
)

_TIMEFRAMES = {
    "5m": "5 minutes",
    "15m": "15 minutes",
    "1h": "1 hour",
    "4h": "4 hours",
    "1d": "1 day",
    "1w": "1 week",
}

GOLD_OHLCV_SQL = bars(FINAL_MINUTES_SQL, "1 hour")

RAW_TO_GOLD_SQL = bars(
    final_candles(f"""(SELECT * FROM ({PLACED_LINES_SQL}) WHERE "interval" = '1m')"""),
    "1 hour",
)

MULTI_TIMEFRAME_BARS_SQL = " UNION ALL ".join(f"""
    SELECT symbol, '{name}' AS timeframe, * EXCLUDE (symbol)
    FROM ({bars(PRICED_CANDLES_SQL, width)})""" for name, width in _TIMEFRAMES.items())

TRADE_COUNT_BARS_SQL = f"""
    SELECT *, {VWAP} FROM (
        SELECT symbol, {ms_to_timestamp("min(kline_start_time_ms)")} AS bar_start,
            {ms_to_timestamp("max(kline_start_time_ms) + 60000")} AS bar_end, {BAR_MEASURES}
        FROM (
            SELECT *, (sum(trade_count) OVER ({BY_START}) - trade_count) // 1000 AS bar
            FROM ({PRICED_CANDLES_SQL}) WHERE trade_count >= 0
        ) GROUP BY symbol, bar
    )"""

ROLLING_TICKER_SQL = " UNION ALL ".join(
    f"""(
    SELECT symbol, kline_start_time_ms, {minutes} AS window_minutes,
        count(*) OVER w AS candle_count,
        max(high_price) OVER w AS high_price, min(low_price) OVER w AS low_price,
        sum(base_volume) OVER w AS base_volume, sum(quote_volume) OVER w AS quote_volume,
        (close_price - first_value(open_price) OVER w)::DECIMAL(20,8) AS price_change,
        price_change::DOUBLE / (first_value(open_price) OVER w)::DOUBLE AS change_ratio
    FROM ({PRICED_CANDLES_SQL})
    WINDOW w AS ({BY_START} RANGE BETWEEN {minutes * 60000 - 1} PRECEDING AND CURRENT ROW))"""
    for minutes in (60, 1440)
)

MOVING_AVERAGE_BANDS_SQL = f"""
    SELECT symbol, kline_start_time_ms, close_price,
        CASE WHEN count(*) OVER w = 20 THEN avg(close_price) OVER w END AS moving_average,
        moving_average + 2 * stddev_pop(close_price) OVER w AS upper_band,
        moving_average - 2 * stddev_pop(close_price) OVER w AS lower_band
    FROM ({CLOSES_SQL}) WINDOW w AS ({BY_START} ROWS 19 PRECEDING)"""

SESSION_VWAP_FLOW_SQL = f"""
    SELECT symbol, kline_start_time_ms, sum(base_volume) OVER w AS session_volume,
        CASE WHEN session_volume > 0
            THEN (sum(quote_volume) OVER w)::DOUBLE / session_volume::DOUBLE END AS session_vwap,
        (2 * taker_buy_base_volume - base_volume)::DECIMAL(38,8) AS net_taker_volume,
        sum(coalesce(net_taker_volume, 0)) OVER w AS session_net_volume
    FROM ({CLOSES_SQL})
    WINDOW w AS (PARTITION BY symbol, {TRADE_DATE} ORDER BY kline_start_time_ms)"""

EMA_MACD_SQL = f"""
    WITH RECURSIVE ordered AS MATERIALIZED (
        SELECT symbol, kline_start_time_ms, close_price::DOUBLE AS price,
            row_number() OVER ({BY_START}) AS place
        FROM ({CLOSES_SQL})
    ), walk AS (
        SELECT *, price AS ema_12, price AS ema_26, 0::DOUBLE AS macd_signal FROM ordered
        WHERE place = 1
        UNION ALL
        SELECT ordered.*, ema_12 + 2 / 13 * (ordered.price - ema_12) AS fast,
            ema_26 + 2 / 27 * (ordered.price - ema_26) AS slow,
            macd_signal + 2 / 10 * (fast - slow - macd_signal)
        FROM walk JOIN ordered ON ordered.symbol = walk.symbol AND ordered.place = walk.place + 1
    )
    SELECT symbol, kline_start_time_ms, ema_12, ema_26, ema_12 - ema_26 AS macd, macd_signal
    FROM walk"""

RSI_ATR_SQL = f"""
    WITH RECURSIVE moves AS MATERIALIZED (
        SELECT symbol, kline_start_time_ms, row_number() OVER ({BY_START}) AS place,
            lag(close_price) OVER ({BY_START}) AS p,
            greatest(close_price - p, 0)::DOUBLE AS up,
            greatest(p - close_price, 0)::DOUBLE AS down,
            greatest(high_price - low_price, abs(high_price - p), abs(low_price - p))::DOUBLE
                AS span
        FROM ({PRICED_CANDLES_SQL})
    ), walk AS (
        SELECT symbol, 15::BIGINT AS place, avg(up) AS gain, avg(down) AS loss, avg(span) AS atr
        FROM moves WHERE place BETWEEN 2 AND 15 GROUP BY symbol
        UNION ALL
        SELECT moves.symbol, moves.place, (13 * gain + up) / 14, (13 * loss + down) / 14,
            (13 * atr + span) / 14
        FROM walk JOIN moves ON moves.symbol = walk.symbol AND moves.place = walk.place + 1
    )
    SELECT symbol, kline_start_time_ms,
        if(gain + loss = 0, 50, 100 * gain / (gain + loss)) AS rsi, atr
    FROM moves LEFT JOIN walk USING (symbol, place)"""

STRATEGY_BACKTEST_SQL = f"""
    WITH signals AS (
        SELECT *, row_number() OVER ({BY_START}) >= 60
            AND 3 * sum(close_price) OVER ({BY_START} ROWS 19 PRECEDING)
                > sum(close_price) OVER ({BY_START} ROWS 59 PRECEDING) AS is_on
        FROM ({PRICED_CANDLES_SQL})
    ), orders AS (
        SELECT *, lag(is_on, 1, false) OVER ({BY_START}) AS buys,
            max(kline_start_time_ms) OVER (PARTITION BY symbol) AS last_ms,
            arg_max(close_price, kline_start_time_ms) OVER (PARTITION BY symbol) AS last_close
        FROM signals QUALIFY buys <> lag(is_on, 2, false) OVER ({BY_START})
    ), trades AS (
        SELECT symbol, kline_start_time_ms AS entry_ms,
            coalesce(lead(kline_start_time_ms) OVER ({BY_START}), last_ms) AS exit_ms,
            open_price AS entry_price,
            coalesce(lead(open_price) OVER ({BY_START}), last_close) AS exit_price,
            lead(open_price) OVER ({BY_START}) IS NULL AS is_forced,
            exit_price::DOUBLE / entry_price::DOUBLE * 0.999 * 0.999 AS growth
        FROM orders QUALIFY buys
    )
    SELECT symbol, row_number() OVER by_entry AS trade_no, * EXCLUDE (symbol),
        product(growth) OVER by_entry AS equity
    FROM trades WINDOW by_entry AS (PARTITION BY symbol ORDER BY entry_ms)"""
