"""DuckDB reference SQL for the exact (non-approximate) queries in ``market``."""

from candlelake.plans.shared_sql import (
    BUCKET_RETURNS_SQL,
    BY_START,
    CLOSES_SQL,
    GROWTH_SQL,
    MINUTE_RETURNS_SQL,
    PRICED_CANDLES_SQL,
    TRADE_DATE,
    bars,
    ms_to_timestamp,
    ratio,
)

RATE_SUMMARY_SQL = """
    SELECT currency_pair, count(*) AS record_count, avg(rate) AS avg_rate
    FROM fx_rates GROUP BY currency_pair ORDER BY currency_pair"""

REALIZED_VOLATILITY_SQL = f"""
    SELECT symbol, {TRADE_DATE} AS trade_date, count(log_return) AS return_count,
        sqrt(sum(log_return ** 2)) AS realized_vol,
        sqrt(sum(CASE WHEN high_price > 0 AND low_price > 0
            THEN ln({ratio("high_price", "low_price")}) ** 2 END) / (4 * ln(2))) AS range_vol
    FROM ({GROWTH_SQL}) GROUP BY ALL"""

MAX_DRAWDOWN_SQL = f"""
    WITH closes AS ({CLOSES_SQL}), falls AS (
        SELECT symbol, kline_start_time_ms AS trough_ms, max(close_price) OVER ({BY_START}) AS peak,
            {ratio("peak - close_price", "peak")} AS fall
        FROM closes
    ), worst AS (
        SELECT * FROM falls
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fall DESC, trough_ms) = 1
    )
    SELECT symbol, fall AS max_drawdown,
        min(kline_start_time_ms) FILTER (fall > 0 AND close_price = peak) AS peak_ms,
        min(trough_ms) FILTER (fall > 0) AS trough_ms,
        min(kline_start_time_ms) FILTER (
            fall > 0 AND close_price >= peak AND kline_start_time_ms > trough_ms
        ) AS recovery_ms
    FROM worst JOIN closes USING (symbol) GROUP BY symbol, fall"""

MARKET_BETA_SQL = f"""
    WITH returns AS ({MINUTE_RETURNS_SQL}), pairs AS (
        SELECT own.symbol, kline_start_time_ms, own.log_return AS y, leader.log_return AS x
        FROM returns own JOIN returns leader USING (kline_start_time_ms)
        WHERE leader.symbol = 'VEXAQUNO' AND own.symbol <> 'VEXAQUNO'
    )
    SELECT symbol, {TRADE_DATE} AS trade_date, count(*) AS pair_count,
        CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
    FROM pairs GROUP BY ALL HAVING count(*) >= 20"""

VOLUME_PROFILE_SQL = f"""
    WITH levels AS (
        SELECT symbol, {TRADE_DATE} AS trade_date,
            (close_price - close_price % (20 * tick_size))::DECIMAL(20,8) AS price_level,
            count(*) AS candle_count, sum(base_volume) AS base_volume
        FROM ({CLOSES_SQL}) JOIN instruments USING (symbol)
        WHERE base_volume > 0 AND tick_size > 0 GROUP BY ALL
    )
    SELECT *,
        base_volume::DOUBLE / (sum(base_volume) OVER (PARTITION BY symbol, trade_date))::DOUBLE
            AS volume_share,
        row_number() OVER (PARTITION BY symbol, trade_date
            ORDER BY base_volume DESC, price_level) = 1
            AS is_peak
    FROM levels"""

INTRADAY_SEASONALITY_SQL = f"""
    SELECT symbol, hour(epoch_ms(kline_start_time_ms))::INT AS hour_of_day,
        count(*) AS candle_count,
        avg(base_volume) AS mean_volume, median(base_volume::DOUBLE) AS median_volume,
        CASE WHEN min(overall) > 0 THEN mean_volume / min(overall) END AS relative_volume
    FROM (SELECT *, avg(base_volume) OVER (PARTITION BY symbol) AS overall FROM ({CLOSES_SQL}))
    GROUP BY 1, 2"""

TOP_MOVERS_SQL = f"""
    WITH changes AS (
        SELECT bar_start AS hour_start, symbol, candle_count,
            {ratio("close_price - open_price", "open_price")} AS change_ratio,
            if(change_ratio > 0, 'gainer', 'loser') AS side
        FROM ({bars(PRICED_CANDLES_SQL, "1 hour")}) WHERE close_price <> open_price
    )
    SELECT hour_start, side,
        (row_number() OVER (PARTITION BY hour_start, side
            ORDER BY abs(change_ratio) DESC, symbol))::INT
            AS place,
        symbol, change_ratio, candle_count
    FROM changes QUALIFY place <= 5"""

MARKET_BREADTH_INDEX_SQL = f"""
    SELECT kline_start_time_ms, count(*) FILTER (growth > 1) AS advancers,
        count(*) FILTER (growth < 1) AS decliners, count(*) FILTER (growth = 1) AS unchanged,
        avg(growth) AS mean_growth,
        100 * product(avg(growth)) OVER (ORDER BY kline_start_time_ms) AS index_level
    FROM ({MINUTE_RETURNS_SQL}) GROUP BY kline_start_time_ms"""

_CORRELATIONS = f"""
    WITH returns AS ({BUCKET_RETURNS_SQL})
    SELECT own.symbol, other.symbol AS peer, count(*) AS shared_count,
        corr(own.log_return, other.log_return) AS correlation
    FROM returns own JOIN returns other ON other.bucket = own.bucket AND other.symbol <> own.symbol
    GROUP BY ALL
    HAVING count(*) >= 12 AND min(own.log_return) < max(own.log_return)
        AND min(other.log_return) < max(other.log_return)"""

CORRELATED_PEERS_SQL = f"""
    SELECT symbol,
        (row_number() OVER (PARTITION BY symbol
            ORDER BY correlation::DECIMAL(12,10) DESC, peer))::INT
            AS place,
        peer, shared_count, correlation
    FROM ({_CORRELATIONS}) QUALIFY place <= 3"""

CORRELATION_CLUSTERS_SQL = f"""
    WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM ({_CORRELATIONS}) WHERE correlation >= 0.7),
    reach AS (
        SELECT symbol, symbol AS member FROM candle_archive WHERE close_price > 0
        UNION
        SELECT reach.symbol, peer FROM reach JOIN links ON links.symbol = member
    )
    SELECT symbol, min(member) AS cluster, count(*) AS cluster_size,
        (SELECT count(*) FROM links WHERE links.symbol = reach.symbol) AS link_count
    FROM reach GROUP BY symbol"""

TRIANGULAR_SPREADS_SQL = f"""
    WITH traded AS (
        SELECT symbol, base_asset, quote_asset, kline_start_time_ms AS t,
            close_price::DOUBLE AS price
        FROM ({CLOSES_SQL}) JOIN instruments USING (symbol) WHERE trade_count > 0
    ), spreads AS (
        SELECT x.symbol AS cross_symbol, a.symbol AS base_leg, b.symbol AS quote_leg,
            {ms_to_timestamp("x.t // 3600000 * 3600000")} AS hour_start,
            abs(x.price * b.price / a.price - 1) AS spread
        FROM traded x
        JOIN traded a ON a.t = x.t AND a.base_asset = x.base_asset AND a.quote_asset = 'QUNO'
        JOIN traded b ON b.t = x.t AND b.base_asset = x.quote_asset AND b.quote_asset = 'QUNO'
        WHERE x.symbol <> a.symbol AND x.symbol <> b.symbol AND a.symbol <> b.symbol
    )
    SELECT * EXCLUDE (spread), count(*) AS minute_count, avg(spread) AS mean_spread,
        max(spread) AS max_spread
    FROM spreads GROUP BY ALL"""

TURNOVER_ROLLUP_SQL = f"""
    WITH totals AS (
        SELECT ['symbol', 'day', NULL, 'asset'][grouping(day, symbol) + 1] AS level, quote_asset,
            coalesce(day, 'ALL') AS trade_date, coalesce(symbol, 'ALL') AS symbol,
            sum(quote_volume) AS quote_volume, sum(trade_count)::BIGINT AS trade_count,
            count(DISTINCT symbol) AS symbol_count
        FROM (SELECT DISTINCT *, {TRADE_DATE}::VARCHAR AS day FROM candle_archive)
        JOIN instruments USING (symbol) GROUP BY quote_asset, ROLLUP (day, symbol)
    )
    SELECT part.*, part.quote_volume::DOUBLE / nullif(whole.quote_volume, 0)::DOUBLE AS share
    FROM totals part LEFT JOIN totals whole ON whole.quote_asset = part.quote_asset AND (
        part.level = 'symbol' AND whole.level = 'day' AND whole.trade_date = part.trade_date
        OR part.level = 'day' AND whole.level = 'asset'
    )"""

TURNOVER_IN_CURRENCY_SQL = f"""
    WITH closes AS ({CLOSES_SQL}), legs AS (
        SELECT base_asset AS quote_asset, min(symbol) AS leg
        FROM instruments WHERE instruments.quote_asset = 'QUNO' GROUP BY base_asset
    ), rates AS (
        SELECT TRY_CAST(rate_date AS DATE) AS since, avg(rate) AS rate FROM fx_rates
        WHERE currency_pair = 'QUNOZELM' AND rate IS NOT NULL AND since::VARCHAR = rate_date
        GROUP BY 1
    ), routed AS (
        SELECT *, {TRADE_DATE} AS trade_date
        FROM closes LEFT JOIN instruments USING (symbol) LEFT JOIN legs USING (quote_asset)
    ), valued AS (
        SELECT routed.symbol, trade_date,
            routed.quote_volume::DOUBLE * if(quote_asset = 'QUNO', 1,
                closes.close_price::DOUBLE) * rate
                AS amount
        FROM routed
        ASOF LEFT JOIN closes
            ON closes.symbol = leg AND routed.kline_start_time_ms >= closes.kline_start_time_ms
        ASOF LEFT JOIN rates ON trade_date >= since
    )
    SELECT symbol, trade_date, count(*) AS candle_count, count(*) - count(amount) AS unpriced_count,
        sum(amount) AS turnover
    FROM valued GROUP BY ALL"""

ASSET_VALUATION_SQL = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT {TRADE_DATE} AS trade_date, symbol, base_asset, quote_asset,
            arg_max(close_price, kline_start_time_ms)::DOUBLE AS price
        FROM ({CLOSES_SQL}) JOIN instruments USING (symbol) GROUP BY ALL
    ), assets AS (
        SELECT DISTINCT trade_date, unnest([base_asset, quote_asset]) AS asset FROM links
    ), chains AS (
        SELECT trade_date, asset, [asset] AS visited, []::VARCHAR[] AS route,
            1::DOUBLE AS unit_value
        FROM assets WHERE asset = 'QUNO'
        UNION ALL
        SELECT links.trade_date, base_asset, list_append(visited, base_asset),
            list_prepend(symbol, route), price * unit_value
        FROM chains JOIN links ON links.trade_date = chains.trade_date AND quote_asset = asset
        WHERE NOT list_contains(visited, base_asset)
    )
    SELECT trade_date, asset, len(route)::INT AS hops, route[1] AS via_symbol, unit_value
    FROM assets LEFT JOIN chains USING (trade_date, asset)
    QUALIFY row_number() OVER (PARTITION BY trade_date, asset ORDER BY hops, route) = 1"""
