"""DuckDB reference SQL for the queries in ``revisions``."""

from candlelake.plans.shared_sql import MEASURES, bars, ms_to_timestamp

# Full table snapshot after each batch. Version 0 is the initial archive and has no batch.
_VERSIONS = f"""
    WITH batches AS (
        SELECT batch_no, (row_number() OVER (ORDER BY batch_no))::INT AS version
        FROM (SELECT DISTINCT batch_no FROM candle_revisions)
        UNION ALL SELECT NULL, 0
    ), offers AS (
        SELECT DISTINCT *, 0 AS since, false AS is_withdrawn FROM candle_archive
        UNION ALL BY NAME
        SELECT * EXCLUDE (batch_no, version), version AS since
        FROM candle_revisions JOIN batches USING (batch_no)
    )
    SELECT * FROM batches JOIN offers ON since <= version
    QUALIFY row_number() OVER (
        PARTITION BY version, symbol, kline_start_time_ms
        ORDER BY issued_at DESC NULLS LAST, revision_id DESC
    ) = 1"""

CANDLE_UPSERT_SQL = f"""
    SELECT symbol, kline_start_time_ms, {MEASURES}, revision_id FROM ({_VERSIONS})
    WHERE version = (SELECT count(DISTINCT batch_no) FROM candle_revisions) AND NOT is_withdrawn"""

CANDLE_TIME_TRAVEL_SQL = f"""
    SELECT version, symbol, count(*) AS candle_count, count(revision_id) AS revised_count,
        sum(base_volume) AS base_volume,
        arg_max_null(close_price, kline_start_time_ms) AS last_close
    FROM ({_VERSIONS}) WHERE NOT is_withdrawn GROUP BY ALL"""

CANDLE_CHANGE_FEED_SQL = f"""
    WITH states AS (
        SELECT *, CASE WHEN NOT is_withdrawn THEN struct_pack({MEASURES}) END AS later,
            lag(later) OVER (PARTITION BY symbol, kline_start_time_ms ORDER BY version) AS earlier
        FROM ({_VERSIONS})
    )
    SELECT batch_no, symbol, kline_start_time_ms,
        CASE WHEN earlier IS NULL THEN 'insert' WHEN later IS NULL THEN 'delete' ELSE 'update' END
            AS change_type,
        revision_id, earlier.close_price AS old_close, later.close_price AS new_close,
        earlier.base_volume AS old_base_volume, later.base_volume AS new_base_volume
    FROM states WHERE version > 0 AND earlier IS DISTINCT FROM later"""

GOLD_INCREMENTAL_REFRESH_SQL = f"""
    WITH touched AS (
        SELECT DISTINCT symbol, {ms_to_timestamp("kline_start_time_ms // 3600000 * 3600000")} AS bar_start,
            true AS is_touched
        FROM candle_revisions
    )
    SELECT rebuilt.*, is_touched IS TRUE AS is_refreshed
    FROM ({bars(CANDLE_UPSERT_SQL, "1 hour")}) rebuilt
    LEFT JOIN touched USING (symbol, bar_start)"""
