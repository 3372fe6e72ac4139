"""Batch DuckDB reference queries that tests use to verify the streaming tables' final contents."""

from tickloom.indicators.definitions import (
    SYMBOL_WINDOW,
    WITH_INDICATORS,
    indicators_sql,
)
from tickloom.plans.definitions import silver_sql
from tickloom.quality.definitions import WITH_TYPED

LIVE_INDICATORS = f"""
    {WITH_INDICATORS}
    SELECT symbol, event_time, vwap, dist_ma200_pct, rsi, macd_hist, z_score, atr, decision_signal
    FROM indicators
"""

LATEST_QUOTES = f"""
    {WITH_TYPED}
    SELECT symbol, event_time, close, volume, loaded_at FROM timed
    QUALIFY row_number() OVER (
        PARTITION BY symbol ORDER BY event_time DESC, volume DESC NULLS LAST, close DESC, loaded_at
    ) = 1
"""

HOURLY_BARS = f"""
    SELECT symbol, to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS bar_start,
        arg_min(close, event_time) AS bar_open, max(close) AS bar_high, min(close) AS bar_low,
        arg_max(close, event_time) AS bar_close, count(*) AS quotes
    FROM {silver_sql("bronze_quotes")} WHERE event_time IS NOT NULL GROUP BY ALL
"""

SIGNAL_ALERTS = f"""
    SELECT symbol, event_time, decision_signal, lag(decision_signal) OVER w AS previous_signal,
        close, rsi, z_score
    FROM {indicators_sql(silver_sql("bronze_quotes"))} {SYMBOL_WINDOW}
    QUALIFY decision_signal LIKE '%EXTREMA' AND decision_signal <> previous_signal
"""

FEED_HEALTH = f"""
    {WITH_TYPED}, spread AS (
        SELECT *, is_valid AND event_time IS NOT NULL AS counts,
            floor(epoch(loaded_at) / 900) - unnest(range(4)) AS quarter
        FROM typed
    )
    SELECT to_timestamp(quarter * 900) AS window_start, count(*) AS loaded_rows,
        count(*) FILTER (NOT counts) AS invalid_rows,
        count(*) FILTER (counts AND epoch_us(loaded_at) - epoch_us(event_time) > 60000000)
            AS late_rows,
        count(DISTINCT symbol) FILTER (counts) AS symbols
    FROM spread GROUP BY quarter
"""

FEED_SESSIONS = f"""
    {WITH_TYPED}, breaks AS (
        SELECT *, second - lag(second) OVER w > 7200 AS opens
        FROM (SELECT DISTINCT symbol, event_time, second FROM timed) {SYMBOL_WINDOW}
    )
    SELECT symbol, min(event_time) AS session_start, max(event_time) AS session_end,
        count(*) AS quotes
    FROM (SELECT *, sum(if(opens, 1, 0)) OVER w AS session FROM breaks {SYMBOL_WINDOW})
    GROUP BY symbol, session
"""
