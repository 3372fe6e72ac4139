"""DuckDB SQL reference implementations of the signal analyses, used to verify results in tests."""

from tickloom.indicators.definitions import (
    SYMBOL_WINDOW,
    WITH_INDICATORS,
    WITH_SERIES,
    indicators_sql,
)
from tickloom.market.definitions import HOURLY_CHANGES
from tickloom.plans.definitions import (
    GOLD,
    MERGED_SILVER,
    gold_sql,
    silver_sql,
    typed_quotes_sql,
)

_SIDE = "CASE decision_signal WHEN 'COMPRA (Tendência)' THEN 1 WHEN 'VENDA (Tendência)' THEN -1 END"

LATEST_SIGNAL_BOARD = f"""
    {WITH_INDICATORS}
    SELECT symbol, event_time,
        (epoch(max(event_time) OVER ()) - epoch(event_time))::BIGINT AS age_seconds,
        close, rsi, macd_hist, z_score, dist_ma200_pct, stop_long, stop_short, regime,
        decision_signal
    FROM indicators QUALIFY event_time = max(event_time) OVER (PARTITION BY symbol)
"""

SIGNAL_EPISODES = f"""
    {WITH_INDICATORS}, numbered AS (
        SELECT *, row_index
            - row_number() OVER (PARTITION BY symbol, decision_signal ORDER BY event_time)
            AS episode
        FROM indicators
    )
    SELECT symbol, min(event_time) AS start_time, max(event_time) AS end_time, decision_signal,
        count(*) AS quotes,
        arg_min(close, event_time) AS start_close,
        arg_max(close, event_time) AS end_close,
        lead(decision_signal) OVER (PARTITION BY symbol ORDER BY min(event_time)) AS next_signal
    FROM numbered GROUP BY symbol, decision_signal, episode
"""

SIGNAL_TRANSITIONS = f"""
    {WITH_INDICATORS}, pairs AS (
        SELECT lag(decision_signal) OVER w AS from_signal, decision_signal AS to_signal
        FROM indicators {SYMBOL_WINDOW}
    )
    SELECT *, count(*) AS transitions,
        count(*) / sum(count(*)) OVER (PARTITION BY from_signal) AS share
    FROM pairs WHERE from_signal IS NOT NULL GROUP BY from_signal, to_signal
"""

MACD_CROSSOVERS = f"""
    {WITH_INDICATORS}
    SELECT symbol, event_time, if(macd_hist > 0, 'bullish', 'bearish') AS direction,
        close, macd_line
    FROM indicators WHERE abs(macd_hist) > 1e-9 * close {SYMBOL_WINDOW}
    QUALIFY sign(macd_hist) <> lag(sign(macd_hist)) OVER w
"""

SQUEEZE_BREAKOUTS = f"""
    {WITH_INDICATORS}, squeezes AS (
        SELECT symbol, min(event_time) AS squeeze_start, count(*) AS squeeze_rows,
            min(bandwidth) AS min_bandwidth, max(row_index) + 1 AS row_index
        FROM (
            SELECT *, row_index - row_number() OVER w AS squeeze
            FROM indicators WHERE decision_signal = 'ALTA' {SYMBOL_WINDOW}
        )
        GROUP BY symbol, squeeze HAVING count(*) >= 20
    )
    SELECT symbol, event_time, close, squeeze_start, squeeze_rows, min_bandwidth,
        if(close - sma_20 > 1e-9 * close, 'up', 'down') AS direction
    FROM squeezes JOIN indicators USING (symbol, row_index)
"""

GOLDEN_DEATH_CROSSES = f"""
    SELECT symbol, event_time, if(avg_50d > avg_200d, 'golden', 'death') AS cross_type,
        close, avg_50d, avg_200d
    FROM quote_history
    WHERE event_time IS NOT NULL AND isfinite(avg_50d) AND isfinite(avg_200d)
        AND avg_50d <> avg_200d
    {SYMBOL_WINDOW}
    QUALIFY (avg_50d > avg_200d) <> lag(avg_50d > avg_200d) OVER w
"""

SIGNAL_REVISIONS = f"""
    SELECT symbol, event_time, earlier.decision_signal AS old_signal,
        later.decision_signal AS new_signal, earlier.close AS old_close, later.close AS new_close,
        if(earlier.close <> later.close, 'own_price', 'earlier_quote') AS cause
    FROM {indicators_sql("quote_history")} AS earlier
    JOIN {indicators_sql(f"({MERGED_SILVER})")} AS later USING (symbol, event_time)
    WHERE earlier.decision_signal <> later.decision_signal
"""

SIGNAL_FORWARD_RETURNS = f"""
    {WITH_INDICATORS}, outcomes AS (
        SELECT decision_signal, close, unnest([1, 5, 20]) AS horizon, unnest(later) AS later_close
        FROM (
            SELECT *,
                [lead(close, 1) OVER w, lead(close, 5) OVER w, lead(close, 20) OVER w] AS later
            FROM indicators {SYMBOL_WINDOW}
        )
    )
    SELECT decision_signal, horizon, count(*) AS quotes,
        avg(ln(later_close / close)) AS mean_return,
        stddev_samp(ln(later_close / close)) AS stddev_return,
        avg((later_close > close)::INTEGER) AS up_share
    FROM outcomes WHERE later_close IS NOT NULL GROUP BY ALL
"""

SIGNAL_BACKTEST = f"""
    {WITH_INDICATORS}, positions AS (
        SELECT *, coalesce(last_value({_SIDE} IGNORE NULLS) OVER w, 0) AS position
        FROM indicators {SYMBOL_WINDOW}
    ), earnings AS (
        SELECT *, lag(position, 1, 0) OVER w AS held, coalesce(log_return, 0) AS change
        FROM positions {SYMBOL_WINDOW}
    )
    SELECT symbol, event_date, count(*) FILTER (position <> held) AS trades,
        arg_max(position, event_time) AS end_position,
        sum(held * change) AS strategy_return,
        sum(change) AS hold_return,
        sum(sum(held * change)) OVER (PARTITION BY symbol ORDER BY event_date)
            AS cum_strategy_return
    FROM earnings GROUP BY symbol, event_date
"""

PROJECTION_ACCURACY = f"""
    {WITH_INDICATORS}, errors AS (
        SELECT symbol, regime,
            (projection / lead(close) OVER w - 1) * 100 AS error,
            (close / lead(close) OVER w - 1) * 100 AS naive_error
        FROM indicators {SYMBOL_WINDOW}
    )
    SELECT symbol, regime, count(*) AS forecasts,
        avg(error) AS bias_pct, avg(abs(error)) AS mae_pct,
        sqrt(avg(error * error)) AS rmse_pct, avg(abs(naive_error)) AS naive_mae_pct
    FROM errors WHERE error IS NOT NULL GROUP BY ALL
"""

_HOLDINGS = " UNION ALL ".join(f"""(
        SELECT symbol, event_time, {fast} AS fast_rows, {slow} AS slow_rows,
            avg(close) OVER (w ROWS {fast - 1} PRECEDING)
                - avg(close) OVER (w ROWS {slow - 1} PRECEDING) > 1e-9 * close AS held,
            lead(log_return) OVER w AS next_return
        FROM series {SYMBOL_WINDOW}
    )""" for fast in (5, 12, 20) for slow in (26, 50, 200))
AVERAGE_LENGTH_SWEEP = f"""
    {WITH_SERIES}, holdings AS (
        SELECT *, lag(held, 1, false)
            OVER (PARTITION BY symbol, fast_rows, slow_rows ORDER BY event_time) AS was_held
        FROM ({_HOLDINGS})
    )
    SELECT symbol, fast_rows, slow_rows, count(*) FILTER (held) AS held_rows,
        count(*) FILTER (held AND NOT was_held) AS entries,
        coalesce(sum(next_return) FILTER (held), 0) AS total_return
    FROM holdings GROUP BY ALL
"""

STOP_LOSS_HITS = f"""
    {WITH_INDICATORS}, entries AS (
        SELECT symbol, event_time AS entry_time, row_index AS entry_row, close AS entry_close,
            {_SIDE} AS direction, if(direction > 0, stop_long, stop_short) AS stop_price
        FROM indicators {SYMBOL_WINDOW}
        QUALIFY direction IS NOT NULL AND isfinite(atr)
            AND decision_signal IS DISTINCT FROM lag(decision_signal) OVER w
    )
    SELECT entries.symbol, entry_time, if(direction > 0, 'long', 'short') AS side, entry_close,
        stop_price, min(event_time) AS hit_time, arg_min(close, event_time) AS hit_close,
        min(row_index - entry_row) AS rows_to_hit
    FROM entries LEFT JOIN indicators AS later
        ON later.symbol = entries.symbol AND row_index > entry_row
        AND direction * (close - stop_price) <= 1e-9 * entry_close
    GROUP BY entries.symbol, entry_time, direction, entry_close, stop_price
"""

PORTFOLIO_VALUE_AT_RISK = f"""
    {WITH_SERIES}, {HOURLY_CHANGES},
    book AS (SELECT * FROM ({SIGNAL_BACKTEST}) WHERE end_position <> 0),
    hours AS (
        SELECT event_date, hour, sum(-end_position * change) AS loss,
            floor(hour / 24) - epoch(event_date) / 86400 AS days_later
        FROM book JOIN changes USING (symbol) GROUP BY event_date, hour
    ), scenarios AS (
        SELECT *, count(*) OVER (PARTITION BY event_date) AS n
        FROM hours WHERE days_later BETWEEN -6 AND 0
    ), risk AS (
        SELECT event_date, n, min(loss) AS value_at_risk, avg(loss) AS shortfall
        FROM (FROM scenarios
            QUALIFY row_number() OVER (PARTITION BY event_date ORDER BY loss DESC) <= ceil(n / 20))
        GROUP BY ALL
    ), positions AS (
        SELECT event_date, symbol, end_position, avg(own) AS own_shortfall
        FROM (
            SELECT *, coalesce(-end_position * change, 0) AS own
            FROM book JOIN scenarios USING (event_date) LEFT JOIN changes USING (symbol, hour)
            QUALIFY row_number() OVER (PARTITION BY event_date, symbol ORDER BY own DESC)
                <= ceil(n / 20)
        ) GROUP BY ALL
    ), tested AS (FROM hours WHERE days_later = 1)
    SELECT event_date, count(*) FILTER (end_position > 0) AS long_symbols,
        count(*) FILTER (end_position < 0) AS short_symbols, n AS scenarios, value_at_risk,
        shortfall, sum(own_shortfall) AS standalone_shortfall,
        (SELECT count(*) FROM tested WHERE event_date = risk.event_date) AS tested_hours,
        (SELECT count(*) FROM tested
            WHERE event_date = risk.event_date AND loss > value_at_risk + 1e-9) AS breaches
    FROM risk JOIN positions USING (event_date)
    WHERE n >= 20 GROUP BY event_date, n, value_at_risk, shortfall
"""

CROSS_SECTIONAL_ALPHA = f"""
    {WITH_SERIES}, closing AS (
        SELECT gold.*, close, event_date
        FROM ({GOLD}) AS gold JOIN series USING (symbol, event_time)
        QUALIFY row_number() OVER (PARTITION BY symbol, event_date ORDER BY event_time DESC) = 1
    ), outcomes AS (
        SELECT today.*, ln(tomorrow.close / today.close) AS change
        FROM closing AS today JOIN closing AS tomorrow
            ON today.symbol = tomorrow.symbol AND today.event_date + 1 = tomorrow.event_date
    ), ranks AS (
        SELECT event_date, feature, change, count(*) OVER market AS symbols,
            rank() OVER (market ORDER BY value)
                + (count(*) OVER (PARTITION BY event_date, feature, value) - 1) / 2 AS x,
            rank() OVER (market ORDER BY change)
                + (count(*) OVER (PARTITION BY event_date, feature, change) - 1) / 2 AS y
        FROM (
            UNPIVOT outcomes ON dist_ma200_pct, alpha_rsi, alpha_trend_strength, risk_z_score,
                risk_volatility_compression, ml_log_return, ml_relative_volume
            INTO NAME feature VALUE value
        )
        WHERE isfinite(value) WINDOW market AS (PARTITION BY event_date, feature)
    )
    SELECT event_date, feature, symbols, nullif(corr(x, y), 'NaN') AS rank_correlation,
        avg(change) FILTER (x * 5 <= symbols) AS bottom_return,
        avg(change) FILTER ((symbols + 1 - x) * 5 <= symbols) AS top_return
    FROM ranks WHERE symbols >= 5 GROUP BY event_date, feature, symbols
"""

# Rebuild a point-in-time snapshot of each symbol at every arrival, keyed by a synthetic symbol.
GOLD_ON_ARRIVAL = f"""
    WITH arrivals AS (
        SELECT symbol, event_time, min(loaded_at) AS known_at, concat(symbol, '@', known_at) AS view
        FROM {typed_quotes_sql("bronze_quotes")} WHERE is_valid GROUP BY symbol, event_time
    ), views AS (
        SELECT loaded.* REPLACE (view AS symbol)
        FROM bronze_quotes AS loaded
        JOIN (SELECT DISTINCT symbol, known_at, view FROM arrivals) AS a
            ON loaded.symbol = a.symbol AND loaded_at <= known_at
    )
    SELECT known_at, gold.* REPLACE (
        arrivals.symbol AS symbol, replace(llm_summary, view, arrivals.symbol) AS llm_summary)
    FROM ({gold_sql(silver_sql("views"))}) AS gold
    JOIN arrivals ON gold.symbol = view AND gold.event_time = arrivals.event_time
"""
