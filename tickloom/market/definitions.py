"""DuckDB SQL reference implementations of the market analyses, which the tests compare against."""

from tickloom.indicators.definitions import SYMBOL_WINDOW, WITH_SERIES, utc_date_sql

_WITH_EVENT_DATE = f"""
    WITH dated AS (
        SELECT *, {utc_date_sql("event_time")} AS event_date
        FROM quote_history WHERE event_time IS NOT NULL
    )
"""
_LAST_OF_DAY = (
    "QUALIFY event_time = max(event_time) OVER (PARTITION BY symbol, event_date)"
)

PRICE_BARS = f"""
    {WITH_SERIES}
    SELECT symbol, bar_seconds,
        to_timestamp(floor(epoch(event_time) / bar_seconds) * bar_seconds) AS bar_start,
        arg_min(close, event_time) AS bar_open, max(close) AS bar_high, min(close) AS bar_low,
        arg_max(close, event_time) AS bar_close, count(*) AS quotes,
        arg_max(volume, event_time) FILTER (volume IS NOT NULL) AS last_volume
    FROM (SELECT *, unnest([300, 3600, 86400]) AS bar_seconds FROM series) GROUP BY ALL
"""

HOURLY_FILLED_PRICES = f"""
    {WITH_SERIES}, grid AS (
        SELECT symbol, to_timestamp(3600 * unnest(generate_series(
            ceil(min(epoch(event_time)) / 3600)::BIGINT,
            floor(max(epoch(event_time)) / 3600)::BIGINT
        ))) AS grid_time
        FROM series GROUP BY symbol
    )
    SELECT grid.symbol, grid_time, event_time AS quote_time, close,
        (epoch(grid_time) - epoch(event_time))::BIGINT AS age_seconds
    FROM grid ASOF JOIN series ON grid.symbol = series.symbol AND grid_time >= event_time
    WHERE age_seconds <= 86400
"""

VOLUME_SPIKES = f"""
    {_WITH_EVENT_DATE}
    SELECT symbol, event_date, count(*) AS quotes, count(*) FILTER (ratio >= 2) AS spike_quotes,
        min(event_time) FILTER (ratio >= 2) AS first_spike, max(ratio) AS peak_ratio,
        first(event_time ORDER BY ratio DESC, event_time) AS peak_time
    FROM (SELECT *, volume / avg_volume_10d AS ratio FROM dated WHERE avg_volume_10d > 0)
    WHERE ratio IS NOT NULL GROUP BY ALL HAVING max(ratio) >= 2
"""

YEARLY_RANGE_POSITION = f"""
    {WITH_SERIES}, closing AS (
        SELECT *, isfinite(high_52w) AND isfinite(low_52w) AND 0 < low_52w AND low_52w < high_52w
            AS usable
        FROM series {_LAST_OF_DAY}
    )
    SELECT symbol, event_date, close,
        CASE WHEN usable THEN (close - low_52w) / (high_52w - low_52w) END AS range_position,
        CASE WHEN usable THEN (high_52w - close) / high_52w * 100 END AS below_high_pct,
        CASE WHEN usable IS NOT TRUE THEN 'unknown' WHEN close >= high_52w THEN 'top'
            WHEN close <= low_52w THEN 'bottom' ELSE 'inside' END AS range_zone
    FROM closing
"""

DAILY_TOP_MOVERS = f"""
    {_WITH_EVENT_DATE}, closing AS (SELECT * FROM dated WHERE isfinite(change_pct) {_LAST_OF_DAY})
    SELECT event_date, if(change_pct > 0, 'gainer', 'loser') AS side,
        row_number()
            OVER (PARTITION BY event_date, change_pct > 0 ORDER BY -abs(change_pct), symbol)
            AS place,
        symbol, change_pct, close, volume
    FROM closing WHERE change_pct <> 0 QUALIFY place <= 10
"""

MARKET_BREADTH = f"""
    {_WITH_EVENT_DATE}, closing AS (
        SELECT *, CASE WHEN isfinite(change_pct) THEN change_pct END AS change,
            CASE WHEN market_cap > 0 THEN market_cap::DOUBLE END AS cap
        FROM dated {_LAST_OF_DAY}
    )
    SELECT event_date, count(*) AS symbols,
        count(*) FILTER (change > 0) AS advancers,
        count(*) FILTER (change < 0) AS decliners,
        count(*) FILTER (isfinite(close) AND isfinite(avg_200d) AND close > avg_200d) AS above_200d,
        sum(cap) AS total_cap,
        sum(cap * change) / sum(cap) FILTER (change IS NOT NULL) AS weighted_change_pct,
        first(symbol ORDER BY market_cap DESC, symbol) FILTER (cap IS NOT NULL) AS leader,
        max(cap) / sum(cap) AS leader_share
    FROM closing GROUP BY event_date
"""

SYMBOL_RISK_PROFILE = f"""
    {WITH_SERIES}, marked AS (
        SELECT *, max(close) OVER w AS peak, 1 - close / max(close) OVER w AS drawdown,
            row_number() OVER (PARTITION BY symbol ORDER BY log_return NULLS LAST)
                <= ceil(count(log_return) OVER (PARTITION BY symbol) / 20) AS in_tail
        FROM series {SYMBOL_WINDOW}
    ), peaked AS (SELECT *, min(event_time) OVER (PARTITION BY symbol, peak) AS peak_at FROM marked)
    SELECT symbol, count(*) AS quotes,
        ln(arg_max(close, event_time) / arg_min(close, event_time)) AS total_return,
        stddev_samp(log_return) AS volatility,
        avg(log_return) FILTER (in_tail) AS shortfall,
        max(drawdown) AS max_drawdown,
        first(peak_at ORDER BY drawdown DESC, event_time) FILTER (drawdown > 0) AS peak_time,
        first(event_time ORDER BY drawdown DESC, event_time) FILTER (drawdown > 0) AS trough_time
    FROM peaked GROUP BY symbol
"""

BETA_TO_LEADER = f"""
    {WITH_SERIES}, leader AS (
        SELECT event_time, close AS price, symbol AS name FROM series
        WHERE symbol = (
            SELECT symbol FROM series GROUP BY symbol ORDER BY -count(*), symbol LIMIT 1
        )
    ), pairs AS (
        SELECT symbol, ln(price / lag(price) OVER w) AS x,
            CASE WHEN lag(price) OVER w IS NOT NULL THEN log_return END AS y
        FROM series ASOF LEFT JOIN leader USING (event_time) {SYMBOL_WINDOW}
    )
    SELECT symbol, (SELECT any_value(name) FROM leader) AS leader, count(x) AS pairs,
        CASE WHEN max(x) > min(x) THEN covar_pop(x, y) / var_pop(x) END AS beta,
        CASE WHEN max(x) > min(x) AND max(y) > min(y) THEN corr(x, y) END AS correlation
    FROM pairs GROUP BY symbol
"""

HOURLY_CHANGES = """
    hourly AS (
        SELECT symbol, floor(epoch(event_time) / 3600) AS hour, arg_max(close, event_time) AS price
        FROM series GROUP BY ALL
    ), changes AS (
        SELECT now.symbol, now.hour, ln(now.price / earlier.price) AS change
        FROM hourly AS now JOIN hourly AS earlier
            ON now.symbol = earlier.symbol AND now.hour = earlier.hour + 1
    )
"""

_CORRELATIONS = f"""
    {HOURLY_CHANGES}, correlations AS (
        SELECT a.symbol, b.symbol AS peer, round(corr(a.change, b.change), 12) AS correlation,
            count(*) AS common_hours
        FROM changes AS a JOIN changes AS b ON a.hour = b.hour AND a.symbol <> b.symbol
        GROUP BY a.symbol, b.symbol
        HAVING count(*) >= 24 AND max(a.change) > min(a.change) AND max(b.change) > min(b.change)
    )
"""

CORRELATED_PEERS = f"""
    {WITH_SERIES}, {_CORRELATIONS}
    SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer) AS place,
        peer, correlation, common_hours
    FROM correlations QUALIFY place <= 5
"""

CORRELATED_SYMBOL_GROUPS = f"""
    {WITH_SERIES.replace("WITH", "WITH RECURSIVE", 1)}, {_CORRELATIONS},
    linked AS (SELECT symbol, peer FROM correlations WHERE correlation >= 0.5),
    reached AS (
        SELECT DISTINCT symbol, symbol AS member FROM series
        UNION SELECT reached.symbol, peer FROM reached JOIN linked ON linked.symbol = member
    )
    SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
        (SELECT count(*) FROM linked WHERE linked.symbol = reached.symbol) AS links
    FROM reached GROUP BY symbol
"""
