"""Reference DuckDB SQL for the indicators, with one window per symbol, used as a test oracle.

Other packages' definitions build on ``indicators_sql`` and ``WITH_INDICATORS``.
"""


def _window_frame(rows: int) -> str:
    return f"(w ROWS {rows - 1} PRECEDING)"


def round_sql(value: str, decimals: int) -> str:
    """Build SQL to round half away from zero, with a tolerance of 1e-6 of the last place."""
    scale = f"1e{decimals}"
    return f"sign({value}) * floor(abs({value}) * {scale} + 0.500001) / {scale} + 0e0"


def _fixed_point_sql(value: str, decimals: int) -> str:
    formatted = f"printf('%.{decimals}f', {round_sql(value, decimals)})"
    return f"CASE WHEN isfinite({value}) THEN {formatted} END"


def utc_date_sql(timestamp: str) -> str:
    """Build SQL for the UTC date of a timestamp, independent of the connection's time zone."""
    return f"(DATE '1970-01-01' + floor(epoch({timestamp}) / 86400)::INTEGER)"


SYMBOL_WINDOW = "WINDOW w AS (PARTITION BY symbol ORDER BY event_time)"

SUMMARY = f"""
    'Ativo ' || symbol || '. $' || {_fixed_point_sql("close", 2)} || '. RSI: ' || {_fixed_point_sql("rsi", 0)}
    || '. MACD Hist: ' || {_fixed_point_sql("macd_hist", 2)}
    || '. Volatilidade (ATR): ' || {_fixed_point_sql("atr", 2)} || '. Z-Score: ' || {_fixed_point_sql("z_score", 2)}
    || '. Tendência (Slope): ' || {_fixed_point_sql("slope", 4)} || '. O mercado está em ' || regime || '.'
"""


def series_sql(quotes: str) -> str:
    """Build SQL selecting rows with a timestamp and a valid price from a table or subquery."""
    return f"""(
        SELECT *, {utc_date_sql("event_time")} AS event_date,
            lag(close) OVER w AS prev_close,
            row_number() OVER w AS row_index,
            ln(close / lag(close) OVER w) AS log_return
        FROM {quotes} WHERE event_time IS NOT NULL AND close > 0 AND isfinite(close) {SYMBOL_WINDOW}
    )"""


def indicators_sql(quotes: str) -> str:
    """Build SQL extending ``series_sql`` with all unrounded indicators and labels."""
    return f"""(
        WITH steps AS (
            SELECT *,
                greatest(close - prev_close, 0) AS gain,
                greatest(prev_close - close, 0) AS loss,
                CASE WHEN high + low + prev_close IS NOT NULL THEN
                    list_max([high - low, abs(high - prev_close), abs(low - prev_close)])
                END AS true_range
            FROM {series_sql(quotes)}
        ), frames AS (
            SELECT *,
                avg(close) OVER {_window_frame(12)} AS sma_12,
                avg(close) OVER {_window_frame(20)} AS sma_20,
                avg(close) OVER {_window_frame(26)} AS sma_26,
                avg(close) OVER {_window_frame(200)} AS sma_200,
                list(close) OVER {_window_frame(20)} AS recent,
                avg(gain) OVER {_window_frame(14)} AS avg_gain,
                avg(loss) OVER {_window_frame(14)} AS avg_loss,
                avg(true_range) OVER {_window_frame(14)} AS atr,
                avg(volume) OVER {_window_frame(20)} AS avg_volume_20,
                avg(row_index) OVER {_window_frame(20)} AS mean_index,
                sum(volume::DOUBLE) OVER today AS cum_volume,
                sum(close * volume) OVER today AS cum_value
            FROM steps
            {SYMBOL_WINDOW}, today AS (PARTITION BY symbol, event_date ORDER BY event_time)
        ), moments AS (
            SELECT *,
                sma_12 - sma_26 AS macd_line,
                avg(sma_12 - sma_26) OVER {_window_frame(9)} AS macd_signal,
                list_stddev_samp(recent) AS stddev_20,
                list_var_pop(range(len(recent))) AS index_variance,
                list_avg([(x - close) * (i - (len(recent) + 1) / 2) FOR x, i IN recent])
                    AS covariance
            FROM frames {SYMBOL_WINDOW}
        ), readings AS (
            SELECT *,
                cum_value / nullif(cum_volume, 0) AS vwap,
                (close - sma_200) / sma_200 * 100 AS dist_ma200_pct,
                if(avg_loss = 0, 50, 100 * avg_gain / (avg_gain + avg_loss)) AS rsi,
                macd_line - macd_signal AS macd_hist,
                sma_20 + 2 * stddev_20 AS upper_band,
                sma_20 - 2 * stddev_20 AS lower_band,
                4 * stddev_20 / sma_20 AS bandwidth,
                (close - sma_20) / nullif(stddev_20, 0) AS z_score,
                close - 2 * atr AS stop_long,
                close + 2 * atr AS stop_short,
                volume / nullif(avg_volume_20, 0) AS relative_volume,
                covariance / nullif(index_variance, 0) AS slope,
                sma_20 - slope * mean_index AS intercept,
                intercept + slope * (row_index + 1) AS projection,
                covariance / nullif(sqrt(index_variance * list_var_pop(recent)), 0) AS correlation,
                correlation * correlation AS r_squared
            FROM moments
        )
        SELECT * EXCLUDE (recent),
            CASE
                WHEN 0.05 - bandwidth > 1e-9 THEN 'ALTA'
                WHEN rsi - 70 > 1e-9 AND z_score - 2 > 1e-9 THEN 'SOBRECOMPRA EXTREMA'
                WHEN 30 - rsi > 1e-9 AND -2 - z_score > 1e-9 THEN 'SOBREVENDA EXTREMA'
                WHEN slope IS NULL THEN 'NEUTRO'
                WHEN least(macd_hist, slope) > 1e-9 * close THEN 'COMPRA (Tendência)'
                WHEN greatest(macd_hist, slope) < -1e-9 * close THEN 'VENDA (Tendência)'
                ELSE 'NEUTRO'
            END AS decision_signal,
            if(r_squared - 0.6 > 1e-9, if(slope > 0, 'Alta Forte', 'Baixa Forte'), 'Consolidação')
                AS regime
        FROM readings
    )"""


WITH_SERIES = f"WITH series AS {series_sql('quote_history')}"
WITH_INDICATORS = f"WITH indicators AS {indicators_sql('quote_history')}"


def _per_quote_sql(columns: str) -> str:
    return f"{WITH_INDICATORS} SELECT symbol, event_time, {columns} FROM indicators"


MOVING_AVERAGES = _per_quote_sql(
    "close, sma_12, sma_20, sma_26, sma_200, dist_ma200_pct"
)
DAILY_VWAP = _per_quote_sql("event_date, cum_volume, cum_value, vwap")
RSI = _per_quote_sql("gain, loss, avg_gain, avg_loss, rsi")
MACD = _per_quote_sql("macd_line, macd_signal, macd_hist")
BOLLINGER_BANDS = _per_quote_sql("sma_20, stddev_20, upper_band, lower_band, bandwidth")
PRICE_Z_SCORE = _per_quote_sql("close, z_score")
ATR_STOPS = _per_quote_sql("true_range, atr, stop_long, stop_short")
TREND_REGRESSION = _per_quote_sql(
    "row_index, covariance, index_variance, slope, intercept, projection, correlation, r_squared"
)
LOG_RETURNS = _per_quote_sql("close, prev_close, log_return")
RELATIVE_VOLUME = _per_quote_sql("volume, avg_volume_20, relative_volume")
DECISION_SIGNAL = _per_quote_sql("decision_signal")
TREND_REGIME = _per_quote_sql("regime")
MARKET_SUMMARY = _per_quote_sql(f"{SUMMARY} AS llm_summary")

TIME_WINDOW_AVERAGES = f"""
    {WITH_SERIES}
    SELECT symbol, event_time,
        avg(close) OVER (t RANGE 3599 PRECEDING) AS mean_1h,
        avg(close) OVER (t RANGE 86399 PRECEDING) AS mean_24h,
        avg(close) OVER (t RANGE (200 * 86400 - 1) PRECEDING) AS mean_200d,
        count(*) OVER (t RANGE 86399 PRECEDING) AS quotes_24h,
        max(close) OVER (t RANGE 86399 PRECEDING) AS high_24h,
        min(close) OVER (t RANGE 86399 PRECEDING) AS low_24h
    FROM series WINDOW t AS (PARTITION BY symbol ORDER BY epoch(event_time)::BIGINT)
"""

PRICE_VOLUME_CORRELATION = f"""
    {WITH_SERIES}, logs AS (
        SELECT *, ln(CASE WHEN volume > 0 THEN volume END) AS log_volume FROM series
    ), changes AS (
        SELECT symbol, event_time, log_volume - lag(log_volume) OVER w AS y,
            CASE WHEN y IS NOT NULL THEN log_return END AS x
        FROM logs {SYMBOL_WINDOW}
    ), frames AS (
        SELECT *, list(x) OVER {_window_frame(20)} AS xs, list(y) OVER {_window_frame(20)} AS ys,
            covar_pop(x, y) OVER {_window_frame(20)} AS covariance
        FROM changes {SYMBOL_WINDOW}
    )
    SELECT symbol, event_time,
        list_stddev_samp(xs) AS price_volatility, list_stddev_samp(ys) AS volume_volatility,
        covariance, covariance / nullif(sqrt(list_var_pop(xs) * list_var_pop(ys)), 0) AS correlation
    FROM frames
"""
