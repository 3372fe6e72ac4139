"""DuckDB SQL reference implementations of the layers, used as expected results in tests."""

from tickloom.indicators.definitions import (
    SUMMARY,
    indicators_sql,
    round_sql,
    series_sql,
    utc_date_sql,
)
from tickloom.schema import SILVER_COLUMNS, VALUE_FIELDS, VERSION_RANKING

_COLUMNS = ", ".join(SILVER_COLUMNS)
_VERSION_ORDER_BY = ", ".join(f"{name} DESC NULLS LAST" for name in VERSION_RANKING)
_NUMBER_PATTERNS = {
    "bigint": r"[+-]?[0-9]+",
    "double": r"(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)",
}


def parse_number_sql(text: str, number_type: str) -> str:
    """Return SQL that parses a string as 'bigint' or 'double', yielding null on failure."""
    trimmed = f"trim({text}, ' ')"
    matches = f"regexp_full_match({trimmed}, '{_NUMBER_PATTERNS[number_type]}')"
    return f"CASE WHEN {matches} THEN TRY_CAST({trimmed} AS {number_type}) END"


def typed_quotes_sql(raw_table: str, text: bool = False) -> str:
    """Return SQL that maps every raw row to the typed columns and adds an ``is_valid`` flag."""

    def column_sql(column: str, number_type: str) -> str:
        return parse_number_sql(column, number_type) if text else column

    value_columns = ", ".join(
        f"{column_sql(f.raw_name, f.type)} AS {f.typed_name}" for f in VALUE_FIELDS
    )
    return f"""(
        SELECT symbol, {value_columns}, regularmarkettime, loaded_at,
            {column_sql("regularmarkettime", "bigint")} AS second,
            CASE WHEN second BETWEEN -62135596800 AND 253402300799 THEN to_timestamp(second) END
                AS event_time,
            coalesce(symbol IS NOT NULL AND regularmarkettime IS NOT NULL
                AND close > 0 AND NOT isnan(close), false) AS is_valid
        FROM {raw_table}
    )"""


def silver_sql(raw_table: str, text: bool = False) -> str:
    """Return SQL that selects the top-ranked valid version per symbol and raw time."""
    return f"""(
        SELECT {_COLUMNS} FROM {typed_quotes_sql(raw_table, text)} WHERE is_valid
        QUALIFY row_number()
            OVER (PARTITION BY symbol, regularmarkettime ORDER BY {_VERSION_ORDER_BY}) = 1
    )"""


def gold_sql(silver_table: str) -> str:
    """Return SQL that computes the rounded metrics, signal and summary from typed quotes."""
    return f"""
        SELECT event_time, symbol,
            {round_sql("close", 2)} AS price_close,
            {round_sql("vwap", 2)} AS price_vwap,
            {round_sql("dist_ma200_pct", 2)} AS dist_ma200_pct,
            {round_sql("rsi", 1)} AS alpha_rsi,
            {round_sql("macd_line", 4)} AS alpha_macd,
            {round_sql("macd_signal", 4)} AS alpha_macd_signal,
            {round_sql("macd_hist", 4)} AS alpha_macd_hist,
            {round_sql("slope", 4)} AS alpha_trend_slope,
            {round_sql("r_squared", 4)} AS alpha_trend_strength,
            {round_sql("atr", 2)} AS risk_atr,
            {round_sql("z_score", 2)} AS risk_z_score,
            {round_sql("bandwidth", 4)} AS risk_volatility_compression,
            {round_sql("stop_long", 2)} AS risk_stop_loss_long,
            {round_sql("stop_short", 2)} AS risk_stop_loss_short,
            {round_sql("log_return", 5)} AS ml_log_return,
            {round_sql("relative_volume", 2)} AS ml_relative_volume,
            {round_sql("projection", 2)} AS ml_proj_linear_t1,
            decision_signal,
            {SUMMARY} AS llm_summary
        FROM {indicators_sql(silver_table)}
    """


SILVER_UPSERT = f"""
    SELECT {_COLUMNS},
        CASE WHEN stored THEN 'unchanged' WHEN bool_or(stored) OVER quote THEN 'updated'
            ELSE 'inserted' END AS outcome
    FROM (
        SELECT {_COLUMNS}, true AS stored FROM quote_history
        UNION ALL SELECT {_COLUMNS}, false FROM {typed_quotes_sql("quote_updates")} WHERE is_valid
    )
    WHERE event_time IS NOT NULL
    WINDOW quote AS (PARTITION BY symbol, event_time)
    QUALIFY row_number() OVER (quote ORDER BY {_VERSION_ORDER_BY}, stored DESC) = 1
"""
MERGED_SILVER = f"SELECT {_COLUMNS} FROM ({SILVER_UPSERT})"

TYPED_TEXT_QUOTES = (
    f"SELECT {_COLUMNS} FROM {typed_quotes_sql('bronze_text_quotes', text=True)}"
)
VALID_QUOTES = (
    f"SELECT {_COLUMNS} FROM {typed_quotes_sql('bronze_quotes')} WHERE is_valid"
)
SILVER = f"SELECT * FROM {silver_sql('bronze_quotes')}"
SILVER_FROM_TEXT = f"SELECT * FROM {silver_sql('bronze_text_quotes', text=True)}"
PRICE_SERIES = f"""
    SELECT symbol, event_time, event_date, close, high, low, volume
    FROM {series_sql("quote_history")}
"""

GOLD = gold_sql("quote_history")
GOLD_FROM_BRONZE = gold_sql(silver_sql("bronze_quotes"))
GOLD_AFTER_MERGE = gold_sql(f"({MERGED_SILVER})")
GOLD_BACKFILL = f"""
    SELECT * FROM ({GOLD}) WHERE {utc_date_sql("event_time")} BETWEEN '2025-02-24' AND '2025-02-26'
"""

LATEST_PAYLOADS = """
    SELECT polled_symbol AS symbol, payload FROM quote_payloads
    QUALIFY row_number() OVER (PARTITION BY polled_symbol ORDER BY polled_at DESC, poll_id DESC) = 1
"""
