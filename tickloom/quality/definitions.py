"""DuckDB SQL reference implementations of the audits, used as expected results in tests."""

from tickloom.indicators.definitions import SYMBOL_WINDOW, WITH_SERIES, utc_date_sql
from tickloom.plans.definitions import (
    GOLD,
    GOLD_AFTER_MERGE,
    parse_number_sql,
    typed_quotes_sql,
)
from tickloom.schema import VENDOR_FIELDS, VERSION_RANKING

WITH_TYPED = f"""
    WITH typed AS {typed_quotes_sql("bronze_quotes")},
    timed AS (SELECT * FROM typed WHERE is_valid AND event_time IS NOT NULL)
"""

LAYER_RECONCILIATION = f"""
    {WITH_TYPED}
    SELECT symbol, count(*) AS bronze_rows,
        count(*) FILTER (symbol IS NULL) AS no_symbol,
        count(symbol) FILTER (second IS NULL) AS no_time,
        count(symbol) FILTER (second IS NOT NULL AND NOT is_valid) AS bad_price,
        count(*) FILTER (is_valid) - count(DISTINCT second) FILTER (is_valid) AS duplicates,
        count(DISTINCT second) FILTER (is_valid) AS silver_rows,
        count(DISTINCT second) FILTER (is_valid AND event_time IS NULL) AS bad_time,
        count(DISTINCT event_time) FILTER (is_valid) AS timed_rows
    FROM typed GROUP BY symbol
"""

_CELLS = " UNION ALL ".join(f"""
    SELECT {utc_date_sql("loaded_at")} AS ingest_date, '{field.raw_name}' AS field_name,
        {field.raw_name} AS raw, ({parse_number_sql(field.raw_name, field.type)})::DOUBLE AS number
    FROM bronze_text_quotes
    """ for field in VENDOR_FIELDS[1:])
CAST_FAILURE_PROFILE = f"""
    WITH cells AS (
        SELECT *, raw IS NOT NULL AND number IS NULL AS failing,
            count(*) OVER (PARTITION BY ingest_date, field_name, raw) AS copies
        FROM ({_CELLS})
    )
    SELECT ingest_date, field_name,
        count(*) FILTER (raw IS NULL) AS null_values,
        count(*) FILTER (failing) AS failed,
        count(*) FILTER (NOT isfinite(number)) AS non_finite,
        count(*) FILTER (isfinite(number)) AS converted,
        first(raw ORDER BY copies DESC, raw) FILTER (failing) AS commonest_failure
    FROM cells GROUP BY ALL
"""

DUPLICATE_QUOTE_CONFLICTS = f"""
    {WITH_TYPED}, variants AS (
        SELECT symbol, second, {", ".join(VERSION_RANKING)}, count(*) AS copies
        FROM typed WHERE is_valid GROUP BY ALL
    )
    SELECT symbol, second AS regularmarkettime, sum(copies)::BIGINT AS copies, count(*) AS versions,
        min(close) AS min_price, max(close) AS max_price, max(volume) AS top_volume,
        count(*) FILTER (volume IS NOT DISTINCT FROM highest) > 1 AS volume_tie
    FROM (SELECT *, max(volume) OVER (PARTITION BY symbol, second) AS highest FROM variants)
    GROUP BY symbol, second HAVING count(*) > 1
"""

QUOTE_VERSION_HISTORY = f"""
    {WITH_TYPED}, held AS (
        SELECT DISTINCT symbol, event_time, loaded_at,
            max([(volume IS NOT NULL)::DOUBLE, coalesce(volume, 0), close]) OVER loads AS winner
        FROM timed WINDOW loads AS (PARTITION BY symbol, event_time ORDER BY loaded_at)
    ), changes AS (
        SELECT symbol, event_time, winner, min(loaded_at) AS known_from FROM held GROUP BY ALL
    )
    SELECT symbol, event_time, row_number() OVER loads AS version, winner[3] AS close,
        CASE WHEN winner[1] = 1 THEN winner[2]::BIGINT END AS volume,
        known_from, lead(known_from) OVER loads AS known_until
    FROM changes WINDOW loads AS (PARTITION BY symbol, event_time ORDER BY known_from)
"""

FEED_LATENESS = f"""
    {WITH_TYPED}, arrivals AS (
        SELECT symbol, second, min(loaded_at) AS arrival,
            floor(epoch(arrival))::BIGINT - second AS delay
        FROM timed GROUP BY symbol, second
    )
    SELECT symbol, {utc_date_sql("arrival")} AS ingest_date, count(*) AS quotes,
        count(*) FILTER (delay > 60) AS late_quotes,
        count(*) FILTER (first_later < arrival) AS out_of_order,
        list_sort(list(delay))[(count(*) + 1) // 2] AS median_delay,
        max(delay) AS max_delay
    FROM (
        SELECT *, min(arrival) OVER (PARTITION BY symbol ORDER BY second DESC) AS first_later
        FROM arrivals
    )
    GROUP BY symbol, ingest_date
"""

QUOTE_RANGE_CHECKS = """
    WITH finite AS (
        SELECT symbol, event_time, volume, market_cap,
            if(isfinite(COLUMNS('^(close|high|low|high_52w|low_52w|circulating_supply)$')),
                COLUMNS('^(close|high|low|high_52w|low_52w|circulating_supply)$'), NULL)
        FROM quote_history WHERE event_time IS NOT NULL
    ), checked AS (
        SELECT symbol, event_time, unnest([
            if(high < low, 'high_below_low', NULL),
            if(close > high OR close < low, 'close_outside_day', NULL),
            if(low <= 0, 'low_not_positive', NULL),
            if(volume < 0, 'negative_volume', NULL),
            if(high_52w < low_52w, 'year_range_inverted', NULL),
            if(close * circulating_supply > 0
                AND abs(market_cap - close * circulating_supply)
                    > 0.05 * (close * circulating_supply),
                'market_cap_mismatch', NULL),
            if(high + low + volume IS NULL, 'missing_input', NULL)
        ]) AS check_name
        FROM finite
    )
    SELECT * FROM checked WHERE check_name IS NOT NULL
"""

FEED_GAPS = f"""
    {WITH_SERIES}, steps AS (
        SELECT symbol, lag(event_time) OVER w AS gap_start, event_time AS gap_end,
            (epoch(event_time) - epoch(lag(event_time) OVER w))::BIGINT AS gap_seconds, log_return
        FROM series {SYMBOL_WINDOW} QUALIFY gap_start IS NOT NULL
    ), usual AS (
        SELECT symbol, list_sort(list(gap_seconds))[(count(*) + 1) // 2] AS usual_seconds
        FROM steps GROUP BY symbol
    )
    SELECT symbol, gap_start, gap_end, gap_seconds, usual_seconds, log_return
    FROM steps JOIN usual USING (symbol) WHERE gap_seconds > greatest(60, 2 * usual_seconds)
"""

FROZEN_PRICE_RUNS = f"""
    {WITH_SERIES}, marked AS (
        SELECT *, lead(log_return) OVER w AS next_return,
            row_index - row_number() OVER (PARTITION BY symbol, close ORDER BY event_time) AS run
        FROM series {SYMBOL_WINDOW}
    )
    SELECT symbol, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS quotes,
        close, count(DISTINCT volume) > 1 AS volume_moved,
        last(next_return ORDER BY event_time) AS exit_return
    FROM marked GROUP BY symbol, close, run HAVING count(*) >= 20
"""

SYMBOL_SPELLING_VARIANTS = r"""
    WITH spellings AS (
        SELECT symbol, count(*) AS quotes,
            min(event_time) AS first_time, max(event_time) AS last_time,
            symbol.regexp_replace('[\s\pZ]', '', 'g').regexp_replace('[\p{Pd}−]', '-', 'g') AS plain
        FROM quote_history WHERE event_time IS NOT NULL GROUP BY symbol
    )
    SELECT symbol, first(symbol) OVER ranked AS usual_symbol,
        quotes, first(quotes) OVER ranked AS usual_quotes, first_time, last_time
    FROM spellings WINDOW ranked AS (PARTITION BY upper(plain) ORDER BY quotes DESC, symbol)
    QUALIFY symbol <> usual_symbol
"""

STALE_GOLD_DAYS = f"""
    SELECT {utc_date_sql("coalesce(was.event_time, due.event_time)")} AS event_date,
        count(*) FILTER (was.symbol IS NULL) AS missing_rows,
        count(*) FILTER (due.symbol IS NULL) AS surplus_rows,
        count(*) FILTER (was.symbol = due.symbol) AS changed_rows
    FROM ({GOLD}) AS was FULL JOIN ({GOLD_AFTER_MERGE}) AS due
        ON was.symbol = due.symbol AND was.event_time = due.event_time
    WHERE was IS DISTINCT FROM due GROUP BY ALL
"""
