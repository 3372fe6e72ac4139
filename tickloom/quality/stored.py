"""Data quality checks on typed quotes, for which silver validates only the price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import seconds_between
from tickloom.functions.indicators import log_return
from tickloom.functions.numbers import finite_or_null
from tickloom.operators.joins import join_lookup
from tickloom.operators.ranks import summarise_lower_tail
from tickloom.operators.runs import runs
from tickloom.operators.series import (
    to_dated_quotes,
    drop_context_rows,
    price_series,
    segment_window,
    split_series,
)
from tickloom.settings import DEFAULT_SETTINGS

# Match Unicode whitespace and Unicode dashes, including the minus sign.
_WHITESPACE_PATTERN = r"[\s\p{Z}]"
_DASH_PATTERN = r"[\p{Pd}\x{2212}]"


def find_range_violations(quotes: DataFrame, cap_tolerance: float = 0.05) -> DataFrame:
    """Return one row per quote and violated rule. Comparisons on null or non-finite values pass."""
    close, high, low, high_52w, low_52w, supply = (
        finite_or_null(F.col(name))
        for name in (
            "close",
            "high",
            "low",
            "high_52w",
            "low_52w",
            "circulating_supply",
        )
    )
    volume = F.col("volume")
    implied_cap = finite_or_null(close * supply)
    cap_error = F.abs(F.col("market_cap") - implied_cap)
    rules = {
        "high_below_low": high < low,
        "close_outside_day": (close > high) | (close < low),
        "low_not_positive": low <= 0,
        "negative_volume": volume < 0,
        "year_range_inverted": high_52w < low_52w,
        "market_cap_mismatch": (implied_cap > 0)
        & (cap_error > cap_tolerance * implied_cap),
        "missing_input": high.isNull() | low.isNull() | volume.isNull(),
    }
    violations = F.array(
        *(F.when(condition, name) for name, condition in rules.items())
    )
    return (
        to_dated_quotes(quotes)
        .select("symbol", "event_time", F.explode(violations).alias("check_name"))
        .dropna(subset=["check_name"])
    )


def find_feed_gaps(
    quotes: DataFrame, min_seconds: int = 60, median_factor: float = 2
) -> DataFrame:
    """Find gaps over both ``min_seconds`` and ``median_factor`` times a symbol's median interval."""
    window = segment_window()
    lag_columns = {
        "gap_start": F.lag("event_time").over(window),
        "before": F.lag("close").over(window),
    }
    intervals = drop_context_rows(
        split_series(price_series(quotes), lookback=1).withColumns(lag_columns)
    ).select(
        "symbol",
        "gap_start",
        F.col("event_time").alias("gap_end"),
        seconds_between("gap_start", "event_time").alias("gap_seconds"),
        log_return(F.col("close"), F.col("before")).alias("log_return"),
    )
    median_intervals = summarise_lower_tail(
        intervals, ["symbol"], "gap_seconds", one_in=2
    ).select("symbol", F.col("highest").alias("usual_seconds"))
    long_intervals = intervals.filter(F.col("gap_seconds") > min_seconds)
    return (
        join_lookup(
            long_intervals, median_intervals, ["symbol"], spread_by=F.col("gap_start")
        )
        .filter(F.col("gap_seconds") > median_factor * F.col("usual_seconds"))
        .select(
            "symbol",
            "gap_start",
            "gap_end",
            "gap_seconds",
            "usual_seconds",
            "log_return",
        )
    )


def find_frozen_prices(
    quotes: DataFrame, min_quotes: int = DEFAULT_SETTINGS.band_rows
) -> DataFrame:
    """Find runs of at least ``min_quotes`` identical prices, which gold treats as low volatility.

    If ``volume_moved`` is false, the feed was probably stale; otherwise the price may be pegged.
    ``exit_return`` is the log return that ended the run, or null if the run is ongoing.
    """
    volume = F.col("volume").cast("double")
    segments = split_series(price_series(quotes)).withColumns(
        {"volume": volume, "negated": -volume}
    )
    volume_moved = F.col("min_volume") < -F.col("min_negated")
    return (
        runs(segments, "close", lowest=["volume", "negated"])
        .filter(F.col("quotes") >= min_quotes)
        .select(
            "symbol",
            "start_time",
            "end_time",
            "quotes",
            "close",
            volume_moved.eqNullSafe(True).alias("volume_moved"),
            log_return(F.col("following.close"), F.col("close")).alias("exit_return"),
        )
    )


def find_spelling_variants(quotes: DataFrame) -> DataFrame:
    """Find symbols that differ from a more frequent one only in case, whitespace or dash type.

    Symbols are matched exactly, so a variant's quotes are missing from ``usual_symbol``'s windows.
    """
    normalised_symbol = F.upper(
        F.regexp_replace(
            F.regexp_replace("symbol", _WHITESPACE_PATTERN, ""), _DASH_PATTERN, "-"
        )
    )
    spellings = (
        to_dated_quotes(quotes)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("quotes"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
        .withColumn("plain", normalised_symbol)
    )
    canonical_symbols = spellings.groupBy("plain").agg(
        F.min(F.struct(-F.col("quotes"), "symbol"))["symbol"].alias("usual_symbol"),
        F.max("quotes").alias("usual_quotes"),
    )
    return (
        spellings.join(canonical_symbols, "plain")
        .filter(F.col("symbol") != F.col("usual_symbol"))
        .select(
            "symbol",
            "usual_symbol",
            "quotes",
            "usual_quotes",
            "first_time",
            "last_time",
        )
    )
