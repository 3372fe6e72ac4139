"""Signal and indicator change events, and the latest state of each symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import seconds_between
from tickloom.functions.labels import OVERBOUGHT, OVERSOLD, is_compressed, price_sign
from tickloom.functions.numbers import is_finite
from tickloom.indicators.rolling import (
    indicator_segments,
    quote_indicators,
    with_indicators,
)
from tickloom.operators.dedup import top_n_per_key
from tickloom.operators.joins import join_lookup
from tickloom.operators.reach import get_scope_for_changes
from tickloom.operators.runs import runs
from tickloom.operators.series import (
    as_one_segment,
    to_dated_quotes,
    drop_context_rows,
    price_series,
    segment_window,
    split_series,
)
from tickloom.plans.silver import with_storage_columns, is_changed, resolve_upserts
from tickloom.scratch import materialize
from tickloom.settings import DEFAULT_SETTINGS, IndicatorSettings


def with_previous_signal(segments: DataFrame) -> DataFrame:
    """Add ``previous_signal`` to the output of ``indicator_segments`` and drop the context rows."""
    previous_signal = F.lag("decision_signal").over(segment_window())
    return drop_context_rows(segments.withColumn("previous_signal", previous_signal))


def build_latest_signal_board(
    quotes: DataFrame, settings: IndicatorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each symbol's latest quote with its indicators.

    ``age_seconds`` is relative to the latest quote across all symbols.
    """
    series = price_series(quotes)
    recent = top_n_per_key(
        series, ["symbol"], [F.desc("event_time")], settings.lookback + 1
    )
    max_event_time = series.agg(F.max("event_time")).scalar()
    return (
        with_indicators(as_one_segment(recent), settings)
        .filter(F.col("place") == 1)
        .select(
            "symbol",
            "event_time",
            seconds_between("event_time", max_event_time).alias("age_seconds"),
            "close",
            "rsi",
            "macd_hist",
            "z_score",
            F.col("dist_long_pct").alias("dist_ma200_pct"),
            "stop_long",
            "stop_short",
            "regime",
            "decision_signal",
        )
    )


def find_signal_episodes(
    quotes: DataFrame, settings: IndicatorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each consecutive run of a signal, its first and last close, and the next signal."""
    episodes = runs(
        quote_indicators(quotes, settings), "decision_signal", ["close"], ["close"]
    )
    return episodes.select(
        "symbol",
        "start_time",
        "end_time",
        "decision_signal",
        "quotes",
        "start_close",
        "end_close",
        F.col("following.decision_signal").alias("next_signal"),
    )


def count_signal_transitions(
    quotes: DataFrame, settings: IndicatorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count transitions between each pair of signals on consecutive quotes of the same symbol."""
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_signal"))
    return (
        with_previous_signal(indicator_segments(quotes, settings))
        .filter(F.col("previous_signal").isNotNull())
        .groupBy(
            F.col("previous_signal").alias("from_signal"),
            F.col("decision_signal").alias("to_signal"),
        )
        .agg(F.count("*").alias("transitions"))
        .withColumn("share", F.col("transitions") / total_outgoing)
    )


def detect_signal_alerts(
    quotes: DataFrame,
    settings: IndicatorSettings = DEFAULT_SETTINGS,
    per_hour: DataFrame | None = None,
) -> DataFrame:
    """Return quotes where a symbol becomes overbought or oversold, with their ``event_date``."""
    signal = F.col("decision_signal")
    return (
        with_previous_signal(indicator_segments(quotes, settings, per_hour=per_hour))
        .filter(
            signal.isin(OVERBOUGHT, OVERSOLD) & (signal != F.col("previous_signal"))
        )
        .select(
            "symbol",
            "event_time",
            "decision_signal",
            "previous_signal",
            "close",
            "rsi",
            "z_score",
            "event_date",
        )
    )


def detect_macd_crossovers(
    quotes: DataFrame, settings: IndicatorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return quotes where the MACD line crosses its signal line. Touching it does not count."""
    quotes_with_side = (
        quote_indicators(quotes, settings)
        .withColumn("side", price_sign(F.col("macd_hist"), F.col("close")))
        .filter(F.col("side") != 0)
    )
    return (
        runs(quotes_with_side, "side", first=["close", "macd_line"])
        .filter(F.col("previous").isNotNull())
        .select(
            "symbol",
            F.col("start_time").alias("event_time"),
            F.when(F.col("side") > 0, "bullish")
            .otherwise("bearish")
            .alias("direction"),
            F.col("start_close").alias("close"),
            F.col("start_macd_line").alias("macd_line"),
        )
    )


def detect_squeeze_breakouts(
    quotes: DataFrame,
    min_rows: int = 20,
    settings: IndicatorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the breakout quote and direction for each squeeze of at least ``min_rows`` rows."""
    indicators = quote_indicators(quotes, settings).withColumn(
        "compressed", is_compressed(F.col("bandwidth"), settings)
    )
    close = F.col("following.start_close")
    is_above_mean = price_sign(close - F.col("following.start_sma_band"), close) > 0
    return (
        runs(
            indicators, "compressed", first=["close", "sma_band"], lowest=["bandwidth"]
        )
        .filter(F.col("compressed") & (F.col("quotes") >= min_rows) & close.isNotNull())
        .select(
            "symbol",
            F.col("following.start_time").alias("event_time"),
            close.alias("close"),
            F.col("start_time").alias("squeeze_start"),
            F.col("quotes").alias("squeeze_rows"),
            "min_bandwidth",
            F.when(is_above_mean, "up").otherwise("down").alias("direction"),
        )
    )


def detect_golden_death_crosses(quotes: DataFrame) -> DataFrame:
    """Return quotes where the vendor's 50-day moving average crosses its 200-day average."""
    short_ma = F.col("avg_50d")
    long_ma = F.col("avg_200d")
    labelled = (
        to_dated_quotes(quotes)
        .filter(is_finite(short_ma) & is_finite(long_ma) & (short_ma != long_ma))
        .withColumn(
            "cross_type", F.when(short_ma > long_ma, "golden").otherwise("death")
        )
    )
    is_crossover = F.col("cross_type") != F.lag("cross_type").over(segment_window())
    return (
        drop_context_rows(
            split_series(labelled, lookback=1).withColumn("crossed", is_crossover)
        )
        .filter("crossed")
        .select("symbol", "event_time", "cross_type", "close", "avg_50d", "avg_200d")
    )


def find_signal_revisions(
    quotes: DataFrame,
    updates: DataFrame,
    settings: IndicatorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the published signals that upserting the valid quotes in ``updates`` would change.

    Old and new signals are computed only for days whose signal lookback covers an applied update.
    """
    stored = with_storage_columns(quotes)
    updates = with_storage_columns(updates)
    keys = ["symbol", "event_time"]
    num_updates = updates.count()
    matched = join_lookup(
        stored, updates.select(*keys).distinct(), keys, "semi", at_most=num_updates
    )
    changes = materialize(
        resolve_upserts(matched, updates).filter(is_changed()), "changes"
    )
    unchanged = join_lookup(
        stored, changes.select(*keys), keys, "anti", at_most=num_updates
    )
    merged = unchanged.unionByName(changes.drop("outcome"))
    scope = get_scope_for_changes(merged, changes, settings.signal_lookback)

    def compute_signals(
        df: DataFrame, prefix: str, per_hour: DataFrame | None = None
    ) -> DataFrame:
        return scope.stale(
            quote_indicators(scope.inputs(df), settings, per_hour)
        ).select(
            *keys,
            F.col("decision_signal").alias(f"{prefix}_signal"),
            F.col("close").alias(f"{prefix}_close"),
        )

    price_changed = F.col("old_close") != F.col("new_close")
    return (
        compute_signals(stored, "old")
        .join(compute_signals(merged, "new", scope.per_hour()), keys)
        .filter(F.col("old_signal") != F.col("new_signal"))
        .select(*keys, "old_signal", "new_signal", "old_close", "new_close")
        .withColumn(
            "cause", F.when(price_changed, "own_price").otherwise("earlier_quote")
        )
    )
