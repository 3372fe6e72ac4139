"""Gold layer: indicators, risk levels, model features, a signal and a summary for every quote."""

from __future__ import annotations

from datetime import date, timedelta
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.numbers import round_metric
from tickloom.indicators.rolling import indicators_by_date_range, quote_indicators
from tickloom.operators.shards import SHARD_COLUMN
from tickloom.plans.derived import derive_days, refresh_derived
from tickloom.plans.silver import SILVER
from tickloom.settings import DEFAULT_SETTINGS, IndicatorSettings
from tickloom.sources.tables import TableLayout, Table, read_table

GOLD = TableLayout(
    "Per quote: VWAP, RSI, MACD, bands, trend line, stop levels, model features, "
    "a decision signal and a text summary.",
    cluster_by=("symbol", "event_time"),
    hour_from="event_time",
    compression="zstd",
)

# (output column, source indicator, decimal places) for each published metric.
METRICS = (
    ("price_close", "close", 2),
    ("price_vwap", "vwap", 2),
    ("dist_ma200_pct", "dist_long_pct", 2),
    ("alpha_rsi", "rsi", 1),
    ("alpha_macd", "macd_line", 4),
    ("alpha_macd_signal", "macd_signal", 4),
    ("alpha_macd_hist", "macd_hist", 4),
    ("alpha_trend_slope", "slope", 4),
    ("alpha_trend_strength", "r_squared", 4),
    ("risk_atr", "atr", 2),
    ("risk_z_score", "z_score", 2),
    ("risk_volatility_compression", "bandwidth", 4),
    ("risk_stop_loss_long", "stop_long", 2),
    ("risk_stop_loss_short", "stop_short", 2),
    ("ml_log_return", "log_return", 5),
    ("ml_relative_volume", "relative_volume", 2),
    ("ml_proj_linear_t1", "projection", 2),
)
GOLD_COLUMNS = (
    "event_time",
    "symbol",
    *(name for name, _, _ in METRICS),
    "decision_signal",
    "llm_summary",
)


def gold_features(
    silver: DataFrame,
    settings: IndicatorSettings = DEFAULT_SETTINGS,
    per_hour: DataFrame | None = None,
) -> DataFrame:
    """Compute gold rows, including ``event_date``, from quotes unique by symbol and time."""
    return quote_indicators(silver, settings, per_hour).select(
        *published(), "event_date"
    )


def gold_by_days(
    silver: DataFrame,
    settings: IndicatorSettings = DEFAULT_SETTINGS,
    per_hour: DataFrame | None = None,
) -> DataFrame:
    """Compute ``gold_features`` plus ``SHARD_COLUMN``, so the same tasks can write the rows.

    A gold row is about five times the size of its source quote, so only the quotes are shuffled.
    """
    return indicators_by_date_range(silver, settings, per_hour).select(
        *published(), "event_date", SHARD_COLUMN
    )


def rebuild_gold(
    spark: SparkSession,
    source: str,
    target: str,
    settings: IndicatorSettings = DEFAULT_SETTINGS,
) -> int:
    """Overwrite the ``target`` table with features computed from the silver table ``source``."""
    return Table(spark, target, GOLD).replace(
        gold_by_days(read_table(spark, source), settings)
    )


def backfill_gold(
    spark: SparkSession,
    source: str,
    target: str,
    first_day: date,
    last_day: date,
    settings: IndicatorSettings = DEFAULT_SETTINGS,
) -> int:
    """Overwrite an inclusive date range with the rows a full rebuild would produce."""
    days = [
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    derive_fn = partial(gold_features, settings=settings)
    features = derive_days(
        read_table(spark, source), days, derive_fn, settings.lookback
    )
    return Table(spark, target, GOLD).replace_days(features, days)


def refresh_gold(
    changes: DataFrame,
    source: str,
    target: str,
    settings: IndicatorSettings = DEFAULT_SETTINGS,
) -> None:
    """Recompute the symbols and days in ``target`` affected by changed rows in ``source``."""
    spark = changes.sparkSession
    silver = Table(spark, source, SILVER)
    gold = Table(spark, target, GOLD)
    derive_fn = partial(gold_features, settings=settings)
    derive_new_days_fn = partial(gold_by_days, settings=settings)
    lookback = settings.lookback
    refresh_derived(
        gold,
        silver,
        changes,
        derive_fn,
        lookback,
        derive_new_days_fn,
        row_per_quote=True,
    )


@cache
def published() -> tuple[Column, ...]:
    """Return the expressions that project indicator rows to ``GOLD_COLUMNS``."""
    return (
        F.col("event_time"),
        F.col("symbol"),
        *(
            round_metric(F.col(source), decimals).alias(name)
            for name, source, decimals in METRICS
        ),
        F.col("decision_signal"),
        F.col("llm_summary"),
    )
