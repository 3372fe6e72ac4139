"""Per-symbol risk metrics and approximate quantiles of returns and indicators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.indicators import log_return
from tickloom.functions.rolling import before, expanding_window
from tickloom.indicators.rolling import quote_indicators
from tickloom.operators.ranks import summarise_lower_tail
from tickloom.operators.series import segment_window
from tickloom.settings import DEFAULT_SETTINGS, IndicatorSettings

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def compute_risk_profile(quotes: DataFrame, tail_denominator: int = 20) -> DataFrame:
    """Compute each symbol's total return, volatility, expected shortfall and maximum drawdown.

    A segment's maximum drawdown either starts from a peak inside it, or runs from the highest
    earlier price to the segment's low, so it can be derived from per-segment aggregates alone.
    """
    indicators_df = quote_indicators(quotes)
    close = F.col("close")
    epoch_seconds = F.unix_seconds("event_time")
    # Negate the timestamp so that max() breaks ties in favour of the earliest high.
    peak_key = F.struct("close", (-epoch_seconds).alias("earliness"))
    segment_stats = (
        indicators_df.withColumn(
            "peak", F.max(peak_key).over(expanding_window(segment_window()))
        )
        .groupBy("symbol", "segment")
        .agg(
            F.count("*").alias("quotes"),
            F.min_by(close, "event_time").alias("first_close"),
            F.max_by(close, "event_time").alias("last_close"),
            F.count("log_return").alias("returns"),
            F.avg("log_return").alias("mean"),
            F.var_pop("log_return").alias("variance"),
            F.max(peak_key).alias("high"),
            F.min(F.struct("close", epoch_seconds.alias("second"))).alias("low"),
            F.max(_drawdown(F.col("peak"), close, epoch_seconds)).alias("deepest"),
        )
    )

    symbol_window = Window.partitionBy("symbol")
    return_count = F.col("returns")
    earlier_high = F.col("earlier_high")
    cross_segment_drawdown = _drawdown(
        earlier_high, F.col("low.close"), F.col("low.second")
    )
    max_drawdown = F.max(
        F.greatest("deepest", F.when(earlier_high.isNotNull(), cross_segment_drawdown))
    )
    mean_diff = F.col("mean") - F.col("overall_mean")
    sum_of_squares = F.sum(return_count * (F.col("variance") + mean_diff * mean_diff))
    profiles = (
        segment_stats.withColumns(
            {
                "earlier_high": F.max("high").over(
                    before(symbol_window.orderBy("segment"))
                ),
                "overall_mean": F.try_divide(
                    F.sum(return_count * F.col("mean")).over(symbol_window),
                    F.sum(return_count).over(symbol_window),
                ),
            }
        )
        .groupBy("symbol")
        .agg(
            F.sum("quotes").alias("quotes"),
            log_return(
                F.max_by("last_close", "segment"), F.min_by("first_close", "segment")
            ).alias("total_return"),
            F.sqrt(F.try_divide(sum_of_squares, F.sum(return_count) - 1)).alias(
                "volatility"
            ),
            max_drawdown.alias("deepest"),
        )
    )

    def to_drawdown_time(negated_seconds_col: str) -> Column:
        return F.when(
            F.col("deepest.depth") > 0, F.timestamp_seconds(-F.col(negated_seconds_col))
        )

    tail_stats = summarise_lower_tail(
        indicators_df, ["symbol"], "log_return", tail_denominator
    )
    return profiles.join(tail_stats, "symbol", "left").select(
        "symbol",
        "quotes",
        "total_return",
        "volatility",
        F.col("mean").alias("shortfall"),
        F.col("deepest.depth").alias("max_drawdown"),
        to_drawdown_time("deepest.peak").alias("peak_time"),
        to_drawdown_time("deepest.trough").alias("trough_time"),
    )


def estimate_return_quantiles(
    quotes: DataFrame, percentiles: Sequence[int] = (1, 5, 50, 95, 99)
) -> DataFrame:
    """Estimate percentiles of each symbol's log returns; the lower ones give its value at risk."""
    return (
        quote_indicators(quotes)
        .filter(F.col("log_return").isNotNull())
        .groupBy("symbol")
        .agg(
            F.count("*").alias("return_count"),
            _approx_percentiles("log_return", percentiles).alias("estimates"),
        )
        .select("symbol", "return_count", *_percentile_columns(percentiles))
    )


def estimate_indicator_quantiles(
    quotes: DataFrame,
    indicators: Sequence[str] = ("rsi", "z_score", "bandwidth", "relative_volume"),
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    settings: IndicatorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Estimate daily market-wide indicator percentiles for comparison with the thresholds."""
    indicator_stats = (
        F.struct(
            F.lit(name).alias("indicator"),
            F.count(name).alias("value_count"),
            _approx_percentiles(name, percentiles).alias("estimates"),
        )
        for name in indicators
    )
    return (
        quote_indicators(quotes, settings)
        .groupBy("event_date")
        .agg(F.array(*indicator_stats).alias("spreads"))
        .select("event_date", F.inline("spreads"))
        .filter(F.col("value_count") > 0)
        .select(
            "event_date", "indicator", "value_count", *_percentile_columns(percentiles)
        )
    )


def _drawdown(peak: Column, close: Column, epoch_seconds: Column) -> Column:
    """Build a struct whose max is the largest drawdown, then the earliest trough and peak."""
    return F.struct(
        (1 - close / peak["close"]).alias("depth"),
        (-epoch_seconds).alias("trough"),
        peak["earliness"].alias("peak"),
    )


def _approx_percentiles(column: str, percentiles: Sequence[int]) -> Column:
    return F.percentile_approx(
        column, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )


def _percentile_columns(percentiles: Sequence[int]) -> list[Column]:
    return [
        F.col("estimates")[i].alias(f"p{percentile:02d}")
        for i, percentile in enumerate(percentiles)
    ]
