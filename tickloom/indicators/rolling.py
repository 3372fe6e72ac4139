"""Row-based rolling window indicators, shared by all jobs.

Each job selects the columns it needs, and Spark prunes the unused window expressions.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import indicators as formulas
from tickloom.functions.labels import (
    SUMMARY_TEMPLATE,
    decision_signal,
    format_text,
    trend_regime,
)
from tickloom.functions.rolling import (
    dense_rolling_mean,
    lagged_deltas,
    frame_size,
    frame_sums,
    frame_values,
    mean_from_partial_sums,
    pearson,
    rolling_mean,
    partial_sums,
    expanding_window,
)
from tickloom.operators.series import (
    hourly_counts,
    drop_context_rows,
    price_series,
    segment_window,
    split_by_days,
    split_series,
)
from tickloom.operators.shards import SHARD_COLUMN
from tickloom.settings import DEFAULT_SETTINGS, IndicatorSettings


def quote_indicators(
    quotes: DataFrame,
    settings: IndicatorSettings = DEFAULT_SETTINGS,
    per_hour: DataFrame | None = None,
) -> DataFrame:
    """Compute all indicators, unrounded, for each quote with a timestamp and a valid price.

    Pass precomputed counts of those quotes as ``per_hour`` to avoid a scan (see ``hourly_counts``).
    """
    return drop_context_rows(indicator_segments(quotes, settings, per_hour=per_hour))


def indicators_by_date_range(
    quotes: DataFrame,
    settings: IndicatorSettings = DEFAULT_SETTINGS,
    per_hour: DataFrame | None = None,
) -> DataFrame:
    """Compute ``quote_indicators`` in date-range partitions, numbered by ``SHARD_COLUMN``."""
    series = price_series(quotes)
    segments = split_by_days(
        series, settings.lookback + 1, hourly_counts(series, per_hour)
    )
    return drop_context_rows(with_indicators(segments, settings, (SHARD_COLUMN,)))


def indicator_segments(
    quotes: DataFrame,
    settings: IndicatorSettings = DEFAULT_SETTINGS,
    lookahead: int = 0,
    per_hour: DataFrame | None = None,
) -> DataFrame:
    """Compute ``quote_indicators``, keeping the context rows for downstream window functions.

    Indicators are valid on each segment's own rows, the preceding row and the following
    ``lookahead`` rows. ``row_index`` and ``vwap`` are valid only on the segment's own rows.
    """
    series = price_series(quotes)
    counts = hourly_counts(series, per_hour)
    segments = split_series(series, settings.lookback + 1, lookahead, counts=counts)
    return with_indicators(segments, settings)


def with_indicators(
    segments: DataFrame,
    settings: IndicatorSettings = DEFAULT_SETTINGS,
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """Add indicator columns to segmented series with close, high, low and volume.

    To avoid a shuffle, pass any extra ``keys`` that whole segments are already partitioned by.
    """
    for stage in _indicator_stages(settings, keys):
        segments = segments.withColumns(stage)
    return with_daily_vwap(segments, "segment", *keys)


def with_daily_vwap(series: DataFrame, *keys: str) -> DataFrame:
    """Add the daily running totals ``cum_volume`` and ``cum_value``, and their ratio ``vwap``.

    Volume is the vendor's day-level figure and is used as is. To avoid a sort, pass any extra
    ``keys`` that the rows are already partitioned by.
    """
    volume = F.col("volume").cast("double")
    return with_vwap_from_amounts(series, volume, F.col("close") * volume, *keys)


def with_vwap_from_amounts(
    series: DataFrame, volume: Column, value: Column, *keys: str
) -> DataFrame:
    """Add the ``with_daily_vwap`` columns using the given per-row volume and value."""
    daily_window = expanding_window(
        Window.partitionBy("symbol", *keys, "event_date").orderBy("event_time")
    )
    sums = {
        "cum_volume": F.sum(volume).over(daily_window),
        "cum_value": F.sum(value).over(daily_window),
    }
    return series.withColumns(sums).withColumn(
        "vwap", F.try_divide("cum_value", "cum_volume")
    )


@cache
def _indicator_stages(
    settings: IndicatorSettings, keys: tuple[str, ...]
) -> tuple[dict[str, Column], ...]:
    """Build the column expressions in stages, each depending only on earlier stages."""
    c = F.col
    window = segment_window(*keys)
    band_rows = settings.band_rows
    close = c("close")
    prev_close = c("prev_close")
    mean = c("sma_band")
    size = c("band_size")

    sum_cols = {
        f"sum_{n}": x
        for n, x in enumerate(partial_sums(close, settings.long_rows, window))
    }
    price_cols = {
        "prev_close": F.lag(close).over(window),
        "row_index": c("segment") + F.count_if("own").over(expanding_window(window)),
        "band_size": frame_size(band_rows, window).cast("double"),
        "sma_fast": dense_rolling_mean(close, settings.fast_rows, window),
        "sma_slow": dense_rolling_mean(close, settings.slow_rows, window),
        "sma_band": dense_rolling_mean(close, band_rows, window),
        "avg_volume": rolling_mean(c("volume"), band_rows, window),
        "band_closes": frame_values(close, band_rows, window),
        **sum_cols,
    }

    deltas = lagged_deltas(c("band_closes"), close, band_rows)
    lag_cols = {f"back_{lag}": x for lag, x in enumerate(deltas, 1)}

    gain, loss = formulas.gain_loss(close, prev_close)
    change_cols = {
        "gain": gain,
        "loss": loss,
        "true_range": formulas.true_range(c("high"), c("low"), prev_close),
        "log_return": formulas.log_return(close, prev_close),
        "macd_line": c("sma_fast") - c("sma_slow"),
        "relative_volume": F.try_divide("volume", "avg_volume"),
        "index_variance": formulas.position_variance(size),
        **frame_sums([c(name) for name in lag_cols])._asdict(),
    }

    sum_sq_dev = c("squares") - c("distances") * c("distances") / size
    covariance = (c("distances") * (size - 1) / 2 - c("by_age")) / size
    moment_cols = {
        "stddev": F.sqrt(F.try_divide(sum_sq_dev, size - 1)),
        "covariance": covariance,
        "slope": F.try_divide(covariance, "index_variance"),
        "correlation": pearson(covariance, c("index_variance"), sum_sq_dev / size),
    }

    lower_band, upper_band = formulas.band_bounds(
        mean, c("stddev"), settings.band_deviations
    )
    r_squared = c("correlation") * c("correlation")
    level_cols = {
        "lower_band": lower_band,
        "upper_band": upper_band,
        "bandwidth": 2 * settings.band_deviations * c("stddev") / mean,
        "z_score": F.try_divide(0.0 - c("distances") / size, "stddev"),
        "r_squared": r_squared,
        "regime": trend_regime(c("slope"), r_squared, settings),
        "intercept": formulas.trend_value(mean, c("slope"), size, -c("row_index")),
        "projection": formulas.trend_value(mean, c("slope"), size, 1),
    }

    avg_cols = {
        "avg_gain": dense_rolling_mean(c("gain"), settings.rsi_rows, window),
        "avg_loss": dense_rolling_mean(c("loss"), settings.rsi_rows, window),
        "atr": rolling_mean(c("true_range"), settings.atr_rows, window),
        "macd_signal": dense_rolling_mean(c("macd_line"), settings.signal_rows, window),
        "sma_long": mean_from_partial_sums(
            [c(name) for name in sum_cols], settings.long_rows, window
        ),
    }

    stop_long, stop_short = formulas.band_bounds(close, c("atr"), settings.stop_ranges)
    derived_cols = {
        "rsi": formulas.relative_strength_index(c("avg_gain"), c("avg_loss")),
        "macd_hist": c("macd_line") - c("macd_signal"),
        "dist_long_pct": formulas.distance_pct(close, c("sma_long")),
        "stop_long": stop_long,
        "stop_short": stop_short,
    }

    label_cols = {
        "decision_signal": decision_signal(
            close,
            c("bandwidth"),
            c("rsi"),
            c("z_score"),
            c("macd_hist"),
            c("slope"),
            settings,
        ),
        "llm_summary": format_text(SUMMARY_TEMPLATE),
    }
    return (
        price_cols,
        lag_cols,
        change_cols,
        moment_cols,
        level_cols,
        avg_cols,
        derived_cols,
        label_cols,
    )
