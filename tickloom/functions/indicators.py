"""Indicator formulas applied to precomputed window function results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.numbers import greatest_strict


def gain_loss(close: Column, prev_close: Column) -> tuple[Column, Column]:
    """Return the gain and loss since the previous quote; both are 0 on a series' first quote."""
    zero = F.lit(0.0)
    return F.greatest(close - prev_close, zero), F.greatest(prev_close - close, zero)


def relative_strength_index(avg_gain: Column, avg_loss: Column) -> Column:
    """Compute the RSI; a neutral 50 with no losses, so a gains-only window is never overbought."""
    return F.when(avg_loss > 0, 100 - 100 / (1 + avg_gain / avg_loss)).otherwise(50.0)


def true_range(high: Column, low: Column, prev_close: Column) -> Column:
    """Return the daily range extended to include the previous close; null if any input is null."""
    return greatest_strict(
        high - low, F.abs(high - prev_close), F.abs(low - prev_close)
    )


def band_bounds(
    centre: Column, spread: Column, multiplier: float
) -> tuple[Column, Column]:
    """Return the lower and upper band or stop levels, ``multiplier * spread`` from ``centre``."""
    return centre - multiplier * spread, centre + multiplier * spread


def distance_pct(value: Column, base: Column) -> Column:
    """Return the signed percentage difference of ``value`` relative to ``base``."""
    return F.try_divide(value - base, base) * 100


def log_return(close: Column, prev_close: Column) -> Column:
    """Return the natural logarithm of the price ratio."""
    return F.ln(F.try_divide(close, prev_close))


def position_variance(row_count: Column) -> Column:
    """Return the population variance of ``row_count`` consecutive row indices."""
    return (row_count * row_count - 1) / 12


def trend_value(
    mean: Column, slope: Column, row_count: Column, horizon: Column | int
) -> Column:
    """Evaluate the regression line over ``row_count`` prices, ``horizon`` rows past the last."""
    return mean + slope * ((row_count - 1) / 2 + horizon)
