"""Rolling statistics over row-based window frames.

Frames include the current row and are shorter at the start of a series. Nulls are ignored but
count toward the frame size. Each value depends only on its own frame, so results are bitwise
identical regardless of how the series is split.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# Up to this frame size, summing directly is cheaper than combining partial sums.
_SHORT_FRAME_ROWS = 32


class FrameSums(NamedTuple):
    """Sums over a frame of the delta ``d`` between each value and the current value."""

    distances: Column
    squares: Column
    # Sum of ``d`` weighted by the value's lag in rows.
    by_age: Column


def trailing_window(window: WindowSpec, rows: int) -> WindowSpec:
    """Return a frame over the last ``rows`` rows, including the current row."""
    return window.rowsBetween(1 - rows, Window.currentRow)


def expanding_window(window: WindowSpec) -> WindowSpec:
    """Return a frame over all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Return a frame over all rows preceding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def rolling_mean(x: Column, rows: int, window: WindowSpec) -> Column:
    """Compute the simple moving average."""
    return F.avg(x).over(trailing_window(window, rows))


def frame_size(rows: int, window: WindowSpec) -> Column:
    """Return the number of rows in the frame."""
    return F.least(F.row_number().over(window), F.lit(rows))


def dense_rolling_mean(x: Column, rows: int, window: WindowSpec) -> Column:
    """Compute ``rolling_mean`` of a non-null column in about 2 * sqrt(rows) operations per row.

    Spark re-aggregates a sliding frame for every row. Adding a few lagged partial sums is much
    cheaper and, unlike a difference of running totals, loses no precision after an outlier.
    """
    return mean_from_partial_sums(partial_sums(x, rows, window), rows, window)


def partial_sums(x: Column, rows: int, window: WindowSpec) -> list[Column]:
    """Sum over one stride and over any remainder, as the first step of ``dense_rolling_mean``."""
    stride = _stride(rows)
    return [
        F.sum(x).over(trailing_window(window, size))
        for size in (stride, rows % stride)
        if size
    ]


def mean_from_partial_sums(
    sums: Sequence[Column], rows: int, window: WindowSpec
) -> Column:
    """Combine ``partial_sums`` into a mean; can share a pass with other window functions."""
    stride = _stride(rows)
    lagged_sums = (
        F.lag(sums[0] if lag + stride <= rows else sums[1], lag, 0.0).over(window)
        for lag in range(stride, rows, stride)
    )
    return sum(lagged_sums, sums[0]) / frame_size(rows, window)


def frame_values(x: Column, rows: int, window: WindowSpec) -> Column:
    """Collect the frame's values into an array, newest first."""
    return F.reverse(F.collect_list(x).over(trailing_window(window, rows)))


def lagged_deltas(values: Column, x: Column, rows: int) -> list[Column]:
    """Return each lagged element of ``frame_values`` minus ``x``, or 0 where it is missing."""
    return [F.coalesce(F.get(values, lag) - x, F.lit(0.0)) for lag in range(1, rows)]


def frame_sums(deltas: Sequence[Column]) -> FrameSums:
    """Aggregate ``lagged_deltas`` into the sums needed for a frame's mean, variance and trend.

    These compile to plain arithmetic, which is much cheaper than three sliding aggregates.
    Shifting by a value in the frame keeps them numerically stable, and exactly 0 if it is constant.
    """
    zero = F.lit(0.0)
    return FrameSums(
        sum(deltas, zero),
        sum((d * d for d in deltas), zero),
        sum((d * float(lag) for lag, d in enumerate(deltas, 1)), zero),
    )


def rolling_stddev(x: Column, rows: int, window: WindowSpec) -> Column:
    """Compute the sample standard deviation; null for one value and exactly 0 for equal values."""
    return F.stddev_samp(x).over(trailing_window(window, rows))


def rolling_variance(x: Column, rows: int, window: WindowSpec) -> Column:
    """Compute the population variance."""
    return F.var_pop(x).over(trailing_window(window, rows))


def rolling_covariance(x: Column, y: Column, rows: int, window: WindowSpec) -> Column:
    """Compute the population covariance over rows where both values are non-null."""
    return F.covar_pop(x, y).over(trailing_window(window, rows))


def pearson(covariance: Column, x_variance: Column, y_variance: Column) -> Column:
    """Compute correlation from moments; null for a constant input, where ``corr`` would raise."""
    return F.try_divide(covariance, F.sqrt(x_variance * y_variance))


def rolling_correlation(x: Column, y: Column, rows: int, window: WindowSpec) -> Column:
    """Compute the Pearson correlation over rows where both values are non-null."""
    both_non_null = x.isNotNull() & y.isNotNull()
    return pearson(
        rolling_covariance(x, y, rows, window),
        rolling_variance(F.when(both_non_null, x), rows, window),
        rolling_variance(F.when(both_non_null, y), rows, window),
    )


def _stride(rows: int) -> int:
    """Choose a near-optimal partial sum length, preferring one that divides ``rows`` evenly."""
    if rows <= _SHORT_FRAME_ROWS:
        return rows
    sqrt_rows = math.isqrt(rows)
    return max(
        range(sqrt_rows, 2 * sqrt_rows), key=lambda size: (rows % size == 0, size)
    )
