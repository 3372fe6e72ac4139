"""Standard, recursively smoothed versions of the gold layer's simple-moving-average indicators."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import TOLERANCE
from tickloom.indicators.rolling import with_indicators
from tickloom.operators.scan import Arrays, scan_series
from tickloom.operators.series import price_series, split_series
from tickloom.settings import DEFAULT_SETTINGS, IndicatorSettings


def exponential_macd(
    quotes: DataFrame, settings: IndicatorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute price EMAs over the full history of each series, and the MACD derived from them."""
    periods = (
        settings.fast_rows,
        settings.slow_rows,
        settings.long_rows,
        settings.signal_rows,
    )
    recurrence = ExponentialAverages(*(2 / (period + 1) for period in periods))
    macd_line = F.col("ema_fast") - F.col("ema_slow")
    return scan_series(split_series(price_series(quotes)), recurrence).select(
        "symbol",
        F.timestamp_seconds("second").alias("event_time"),
        "ema_fast",
        "ema_slow",
        "ema_long",
        macd_line.alias("macd_line"),
        "macd_signal",
        (macd_line - F.col("macd_signal")).alias("macd_hist"),
    )


def smoothed_rsi_atr(
    quotes: DataFrame, settings: IndicatorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute Wilder-smoothed RSI and ATR. As in the gold layer, RSI is 50 until the first loss."""

    def with_price_changes(segments: DataFrame) -> DataFrame:
        has_prev_close = F.col("prev_close").isNotNull()
        change_cols = {
            name: F.when(has_prev_close, F.col(name)) for name in ("gain", "loss")
        }
        return with_indicators(segments, settings).withColumns(change_cols)

    recurrence = WilderAverages(1 / settings.rsi_rows, 1 / settings.atr_rows)
    averages = scan_series(
        split_series(price_series(quotes), lookback=1), recurrence, with_price_changes
    )
    avg_abs_change = F.col("avg_gain") + F.col("avg_loss")
    is_rsi_defined = F.col("has_fallen") & (
        avg_abs_change >= F.col("close") * TOLERANCE
    )
    return averages.select(
        "symbol",
        F.timestamp_seconds("second").alias("event_time"),
        "avg_gain",
        "avg_loss",
        F.when(is_rsi_defined, 100 * F.col("avg_gain") / avg_abs_change)
        .otherwise(50.0)
        .alias("rsi"),
        "atr",
    )


@dataclass(frozen=True)
class ExponentialAverages:
    """EMA recurrence whose state holds the fast, slow, long and signal averages.

    The recurrence is linear, so a segment's state update is a matrix power plus an offset.
    """

    fast: float
    slow: float
    long: float
    signal: float

    inputs = ("close",)
    outputs = "second bigint, ema_fast double, ema_slow double, ema_long double, macd_signal double"

    def run(self, state: np.ndarray | None, rows: Arrays, last: bool) -> Arrays:
        close = rows["close"]
        fast, slow, long, signal = self._averages(self._start(state, close[0]), close)
        return {
            "second": rows["second"],
            "ema_fast": fast,
            "ema_slow": slow,
            "ema_long": long,
            "macd_signal": signal,
        }

    def summarize(self, rows: Arrays) -> tuple:
        close = rows["close"]
        return close[0], len(close), self._averages(np.zeros(4), close)[:, -1]

    def advance(self, state: np.ndarray | None, summary: tuple) -> np.ndarray:
        first_close, length, offset = summary
        decay = np.diag(1 - np.array([self.fast, self.slow, self.long, self.signal]))
        decay[3, :2] = self.signal * decay[0, 0], -self.signal * decay[1, 1]
        return (
            np.linalg.matrix_power(decay, length) @ self._start(state, first_close)
            + offset
        )

    def _start(self, state: np.ndarray | None, close: float) -> np.ndarray:
        return np.array([close, close, close, 0.0]) if state is None else state

    def _averages(self, state: np.ndarray, close: np.ndarray) -> np.ndarray:
        fast, slow, long = (
            exponential_smoothing(close, alpha, initial)
            for alpha, initial in zip((self.fast, self.slow, self.long), state)
        )
        return np.array(
            [
                fast,
                slow,
                long,
                exponential_smoothing(fast - slow, self.signal, state[3]),
            ]
        )


@dataclass(frozen=True)
class WilderAverages:
    """Wilder's smoothing recurrence for gain, loss and true range.

    The state holds the three averages (NaN before their first input) and whether a loss occurred.
    """

    move_weight: float
    range_weight: float

    inputs = ("close", "gain", "loss", "true_range")
    outputs = (
        "second bigint, close double, avg_gain double, avg_loss double, atr double, "
        "has_fallen boolean"
    )
    _START = ((np.nan,) * 3, False)

    def run(self, state: tuple | None, rows: Arrays, last: bool) -> Arrays:
        averages, has_fallen = state or self._START
        gain, loss, atr = (
            exponential_smoothing(rows[name], alpha, initial)
            for (name, alpha), initial in zip(self._weights().items(), averages)
        )
        return {
            "second": rows["second"],
            "close": rows["close"],
            "avg_gain": gain,
            "avg_loss": loss,
            "atr": atr,
            "has_fallen": np.logical_or.accumulate(rows["loss"] > 0) | has_fallen,
        }

    def summarize(self, rows: Arrays) -> tuple:
        transitions = []
        for name, alpha in self._weights().items():
            finite = rows[name][np.isfinite(rows[name])]
            first = finite[0] if len(finite) else np.nan
            offset = exponential_smoothing(rows[name], alpha, 0.0)[-1]
            transitions.append((first, (1 - alpha) ** len(finite), offset))
        return np.array(transitions).T, bool((rows["loss"] > 0).any())

    def advance(self, state: tuple | None, summary: tuple) -> tuple:
        averages, has_fallen = state or self._START
        (first, decay, offset), has_loss = summary
        return (
            np.where(np.isnan(averages), first, averages) * decay + offset,
            has_fallen or has_loss,
        )

    def _weights(self) -> dict[str, float]:
        return {
            "gain": self.move_weight,
            "loss": self.move_weight,
            "true_range": self.range_weight,
        }


def exponential_smoothing(
    values: np.ndarray, alpha: float, initial: float
) -> np.ndarray:
    """Compute an EMA with smoothing factor ``alpha``, skipping non-finite values.

    The average is seeded with ``initial``, or with the first finite value if ``initial`` is NaN.
    """
    series = pd.Series(
        np.append(initial, np.where(np.isfinite(values), values, np.nan))
    )
    return series.ewm(alpha=alpha, adjust=False, ignore_na=True).mean().to_numpy()[1:]
