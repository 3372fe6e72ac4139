"""Simulate trades that enter on buy signals and exit on a trailing stop, which only moves up."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.indicators import log_return
from tickloom.functions.labels import BUY
from tickloom.functions.numbers import TOLERANCE, finite_or_null
from tickloom.indicators.rolling import with_indicators
from tickloom.operators.scan import Arrays, find_first_at_or_below, scan_series
from tickloom.operators.series import price_series, split_series
from tickloom.settings import DEFAULT_SETTINGS, IndicatorSettings


def simulate_trailing_stop_trades(
    quotes: DataFrame, settings: IndicatorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Simulate one long trade at a time per symbol, from a buy signal to its trailing stop."""

    def with_stops(segments: DataFrame) -> DataFrame:
        stop = finite_or_null(F.col("stop_long"))
        is_entry = (F.col("decision_signal") == BUY) & stop.isNotNull()
        return with_indicators(segments, settings).withColumns(
            {"stop": stop, "opens": is_entry}
        )

    segments = split_series(price_series(quotes), settings.lookback)
    return scan_series(segments, TrailingStops(), with_stops).select(
        "symbol",
        F.timestamp_seconds("entry_second").alias("entry_time"),
        "entry_close",
        F.timestamp_seconds("exit_second").alias("exit_time"),
        "exit_close",
        "final_stop",
        log_return(F.col("exit_close"), F.col("entry_close")).alias("log_return"),
    )


class TrailingStops:
    """Stateful scan that tracks the open trade as (entry second, entry price, stop), or ``None``.

    A segment's final state depends only on the row where the incoming trade exits, which is a step
    function of the incoming stop. The segment's summary lists those steps.
    """

    inputs = ("close", "stop", "opens")
    outputs = (
        "entry_second double, entry_close double, final_stop double, "
        "exit_second double, exit_close double"
    )

    def run(self, state: tuple | None, rows: Arrays, last: bool) -> Arrays:
        path, trades, row_idx = _PricePath.of(rows), [], 0
        while state or path.next_entry[row_idx] < path.length:
            if state:
                exit_idx = min(
                    np.argmax(np.append(path.level <= state[2], True)), path.end[0]
                )
            else:
                row_idx = path.next_entry[row_idx]
                state = path.trade_from(row_idx, row_idx)
                exit_idx = path.end[row_idx]
            trade = (*state[:2], path.stop[row_idx:exit_idx].max(initial=state[2]))
            if exit_idx == path.length:
                trades += [(*trade, np.nan, np.nan)] if last else []
                break
            trades.append((*trade, path.second[exit_idx], path.close[exit_idx]))
            state, row_idx = None, exit_idx + 1
        names = (
            "entry_second",
            "entry_close",
            "final_stop",
            "exit_second",
            "exit_close",
        )
        return dict(zip(names, np.array(trades, dtype=float).reshape(-1, len(names)).T))

    def summarize(self, rows: Arrays) -> tuple:
        path = _PricePath.of(rows)
        # Map each possible next entry to the entry of the trade left open at the segment's end.
        final_entry = {path.length: None}
        for entry_idx in np.flatnonzero(rows["opens"])[::-1]:
            exit_idx = path.end[entry_idx]
            final_entry[entry_idx] = (
                entry_idx
                if exit_idx == path.length
                else final_entry[path.next_entry[exit_idx + 1]]
            )
        open_trades = {
            entry_idx: (
                None if entry_idx is None else path.trade_from(entry_idx, path.length)
            )
            for entry_idx in set(final_entry.values())
        }

        def get_final_state(flat_from_idx: int) -> tuple | None:
            return open_trades[final_entry[path.next_entry[flat_from_idx]]]

        forced_exit_idx = path.end[0]
        running_lows = np.minimum.accumulate(path.level[:forced_exit_idx])
        steps = []
        for row_idx in np.flatnonzero(np.diff(running_lows, prepend=np.inf) < 0):
            if steps and steps[-1][1] == get_final_state(row_idx + 1):
                steps.pop()
            steps.append((running_lows[row_idx], get_final_state(row_idx + 1)))
        if forced_exit_idx < path.length:
            steps.append((-np.inf, get_final_state(forced_exit_idx + 1)))
        return get_final_state(0), steps, path.stop.max()

    def advance(self, state: tuple | None, summary: tuple) -> tuple | None:
        state_if_flat, steps, highest_stop = summary
        if state is None:
            return state_if_flat
        open_trade = (*state[:2], max(state[2], highest_stop))
        return next(
            (next_state for low, next_state in steps if low <= state[2]), open_trade
        )


class _PricePath(NamedTuple):
    """A segment's prices, with the next entry index and the exit index precomputed for each row."""

    length: int
    second: np.ndarray
    close: np.ndarray
    level: np.ndarray
    stop: np.ndarray
    end: np.ndarray
    next_entry: np.ndarray

    @classmethod
    def of(cls, rows: Arrays) -> _PricePath:
        length, close = len(rows["close"]), rows["close"]
        row_idx = np.arange(length)
        level = close - TOLERANCE * close
        stop = np.where(np.isnan(rows["stop"]), -np.inf, rows["stop"])
        # A trade exits as soon as any stop set since its entry is hit.
        exit_idx = _suffix_min(find_first_at_or_below(level, row_idx + 1, stop))
        next_entry = _suffix_min(
            np.append(np.where(rows["opens"], row_idx, length), length)
        )
        return cls(length, rows["second"], close, level, stop, exit_idx, next_entry)

    def trade_from(self, entry_idx: int, end_idx: int) -> tuple:
        stop = self.stop[entry_idx:end_idx].max(initial=self.stop[entry_idx])
        return self.second[entry_idx], self.close[entry_idx], stop


def _suffix_min(values: np.ndarray) -> np.ndarray:
    return np.minimum.accumulate(values[::-1])[::-1]
