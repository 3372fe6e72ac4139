"""Test recurrences over a series' full history against row-by-row reference implementations."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_same_rows, run_sql, series_by_symbol
from tickloom.indicators import queries as indicators
from tickloom.indicators.definitions import WITH_INDICATORS
from tickloom.operators.scan import find_first_at_or_below
from tickloom.signals import queries as signals
from tickloom.signals.trailing import TrailingStops


def all_series(data_dir):
    rows = run_sql(f"{WITH_INDICATORS} SELECT * FROM indicators", data_dir)
    return series_by_symbol(rows).values()


def is_finite(value):
    return value is not None and math.isfinite(value)


def reference_ema(values, span):
    average = values[0]
    for value in values:
        average += (value - average) * 2 / (span + 1)
        yield average


def wilder(values):
    average = None
    for value in values:
        if is_finite(value):
            average = value if average is None else (13 * average + value) / 14
        yield average


def trades(rows):
    """Yield (entry index, exit index or None, final stop) from (close, stop or None, is_buy) rows."""
    entry_index = None
    for index, (close, stop, is_buy) in enumerate(rows):
        if entry_index is None:
            entry_index, trailing_stop = (
                (index, stop) if is_buy and is_finite(stop) else (None, None)
            )
        elif close - trailing_stop <= 1e-9 * close:
            yield entry_index, index, trailing_stop
            entry_index = None
        elif is_finite(stop):
            trailing_stop = max(trailing_stop, stop)
    if entry_index is not None:
        yield entry_index, None, trailing_stop


def test_exponential_macd(spark, data_dir):
    expected = []
    for series in all_series(data_dir):
        closes = [row["close"] for row in series]
        fast, slow, long = (list(reference_ema(closes, span)) for span in (12, 26, 200))
        macd = [a - b for a, b in zip(fast, slow)]
        for row, *values, signal in zip(
            series, fast, slow, long, macd, reference_ema(macd, 9)
        ):
            columns = (
                "symbol",
                "event_time",
                "ema_12",
                "ema_26",
                "ema_200",
                "macd_line",
            )
            record = dict(zip(columns, (row["symbol"], row["event_time"], *values)))
            expected.append(
                {**record, "macd_signal": signal, "macd_hist": values[-1] - signal}
            )
    assert_same_rows(
        indicators.exponential_macd(spark, data_dir), expected, 1e-11, 1e-11
    )


def test_smoothed_rsi_and_atr(spark, data_dir):
    expected = []
    for series in all_series(data_dir):
        inputs = (
            [None, *(row[x] for row in series[1:])]
            for x in ("gain", "loss", "true_range")
        )
        for row, gain, loss, atr in zip(series, *map(wilder, inputs)):
            is_rsi_defined = loss and gain + loss >= 1e-9 * row["close"]
            expected.append(
                {
                    "symbol": row["symbol"],
                    "event_time": row["event_time"],
                    "avg_gain": gain,
                    "avg_loss": loss,
                    "rsi": 100 * gain / (gain + loss) if is_rsi_defined else 50.0,
                    "atr": atr,
                }
            )
    assert_same_rows(
        indicators.smoothed_rsi_atr(spark, data_dir), expected, 1e-11, 1e-11
    )


def test_trailing_stop_trades(spark, data_dir):
    expected = []
    for series in all_series(data_dir):
        rows = [
            (x["close"], x["stop_long"], x["decision_signal"][:6] == "COMPRA")
            for x in series
        ]
        for entry_index, exit_index, stop in trades(rows):
            entry_row = series[entry_index]
            exit_row = series[exit_index] if exit_index else {}
            expected.append(
                {
                    "symbol": entry_row["symbol"],
                    "entry_time": entry_row["event_time"],
                    "entry_close": entry_row["close"],
                    "exit_time": exit_row.get("event_time"),
                    "exit_close": exit_row.get("close"),
                    "final_stop": stop,
                    "log_return": exit_index
                    and math.log(exit_row["close"] / entry_row["close"]),
                }
            )
    assert {row["exit_time"] is None for row in expected} == {True, False}
    assert_same_rows(signals.trailing_stop_trades(spark, data_dir), expected)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(5, 15),
            st.none() | st.integers(0, 12),
            st.booleans(),
            st.booleans(),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_trailing_stops_are_independent_of_segment_boundaries(rows):
    columns = {
        "second": np.arange(len(rows)),
        "close": np.array([row[0] for row in rows], dtype=float),
        "stop": np.array([row[1] for row in rows], dtype=float),
        "opens": np.array([row[2] and row[1] is not None for row in rows]),
    }
    boundaries = [
        index for index, row in enumerate(rows) if index and row[3] and index % 3 == 0
    ]
    recurrence = TrailingStops()
    state = None
    actual = []
    for start, end in zip([0, *boundaries], [*boundaries, len(rows)]):
        segment = {name: values[start:end] for name, values in columns.items()}
        result = recurrence.run(state, segment, last=end == len(rows))
        exits = [
            None if np.isnan(second) else second for second in result["exit_second"]
        ]
        actual += zip(result["entry_second"], exits, result["final_stop"])
        state = recurrence.advance(state, recurrence.summarize(segment))
    assert actual == list(trades(row[:3] for row in rows))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9), min_size=1, max_size=70), st.integers(-1, 9))
def test_find_first_at_or_below_matches_linear_search(values, limit):
    starts = np.arange(len(values) + 1)
    actual = find_first_at_or_below(
        np.array(values, dtype=float), starts, np.full(len(starts), limit)
    )
    assert actual.tolist() == [
        next((i for i in range(start, len(values)) if values[i] <= limit), len(values))
        for start in starts
    ]
