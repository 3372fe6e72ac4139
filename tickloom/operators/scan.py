"""Parallel prefix scan for recurrences, in which every row depends on all earlier rows.

Window functions cannot express these, so they run on NumPy arrays, one segment at a time. When a
series is split, each segment is first summarised as a transition from its initial state to its
final state. Applying a symbol's few summaries in order gives each segment its exact initial state.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Mapping
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.series import has_split_series, drop_context_rows

Arrays = Mapping[str, np.ndarray]

_SEGMENT_KEYS = ("symbol", "segment")


class Recurrence(Protocol):
    """A stateful computation over one series. The state before the first row is ``None``."""

    inputs: tuple[str, ...]
    outputs: str

    def run(self, state: Any, rows: Arrays, last: bool) -> Arrays:
        """Compute a segment's output; ``last`` is true for the final segment of the series."""

    def summarize(self, rows: Arrays) -> Any:
        """Return the segment summary that ``advance`` needs, independent of the initial state."""

    def advance(self, state: Any, summary: Any) -> Any:
        """Apply a segment's ``summary`` to ``state`` and return the resulting state."""


def scan_series(
    segments_df: DataFrame,
    recurrence: Recurrence,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Run a recurrence over split series and return its ``outputs`` with the ``symbol``.

    ``prepare`` adds the recurrence's ``inputs``. The recurrence receives them in time order, along
    with the epoch ``second``, and with nulls converted to NaN.
    """
    schema = f"symbol string, {recurrence.outputs}"

    def group_by_segment(rows: DataFrame, *extra_columns: str):
        epoch_second = F.unix_seconds("event_time").alias("second")
        columns = (*_SEGMENT_KEYS, *extra_columns, epoch_second, *recurrence.inputs)
        return drop_context_rows(prepare(rows)).select(*columns).groupBy(*_SEGMENT_KEYS)

    def run_unsplit_series(rows: pa.Table) -> pa.Table:
        return to_symbol_table(rows, recurrence.run(None, to_sorted_arrays(rows), True))

    if not has_split_series(segments_df):
        return group_by_segment(segments_df).applyInArrow(run_unsplit_series, schema)

    def summarize_segment(rows: pa.Table) -> pa.Table:
        summary = pickle.dumps(recurrence.summarize(to_sorted_arrays(rows)))
        next_segment = rows["segment"][0].as_py() + len(rows)
        return to_symbol_table(rows, {"segment": [next_segment], "summary": [summary]})

    def compute_initial_states(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by("segment")
        state, states = None, []
        for summary in summaries["summary"].to_pylist():
            state = recurrence.advance(state, pickle.loads(summary))
            states.append(pickle.dumps(state))
        return summaries.select(_SEGMENT_KEYS).append_column("state", pa.array(states))

    def run_segment(rows: pa.Table, initial_state: pa.Table) -> pa.Table:
        state = (
            pickle.loads(initial_state["state"][0].as_py())
            if len(initial_state)
            else None
        )
        is_last = not rows["continued"][0].as_py()
        return to_symbol_table(
            rows, recurrence.run(state, to_sorted_arrays(rows), is_last)
        )

    initial_states_df = (
        group_by_segment(segments_df.where("continued"))
        .applyInArrow(
            summarize_segment, "symbol string, segment bigint, summary binary"
        )
        .groupBy("symbol")
        .applyInArrow(
            compute_initial_states, "symbol string, segment bigint, state binary"
        )
    )
    return (
        group_by_segment(segments_df, "continued")
        .cogroup(initial_states_df.groupBy(*_SEGMENT_KEYS))
        .applyInArrow(run_segment, schema)
    )


def to_sorted_arrays(rows: pa.Table) -> Arrays:
    """Convert a segment's columns, except ``symbol``, to arrays sorted by ``second``."""
    sort_indices = np.argsort(rows["second"].to_numpy(), kind="stable")
    return {
        name: rows[name].to_numpy()[sort_indices]
        for name in rows.column_names
        if name != "symbol"
    }


def to_symbol_table(rows: pa.Table, columns: Arrays) -> pa.Table:
    """Build an Arrow table from ``columns`` and the symbol of ``rows``, converting NaN to null."""
    arrays = {
        name: pa.array(values, from_pandas=True) for name, values in columns.items()
    }
    row_count = len(next(iter(arrays.values())))
    return pa.table({"symbol": pa.repeat(rows["symbol"][0], row_count), **arrays})


def find_first_at_or_below(
    values: np.ndarray, start_indices: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """For each start index, find the first index at or after it whose value is at most its threshold.

    Returns ``len(values)`` where there is no match. The searches are vectorized over a sparse
    table of range minima, skipping ranges of halving length whose minimum exceeds the threshold.
    """
    minima, span = [np.append(values, -np.inf)], 1
    while 2 * span <= len(values):
        minima.append(
            np.minimum(minima[-1], np.append(minima[-1][span:], np.full(span, -np.inf)))
        )
        span *= 2
    indices = start_indices.copy()
    for level in reversed(range(len(minima))):
        indices += (minima[level][indices] > thresholds) * 2**level
    return indices
