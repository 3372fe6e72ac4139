"""Detect when prices hit the suggested stop-loss levels, with no limit on the search horizon."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import TOLERANCE, is_finite
from tickloom.functions.rolling import before, expanding_window
from tickloom.indicators.rolling import with_indicators
from tickloom.operators.joins import join_lookup
from tickloom.operators.scan import (
    find_first_at_or_below,
    to_sorted_arrays,
    to_symbol_table,
)
from tickloom.operators.series import (
    has_split_series,
    drop_context_rows,
    price_series,
    split_series,
)
from tickloom.scratch import truncate_lineage, materialize
from tickloom.settings import DEFAULT_SETTINGS, IndicatorSettings
from tickloom.signals.evaluation import signal_side
from tickloom.signals.events import with_previous_signal

# Prices are multiplied by the side (1 or -1), so long and short stops both act as lower bounds.
_ENTRY_SCHEMA = (
    "symbol string, segment bigint, entry_second bigint, entry_row bigint, side int, "
    "entry_close double, stop_price double, level double, "
    "hit_second bigint, hit_close double, hit_row bigint"
)
_HIT_COLUMNS = ("hit_second", "hit_close", "hit_row")


def find_stop_loss_hits(
    quotes: DataFrame, settings: IndicatorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each new buy or sell signal, find the first later quote that hits its fixed stop."""
    segments = split_series(price_series(quotes), settings.lookback + 1)
    is_entry = ~F.col("decision_signal").eqNullSafe(
        F.col("previous_signal")
    ) & is_finite("atr")
    entries = (
        with_previous_signal(with_indicators(segments, settings))
        .withColumn("side", F.coalesce(F.when(is_entry, signal_side()), F.lit(0)))
        .select(
            "symbol",
            "segment",
            F.unix_seconds("event_time").alias("second"),
            "close",
            "side",
            F.when(F.col("side") > 0, F.col("stop_long"))
            .otherwise(F.col("stop_short"))
            .alias("stop"),
        )
        .groupBy("symbol", "segment")
        .applyInArrow(_find_hits_within_segment, _ENTRY_SCHEMA)
    )
    if has_split_series(segments):
        entries = _with_cross_segment_hits(
            materialize(entries, "entries"), drop_context_rows(segments)
        )
    return entries.select(
        "symbol",
        F.timestamp_seconds("entry_second").alias("entry_time"),
        F.when(F.col("side") > 0, "long").otherwise("short").alias("side"),
        "entry_close",
        "stop_price",
        F.timestamp_seconds("hit_second").alias("hit_time"),
        "hit_close",
        (F.col("hit_row") - F.col("entry_row")).alias("rows_to_hit"),
    )


def _find_hits_within_segment(segment: pa.Table) -> pa.Table:
    rows = to_sorted_arrays(segment)
    close, offset = rows["close"], rows["segment"]
    entry_idx = np.flatnonzero(rows["side"])
    side = rows["side"][entry_idx]
    level = side * rows["stop"][entry_idx] + TOLERANCE * close[entry_idx]
    hit_idx = np.empty_like(entry_idx)
    for sign in (1, -1):
        mask = side == sign
        hit_idx[mask] = find_first_at_or_below(
            sign * close, entry_idx[mask] + 1, level[mask]
        )

    def take_at_hits(values: np.ndarray) -> np.ndarray:
        return np.ma.array(
            values.take(hit_idx, mode="clip"), mask=hit_idx == len(close)
        )

    row_number = offset + np.arange(len(close))
    columns = {
        "segment": offset[entry_idx],
        "entry_second": rows["second"][entry_idx],
        "entry_row": row_number[entry_idx],
        "side": side,
        "entry_close": close[entry_idx],
        "stop_price": rows["stop"][entry_idx],
        "level": level,
        "hit_second": take_at_hits(rows["second"]),
        "hit_close": take_at_hits(close),
        "hit_row": take_at_hits(row_number),
    }
    return to_symbol_table(segment, columns)


def _with_cross_segment_hits(entries: DataFrame, series: DataFrame) -> DataFrame:
    """Search later segments for the hits of entries not stopped out within their own segment.

    The hit is in the first segment whose low reaches the stop, on one of the few quotes that set a
    new running low there. Sorting those quotes and the entries by level makes each entry's hit the
    closest preceding quote.
    """
    window = Window.partitionBy("symbol", "segment", "side").orderBy("event_time")
    running_lows = materialize(
        series.filter(F.col("segment") > 0)
        .withColumn("side", F.explode(F.array(F.lit(1), F.lit(-1))))
        .withColumn("level", F.col("side") * F.col("close"))
        .select(
            "symbol",
            "side",
            F.col("segment").alias("target"),
            "level",
            F.struct(
                F.unix_seconds("event_time").alias("hit_second"),
                F.col("close").alias("hit_close"),
                (F.col("segment") + F.row_number().over(window) - 1).alias("hit_row"),
            ).alias("hit"),
            F.min("level").over(before(window)).alias("low_before"),
        )
        .filter(F.col("low_before").isNull() | (F.col("level") < F.col("low_before")))
        .drop("low_before"),
        "lows",
    )
    segment_lows = truncate_lineage(
        running_lows.groupBy("symbol", "side", "target").agg(
            F.min("level").alias("low")
        )
    )
    lows_lookup = segment_lows.groupBy("symbol", "side").agg(
        F.sort_array(F.collect_list(F.struct("target", "low"))).alias("lows")
    )
    # The broadcast size depends on the total number of array elements, not on the row count.
    num_lows = segment_lows.count()
    hit_segments = F.filter(
        "lows",
        lambda x: (x["target"] > F.col("segment")) & (x["low"] <= F.col("level")),
    )
    unresolved = entries.filter(F.col("hit_row").isNull()).drop(*_HIT_COLUMNS)
    pending = (
        join_lookup(
            unresolved,
            lows_lookup,
            ["symbol", "side"],
            "left",
            F.col("segment"),
            num_lows,
        )
        .withColumn("target", F.get(hit_segments, 0)["target"])
        .drop("lows")
    )

    # Also partition by the entry's segment, to avoid skew when one price crash hits every stop.
    partition_keys = ["symbol", "side", "target", "segment"]
    candidates = (
        pending.select(*partition_keys)
        .distinct()
        .join(running_lows, partition_keys[:-1])
    )
    level_window = expanding_window(
        Window.partitionBy(*partition_keys).orderBy(
            "level", F.asc_nulls_first("entry_row")
        )
    )
    resolved = (
        pending.unionByName(candidates, allowMissingColumns=True)
        .withColumn("hit", F.last("hit", ignorenulls=True).over(level_window))
        .filter(F.col("entry_row").isNotNull())
        .select(*unresolved.columns, "hit.*")
    )
    return entries.filter(F.col("hit_row").isNotNull()).unionByName(resolved)
