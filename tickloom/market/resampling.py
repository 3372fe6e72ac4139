"""Resampling of irregular quotes to fixed time intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR, period_start
from tickloom.operators.series import (
    drop_context_rows,
    price_series,
    segment_window,
    split_series,
)


def bars(quotes: DataFrame, interval_seconds: int) -> DataFrame:
    """Aggregate quotes into epoch-aligned OHLC bars, omitting intervals with no quotes."""
    aggregations = [
        F.min_by("close", "event_time").alias("bar_open"),
        F.max("close").alias("bar_high"),
        F.min("close").alias("bar_low"),
        F.max_by("close", "event_time").alias("bar_close"),
        F.count("*").alias("quotes"),
    ]
    if "volume" in quotes.columns:
        aggregations.append(_latest_volume("volume", "event_time"))
    return quotes.groupBy(
        "symbol", period_start("event_time", interval_seconds).alias("bar_start")
    ).agg(*aggregations)


def build_price_bars(
    quotes: DataFrame,
    intervals: Sequence[int] = (300, SECONDS_PER_HOUR, SECONDS_PER_DAY),
) -> DataFrame:
    """Build OHLC bars for each interval (in seconds), rolling up longer bars from the shortest."""
    base_interval, *rollup_intervals = sorted(intervals)
    if any(interval % base_interval for interval in rollup_intervals):
        raise ValueError("every bar length must be a multiple of the shortest")
    base_bars = bars(price_series(quotes), base_interval)
    columns = ["symbol", "bar_seconds", *base_bars.columns[1:]]
    rollup_start = period_start("time", F.col("bar_seconds"))
    rollup_bars = (
        base_bars.withColumnRenamed("bar_start", "time")
        .withColumn(
            "bar_seconds", F.explode(F.lit(rollup_intervals).cast("array<int>"))
        )
        .groupBy("symbol", "bar_seconds", rollup_start.alias("bar_start"))
        .agg(
            F.min_by("bar_open", "time").alias("bar_open"),
            F.max("bar_high").alias("bar_high"),
            F.min("bar_low").alias("bar_low"),
            F.max_by("bar_close", "time").alias("bar_close"),
            F.sum("quotes").alias("quotes"),
            _latest_volume("last_volume", "time"),
        )
    )
    return (
        base_bars.withColumn("bar_seconds", F.lit(base_interval))
        .select(columns)
        .unionByName(rollup_bars)
    )


def forward_fill_prices(
    quotes: DataFrame, step: int = SECONDS_PER_HOUR, max_age: int = SECONDS_PER_DAY
) -> DataFrame:
    """Forward-fill each symbol's price every ``step`` seconds between its first and last quote.

    A quote is carried forward until the next one, for at most ``max_age`` seconds.
    """
    epoch_seconds = F.unix_seconds("event_time")
    next_epoch_seconds = F.unix_seconds(F.lead("event_time").over(segment_window()))
    valid_until = F.least(
        F.coalesce(next_epoch_seconds - 1, epoch_seconds), epoch_seconds + max_age
    )
    grid_bounds = {
        "first_tick": F.ceil(epoch_seconds / step),
        "last_tick": F.floor(valid_until / step),
    }
    return (
        drop_context_rows(
            split_series(price_series(quotes), lookahead=1).withColumns(grid_bounds)
        )
        .filter(F.col("first_tick") <= F.col("last_tick"))
        .withColumn("tick", F.explode(F.sequence("first_tick", "last_tick")))
        .select(
            "symbol",
            F.timestamp_seconds(F.col("tick") * step).alias("grid_time"),
            F.col("event_time").alias("quote_time"),
            "close",
            (F.col("tick") * step - epoch_seconds).alias("age_seconds"),
        )
    )


def _latest_volume(volume_col: str, time_col: str) -> Column:
    """Return the latest non-null volume. Volume is a day-level figure, so it is not summed."""
    return F.max_by(
        volume_col, F.when(F.col(volume_col).isNotNull(), F.col(time_col))
    ).alias("last_volume")
