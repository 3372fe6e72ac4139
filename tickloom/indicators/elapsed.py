"""Moving statistics over elapsed time, at a constant cost per quote.

A range frame is aggregated anew for every row, which is quadratic for a symbol quoted every
second. Instead, time is cut into blocks as long as the window. A window is then the start of the
current block plus the end of the block before it, and both are running aggregates: each quote is
copied to the moment at which it leaves the window, and the copies still ahead are that end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from tickloom.functions.rolling import expanding_window
from tickloom.operators.series import price_series


def time_window_averages(quotes: DataFrame, long_days: int = 200) -> DataFrame:
    """Mean prices over the last hour, day and ``long_days``, and the day's count and extremes.

    A window ends with the current quote and leaves out quotes exactly as old as its length.
    """
    if long_days < 2:
        raise ValueError("the long window must span at least two days")
    long = long_days * SECONDS_PER_DAY
    series = price_series(quotes).select(
        "symbol", F.unix_seconds("event_time").alias("t"), "close"
    )
    horizon = series.agg(F.max("t") + SECONDS_PER_DAY).scalar()

    copies = (
        series.withColumn(
            "age",
            F.explode(
                F.array(*map(F.lit, (0, SECONDS_PER_HOUR, SECONDS_PER_DAY, long)))
            ),
        )
        .withColumns(
            {"t": F.col("t") + F.col("age"), "quotes": F.lit(1).cast("bigint")}
        )
        .filter(F.col("t") < horizon)
        .withColumn("day", F.floor(F.col("t") / SECONDS_PER_DAY))
    )
    # Descending order is written as ascending negative time, so that hours and days share a sort.
    timeline = copies.unionByName(_whole_days(series, long_days)).withColumns(
        {
            "hour": F.floor(F.col("t") / SECONDS_PER_HOUR),
            "hour_back": -F.floor(F.col("t") / SECONDS_PER_HOUR),
            "t_back": -F.col("t"),
        }
    )

    per_day = Window.partitionBy("symbol", "day")
    day_ahead = expanding_window(per_day.orderBy("hour_back", "t_back", "age"))
    hour_ahead = expanding_window(
        Window.partitionBy("symbol", "day", "hour_back").orderBy("t_back", "age")
    )
    day_so_far = expanding_window(per_day.orderBy("hour", "t"))
    hour_so_far = expanding_window(
        Window.partitionBy("symbol", "day", "hour").orderBy("t")
    )

    def leaving(age: int, name: str = "close") -> Column:
        return F.when(F.col("age") == age, F.col(name))

    def total(age: int, name: str, window) -> Column:
        return F.coalesce(F.sum(leaving(age, name)).over(window), F.lit(0))

    ends = {
        "sum_day": total(SECONDS_PER_DAY, "close", day_ahead),
        "count_day": total(SECONDS_PER_DAY, "quotes", day_ahead),
        "high_day": F.max(leaving(SECONDS_PER_DAY)).over(day_ahead),
        "low_day": F.min(leaving(SECONDS_PER_DAY)).over(day_ahead),
        "sum_long": total(long, "close", day_ahead),
        "count_long": total(long, "quotes", day_ahead),
    }
    hour_ends = {
        "sum_hour": total(SECONDS_PER_HOUR, "close", hour_ahead),
        "count_hour": total(SECONDS_PER_HOUR, "quotes", hour_ahead),
    }

    def count(length: str, window) -> Column:
        return F.col(f"count_{length}") + F.count("*").over(window)

    def mean(length: str, window) -> Column:
        return (F.col(f"sum_{length}") + F.sum("close").over(window)) / count(
            length, window
        )

    return (
        timeline.withColumns(ends)
        .withColumns(hour_ends)
        .filter(F.col("age") == 0)
        .select(
            "symbol",
            F.timestamp_seconds("t").alias("event_time"),
            mean("hour", hour_so_far).alias("mean_1h"),
            mean("day", day_so_far).alias("mean_24h"),
            mean("long", day_so_far).alias(f"mean_{long_days}d"),
            count("day", day_so_far).alias("quotes_24h"),
            F.greatest("high_day", F.max("close").over(day_so_far)).alias("high_24h"),
            F.least("low_day", F.min("close").over(day_so_far)).alias("low_24h"),
        )
    )


def _whole_days(series: DataFrame, long_days: int) -> DataFrame:
    """The days that lie in the long window all day long, as one copy that leaves at midnight."""
    earlier = (
        Window.partitionBy("symbol").orderBy("day").rangeBetween(1 - long_days, -1)
    )
    return (
        series.groupBy("symbol", F.floor(F.col("t") / SECONDS_PER_DAY).alias("day"))
        .agg(F.sum("close").alias("close"), F.count("*").alias("quotes"))
        .select(
            "symbol",
            "day",
            ((F.col("day") + 1) * SECONDS_PER_DAY).alias("t"),
            F.sum("close").over(earlier).alias("close"),
            F.lit(long_days * SECONDS_PER_DAY).alias("age"),
            F.sum("quotes").over(earlier).alias("quotes"),
        )
    )
