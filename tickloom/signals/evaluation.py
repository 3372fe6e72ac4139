"""Evaluate signals, price projections and moving average lengths against subsequent prices."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.indicators import distance_pct, log_return
from tickloom.functions.labels import BUY, SELL, price_sign
from tickloom.functions.rolling import before, dense_rolling_mean, expanding_window
from tickloom.indicators.rolling import indicator_segments, quote_indicators
from tickloom.operators.series import (
    drop_context_rows,
    price_series,
    segment_window,
    split_series,
)
from tickloom.settings import DEFAULT_SETTINGS, IndicatorSettings


def signal_side() -> Column:
    """Return 1 for a buy signal, -1 for a sell signal and null otherwise."""
    return F.when(F.col("decision_signal") == BUY, 1).when(
        F.col("decision_signal") == SELL, -1
    )


def summarise_forward_returns(
    quotes: DataFrame,
    horizons: Sequence[int] = (1, 5, 20),
    settings: IndicatorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Summarise forward log returns per signal and horizon, with horizons measured in quotes."""
    forward_closes = F.array(
        *(
            F.struct(
                F.lit(horizon).alias("horizon"),
                F.lead("close", horizon).over(segment_window()).alias("later_close"),
            )
            for horizon in horizons
        )
    )
    segments = indicator_segments(quotes, settings, lookahead=max(horizons))
    forward_return = log_return(F.col("later_close"), F.col("close"))
    return (
        drop_context_rows(segments.withColumn("later", forward_closes))
        .select("decision_signal", "close", F.inline("later"))
        .filter(F.col("later_close").isNotNull())
        .groupBy("decision_signal", "horizon")
        .agg(
            F.count("*").alias("quotes"),
            F.avg(forward_return).alias("mean_return"),
            F.stddev_samp(forward_return).alias("stddev_return"),
            F.avg((F.col("later_close") > F.col("close")).cast("int")).alias(
                "up_share"
            ),
        )
    )


def backtest_signals(
    quotes: DataFrame, settings: IndicatorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare daily log returns from going long on buys and short on sells with buy-and-hold.

    Each day is aggregated independently of its opening position, which only affects returns up
    to the first signal. The position is then forward-filled across each symbol's days.
    """
    intraday_window = Window.partitionBy("symbol", "segment", "event_date").orderBy(
        "event_time"
    )
    side = F.col("side")
    position = F.col("held")
    quote_return = F.coalesce("log_return", F.lit(0.0))
    signal_time = F.when(side.isNotNull(), F.col("event_time"))
    daily_summary = (
        quote_indicators(quotes, settings)
        .withColumn("side", signal_side())
        .withColumn(
            "held", F.last(side, ignorenulls=True).over(before(intraday_window))
        )
        .groupBy("symbol", "event_date")
        .agg(
            F.sum(quote_return).alias("hold_return"),
            F.sum(F.when(position.isNull(), quote_return)).alias("opening_return"),
            F.sum(quote_return * F.coalesce(position, F.lit(0))).alias(
                "later_earnings"
            ),
            F.count_if(side != position).alias("later_trades"),
            F.min_by(side, signal_time).alias("first_side"),
            F.max_by(side, signal_time).alias("last_side"),
        )
    )

    daily_window = Window.partitionBy("symbol").orderBy("event_date")
    opening_position = F.col("opening")
    opening_trade = F.when(F.col("first_side") != opening_position, 1).otherwise(0)
    return (
        daily_summary.withColumn(
            "opening", F.last("last_side", ignorenulls=True).over(before(daily_window))
        )
        .fillna(0, ["opening"])
        .select(
            "symbol",
            "event_date",
            (F.col("later_trades") + opening_trade).alias("trades"),
            F.coalesce("last_side", opening_position).alias("end_position"),
            (
                opening_position * F.col("opening_return") + F.col("later_earnings")
            ).alias("strategy_return"),
            "hold_return",
        )
        .withColumn(
            "cum_strategy_return",
            F.sum("strategy_return").over(expanding_window(daily_window)),
        )
    )


def evaluate_projections(
    quotes: DataFrame, settings: IndicatorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute percentage errors of the projection and a no-change baseline per symbol and regime."""
    segments = indicator_segments(quotes, settings, lookahead=1)
    actual = F.col("next_close")
    error = distance_pct(F.col("projection"), actual)
    return (
        drop_context_rows(
            segments.withColumn("next_close", F.lead("close").over(segment_window()))
        )
        .filter(F.col("projection").isNotNull() & actual.isNotNull())
        .groupBy("symbol", "regime")
        .agg(
            F.count("*").alias("forecasts"),
            F.avg(error).alias("bias_pct"),
            F.avg(F.abs(error)).alias("mae_pct"),
            F.sqrt(F.avg(error * error)).alias("rmse_pct"),
            F.avg(F.abs(distance_pct(F.col("close"), actual))).alias("naive_mae_pct"),
        )
    )


def sweep_moving_average_lengths(
    quotes: DataFrame,
    fast_rows: Sequence[int] = (5, 12, 20),
    slow_rows: Sequence[int] = (26, 50, 200),
) -> DataFrame:
    """Backtest each pair of lengths, going long while the fast moving average exceeds the slow one.

    Each moving average is computed once, and all pairs are scored in the same pass.
    """
    window, close = segment_window(), F.col("close")
    lengths = {*fast_rows, *slow_rows}
    pairs = {
        f"{fast}_{slow}": (fast, slow) for fast, slow in product(fast_rows, slow_rows)
    }
    moving_averages = {
        f"mean_{length}": dense_rolling_mean(close, length, window)
        for length in lengths
    }
    position_flags = {
        f"held_{pair}": price_sign(F.col(f"mean_{fast}") - F.col(f"mean_{slow}"), close)
        > 0
        for pair, (fast, slow) in pairs.items()
    }
    lag_lead_columns = {
        f"was_{name}": F.lag(name, 1, False).over(window) for name in position_flags
    }
    lag_lead_columns["next_close"] = F.lead(close).over(window)
    positions = drop_context_rows(
        split_series(price_series(quotes), lookback=max(lengths), lookahead=1)
        .withColumns(moving_averages)
        .withColumns(position_flags)
        .withColumns(lag_lead_columns)
    ).withColumn(
        "next_return", F.coalesce(log_return(F.col("next_close"), close), F.lit(0.0))
    )

    def score_pair(pair: str, fast: int, slow: int) -> Column:
        is_long = F.col(f"held_{pair}")
        return F.struct(
            F.lit(fast).alias("fast_rows"),
            F.lit(slow).alias("slow_rows"),
            F.count_if(is_long).alias("held_rows"),
            F.count_if(is_long & ~F.col(f"was_held_{pair}")).alias("entries"),
            F.sum(F.when(is_long, F.col("next_return")).otherwise(0.0)).alias(
                "total_return"
            ),
        )

    scores = F.array(*(score_pair(pair, *lengths) for pair, lengths in pairs.items()))
    return (
        positions.groupBy("symbol")
        .agg(scores.alias("scores"))
        .select("symbol", F.inline("scores"))
    )
