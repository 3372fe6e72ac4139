"""Price prediction intervals from quantile regression on recent volatility."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tickloom.functions.indicators import log_return
from tickloom.functions.rolling import rolling_mean
from tickloom.models.examples import (
    Evaluation,
    evaluate,
    filter_split,
    with_target_and_split,
)
from tickloom.operators.series import price_series, segment_window, split_series
from tickloom.scratch import materialize

QUANTILES = {"q10": 0.1, "q50": 0.5, "q90": 0.9}

_VOLATILITY_ROWS = 100
# Search grid for the fraction of a quantile's distance from the median that scales with volatility.
_CANDIDATE_SLOPE_FACTORS = (
    0,
    -0.3,
    -0.1,
    -0.03,
    -0.01,
    0.01,
    0.03,
    0.1,
    0.2,
    0.4,
    0.6,
    0.8,
    1,
    1.25,
    1.5,
    2,
)


def forecast_intervals(
    quotes: DataFrame, folder: str, rows_ahead: int = 20
) -> Evaluation:
    """Forecast the 10th, 50th and 90th percentile of the price ``rows_ahead`` quotes later.

    Each percentile of the forward log return is a linear function of recent volatility, with the
    slope that minimizes pinball loss on the training set. A slope of 0 gives a forecast that
    ignores volatility. The model is saved to ``folder``, which must be a new directory.
    """
    window, close = segment_window(), F.col("close")
    segments = split_series(price_series(quotes), _VOLATILITY_ROWS, rows_ahead)
    # Volatility is the rolling mean of sqrt(|return|), which dampens spikes and extreme periods.
    sqrt_abs_return = F.sqrt(F.abs(log_return(close, F.lag(close).over(window))))
    volatility_df = segments.withColumn("move", sqrt_abs_return).withColumn(
        "volatility",
        F.zeroifnull(rolling_mean(F.col("move"), _VOLATILITY_ROWS, window)),
    )
    columns = ("symbol", "event_time", "split", "close", "future_close")
    examples = materialize(
        with_target_and_split(volatility_df, quotes, rows_ahead).select(
            *columns, "volatility"
        ),
        "examples",
    )

    _fit_quantile_lines(filter_split(examples, "train")).write.parquet(
        f"{folder}/model"
    )
    fitted_lines = quotes.sparkSession.read.parquet(f"{folder}/model").collect()
    # Sort the predictions to correct quantile crossing; this never increases the loss.
    return_quantiles = F.sort_array(
        F.array(*map(_predict_quantile, fitted_lines)).cast("array<double>")
    )
    forecasts = (
        (close * F.exp(F.get(return_quantiles, i))).alias(name)
        for i, name in enumerate(QUANTILES)
    )
    scored = examples.select(*columns, *forecasts)
    is_covered = F.col("future_close").between(F.col("q10"), F.col("q90"))
    return evaluate(
        scored, folder, test_rows=F.count("*"), coverage=F.avg(is_covered.cast("int"))
    )


def _fit_quantile_lines(train_df: DataFrame) -> DataFrame:
    """Grid-search a regression line for each of ``QUANTILES``; return no rows for empty input."""
    target = F.col("change")
    volatility = F.col("volatility")
    slope = F.col("slope")
    returns_df = train_df.withColumn(
        "change", log_return(F.col("future_close"), F.col("close"))
    )
    quantiles = list(QUANTILES.values())
    lower, upper = (
        F.percentile_approx(target, q) for q in (quantiles[0], quantiles[-1])
    )
    spread = F.coalesce(F.nullifzero(upper - lower) / 2, F.avg(F.abs(target)))
    base_slope, max_volatility = returns_df.agg(
        F.try_divide(spread, F.avg(volatility)), F.max(volatility)
    ).first()

    candidates = [
        F.struct(
            F.lit(quantile),
            F.lit(factor * (base_slope or 0.0) * (-1 if quantile < 0.5 else 1)),
        )
        for quantile in quantiles
        for factor in _CANDIDATE_SLOPE_FACTORS
    ]
    residual = target - slope * volatility
    grid_df = returns_df.select(
        "*", F.inline(F.array(*candidates)).alias("quantile", "slope")
    )
    quantile_position = F.array_position(F.lit(quantiles), F.col("quantile")).cast(
        "int"
    )
    intercepts = grid_df.groupBy("quantile", "slope").agg(
        F.element_at(F.percentile_approx(residual, quantiles), quantile_position).alias(
            "intercept"
        )
    )
    error = residual - F.col("intercept")
    pinball_loss = F.sum(error * (F.col("quantile") - (error < 0).cast("int")))
    return (
        grid_df.join(F.broadcast(intercepts), ["quantile", "slope"])
        .groupBy("quantile", "slope", "intercept")
        .agg(pinball_loss.alias("loss"))
        .groupBy("quantile")
        .agg(F.min(F.struct("loss", "slope", "intercept")).alias("best"))
        .select(
            "quantile",
            "best.*",
            F.lit(max_volatility).cast("double").alias("highest_volatility"),
        )
    )


def _predict_quantile(line: Row) -> Column:
    return line.intercept + line.slope * F.least(
        "volatility", F.lit(line.highest_volatility)
    )
