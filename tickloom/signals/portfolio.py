"""Cross-sectional and portfolio-level evaluation of features and signals."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.indicators import log_return
from tickloom.functions.numbers import is_finite, round_metric
from tickloom.functions.rolling import pearson
from tickloom.indicators.rolling import quote_indicators
from tickloom.market.correlation import hourly_returns
from tickloom.operators.dedup import get_latest_values
from tickloom.operators.joins import join_lookup
from tickloom.plans.gold import METRICS
from tickloom.scratch import materialize
from tickloom.settings import DEFAULT_SETTINGS, IndicatorSettings
from tickloom.signals.evaluation import backtest_signals

RANKED_FEATURES = (
    "dist_ma200_pct",
    "alpha_rsi",
    "alpha_trend_strength",
    "risk_z_score",
    "risk_volatility_compression",
    "ml_log_return",
    "ml_relative_volume",
)

_BREACH_MARGIN = 1e-9


def compute_cross_sectional_alpha(
    quotes: DataFrame,
    num_quantiles: int = 5,
    settings: IndicatorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Measure how well end-of-day values rank symbols' next-day returns, per day and gold feature.

    Returns the Spearman rank correlation and the mean returns of the bottom and top quantiles.
    Only one row per symbol and day is ranked, regardless of quote frequency.
    """
    metrics = [metric for metric in METRICS if metric[0] in RANKED_FEATURES]
    source_cols = ["close", *(source for _, source, _ in metrics)]
    end_of_day = get_latest_values(
        quote_indicators(quotes, settings), ["symbol", "event_date"], source_cols
    )
    window = Window.partitionBy("symbol").orderBy("event_date")
    has_next_day = F.lead("event_date").over(window) == F.date_add("event_date", 1)
    forward_return = F.when(
        has_next_day, log_return(F.lead("close").over(window), F.col("close"))
    )
    features = (
        round_metric(F.col(source), scale).alias(name)
        for name, source, scale in metrics
    )
    feature_values = (
        end_of_day.select("event_date", forward_return.alias("change"), *features)
        .unpivot(["event_date", "change"], list(RANKED_FEATURES), "feature", "value")
        .filter(is_finite("value") & F.col("change").isNotNull())
    )

    cross_section = Window.partitionBy("event_date", "feature")

    def average_rank(column: str) -> Column:
        rank_window = cross_section.orderBy(column)
        return (F.rank().over(rank_window) + F.count("*").over(rank_window)) / 2

    def mean_quantile_return(rank: Column) -> Column:
        return F.avg(F.when(rank * num_quantiles <= F.col("symbols"), F.col("change")))

    x, y = F.col("x"), F.col("y")
    return (
        feature_values.withColumns(
            {"x": average_rank("value"), "y": average_rank("change")}
        )
        .withColumn("symbols", F.count("*").over(cross_section))
        .filter(F.col("symbols") >= num_quantiles)
        .groupBy("event_date", "feature", "symbols")
        .agg(
            pearson(F.covar_pop(x, y), F.var_pop(x), F.var_pop(y)).alias(
                "rank_correlation"
            ),
            mean_quantile_return(x).alias("bottom_return"),
            mean_quantile_return(F.col("symbols") + 1 - x).alias("top_return"),
        )
    )


def value_at_risk(
    quotes: DataFrame,
    lookback_days: int = 7,
    tail_divisor: int = 20,
    settings: IndicatorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Estimate the value at risk (VaR) of each day's closing portfolio by historical simulation.

    The tail is the worst ``1 / tail_divisor`` of hourly losses in the last ``lookback_days`` days.
    VaR is its minimum and expected shortfall is its mean. The standalone shortfall sums the
    shortfalls of the individual positions, so comparing the two shows the diversification benefit.
    The estimate is backtested against the next day's hourly losses.
    """
    positions = materialize(
        _compute_position_losses(quotes, lookback_days, settings), "position-losses"
    )
    is_historical = F.col("hour") < 24 * (F.unix_date("event_date") + 1)
    loss = F.col("loss")
    portfolio_losses = (
        positions.select("event_date", F.inline("losses"))
        .groupBy("event_date", "hour")
        .agg(F.sum(loss).alias("loss"))
        .groupBy("event_date")
        .agg(
            F.collect_list(F.when(is_historical, loss)).alias("past"),
            F.collect_list(F.when(~is_historical, loss)).alias("tested"),
        )
        .withColumn("scenarios", F.size("past").cast("long"))
        .filter(F.col("scenarios") >= tail_divisor)
    )
    portfolio_losses = materialize(portfolio_losses, "book-losses")
    tail_size = F.ceil(F.col("scenarios") / tail_divisor).cast("int")

    def tail_losses(losses: Column) -> Column:
        return F.slice(F.sort_array(losses, asc=False), 1, tail_size)

    def expected_shortfall(losses: Column) -> Column:
        return (
            F.aggregate(tail_losses(losses), F.lit(0.0), lambda acc, x: acc + x)
            / tail_size
        )

    position_losses = F.filter(
        "losses", lambda x: x["hour"] < 24 * (F.unix_date("event_date") + 1)
    )["loss"]
    pad_size = F.least(
        F.col("scenarios") - F.size(position_losses),
        F.lit(math.ceil(24 * lookback_days / tail_divisor)),
    )
    var_threshold = F.array_min(tail_losses(F.col("past")))
    breaches = F.filter("tested", lambda x: x > var_threshold + _BREACH_MARGIN)
    scenario_counts = portfolio_losses.select("event_date", "scenarios")
    return (
        join_lookup(
            positions, scenario_counts, ["event_date"], spread_by=F.col("symbol")
        )
        .groupBy("event_date")
        .agg(
            F.count_if(F.col("end_position") > 0).alias("long_symbols"),
            F.count_if(F.col("end_position") < 0).alias("short_symbols"),
            F.sum(
                expected_shortfall(
                    F.concat(
                        position_losses,
                        F.array_repeat(F.lit(0.0), pad_size.cast("int")),
                    )
                )
            ),
        )
        .toDF("event_date", "long_symbols", "short_symbols", "standalone_shortfall")
        .join(portfolio_losses, "event_date")
        .select(
            "event_date",
            "long_symbols",
            "short_symbols",
            "scenarios",
            var_threshold.alias("value_at_risk"),
            expected_shortfall(F.col("past")).alias("shortfall"),
            "standalone_shortfall",
            F.size("tested").cast("long").alias("tested_hours"),
            F.size(breaches).cast("long").alias("breaches"),
        )
    )


def _compute_position_losses(
    quotes: DataFrame, lookback_days: int, settings: IndicatorSettings
) -> DataFrame:
    """Return each day's open positions with hourly ``losses`` for the lookback and the next day."""
    return_date = F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int"))
    windowed_returns = (
        hourly_returns(quotes)
        .select(
            "symbol", F.inline(F.arrays_zip("hours", "returns")).alias("hour", "change")
        )
        .withColumn(
            "event_date",
            F.explode(F.sequence(return_date - 1, return_date + (lookback_days - 1))),
        )
        .groupBy("symbol", "event_date")
        .agg(F.collect_list(F.struct("hour", "change")).alias("returns"))
    )

    def to_loss(hourly_return: Column) -> Column:
        loss = -F.col("end_position") * hourly_return["change"]
        return F.struct(hourly_return["hour"].alias("hour"), loss.alias("loss"))

    losses = F.transform(F.coalesce("returns", F.array()), to_loss)
    return (
        backtest_signals(quotes, settings)
        .filter("end_position != 0")
        .join(windowed_returns, ["symbol", "event_date"], "left")
        .select("symbol", "event_date", "end_position", losses.alias("losses"))
    )
