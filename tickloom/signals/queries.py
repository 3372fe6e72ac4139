"""Predefined queries that run the signal analyses on the stored quote history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans.silver import get_timestamped_quotes
from tickloom.signals import (
    evaluation,
    events,
    point_in_time,
    portfolio,
    stops,
    trailing,
)
from tickloom.sources.datasets import load_quote_history, load, load_raw_quotes


def latest_signal_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest price, indicators and signal, and how stale they are."""
    return events.build_latest_signal_board(load_quote_history(spark, data_dir))


def signal_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end and length of each signal episode, and the signal that followed."""
    return events.find_signal_episodes(load_quote_history(spark, data_dir))


def signal_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signal transition table across all symbols."""
    return events.count_signal_transitions(load_quote_history(spark, data_dir))


def macd_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bullish and bearish crossovers of the MACD line and its signal line."""
    return events.detect_macd_crossovers(load_quote_history(spark, data_dir))


def squeeze_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the breakouts from extended periods of low volatility, with their direction."""
    return events.detect_squeeze_breakouts(load_quote_history(spark, data_dir))


def golden_death_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crossovers of the vendor's 50-day and 200-day moving averages."""
    return events.detect_golden_death_crosses(load_quote_history(spark, data_dir))


def signal_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published signals changed by the day's late-arriving quotes and corrections."""
    updates = get_timestamped_quotes(load(spark, data_dir, "quote_updates"))
    return events.find_signal_revisions(load_quote_history(spark, data_dir), updates)


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise forward returns 1, 5 and 20 quotes after each signal type."""
    return evaluation.summarise_forward_returns(load_quote_history(spark, data_dir))


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily backtest results for the buy and sell signals, compared with buy-and-hold."""
    return evaluation.backtest_signals(load_quote_history(spark, data_dir))


def projection_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-step projection error per symbol and regime."""
    return evaluation.evaluate_projections(load_quote_history(spark, data_dir))


def average_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the backtested returns of nine pairs of moving average lengths."""
    return evaluation.sweep_moving_average_lengths(load_quote_history(spark, data_dir))


def stop_loss_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each new buy or sell signal was stopped out."""
    return stops.find_stop_loss_hits(load_quote_history(spark, data_dir))


def trailing_stop_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate trades that enter on a buy signal and exit on a trailing stop."""
    return trailing.simulate_trailing_stop_trades(load_quote_history(spark, data_dir))


def cross_sectional_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well ranking symbols by each gold feature predicts their next-day returns."""
    return portfolio.compute_cross_sectional_alpha(load_quote_history(spark, data_dir))


def portfolio_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily value at risk and breach count for the portfolio of signalled positions."""
    return portfolio.value_at_risk(load_quote_history(spark, data_dir))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's gold row as of arrival, so corrections cannot leak into backtests."""
    return point_in_time.build_point_in_time_gold(load_raw_quotes(spark, data_dir))
