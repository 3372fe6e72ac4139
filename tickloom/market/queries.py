"""Query entry points that run the market analyses on the stored quote history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.market import correlation, daily, leader, resampling, risk
from tickloom.sources.datasets import load_quote_history


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute, hourly and daily OHLC bars."""
    return resampling.build_price_bars(load_quote_history(spark, data_dir))


def hourly_filled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's price forward-filled onto a shared hourly grid."""
    return resampling.forward_fill_prices(load_quote_history(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a symbol's volume reached twice its 10-day average."""
    return daily.find_volume_spikes(load_quote_history(spark, data_dir))


def yearly_range_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each daily close within its 52-week range."""
    return daily.yearly_range_position(load_quote_history(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers."""
    return daily.rank_top_movers(load_quote_history(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market breadth statistics, one row per day."""
    return daily.market_breadth(load_quote_history(spark, data_dir))


def symbol_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's total return, volatility, expected shortfall and maximum drawdown."""
    return risk.compute_risk_profile(load_quote_history(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of each symbol's log returns."""
    return risk.estimate_return_quantiles(load_quote_history(spark, data_dir))


def approx_indicator_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate market-wide indicator percentiles per day."""
    return risk.estimate_indicator_quantiles(load_quote_history(spark, data_dir))


def beta_to_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's beta and correlation to the most quoted symbol."""
    return leader.compute_beta_to_leader(load_quote_history(spark, data_dir))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's five most correlated peers."""
    return correlation.find_correlated_peers(load_quote_history(spark, data_dir))


def correlated_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of correlated symbols, which indicate concentration risk."""
    return correlation.find_correlated_groups(load_quote_history(spark, data_dir))
