"""One query per indicator, returning unrounded values for every quote in the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.indicators import confirmation, elapsed, smoothed
from tickloom.indicators.rolling import quote_indicators, with_daily_vwap
from tickloom.operators.series import price_series
from tickloom.sources.datasets import load_quote_history


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple moving averages of the price, and its percentage distance from the longest one."""
    return _select_indicators(
        spark,
        data_dir,
        "close",
        "sma_fast AS sma_12",
        "sma_band AS sma_20",
        "sma_slow AS sma_26",
        "sma_long AS sma_200",
        "dist_long_pct AS dist_ma200_pct",
    )


def daily_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cumulative volume-weighted average price (VWAP), reset every UTC day."""
    vwap_df = with_daily_vwap(price_series(load_quote_history(spark, data_dir)))
    return vwap_df.select(
        "symbol", "event_time", "event_date", "cum_volume", "cum_value", "vwap"
    )


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """The relative strength index from simple moving averages of gains and losses."""
    return _select_indicators(
        spark, data_dir, "gain", "loss", "avg_gain", "avg_loss", "rsi"
    )


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """The MACD line, signal and histogram from simple moving averages."""
    return _select_indicators(spark, data_dir, "macd_line", "macd_signal", "macd_hist")


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Bollinger Bands and their width relative to the moving average."""
    return _select_indicators(
        spark,
        data_dir,
        "sma_band AS sma_20",
        "stddev AS stddev_20",
        "upper_band",
        "lower_band",
        "bandwidth",
    )


def price_z_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The z-score of the price against its rolling mean and standard deviation."""
    return _select_indicators(spark, data_dir, "close", "z_score")


def atr_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The true range, average true range (ATR) and ATR-based stop-loss levels."""
    return _select_indicators(
        spark, data_dir, "true_range", "atr", "stop_long", "stop_short"
    )


def trend_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rolling linear regression of the price, with goodness of fit and a one-step forecast."""
    return _select_indicators(
        spark,
        data_dir,
        "row_index",
        "covariance",
        "index_variance",
        "slope",
        "intercept",
        "projection",
        "correlation",
        "r_squared",
    )


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The previous close and the log return."""
    return _select_indicators(spark, data_dir, "close", "prev_close", "log_return")


def relative_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume relative to its moving average."""
    return _select_indicators(
        spark, data_dir, "volume", "avg_volume AS avg_volume_20", "relative_volume"
    )


def decision_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The signal label: compressed, overbought, oversold, buy, sell or neutral."""
    return _select_indicators(spark, data_dir, "decision_signal")


def trend_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regime label: strong uptrend, strong downtrend or sideways."""
    return _select_indicators(spark, data_dir, "regime")


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-line Portuguese summary of the indicators, for use in LLM prompts."""
    return _select_indicators(spark, data_dir, "llm_summary")


def exponential_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """The MACD from exponential moving averages."""
    column_mapping = {"ema_fast": "ema_12", "ema_slow": "ema_26", "ema_long": "ema_200"}
    return smoothed.exponential_macd(
        load_quote_history(spark, data_dir)
    ).withColumnsRenamed(column_mapping)


def smoothed_rsi_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSI and ATR with recursive smoothing."""
    return smoothed.smoothed_rsi_atr(load_quote_history(spark, data_dir))


def time_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean prices over 1-hour, 24-hour and 200-day windows, comparable across quote frequencies."""
    return elapsed.time_window_averages(load_quote_history(spark, data_dir))


def price_volume_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rolling correlation between log changes in price and volume."""
    return confirmation.price_volume_correlation(load_quote_history(spark, data_dir))


def _select_indicators(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    indicators_df = quote_indicators(load_quote_history(spark, data_dir))
    return indicators_df.selectExpr("symbol", "event_time", *columns)
