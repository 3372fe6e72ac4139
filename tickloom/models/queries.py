"""Query entry points that run the models on the stored history; each run saves to a new folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import anomalies, autoregression, intervals, next_quote, states
from tickloom.scratch import new_scratch_path
from tickloom.sources.datasets import load_quote_history


def next_return_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted next log return for each quote."""
    folder = new_scratch_path(spark, "next-return")
    return next_quote.next_return_regression(
        load_quote_history(spark, data_dir), folder
    ).scored


def direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the price rose after each quote, and the predicted probability of a rise."""
    folder = new_scratch_path(spark, "direction")
    return next_quote.direction_classifier(
        load_quote_history(spark, data_dir), folder
    ).scored


def price_forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction interval and the actual price 20 quotes ahead."""
    folder = new_scratch_path(spark, "intervals")
    return intervals.forecast_intervals(
        load_quote_history(spark, data_dir), folder
    ).scored


def symbol_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an AR(3) model of log returns and a one-step forecast for each symbol."""
    return autoregression.fit_symbol_autoregression(load_quote_history(spark, data_dir))


def market_state_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market state cluster assigned to each quote."""
    return states.cluster_market_states(
        load_quote_history(spark, data_dir), new_scratch_path(spark, "states")
    )


def quote_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return single-quote spikes in price or volume."""
    return anomalies.detect_quote_anomalies(load_quote_history(spark, data_dir))
