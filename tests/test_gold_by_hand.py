"""Tests against hand-calculated expected values, independent of the SQL definitions."""

import math
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    MIDNIGHT,
    assert_same_rows,
    series_by_symbol,
    make_typed_df,
    make_typed_rows,
)
from tickloom.functions import labels, rolling
from tickloom.functions.numbers import format_fixed_point, round_metric
from tickloom.indicators.rolling import quote_indicators
from tickloom.plans.gold import GOLD_COLUMNS, gold_features
from tickloom.plans.silver import to_silver_quotes, to_typed_quotes
from tickloom.settings import IndicatorSettings

SERIES = {
    "flat": [100] * 30,
    "rise": [100 + i for i in range(1, 251)],
    "fall": [400 - i for i in range(1, 21)],
    "spike": [100] * 17 + [99, 100, 130],
    "spike without loss": [100] * 19 + [130],
    "crash": [100] * 19 + [70],
}


@pytest.fixture(scope="module")
def gold(spark):
    rows = [
        row
        for symbol, closes in SERIES.items()
        for row in make_typed_rows(closes, symbol)
    ]
    rows += make_typed_rows(SERIES["rise"][:5], "no volume", volume=0)
    across_midnight = make_typed_rows(
        [100, 110, 105], "midnight", MIDNIGHT - timedelta(minutes=2)
    )
    for row, low, volume in zip(across_midnight, (99.0, 108.0, 104.0), (10, 30, 20)):
        rows.append({**row, "low": low, "volume": volume})
    return series_by_symbol(gold_features(make_typed_df(spark, rows)))


def test_all_metrics_for_quotes_spanning_midnight(gold):
    summary_template = (
        "Ativo midnight. ${}.00. RSI: {}. MACD Hist: 0.00. Volatilidade (ATR): {}. Z-Score: {}. "
        "Tendência (Slope): {}. O mercado está em {}."
    )
    assert {
        name: [row[name] for row in gold["midnight"]] for name in GOLD_COLUMNS[2:]
    } == {
        "price_close": [100, 110, 105],
        "price_vwap": [100, 107.5, 105],
        "dist_ma200_pct": [0, 4.76, 0],
        "alpha_rsi": [50, 50, 66.7],
        "alpha_macd": [0, 0, 0],
        "alpha_macd_signal": [0, 0, 0],
        "alpha_macd_hist": [0, 0, 0],
        "alpha_trend_slope": [None, 10, 2.5],
        "alpha_trend_strength": [None, 1, 0.25],
        "risk_atr": [None, 11, 8.5],
        "risk_z_score": [None, 0.71, 0],
        "risk_volatility_compression": [None, 0.2694, 0.1905],
        "risk_stop_loss_long": [None, 88, 88],
        "risk_stop_loss_short": [None, 132, 122],
        "ml_log_return": [None, 0.09531, -0.04652],
        "ml_relative_volume": [1, 1.5, 1],
        "ml_proj_linear_t1": [None, 120, 110],
        "decision_signal": ["NEUTRO"] * 3,
        "llm_summary": [
            None,
            summary_template.format(110, 50, "11.00", "0.71", "10.0000", "Alta Forte"),
            summary_template.format(105, 67, "8.50", "0.00", "2.5000", "Consolidação"),
        ],
    }


@pytest.mark.parametrize(
    "symbol, row, signal, values",
    [
        (
            "flat",
            30,
            labels.COMPRESSED,
            {"alpha_rsi": 50, "risk_z_score": None, "llm_summary": None},
        ),
        (
            "rise",
            20,
            labels.BUY,
            {"alpha_rsi": 50, "alpha_macd": 4, "alpha_macd_signal": 2},
        ),
        (
            "rise",
            250,
            labels.NEUTRAL,
            {"dist_ma200_pct": 39.72, "ml_proj_linear_t1": 351},
        ),
        (
            "fall",
            20,
            labels.SELL,
            {"alpha_rsi": 0, "risk_volatility_compression": 0.0608},
        ),
        ("spike", 20, labels.OVERBOUGHT, {"alpha_rsi": 96.9, "risk_z_score": 4.25}),
        ("spike without loss", 20, labels.BUY, {"alpha_rsi": 50, "risk_z_score": 4.25}),
        ("crash", 20, labels.OVERSOLD, {"alpha_rsi": 0, "risk_z_score": -4.25}),
        (
            "no volume",
            5,
            labels.NEUTRAL,
            {"price_vwap": None, "ml_relative_volume": None},
        ),
    ],
)
def test_decision_signals(gold, symbol, row, signal, values):
    actual = gold[symbol][row - 1]
    assert actual["decision_signal"] == signal
    assert {name: actual[name] for name in values} == values


def test_silver_cleans_and_deduplicates_string_input(spark):
    rows = [
        ("A", "60", "10", "9"),
        ("A", "60", "11", "10"),
        ("A", "60", "-1", "99"),
        ("A", "60", "12", "n/a"),
        ("A", "060", "14", "1"),
        ("A", "120", "13", None),
        (None, "180", "10", "1"),
        ("A", None, "10", "1"),
        *(("A", "240", price, "1") for price in ("0", "abc", "NaN")),
        ("A", "soon", "15", "1"),
        ("A", "later", "16", "1"),
        ("B", "60", "20", "5"),
        ("B", "60", "21", "5"),
    ]
    columns = [
        "symbol",
        "regularMarketTime",
        "regularMarketPrice",
        "regularMarketVolume",
    ]
    silver_df = to_silver_quotes(spark.createDataFrame(rows, columns)).orderBy("close")
    assert silver_df.select(
        "symbol", F.unix_seconds("event_time"), "close", "volume"
    ).collect() == [
        ("A", 60, 11, 10),
        ("A", 120, 13, None),
        ("A", 60, 14, 1),
        ("A", None, 15, 1),
        ("A", None, 16, 1),
        ("B", 60, 21, 5),
    ]


def test_casts_bronze_columns_with_mismatched_types(spark):
    rows = [(7, 3, volume, True) for volume in (2.5, -2.5, math.nan, 1e30)]
    columns = ["symbol", "regularmarketprice", "regularmarketvolume", "marketcap"]
    typed_df = to_typed_quotes(spark.createDataFrame(rows, columns))
    assert typed_df.select("symbol", "close", "volume", "market_cap").collect() == [
        ("7", 3.0, volume, None) for volume in (3, -3, None, None)
    ]


def test_rounding_and_fixed_point_formatting(spark):
    cases = [
        (0.125, "0.13", "0.13"),
        (-0.125, "-0.13", "-0.13"),
        (1.005, "1.01", "1.01"),
        (1.00499, "1.0", "1.00"),
        (-0.001, "0.0", "0.00"),
        (1234567.891, "1234567.89", "1234567.89"),
        (1e40, "1e+40", "1" + "0" * 40 + ".00"),
        (-math.inf, "-inf", None),
        (math.nan, "nan", None),
        (None, "None", None),
    ]
    df = spark.createDataFrame([case[:1] for case in cases], "x double")
    results = df.select(
        round_metric(F.col("x"), 2), format_fixed_point(F.col("x"), 2)
    ).collect()
    assert [(repr(rounded), formatted) for rounded, formatted in results] == [
        case[1:] for case in cases
    ]


@pytest.mark.parametrize("rows", [1, 2, 5, 26, 47, 200])
def test_dense_rolling_mean_matches_rolling_mean_after_outlier(spark, rows):
    window = Window.partitionBy("group").orderBy("id")
    x = F.when(F.col("id") == 3, 1e30).otherwise(F.sin("id") + 2)
    series_df = spark.range(450).withColumns({"group": F.lit(0), "x": x})
    actual_df, expected_df = (
        series_df.select("id", mean_fn(F.col("x"), rows, window).alias("mean"))
        for mean_fn in (rolling.dense_rolling_mean, rolling.rolling_mean)
    )
    assert_same_rows(actual_df, expected_df, 1e-13, 0)


def test_rolling_correlation_is_null_for_zero_variance_and_skips_incomplete_pairs(
    spark,
):
    rows = [(0, 1, 5.0), (0, 2, 5.0), (0, 3, None), (0, 4, 8.0)]
    series_df = spark.createDataFrame(rows, "group int, x int, y double")
    window = Window.partitionBy("group").orderBy("x")
    actual = series_df.select(
        rolling.rolling_correlation(F.col("x"), F.col("y"), 3, window)
    ).collect()
    assert [row[0] for row in actual] == [None, None, None, pytest.approx(1)]


def test_window_sizes_and_thresholds_are_configurable(spark):
    settings = IndicatorSettings(
        fast_rows=1, slow_rows=2, long_rows=3, compressed_bandwidth=9.0
    )
    indicators_df = quote_indicators(
        make_typed_df(spark, make_typed_rows([10, 20, 40, 90])), settings
    )
    last_row = series_by_symbol(indicators_df)["A"][-1]
    assert (
        last_row["macd_line"],
        last_row["sma_long"],
        last_row["decision_signal"],
    ) == (25, 50, "ALTA")
