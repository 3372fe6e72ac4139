"""Test models against NumPy reference fits and approximate aggregates against exact values."""

import json
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    to_records,
    run_sql,
    series_by_symbol,
    make_typed_df,
    make_typed_rows,
)
from tickloom.indicators.definitions import SYMBOL_WINDOW, WITH_INDICATORS, WITH_SERIES
from tickloom.market.queries import approx_indicator_thresholds, approx_return_quantiles
from tickloom.models import anomalies, intervals, next_quote, queries, states
from tickloom.quality.queries import approx_distinct_quotes
from tickloom.sources.datasets import load_quote_history

FEATURES = [
    "log_return",
    "relative_volume",
    "rsi",
    "z_score",
    "bandwidth",
    "dist_ma200_pct",
]
KEY_COLUMNS = ["symbol", "event_time"]


@pytest.fixture
def recent_dir(data_dir, tmp_path_factory):
    """Quote history from 2025 onward. An outlier dated 1970 would leave the train split empty."""
    output_dir = tmp_path_factory.mktemp("recent")
    recent_quotes = run_sql(
        "SELECT * FROM quote_history WHERE event_time >= '2025-01-01'", data_dir
    )
    pq.write_table(recent_quotes, output_dir / "quote_history.parquet")
    return str(output_dir)


def examples(data_dir, horizon_rows, features=()):
    sql = f"""
        {WITH_INDICATORS}
        SELECT symbol, event_time, close, lead(close, {horizon_rows}) OVER w AS future_close,
            if(epoch(lead(event_time, {horizon_rows}) OVER w)
                < 0.2 * min(epoch(event_time)) OVER () + 0.8 * max(epoch(event_time)) OVER (),
                'train', 'test') AS split
            {"".join(f", {name}" for name in features)}
        FROM indicators {SYMBOL_WINDOW}
    """
    return sort_by_key(run_sql(sql, data_dir)).dropna().reset_index(drop=True)


def sort_by_key(table):
    return table.to_pandas().sort_values(KEY_COLUMNS, ignore_index=True)


def align_scored_rows(evaluation, expected):
    scored = sort_by_key(evaluation.scored.toArrow())
    assert scored[["symbol", "split"]].equals(expected[["symbol", "split"]])
    return scored, (expected["split"] == "train").to_numpy()


def design_matrix(examples_pdf):
    x = examples_pdf[FEATURES].to_numpy()
    return np.column_stack([np.ones(len(x)), (x - x.mean(axis=0)) / x.std(axis=0)])


def test_next_return_regression_matches_least_squares_on_train_split(
    spark, recent_dir, tmp_path
):
    expected = examples(recent_dir, 1, FEATURES)
    evaluation = next_quote.next_return_regression(
        load_quote_history(spark, recent_dir), str(tmp_path)
    )
    scored, is_train = align_scored_rows(evaluation, expected)
    x = design_matrix(expected)
    y = np.log(expected["future_close"] / expected["close"]).to_numpy()
    fitted = x @ np.linalg.lstsq(x[is_train], y[is_train])[0]

    np.testing.assert_allclose(scored["target"], y, atol=1e-12)
    np.testing.assert_allclose(scored["prediction"], fitted, atol=1e-8)
    assert evaluation.metrics["rmse"] == pytest.approx(
        np.sqrt(np.mean((y - fitted)[~is_train] ** 2))
    )
    assert evaluation.metrics["rmse_of_zero"] == pytest.approx(
        np.sqrt(np.mean(y[~is_train] ** 2))
    )
    saved_metrics = json.loads(
        next(Path(tmp_path, "metrics").glob("*.json")).read_text()
    )
    assert saved_metrics == evaluation.metrics


def test_direction_classifier_log_loss_is_near_optimal(spark, recent_dir, tmp_path):
    expected = examples(recent_dir, 1, FEATURES)
    evaluation = next_quote.direction_classifier(
        load_quote_history(spark, recent_dir), str(tmp_path)
    )
    scored, is_train = align_scored_rows(evaluation, expected)
    x = design_matrix(expected)
    y = (expected["future_close"] > expected["close"]).to_numpy()
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x[is_train] @ weights))
        hessian = x[is_train].T @ (x[is_train] * (p * (1 - p))[:, None])
        weights += np.linalg.solve(hessian, x[is_train].T @ (y[is_train] - p))

    def log_loss(probability, mask):
        return -np.mean(np.log(np.where(y, probability, 1 - probability)[mask]))

    reference_probs = 1 / (1 + np.exp(-x @ weights))
    model_probs = scored["up_probability"].to_numpy()
    assert (scored["went_up"] == y).all()
    assert log_loss(model_probs, is_train) <= 1.001 * log_loss(
        reference_probs, is_train
    )
    assert log_loss(model_probs, ~is_train) <= 1.01 * log_loss(
        reference_probs, ~is_train
    )
    assert evaluation.metrics["log_loss"] == pytest.approx(
        log_loss(model_probs, ~is_train)
    )


def interval_losses(spark, data_dir, model_dir):
    """Return train and test pinball loss ratios against pooled quantiles, and interval coverage."""
    expected = examples(data_dir, 20)
    evaluation = intervals.forecast_intervals(
        load_quote_history(spark, data_dir), str(model_dir)
    )
    scored, is_train = align_scored_rows(evaluation, expected)
    quantile_levels = np.array(list(intervals.QUANTILES.values()))
    actual = np.log(expected["future_close"] / expected["close"]).to_numpy()
    forecast = np.log(
        scored[list(intervals.QUANTILES)].div(scored["close"], axis=0)
    ).to_numpy()

    def pinball_loss(predicted, mask):
        error = (actual[:, None] - predicted)[mask]
        return np.maximum(quantile_levels * error, (quantile_levels - 1) * error).sum()

    baseline = np.quantile(actual[is_train], quantile_levels)
    assert (np.diff(forecast) >= 0).all()
    ratios = (
        pinball_loss(forecast, mask) / pinball_loss(baseline, mask)
        for mask in (is_train, ~is_train)
    )
    return *ratios, evaluation.metrics["coverage"]


def test_intervals_outperform_pooled_quantile_baseline(spark, recent_dir, tmp_path):
    train_loss_ratio, test_loss_ratio, coverage = interval_losses(
        spark, recent_dir, tmp_path
    )
    assert train_loss_ratio < 1
    assert test_loss_ratio <= 1.05
    assert 0.6 < coverage < 0.95


@pytest.mark.parametrize(
    ("volatilities", "quotes"),
    [((0.0005, 0.005, 0.05), 66), ((0.01, 0.01), 2000)],
    ids=str,
)
def test_intervals_reduce_loss_with_few_rows_or_constant_volatility(
    spark, tmp_path, volatilities, quotes
):
    rng, rows = np.random.default_rng(1), []
    for symbol, volatility in zip("ABC", volatilities):
        rows += make_typed_rows(
            50 * np.exp(np.cumsum(rng.normal(0, volatility, quotes))), symbol
        )
    pq.write_table(
        make_typed_df(spark, rows).toArrow(), tmp_path / "quote_history.parquet"
    )
    assert interval_losses(spark, str(tmp_path), tmp_path / "model")[0] < 0.9999


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (queries.next_return_regression, "prediction"),
        (queries.direction_classifier, "up_probability"),
        (queries.price_forecast_intervals, "q90"),
        (queries.market_state_clusters, "distance"),
        (queries.quote_anomaly_detection, "anomaly"),
    ],
)
def test_model_queries_score_stored_history_without_nulls(
    spark, sample_dir, query, column
):
    values = query(spark, sample_dir).toArrow()[column]
    assert len(values) > values.null_count == 0


def test_predictions_are_null_without_training_data(spark, tmp_path):
    early_rows = make_typed_rows([5], "OLD")
    late_rows = make_typed_rows(
        range(10, 40), start=early_rows[0]["event_time"] + timedelta(days=30)
    )
    quotes_df = make_typed_df(spark, early_rows + late_rows)
    for fit, column in [
        (next_quote.next_return_regression, "prediction"),
        (next_quote.direction_classifier, "up_probability"),
        (intervals.forecast_intervals, "q50"),
    ]:
        scored_df = fit(quotes_df, str(tmp_path / column)).scored
        assert {(row["split"], row[column]) for row in scored_df.collect()} == {
            ("test", None)
        }


def test_autoregression_matches_per_symbol_least_squares(spark, data_dir):
    expected = []
    rows = run_sql(f"{WITH_SERIES} SELECT * FROM series WHERE row_index > 1", data_dir)
    for symbol, series in series_by_symbol(rows).items():
        r = np.array([row["log_return"] for row in series])
        if len(r) - 3 < 50:
            continue
        x = np.column_stack([np.ones(len(r) - 3), r[2:-1], r[1:-2], r[:-3]])
        y = r[3:]
        weights, _, rank, _ = np.linalg.lstsq(x, y)
        fit = [
            *weights,
            np.sqrt(np.mean((y - x @ weights) ** 2)),
            weights @ [1, *r[:-4:-1]],
        ]
        columns = ("intercept", "lag_1", "lag_2", "lag_3", "rmse", "next_return")
        values = map(float, fit) if rank == 4 else [None] * len(columns)
        expected.append(
            {"symbol": symbol, "examples": len(y), **dict(zip(columns, values))}
        )
    assert_same_rows(queries.symbol_autoregression(spark, data_dir), expected)


def test_market_state_clustering_is_close_to_reference_kmeans(
    spark, data_dir, tmp_path
):
    columns = "symbol, event_time, rsi, z_score, r_squared, ln(bandwidth)"
    sql = f"{WITH_INDICATORS} SELECT {columns} FROM indicators WHERE bandwidth > 0"
    x = sort_by_key(run_sql(sql, data_dir)).iloc[:, 2:].to_numpy()
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    actual = sort_by_key(
        states.cluster_market_states(
            load_quote_history(spark, data_dir), str(tmp_path)
        ).toArrow()
    )

    def centroid_distances(labels):
        centroids = np.array(
            [x[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return np.linalg.norm(x[:, None] - centroids, axis=2)

    def reference_inertia(seed):
        initial_centroids = x[
            np.random.default_rng(seed).choice(len(x), 6, replace=False)
        ]
        distances = np.linalg.norm(x[:, None] - initial_centroids, axis=2)
        for _ in range(60):
            distances = centroid_distances(distances.argmin(axis=1))
        return (distances.min(axis=1) ** 2).sum()

    state_ids = actual["state_id"].to_numpy()
    assert set(state_ids) == set(range(6))
    expected_distances = centroid_distances(state_ids)[np.arange(len(x)), state_ids]
    np.testing.assert_allclose(actual["distance"], expected_distances, atol=1e-6)
    assert (centroid_distances(state_ids).argmin(axis=1) == state_ids).mean() >= 0.98
    assert (actual["distance"] ** 2).sum() <= 1.1 * min(
        map(reference_inertia, range(10))
    )


@pytest.mark.parametrize("closes", [[5] * 30, [5, 6], [5, 6, 5]])
def test_clustering_handles_too_few_distinct_quotes(spark, tmp_path, closes):
    actual = states.cluster_market_states(
        make_typed_df(spark, make_typed_rows(closes)), str(tmp_path)
    ).collect()
    assert [row.distance for row in actual] == [pytest.approx(0)] * (
        len(closes) - 1
    ) * (6 in closes)


def test_clustering_separates_points_that_share_grid_cells(spark):
    rows = [(0.01 * (n % 6), 0.0, 0.0, 0.0) for n in range(60)]
    centroids = states._fit_centroids(
        spark.createDataFrame(rows, states.STATE_FEATURES), 6
    )
    assert sorted(centroid[0] for centroid in centroids) == pytest.approx(
        [0.01 * n for n in range(6)]
    )


def test_detects_injected_spikes_and_ignores_level_shifts(spark, short_segments):
    rng = np.random.default_rng(3)
    rows, expected = [], set()
    for symbol, volatility, spike_factor in [
        ("CALM", 0.0005, 1.03),
        ("WILD", 0.03, 0.4),
        ("PEGGED", 0, 1.02),
    ]:
        closes = 50 * np.exp(np.cumsum(rng.normal(0, volatility, 400)))
        closes[250:] *= 3
        series = make_typed_rows(closes, symbol, step=1800)
        for index in (1, 47, 48 * 3, 398):
            series[index]["close"] *= spike_factor
            expected.add((symbol, series[index]["event_time"], "price_spike"))
        series[90]["volume"], series[95]["volume"], series[99]["volume"] = 900, 0, None
        expected.add((symbol, series[90]["event_time"], "volume_spike"))
        rows += series
    actual = to_records(
        anomalies.detect_quote_anomalies(
            make_typed_df(spark, rows + make_typed_rows([1], "LONE"))
        )
    )
    assert {
        (row["symbol"], row["event_time"], row["anomaly"]) for row in actual
    } == expected
    assert {
        round(row["expected"]) for row in actual if row["anomaly"] == "volume_spike"
    } == {10}


def assert_percentiles(row, values, count_column):
    values = np.sort(values)
    assert row[count_column] == len(values)
    for name in [name for name in row if name[0] == "p"]:
        low, high = np.searchsorted(values, [row[name] - 1e-9, row[name] + 1e-9])
        target_rank = int(name[1:]) / 100 * len(values)
        tolerance = 0.001 * len(values) + 1
        assert low < high and low + 1 - tolerance <= target_rank <= high + tolerance


def test_return_percentiles(spark, data_dir):
    rows = run_sql(f"{WITH_SERIES} SELECT * FROM series WHERE row_index > 1", data_dir)
    series = series_by_symbol(rows)
    actual = to_records(approx_return_quantiles(spark, data_dir))
    assert sorted(row["symbol"] for row in actual) == sorted(series)
    for row in actual:
        assert_percentiles(
            row, [x["log_return"] for x in series[row["symbol"]]], "return_count"
        )


def test_indicator_percentiles(spark, data_dir):
    values = defaultdict(list)
    for row in to_records(
        run_sql(f"{WITH_INDICATORS} SELECT * FROM indicators", data_dir)
    ):
        for name in ("rsi", "z_score", "bandwidth", "relative_volume"):
            if row[name] is not None:
                values[row["event_date"], name].append(row[name])
    actual = to_records(approx_indicator_thresholds(spark, data_dir))
    assert sorted((row["event_date"], row["indicator"]) for row in actual) == sorted(
        values
    )
    for row in actual:
        assert_percentiles(
            row, values[row["event_date"], row["indicator"]], "value_count"
        )


def test_distinct_count_estimates(spark, data_dir):
    exact_sql = """
        SELECT grain, coalesce(start, min(day)) AS period_start, count(*) AS loaded_rows,
            count(DISTINCT symbol)::DOUBLE AS symbols,
            count(DISTINCT (symbol, regularmarkettime))::DOUBLE AS quotes
        FROM (
            SELECT *, loaded_at::DATE AS day, unnest(['day', 'week', 'all']) AS grain,
                unnest([day, date_trunc('week', day)::DATE, NULL]) AS start
            FROM bronze_quotes WHERE symbol IS NOT NULL AND regularmarkettime IS NOT NULL
        )
        GROUP BY grain, start
    """
    actual = to_records(approx_distinct_quotes(spark, data_dir))
    actual = [
        row | {name: float(row[name]) for name in ("symbols", "quotes")}
        for row in actual
    ]
    assert_same_rows(actual, run_sql(exact_sql, data_dir), relative=0.03, absolute=1)
