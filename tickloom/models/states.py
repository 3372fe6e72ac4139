"""K-means clustering of market states, complementing the rule-based signals."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import is_finite
from tickloom.indicators.rolling import quote_indicators
from tickloom.scratch import materialize

STATE_FEATURES = ("rsi", "z_score", "r_squared", "log_bandwidth")

# Grid cell width, in standard deviations.
_GRID_CELL_SIZE = 0.25
_CELLS_PER_STATE = 20
_RESTARTS = 4
_MAX_ITERATIONS = 60


def cluster_market_states(
    quotes: DataFrame, folder: str, num_states: int = 6
) -> DataFrame:
    """Assign each quote a ``state_id`` and its ``distance`` from that state's centroid.

    Quotes are first aggregated into weighted cells on a fine grid. The cell count does not grow
    with the data, and k-means iterations and restarts never rescan the quotes. The scaling
    statistics and centroids are saved to ``folder``, which must be a new directory.
    """
    spark = quotes.sparkSession
    features_df = materialize(
        quote_indicators(quotes)
        .withColumn("log_bandwidth", F.ln("bandwidth"))
        .filter(
            sum(is_finite(name).cast("int") for name in STATE_FEATURES)
            == len(STATE_FEATURES)
        )
        .select("symbol", "event_time", *STATE_FEATURES),
        "state-features",
    )
    stats_df = features_df.agg(
        *(_scaling_stats(name).alias(name) for name in STATE_FEATURES)
    )
    stats_df.write.parquet(f"{folder}/scaling")
    feature_stats = spark.read.parquet(f"{folder}/scaling").first()
    scaled_cols = {
        name: (
            (F.col(name) - stats.mean) / stats.deviation
            if stats.deviation
            else F.lit(0.0)
        )
        for name, stats in zip(STATE_FEATURES, feature_stats)
    }
    scaled_df = features_df.withColumns(scaled_cols)

    distances = F.array(
        *(
            _euclidean_distance(centroid)
            for centroid in _fit_centroids(scaled_df, num_states)
        )
    )
    assigned_df = scaled_df.withColumn("distances", distances).withColumn(
        "state_id",
        (F.array_position("distances", F.array_min("distances")) - 1).cast("int"),
    )
    centroids = assigned_df.groupBy("state_id").agg(
        _mean_feature_vector().alias("centre")
    )
    centroids.write.parquet(f"{folder}/centres")
    distance = F.lit(None).cast("double")
    for state_id, centroid in spark.read.parquet(f"{folder}/centres").collect():
        distance = F.when(
            F.col("state_id") == state_id, _euclidean_distance(centroid)
        ).otherwise(distance)
    return assigned_df.select(
        "symbol", "event_time", "state_id", distance.alias("distance")
    )


def _fit_centroids(scaled_df: DataFrame, num_states: int) -> list[Sequence[float]]:
    cells = _aggregate_grid_cells(
        scaled_df, [F.floor(F.col(name) / _GRID_CELL_SIZE) for name in STATE_FEATURES]
    )
    if cells.count() < _CELLS_PER_STATE * num_states:
        # Too few cells would hide variation in the data, so use one cell per distinct point.
        cells = _aggregate_grid_cells(scaled_df, [F.struct(*STATE_FEATURES)])
    if len(first_cells := cells.take(num_states + 1)) <= num_states:
        return [cell.features.tolist() for cell in first_cells] or [
            [0.0] * len(STATE_FEATURES)
        ]

    @inheritable_thread_target(scaled_df.sparkSession)
    def fit_kmeans(seed: int) -> KMeansModel:
        options = {
            "weightCol": "weight",
            "maxIter": _MAX_ITERATIONS,
            "tol": 0.005,
            "solver": "row",
        }
        return KMeans(k=num_states, seed=seed, **options).fit(cells)

    with ThreadPoolExecutor(_RESTARTS) as pool:
        best_model = min(
            pool.map(fit_kmeans, range(_RESTARTS)),
            key=lambda model: model.summary.trainingCost,
        )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _aggregate_grid_cells(scaled_df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    aggregations = array_to_vector(_mean_feature_vector()).alias("features"), F.count(
        "*"
    ).alias("weight")
    return materialize(
        scaled_df.groupBy(*keys).agg(*aggregations).select("features", "weight"),
        "state-cells",
    )


def _scaling_stats(column: str) -> Column:
    stddev = F.when(F.max(column) > F.min(column), F.stddev_pop(column))
    return F.struct(F.avg(column).alias("mean"), stddev.alias("deviation"))


def _mean_feature_vector() -> Column:
    return F.array(*map(F.avg, STATE_FEATURES))


def _euclidean_distance(centroid: Sequence[float]) -> Column:
    diffs = [F.col(name) - value for name, value in zip(STATE_FEATURES, centroid)]
    return F.sqrt(sum(diff * diff for diff in diffs))
