"""Detection of single-quote spikes: vendor data errors that pass validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.joins import join_lookup
from tickloom.operators.series import (
    drop_context_rows,
    price_series,
    segment_window,
    split_series,
)
from tickloom.scratch import materialize

# Maps each monitored column to its anomaly type.
ANOMALY_TYPE_BY_COLUMN = {"close": "price_spike", "volume": "volume_spike"}

# A symbol's baseline is this percentile of its absolute log changes, which is robust to outliers.
_BASELINE_PERCENTILE = 0.8
_SKETCH_ACCURACY = 200
# Short histories shrink towards the market baseline, which is weighted as this many observations.
_MARKET_WEIGHT = 10
# Lower bound on the baseline, since even a pegged value can fluctuate by this much.
_MIN_BASELINE_MOVE = 5e-4


def detect_quote_anomalies(quotes: DataFrame, min_score: float = 8.0) -> DataFrame:
    """Return quotes whose price or volume spikes relative to the symbol's baseline and reverts.

    ``expected`` is the geometric mean of the previous and next values, and ``score`` is the smaller
    of the two absolute log changes divided by the baseline. Level shifts are real and not flagged.
    """
    window = segment_window()
    adjacent_cols = {
        f"{prefix}_{name}": shift_fn(name).over(window)
        for name in ANOMALY_TYPE_BY_COLUMN
        for prefix, shift_fn in (("before", F.lag), ("after", F.lead))
    }
    segments = split_series(price_series(quotes), lookback=1, lookahead=1)
    log_changes = (
        drop_context_rows(segments.withColumns(adjacent_cols))
        .select(
            "symbol",
            "event_time",
            F.inline(F.array(*map(_adjacent_log_changes, ANOMALY_TYPE_BY_COLUMN))),
        )
        .filter(F.col("jump_in").isNotNull())
    )

    jump_in = F.col("jump_in")
    jump_out = F.col("jump_out")
    magnitude = F.least(F.abs(jump_in), F.abs(jump_out))
    is_reversal = (jump_in * jump_out < 0) & (F.abs(jump_in + jump_out) < magnitude / 2)
    candidates = log_changes.filter(
        is_reversal & (magnitude >= min_score * _MIN_BASELINE_MOVE)
    )
    return (
        join_lookup(
            candidates,
            normal_moves(log_changes),
            ["symbol", "anomaly"],
            spread_by=F.col("event_time"),
        )
        .withColumn("score", magnitude / F.col("normal_move"))
        .filter(F.col("score") >= min_score)
        .select(
            "symbol",
            "event_time",
            "anomaly",
            "observed",
            (F.col("observed") * F.exp((jump_out - jump_in) / 2)).alias("expected"),
            "normal_move",
            "score",
        )
    )


def normal_moves(log_changes: DataFrame) -> DataFrame:
    """Estimate the baseline absolute log change per symbol and anomaly type."""
    baseline = F.percentile_approx(
        F.abs("jump_in"), _BASELINE_PERCENTILE, _SKETCH_ACCURACY
    )
    symbol_baselines = materialize(
        log_changes.groupBy("symbol", "anomaly").agg(
            F.count("*").alias("moves"), baseline.alias("own")
        ),
        "normal-moves",
    )
    market_baselines = symbol_baselines.groupBy("anomaly").agg(
        F.percentile_approx("own", 0.5).alias("market")
    )
    weight = F.col("moves") / (F.col("moves") + _MARKET_WEIGHT)
    blended = weight * F.col("own") + (1 - weight) * F.col("market")
    # Safe to broadcast: the market baselines have one row per monitored column.
    return symbol_baselines.join(F.broadcast(market_baselines), "anomaly").select(
        "symbol",
        "anomaly",
        F.greatest(blended, F.lit(_MIN_BASELINE_MOVE)).alias("normal_move"),
    )


def _adjacent_log_changes(name: str) -> Column:
    """Compute log changes into and out of a quote; each is null if an endpoint is not positive."""
    log_prev, log_current, log_next = (
        F.ln(column) for column in (f"before_{name}", name, f"after_{name}")
    )
    return F.struct(
        F.lit(ANOMALY_TYPE_BY_COLUMN[name]).alias("anomaly"),
        F.col(name).cast("double").alias("observed"),
        (log_current - log_prev).alias("jump_in"),
        (log_next - log_current).alias("jump_out"),
    )
