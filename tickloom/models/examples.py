"""Training examples, time-based train/test splitting and model evaluation."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.indicators.rolling import indicator_segments
from tickloom.operators.series import drop_context_rows, price_series, segment_window
from tickloom.scratch import materialize

log = logging.getLogger(__name__)

TRAIN_PERCENT = 80
FEATURES = (
    "log_return",
    "relative_volume",
    "rsi",
    "z_score",
    "bandwidth",
    "dist_long_pct",
)


@dataclass(frozen=True)
class Evaluation:
    """A model's scored rows, with test metrics for the model and its baseline."""

    scored: DataFrame
    metrics: Mapping[str, float | None]


def with_target_and_split(
    segments: DataFrame, quotes: DataFrame, rows_ahead: int
) -> DataFrame:
    """Add ``future_close`` (the close ``rows_ahead`` rows later) and the train/test ``split``.

    Context rows and rows without a target are dropped. To prevent leakage from the test period,
    a row is used for training only if its target was observed before the cutoff.
    """
    epoch_seconds = F.unix_seconds("event_time")
    start, end = (
        x or 0
        for x in price_series(quotes)
        .agg(F.min(epoch_seconds), F.max(epoch_seconds))
        .first()
    )
    window = segment_window()
    target_cols = {
        "future_close": F.lead("close", rows_ahead).over(window),
        "future_time": F.lead("event_time", rows_ahead).over(window),
    }
    is_before_cutoff = (F.unix_seconds("future_time") - start) * 100 < (
        end - start
    ) * TRAIN_PERCENT
    return (
        drop_context_rows(segments.withColumns(target_cols))
        .filter(F.col("future_close").isNotNull())
        .withColumn("split", F.when(is_before_cutoff, "train").otherwise("test"))
    )


def build_next_quote_examples(quotes: DataFrame) -> DataFrame:
    """Materialize quotes with all ``FEATURES`` and a next price for reuse across training passes."""
    examples = with_target_and_split(
        indicator_segments(quotes, lookahead=1), quotes, 1
    ).dropna(subset=FEATURES)
    columns = ("symbol", "event_time", "split", "close", "future_close", *FEATURES)
    return materialize(examples.select(*columns), "examples")


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split, either 'train' or 'test'."""
    return df.filter(F.col("split") == split)


def evaluate(scored: DataFrame, folder: str, **metrics: Column) -> Evaluation:
    """Aggregate ``metrics`` over the test rows, log them and save them alongside the model."""
    metrics_row = (
        filter_split(scored, "test")
        .agg(*(x.alias(name) for name, x in metrics.items()))
        .first()
    )
    log.info("%s: %s", folder, json.dumps(metrics_row.asDict()))
    metric_cols = (
        F.lit(value).cast("double").alias(name)
        for name, value in metrics_row.asDict().items()
    )
    scored.sparkSession.range(1, numPartitions=1).select(*metric_cols).write.json(
        f"{folder}/metrics"
    )
    return Evaluation(scored, metrics_row.asDict())
