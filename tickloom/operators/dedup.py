"""Deduplication and top-N selection by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], sort_order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``limit`` rows
    per key, even for a key with millions of rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_order))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def deduplicate_by_rank(
    df: DataFrame, keys: Sequence[str], rank_cols: Sequence[str]
) -> DataFrame:
    """Keep the highest row per key by ``rank_cols``; nulls rank lowest and NaN highest."""
    sort_order = [F.desc_nulls_last(name) for name in rank_cols]
    return top_n_per_key(df, keys, sort_order, 1).drop("place")


def get_latest_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from each key's latest row; ``event_time`` must be unique per key."""
    return df.groupBy(*keys).agg(
        *(F.max_by(name, "event_time").alias(name) for name in columns)
    )
