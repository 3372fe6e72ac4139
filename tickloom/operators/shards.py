"""Repartition rows by calendar period into shards of bounded size."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARD_COLUMN = "_tickloom_shard"

# This many rows can be sorted or grouped in one core's share of memory, even if they are wide.
MAX_SHARD_ROWS = 400_000
_MIN_SHARD_ROWS = 20_000


def in_shards(
    rows: DataFrame,
    period: Column,
    spread_by: Sequence[Column | str],
    sizes: Mapping[int | None, int] | None = None,
) -> DataFrame:
    """Repartition rows so that small periods share a shard and large ones are split by ``spread_by``.

    ``period`` is the index of a row's hour, day or date range, so its cardinality is bounded by the
    calendar. Row counts per period are computed eagerly unless ``sizes`` is given. The partition ID
    is added as ``SHARD_COLUMN``; a window or grouping whose keys include it needs no further shuffle.
    """
    spark = rows.sparkSession
    sizes = dict(rows.groupBy(period).count().collect()) if sizes is None else sizes
    target_rows = sum(sizes.values()) // (2 * spark.sparkContext.defaultParallelism)
    shard_rows = min(max(target_rows, _MIN_SHARD_ROWS), MAX_SHARD_ROWS)

    assignments, last_shard, assigned_rows = [], 0, 0
    for period_id in sorted(
        sizes, key=lambda period_id: (period_id is None, period_id)
    ):
        if assigned_rows and assigned_rows + sizes[period_id] > shard_rows:
            last_shard, assigned_rows = last_shard + 1, 0
        num_shards = math.ceil(sizes[period_id] / shard_rows)
        assignments.append(
            f"({'NULL' if period_id is None else period_id}, {last_shard}, {num_shards})"
        )
        last_shard = last_shard + num_shards - 1
        assigned_rows = assigned_rows + sizes[period_id]
    if not last_shard:
        return rows.withColumn(SHARD_COLUMN, F.lit(0)).repartition(1)

    assignments_df = spark.sql(
        f"VALUES {', '.join(assignments)} AS places(_period, _first, _shards)"
    )
    shard_id = F.col("_first") + F.pmod(F.hash(*spread_by), F.col("_shards"))
    return (
        rows.join(
            F.broadcast(assignments_df), period.eqNullSafe(F.col("_period")), "left"
        )
        .withColumn(SHARD_COLUMN, F.zeroifnull(shard_id))
        .drop(*assignments_df.columns)
        .repartitionById(last_shard + 1, SHARD_COLUMN)
    )
