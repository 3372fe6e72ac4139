"""Exact order statistics that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.rolling import before

_BUCKETS_PER_LOG_UNIT = 128
# Keeps the shifted logarithm positive, even for the smallest positive double.
_LOG_OFFSET = 750


def summarise_lower_tail(
    df: DataFrame, keys: Sequence[str], value_column: str, one_in: int
) -> DataFrame:
    """Aggregate the lowest ceil(n / ``one_in``) of each group's n finite values.

    Returns their maximum as ``highest`` (the lower median when ``one_in`` is 2) and their average
    as ``mean``. A histogram with narrow logarithmic buckets locates the bucket containing the
    cutoff, and only that bucket's distinct values are sorted.
    """
    value = F.col(value_column)
    counts_df = (
        df.filter(value.isNotNull())
        .groupBy(*keys, value_column)
        .count()
        .withColumn("bucket", _log_bucket(value))
    )

    preceding_buckets = before(Window.partitionBy(*keys).orderBy("bucket"))
    cutoff_bucket_df = (
        counts_df.groupBy(*keys, "bucket")
        .agg(
            F.sum("count").alias("size"),
            F.sum(value.cast("double") * F.col("count")).alias("total"),
        )
        .withColumns(
            {
                "wanted": F.ceil(
                    F.sum("size").over(Window.partitionBy(*keys)) / one_in
                ),
                "size_below": F.coalesce(
                    F.sum("size").over(preceding_buckets), F.lit(0)
                ),
                "total_below": F.coalesce(
                    F.sum("total").over(preceding_buckets), F.lit(0.0)
                ),
            }
        )
        .withColumn("missing", F.col("wanted") - F.col("size_below"))
        .filter(F.col("missing").between(1, F.col("size")))
    )

    preceding_values = before(Window.partitionBy(*keys).orderBy(value_column))
    remaining_count = F.col("missing") - F.coalesce(
        F.sum("count").over(preceding_values), F.lit(0)
    )
    tail_sum = F.max("total_below") + F.sum(value.cast("double") * F.col("taken"))
    return (
        counts_df.join(cutoff_bucket_df, [*keys, "bucket"])
        .withColumn("taken", F.least("count", remaining_count))
        .filter(F.col("taken") > 0)
        .groupBy(*keys)
        .agg(F.max(value).alias("highest"), (tail_sum / F.max("wanted")).alias("mean"))
    )


def _log_bucket(value: Column) -> Column:
    """Return a logarithmic bucket index that is non-decreasing in ``value``."""
    magnitude = F.floor((F.ln(F.abs(value)) + _LOG_OFFSET) * _BUCKETS_PER_LOG_UNIT)
    return F.coalesce(F.signum(value).cast("bigint") * magnitude, F.lit(0))
