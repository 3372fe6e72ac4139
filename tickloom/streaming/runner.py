"""Helpers to start ``foreachBatch`` streaming queries and replay stored rows through them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

EVERY_MINUTE = "1 minute"


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query with trigger interval ``every``; ``None`` processes available data and stops.

    Spark reruns an unfinished micro-batch on restart, so ``write_batch`` must be idempotent.
    """
    writer = stream_df.writeStream.foreachBatch(write_batch).outputMode(output_mode)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint).start()


def replay(
    df: DataFrame,
    time_column: str,
    work_dir: str,
    start_query: Callable[[DataFrame, str], StreamingQuery],
    batches: int = 3,
) -> None:
    """Replay stored rows as a stream in roughly equal batches, ordered by ``time_column``.

    Each batch is written as Parquet under ``work_dir``, which must be new. ``start_query`` is then
    called with the file stream and its checkpoint, and must process the available data and stop.
    Every batch after the first is therefore also a restart from the checkpoint.
    """
    spark = df.sparkSession
    landing_dir = f"{work_dir}/landing"
    for batch_df in _split_by_time(df, F.col(time_column), batches):
        batch_df.write.mode("append").parquet(landing_dir)
        stream_df = spark.readStream.schema(df.schema).parquet(landing_dir)
        start_query(stream_df, f"{work_dir}/checkpoint").awaitTermination()


def _split_by_time(
    df: DataFrame, timestamp: Column, batches: int
) -> Iterator[DataFrame]:
    """Split ``df`` at approximate quantiles of ``timestamp``, with nulls in the first batch."""
    cutoffs = []
    if quantiles := [i / batches for i in range(1, batches)]:
        cutoffs = (
            df.agg(
                F.percentile_approx(F.unix_micros(timestamp), quantiles, 100)
            ).first()[0]
            or []
        )
    bounds = [
        None,
        *(F.timestamp_micros(F.lit(cutoff)) for cutoff in sorted(set(cutoffs))),
        None,
    ]
    for lower, upper in pairwise(bounds):
        batch_df = df if lower is None else df.filter(timestamp > lower)
        yield (
            batch_df
            if upper is None
            else batch_df.filter(timestamp.isNull() | (timestamp <= upper))
        )
