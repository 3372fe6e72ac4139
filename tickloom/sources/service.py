"""Poll a quote service for many symbols in parallel."""

from __future__ import annotations

import logging
import zlib
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Fetch = Callable[[str], str | None]

_RESPONSES_PER_SHARD = 20_000


def poll_quotes(
    symbols: DataFrame, fetch: Fetch, tasks: int | None = None, threads: int = 8
) -> DataFrame:
    """Call ``fetch`` once for each distinct ``symbol`` and return raw (symbol, payload) rows.

    The calls run on the executors, with at most ``tasks * threads`` in flight. ``fetch`` must be
    picklable and thread-safe. If it raises, Spark retries the task.
    """

    def poll_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(threads) as pool:
            for batch in batches:
                responses = list(pool.map(fetch, batch["symbol"].to_pylist()))
                yield batch.append_column(
                    "payload", pa.array(responses, batch["symbol"].type)
                )

    tasks = tasks or symbols.sparkSession.sparkContext.defaultParallelism
    return (
        symbols.select("symbol")
        .dropna()
        .distinct()
        .repartitionById(tasks, _shard_id(tasks))
        .mapInArrow(poll_partition, "symbol string, payload string")
    )


def with_retries(fetch: Fetch, max_attempts: int = 2) -> Fetch:
    """Wrap ``fetch`` to retry on errors and return None if every attempt fails.

    This keeps one symbol from failing the whole poll. The failure stays visible because ingestion
    counts a null response as rejected and can quarantine it.
    """

    def fetch_with_retries(symbol: str) -> str | None:
        for _ in range(max_attempts):
            try:
                return fetch(symbol)
            except Exception:
                logging.getLogger(__name__).warning(
                    "fetching %r failed", symbol, exc_info=True
                )
        return None

    return fetch_with_retries


@dataclass
class RecordedService:
    """A ``fetch`` implementation that replays recorded responses, for tests and offline runs.

    The recording is sharded like the polling tasks, so each task loads only its own responses.
    """

    folder: str
    shards: int
    _loaded: dict[int, dict[str, str | None]] = field(default_factory=dict, repr=False)

    @classmethod
    def record(cls, payloads: DataFrame, folder: str) -> RecordedService:
        """Store the latest response for each polled symbol."""
        num_symbols = payloads.agg(F.approx_count_distinct("polled_symbol")).first()[0]
        parallelism = payloads.sparkSession.sparkContext.defaultParallelism
        num_shards = max(parallelism, num_symbols // _RESPONSES_PER_SHARD)
        latest = F.max_by("payload", F.struct("polled_at", "poll_id")).alias("payload")
        responses = payloads.groupBy(F.col("polled_symbol").alias("symbol")).agg(latest)
        responses.withColumn("shard", _shard_id(num_shards)).write.partitionBy(
            "shard"
        ).parquet(folder)
        return cls(folder, num_shards)

    def __call__(self, symbol: str) -> str | None:
        shard = zlib.crc32(symbol.encode()) % self.shards
        if shard not in self._loaded:
            responses = pq.read_table(f"{self.folder}/shard={shard}").to_pydict()
            self._loaded[shard] = dict(zip(responses["symbol"], responses["payload"]))
        return self._loaded[shard][symbol]


def _shard_id(num_shards: int) -> Column:
    return (F.crc32(F.col("symbol").cast("binary")) % num_shards).cast("int")
