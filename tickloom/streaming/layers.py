"""Streaming jobs that keep the bronze, silver and gold tables up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.plans.bronze import ingest_payloads, ingest_screened
from tickloom.plans.refresh import incremental_refresh
from tickloom.plans.silver import merge_quotes, get_timestamped_quotes, get_valid_quotes
from tickloom.scratch import staged
from tickloom.settings import DEFAULT_SETTINGS, IndicatorSettings
from tickloom.sources.payloads import (
    filter_accepted_payloads,
    screened_payloads,
    extract_vendor_fields,
)
from tickloom.sources.service import Fetch, with_retries, poll_quotes
from tickloom.streaming.runner import EVERY_MINUTE, start


def start_ingest(
    payloads: DataFrame,
    bronze: str,
    checkpoint: str,
    every: str | None = EVERY_MINUTE,
    quarantine: str | None = None,
) -> StreamingQuery:
    """Append streamed payloads to bronze, and rejected ones to ``quarantine``, exactly once."""

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingest_payloads(batch_df, bronze, batch_id, quarantine)

    return start(payloads, ingest_batch, checkpoint, every)


def start_silver_upsert(
    raw: DataFrame, silver: str, checkpoint: str, every: str | None = EVERY_MINUTE
) -> StreamingQuery:
    """Upsert valid, timestamped quotes from a raw quote stream into silver."""
    return start(
        get_timestamped_quotes(raw),
        lambda batch_df, _: merge_quotes(batch_df, silver),
        checkpoint,
        every,
    )


def start_refresh(
    raw: DataFrame,
    silver: str,
    gold: str,
    checkpoint: str,
    every: str | None = EVERY_MINUTE,
    settings: IndicatorSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Incrementally refresh silver and gold to match a full rebuild of all raw quotes received.

    A watermark would drop late quotes, and bounded state could not update old rows. The tables
    therefore serve as the state, and each micro-batch writes only the rows that it changes.
    """

    def refresh_batch(batch_df: DataFrame, _: int) -> None:
        incremental_refresh(batch_df, silver, gold, settings)

    return start(get_valid_quotes(raw), refresh_batch, checkpoint, every)


def start_all_layers(
    payloads: DataFrame,
    bronze: str,
    silver: str,
    gold: str,
    checkpoint: str,
    every: str | None = EVERY_MINUTE,
    settings: IndicatorSettings = DEFAULT_SETTINGS,
    quarantine: str | None = None,
) -> StreamingQuery:
    """Process a stream of payloads through bronze, silver and gold.

    After each micro-batch the tables match the result of a ``full_refresh``, but the cost scales
    with the batch size and the affected days rather than with the full history.
    """

    def refresh_batch(batch_df: DataFrame, batch_id: int) -> None:
        with screened_payloads(batch_df) as screened_df, staged(
            screened_df, "screened"
        ) as staged_df:
            ingest_screened(staged_df, bronze, batch_id, quarantine)
            quotes_df = get_valid_quotes(
                extract_vendor_fields(filter_accepted_payloads(staged_df))
            )
            incremental_refresh(quotes_df, silver, gold, settings)

    return start(payloads, refresh_batch, checkpoint, every)


def start_polling(
    symbols_df: DataFrame,
    fetch: Fetch,
    landing_dir: str,
    checkpoint: str,
    every: str = EVERY_MINUTE,
) -> StreamingQuery:
    """Poll all symbols on each trigger and write the payloads to ``landing_dir`` as Parquet.

    Missed polls are not backfilled, and a symbol whose fetch fails twice gets a null payload.
    ``start_ingest`` can consume a stream of the landing directory.
    """
    rate_reader = symbols_df.sparkSession.readStream.format("rate-micro-batch").option(
        "rowsPerBatch", 1
    )

    def poll_symbols(trigger_df: DataFrame, _: int) -> None:
        now = F.current_timestamp()
        poll_quotes(symbols_df, with_retries(fetch)).select(
            F.xxhash64("symbol", now).alias("poll_id"),
            F.col("symbol").alias("polled_symbol"),
            now.alias("polled_at"),
            "payload",
        ).write.mode("append").parquet(landing_dir)

    return start(rate_reader.load(), poll_symbols, checkpoint, every)
