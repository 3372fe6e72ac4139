"""Queries that replay a stored table through a streaming job and return the final result."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.plans.gold import GOLD_COLUMNS
from tickloom.plans.queries import select_declared_fields
from tickloom.plans.silver import import_silver
from tickloom.schema import RAW_COLUMNS, SILVER_COLUMNS
from tickloom.sources import datasets
from tickloom.sources.tables import read_table
from tickloom.sources.workspace import Workspace
from tickloom.streaming import coverage, layers, live, views
from tickloom.streaming.runner import replay

_QUOTE_FIELDS = (
    "symbol",
    "regularmarkettime",
    "regularmarketprice",
    "regularmarketvolume",
)


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the payloads into bronze and return the resulting table."""
    payloads_df = datasets.payloads(spark, data_dir)
    return select_declared_fields(
        _replay_and_read(
            Workspace(spark), payloads_df, "polled_at", layers.start_ingest
        )
    )


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quote history into silver, upsert the streamed updates and return the result."""
    workspace = Workspace(spark)
    import_silver(
        datasets.load_quote_history(spark, data_dir), workspace.table("result")
    )
    updates_df = datasets.load(spark, data_dir, "quote_updates")
    silver_df = _replay_and_read(
        workspace, updates_df, "loaded_at", layers.start_silver_upsert
    )
    return silver_df.filter(F.col("event_time").isNotNull()).select(*SILVER_COLUMNS)


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw quote log through silver and return the resulting gold table."""
    workspace = Workspace(spark)

    def start_query(
        stream_df: DataFrame, gold: str, checkpoint: str, every: None
    ) -> StreamingQuery:
        return layers.start_refresh(
            stream_df, workspace.table("silver"), gold, checkpoint, every
        )

    raw_df = datasets.load_raw_quotes(spark, data_dir).select(*RAW_COLUMNS, "loaded_at")
    return _replay_and_read(workspace, raw_df, "loaded_at", start_query).select(
        *GOLD_COLUMNS
    )


def stream_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the payloads through bronze and silver and return the resulting gold table."""
    workspace = Workspace(spark)
    bronze = workspace.table("bronze")
    silver = workspace.table("silver")

    def start_query(
        stream_df: DataFrame, gold: str, checkpoint: str, every: None
    ) -> StreamingQuery:
        return layers.start_all_layers(
            stream_df, bronze, silver, gold, checkpoint, every
        )

    payloads_df = datasets.payloads(spark, data_dir)
    return _replay_and_read(workspace, payloads_df, "polled_at", start_query).select(
        *GOLD_COLUMNS
    )


def stream_live_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the quote history in event-time order and return the emitted indicators."""
    columns = ("symbol", "event_time", "close", "high", "low", "volume")
    quotes_df = datasets.load_quote_history(spark, data_dir).select(*columns)
    indicators_df = _replay_and_read(
        Workspace(spark), quotes_df, "event_time", live.start_live_indicators
    )
    return indicators_df.select(*live.LIVE_COLUMNS)


def stream_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid quote for each symbol."""
    return _replay_raw_log(spark, data_dir, views.start_latest_quotes)


def stream_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly bars with late quotes and corrections applied."""
    return _replay_raw_log(spark, data_dir, views.start_hourly_bars).drop("event_date")


def stream_signal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overbought and oversold alerts that have not been retracted."""
    return _replay_raw_log(spark, data_dir, views.start_signal_alerts).drop(
        "event_date"
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics on the feed's invalid and late rows over a one-hour sliding window."""
    return _replay_raw_log(spark, data_dir, coverage.start_feed_health).drop(
        "ingest_date"
    )


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions of continuous feed coverage for each symbol."""
    return _replay_raw_log(spark, data_dir, coverage.start_feed_sessions).drop(
        "end_date"
    )


def _replay_raw_log(
    spark: SparkSession, data_dir: str, start_query: Callable[..., StreamingQuery]
) -> DataFrame:
    raw_df = datasets.load_raw_quotes(spark, data_dir).select(
        *_QUOTE_FIELDS, "loaded_at"
    )
    return _replay_and_read(Workspace(spark), raw_df, "loaded_at", start_query)


def _replay_and_read(
    workspace: Workspace,
    df: DataFrame,
    time_column: str,
    start_query: Callable[..., StreamingQuery],
) -> DataFrame:
    target = workspace.table("result")
    replay(
        df,
        time_column,
        workspace.path("stream"),
        lambda stream_df, checkpoint: start_query(
            stream_df, target, checkpoint, every=None
        ),
    )
    return read_table(df.sparkSession, target)
