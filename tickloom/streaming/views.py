"""Streaming jobs that maintain small materialized views, applying late quotes and corrections.

Where a superseded quote version must be fully retracted, the job also stores the quotes, with only
the required columns, in a ``<target>_quotes`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import SECONDS_PER_HOUR, period_start, utc_date
from tickloom.market.resampling import bars
from tickloom.operators.dedup import deduplicate_by_rank
from tickloom.operators.joins import join_lookup
from tickloom.operators.series import to_dated_quotes
from tickloom.plans.derived import refresh_derived
from tickloom.plans.silver import SILVER, merge_quotes, get_timestamped_quotes
from tickloom.scratch import staged
from tickloom.settings import DEFAULT_SETTINGS, IndicatorSettings
from tickloom.signals.events import detect_signal_alerts
from tickloom.sources.tables import TableLayout, Table, distinct_days
from tickloom.streaming.runner import EVERY_MINUTE, start

LATEST_QUOTES_LAYOUT = TableLayout(
    "Each symbol's newest valid quote.", day_column=None, cluster_by=("symbol",)
)
_BAR_KEY = ("symbol", "bar_start")
_VERSION_KEY = ("symbol", "event_time", "close", "volume")
BARS_LAYOUT = TableLayout(
    "Hourly open, high, low and close prices.", cluster_by=_BAR_KEY, key=_BAR_KEY
)
QUOTE_LOG_LAYOUT = TableLayout(
    "Each batch's best versions.", cluster_by=("event_time",), key=_VERSION_KEY
)
ALERTS_LAYOUT = TableLayout(
    "Standing overbought and oversold alerts.", cluster_by=("symbol", "event_time")
)


def start_latest_quotes(
    raw: DataFrame, target: str, checkpoint: str, every: str | None = EVERY_MINUTE
) -> StreamingQuery:
    """Maintain the latest valid quote for each symbol, keeping only that quote in state."""
    load_time_tiebreaker = (-F.unix_micros("loaded_at")).alias("earliness")
    latest_df = (
        get_timestamped_quotes(raw, keep=["loaded_at"])
        .groupBy("symbol")
        .agg(
            F.max(
                F.struct("event_time", "volume", "close", load_time_tiebreaker)
            ).alias("best")
        )
        .select(
            "symbol",
            "best.event_time",
            "best.close",
            "best.volume",
            F.timestamp_micros(-F.col("best.earliness")).alias("loaded_at"),
        )
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        Table(batch_df.sparkSession, target, LATEST_QUOTES_LAYOUT).replace(batch_df)

    return start(latest_df, write_batch, checkpoint, every, output_mode="complete")


def start_hourly_bars(
    raw: DataFrame, target: str, checkpoint: str, every: str | None = EVERY_MINUTE
) -> StreamingQuery:
    """Maintain hourly bars built from the highest-ranked version of each quote.

    Each micro-batch is deduplicated and any new versions are added to an append-only quote log.
    Only the (symbol, hour) pairs present in the batch are recomputed.
    """
    bar_start = period_start("event_time", SECONDS_PER_HOUR).alias("bar_start")

    def deduplicate_quotes(versions_df: DataFrame) -> DataFrame:
        return deduplicate_by_rank(
            versions_df, ["event_time", "symbol"], ["volume", "close"]
        )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        log_table = Table(batch_df.sparkSession, f"{target}_quotes", QUOTE_LOG_LAYOUT)
        with staged(
            to_dated_quotes(deduplicate_quotes(batch_df)), "versions"
        ) as incoming_df:
            log_table.append_new(incoming_df)
            days = distinct_days(incoming_df, "event_date")
            affected_keys_df = incoming_df.select("symbol", bar_start).distinct()
            versions_df = join_lookup(
                log_table.read_days(days).select("*", bar_start),
                affected_keys_df,
                _BAR_KEY,
                "semi",
            )
            bars_df = bars(
                deduplicate_quotes(versions_df).select("symbol", "event_time", "close"),
                SECONDS_PER_HOUR,
            )
            dated_bars_df = bars_df.withColumn("event_date", utc_date("bar_start"))
            Table(batch_df.sparkSession, target, BARS_LAYOUT).upsert(
                dated_bars_df, days
            )

    return start(
        get_timestamped_quotes(raw).select(*_VERSION_KEY),
        write_batch,
        checkpoint,
        every,
    )


def start_signal_alerts(
    raw: DataFrame,
    target: str,
    checkpoint: str,
    every: str | None = EVERY_MINUTE,
    settings: IndicatorSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Maintain overbought and oversold alerts, retracting any that new data invalidates."""
    lookback = settings.signal_lookback + 1

    def compute_alerts(series_df: DataFrame, hourly_counts_df: DataFrame) -> DataFrame:
        # The signal does not depend on the daily high and low, so they are not stored.
        null_price = F.lit(None).cast("double")
        series_df = series_df.withColumns({"high": null_price, "low": null_price})
        return detect_signal_alerts(series_df, settings, hourly_counts_df)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        quotes_table = Table(batch_df.sparkSession, f"{target}_quotes", SILVER)
        alerts_table = Table(batch_df.sparkSession, target, ALERTS_LAYOUT)
        merge_quotes(
            batch_df,
            quotes_table.name,
            lambda changes: refresh_derived(
                alerts_table, quotes_table, changes, compute_alerts, lookback
            ),
        )

    versions_df = get_timestamped_quotes(raw).select(
        "symbol", "raw_time", "event_time", "close", "volume"
    )
    return start(versions_df, write_batch, checkpoint, every)
