"""Incremental indicators for quotes that arrive in event-time order, without rescanning history.

The state for each symbol is its most recent quotes, enough to cover the longest window frame, and
its cumulative daily totals. State is stored in a table rather than in a per-symbol stateful
operator, so each micro-batch uses the same segmented windows as gold and a skewed symbol is spread
over many tasks. Two state tables alternate so that a retried batch starts from the same state.
Symbols with no quotes in a batch are not recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.indicators.rolling import indicator_segments, with_vwap_from_amounts
from tickloom.operators.dedup import top_n_per_key
from tickloom.operators.joins import join_lookup
from tickloom.operators.series import drop_context_rows, price_series, segment_window
from tickloom.scratch import truncate_lineage, staged
from tickloom.settings import DEFAULT_SETTINGS, IndicatorSettings
from tickloom.sources.tables import TableLayout, Table
from tickloom.streaming.runner import EVERY_MINUTE, start

LIVE_LAYOUT = TableLayout(
    "Unrounded indicators of arriving quotes.", cluster_by=("symbol", "event_time")
)
STATE_LAYOUT = TableLayout(
    "The recent quotes that the live indicators continue from.", day_column=None
)

LIVE_COLUMNS = (
    "symbol",
    "event_time",
    "vwap",
    "dist_ma200_pct",
    "rsi",
    "macd_hist",
    "z_score",
    "atr",
    "decision_signal",
)
_INPUT_COLUMNS = (
    "symbol",
    "event_time",
    "event_date",
    "close",
    "high",
    "low",
    "volume",
)
_OUT_OF_ORDER_MESSAGE = (
    "a quote arrived after a later one of its symbol; late quotes need start_refresh"
)


def start_live_indicators(
    quotes: DataFrame,
    target: str,
    checkpoint: str,
    every: str | None = EVERY_MINUTE,
    settings: IndicatorSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Append each typed quote's indicators exactly once. An out-of-order quote fails the stream."""
    volume = F.col("volume").cast("double")
    incoming_df = price_series(quotes).select(
        *_INPUT_COLUMNS,
        volume.alias("day_volume"),
        (F.col("close") * volume).alias("day_value"),
        F.lit(True).alias("is_new"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        previous_state_table, next_state_table = (
            Table(spark, f"{target}_memory_{version % 2}", STATE_LAYOUT)
            for version in (batch_id - 1, batch_id)
        )
        state_df = previous_state_table.read() if batch_id else batch_df.limit(0)
        symbols_df = truncate_lineage(batch_df.select("symbol").distinct())
        active_state_df, inactive_state_df = (
            join_lookup(
                state_df, symbols_df, ["symbol"], how, at_most=symbols_df.count()
            )
            for how in ("semi", "anti")
        )
        with staged(
            _continued(batch_df.unionByName(active_state_df), settings), "live"
        ) as indicators_df:
            output_df = indicators_df.filter("is_new").select(
                *LIVE_COLUMNS, "event_date"
            )
            Table(spark, target, LIVE_LAYOUT).append_once(output_df, batch_id)
            next_state_table.replace(
                _build_lookback_state(indicators_df, settings.lookback).unionByName(
                    inactive_state_df
                )
            )

    return start(incoming_df, write_batch, checkpoint, every)


def _continued(rows: DataFrame, settings: IndicatorSettings) -> DataFrame:
    segments_df = with_vwap_from_amounts(
        indicator_segments(rows, settings),
        F.col("day_volume"),
        F.col("day_value"),
        "segment",
    ).withColumn("after_new", F.lag("is_new", 1, False).over(segment_window()))
    order_check = F.when(
        F.col("after_new") & ~F.col("is_new"), F.raise_error(_OUT_OF_ORDER_MESSAGE)
    )
    return (
        drop_context_rows(segments_df)
        .withColumnRenamed("dist_long_pct", "dist_ma200_pct")
        .withColumn("is_new", order_check.otherwise(F.col("is_new")))
        .select(
            *dict.fromkeys(_INPUT_COLUMNS + LIVE_COLUMNS),
            "cum_volume",
            "cum_value",
            "is_new",
        )
    )


def _build_lookback_state(rows: DataFrame, lookback: int) -> DataFrame:
    """Return each symbol's last ``lookback`` quotes, with cumulative daily totals on the latest."""
    is_latest = F.col("place") == 1
    return top_n_per_key(rows, ["symbol"], [F.desc("event_time")], lookback).select(
        *_INPUT_COLUMNS,
        F.when(is_latest, F.col("cum_volume")).alias("day_volume"),
        F.when(is_latest, F.col("cum_value")).alias("day_value"),
        F.lit(False).alias("is_new"),
    )
