"""Streaming jobs that monitor the feed for invalid rows, late rows and gaps in coverage."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import (
    SECONDS_PER_DAY,
    period_start,
    seconds_between,
    utc_date,
)
from tickloom.functions.rolling import before, expanding_window
from tickloom.operators.joins import join_lookup
from tickloom.operators.reach import SYMBOL_DAY_KEYS
from tickloom.plans.silver import (
    is_valid,
    merge_quotes,
    get_timestamped_quotes,
    to_typed_quotes,
)
from tickloom.quality.raw import LATE_THRESHOLD_SECONDS
from tickloom.scratch import truncate_lineage
from tickloom.sources.tables import TableLayout, Table, distinct_days
from tickloom.streaming.runner import EVERY_MINUTE, start

PANES_LAYOUT = TableLayout(
    "Row counts per batch, quarter of an hour and symbol.",
    "ingest_date",
    cluster_by=("pane",),
    key=("batch_id", "pane", "symbol"),
)
HEALTH_LAYOUT = TableLayout(
    "Invalid and late rows over a sliding hour.",
    "ingest_date",
    cluster_by=("window_start",),
    key=("window_start",),
)
SESSIONS_LAYOUT = TableLayout(
    "Stretches of unbroken quotes, by the day on which they end.",
    "end_date",
    cluster_by=("symbol", "session_start"),
    key=("symbol", "session_end"),
)

_WINDOW_MINUTES, _SLIDE_MINUTES = 60, 15


def start_feed_health(
    raw: DataFrame, target: str, checkpoint: str, every: str | None = EVERY_MINUTE
) -> StreamingQuery:
    """Maintain loaded, invalid and late row counts and symbol counts over a one-hour sliding window.

    Each micro-batch appends its counts per 15-minute pane and symbol to ``<target>_panes``.
    Windows are aggregated from the panes, so distinct symbol counts are exact regardless of arrival
    order. Only the four windows that overlap each pane in the batch are recomputed.
    """
    valid = is_valid() & F.col("event_time").isNotNull()
    late = F.col("loaded_at") > F.timestamp_add(
        "SECOND", F.lit(LATE_THRESHOLD_SECONDS), "event_time"
    )
    events = to_typed_quotes(raw, keep=["loaded_at"]).select(
        period_start("loaded_at", _SLIDE_MINUTES * 60).alias("pane"),
        F.when(valid, F.col("symbol")).alias("symbol"),
        (valid & late).alias("late"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        panes = Table(batch.sparkSession, f"{target}_panes", PANES_LAYOUT)
        counts = (
            batch.groupBy("pane", "symbol")
            .agg(F.count("*").alias("rows"), F.count_if("late").alias("late_rows"))
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .withColumn("ingest_date", utc_date("pane"))
        )
        panes.append_once(counts, batch_id)

        batch_panes = truncate_lineage(batch.select("pane").distinct())
        overlap = _WINDOW_MINUTES // _SLIDE_MINUTES - 1
        starts = _get_neighboring_panes(batch_panes, -overlap, 0)
        input_panes = _get_neighboring_panes(batch_panes, -overlap, overlap)
        days = distinct_days(input_panes, "ingest_date")
        windows = _windows(
            join_lookup(panes.read_days(days), input_panes, ["pane"], "semi")
        )
        affected_windows = join_lookup(
            windows, starts.toDF("window_start", "day"), ["window_start"], "semi"
        )
        Table(batch.sparkSession, target, HEALTH_LAYOUT).upsert(affected_windows, days)

    return start(events, write_batch, checkpoint, every)


def start_feed_sessions(
    raw: DataFrame,
    target: str,
    checkpoint: str,
    every: str | None = EVERY_MINUTE,
    max_gap: int = 7200,
) -> StreamingQuery:
    """Sessionize each symbol's quotes, splitting on gaps longer than ``max_gap`` seconds.

    Deduplicated quote timestamps are stored in ``<target>_quotes``. Sessions only ever grow, so a
    batch's new timestamps are merged with adjacent sessions, leaving all others unchanged.
    """

    def write_batch(batch: DataFrame, _: int) -> None:
        sessions = Table(batch.sparkSession, target, SESSIONS_LAYOUT)
        merge_quotes(
            batch,
            f"{target}_quotes",
            lambda new_quotes: _extend_sessions(sessions, new_quotes, max_gap),
        )

    return start(
        get_timestamped_quotes(raw).select("symbol", "event_time"),
        write_batch,
        checkpoint,
        every,
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` seconds apart."""
    window = Window.partitionBy(*keys).orderBy("session_start")
    gap = seconds_between(F.max("session_end").over(before(window)), "session_start")
    return (
        intervals.withColumn("gap", gap)
        .withColumn(
            "session", F.count_if(F.col("gap") > max_gap).over(expanding_window(window))
        )
        .groupBy(*keys, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("quotes").alias("quotes"),
        )
        .drop("session")
    )


def _extend_sessions(sessions: Table, new_quotes: DataFrame, max_gap: int) -> None:
    """Merge previously unseen quote timestamps into ``sessions``. Retrying a batch is a no-op."""
    event_time = F.col("event_time")
    interval_columns = {
        "session_start": event_time,
        "session_end": event_time,
        "quotes": F.lit(1),
    }
    new_sessions = merge_intervals(
        new_quotes.withColumns(interval_columns), SYMBOL_DAY_KEYS, max_gap
    )
    new_sessions = truncate_lineage(
        new_sessions.withColumnRenamed("event_date", "end_date")
    )
    checksum = F.hex(F.bit_xor(F.xxhash64("symbol", event_time)))
    first_day, token = new_quotes.agg(F.min("event_date"), checksum).first()
    sessions.create_if_absent(new_sessions.schema)
    sessions.recover()

    cutoff_ordinal = (
        (first_day or date.max).toordinal() - max_gap // SECONDS_PER_DAY - 1
    )
    recent_sessions = sessions.read_days(
        [day for day in sessions.days() if day.toordinal() >= cutoff_ordinal]
    )
    new_bounds = new_sessions.selectExpr(
        "symbol AS near_symbol", "session_start AS first", "session_end AS last"
    )
    is_adjacent = (
        (F.col("symbol") == F.col("near_symbol"))
        & (seconds_between("session_end", "first") <= max_gap)
        & (seconds_between("last", "session_start") <= max_gap)
    )
    adjacent_sessions = recent_sessions.join(new_bounds, is_adjacent, "semi")
    merged = merge_intervals(
        adjacent_sessions.unionByName(new_sessions), ["symbol"], max_gap
    )
    updated_sessions = merged.withColumn("end_date", utc_date("session_end"))
    sessions.apply(
        sessions.differences(adjacent_sessions, updated_sessions), token=token
    )


def _get_neighboring_panes(panes: DataFrame, first: int, last: int) -> DataFrame:
    """Return the panes offset by ``first`` to ``last`` slides from ``panes``, with ingest dates."""
    offsets = panes.select(
        "pane", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("slides")
    )
    shifted = F.timestamp_seconds(
        F.unix_seconds("pane") + F.col("slides") * _SLIDE_MINUTES * 60
    )
    return offsets.select(
        shifted.alias("pane"), utc_date(shifted).alias("ingest_date")
    ).distinct()


def _windows(panes: DataFrame) -> DataFrame:
    window = F.window("pane", f"{_WINDOW_MINUTES} minutes", f"{_SLIDE_MINUTES} minutes")
    invalid_count = F.when(F.col("symbol").isNull(), F.col("rows")).otherwise(0)
    return (
        panes.groupBy(window["start"].alias("window_start"), "symbol")
        .agg(F.sum("rows").alias("rows"), F.sum("late_rows").alias("late_rows"))
        .groupBy("window_start")
        .agg(
            F.sum("rows").alias("loaded_rows"),
            F.sum(invalid_count).alias("invalid_rows"),
            F.sum("late_rows").alias("late_rows"),
            F.count("symbol").alias("symbols"),
        )
        .withColumn("ingest_date", utc_date("window_start"))
    )
