"""Tests for streaming views: out-of-order arrival, crash recovery and incremental recomputation."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    MIDNIGHT,
    assert_same_rows,
    list_data_files,
    make_raw_df,
    make_raw_row,
    run_sql,
    make_typed_df,
    make_typed_rows,
)
from tests.test_tables_and_recovery import (
    SECONDS_PER_DAY,
    feed_stream,
    inject_commit_failure,
)
from tickloom.sources.datasets import load_raw_quotes
from tickloom.sources.tables import Table, read_table
from tickloom.streaming import coverage, definitions, live, views


def spy_row_counts(monkeypatch, target, name, arg_index):
    """Patch ``target.name`` to record the row count of the argument at ``arg_index`` on each call."""
    counts, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        counts.append(args[arg_index].count())
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return counts


@pytest.mark.parametrize(
    ("start", "sql", "stops"),
    [
        (views.start_latest_quotes, definitions.LATEST_QUOTES, ["result"]),
        (views.start_hourly_bars, definitions.HOURLY_BARS, ["result_quotes", "result"]),
        (
            coverage.start_feed_health,
            definitions.FEED_HEALTH,
            ["result_panes", "result"],
        ),
        (
            coverage.start_feed_sessions,
            definitions.FEED_SESSIONS,
            ["result_quotes", "result"],
        ),
    ],
    ids=["latest", "bars", "health", "sessions"],
)
def test_view_matches_sql_after_out_of_order_arrival_and_commit_failures(
    spark, workspace, odd_dir, monkeypatch, start, sql, stops
):
    raw_df = load_raw_quotes(spark, odd_dir)
    batch_col = F.pmod(F.hash("_metadata.row_index"), F.lit(len(stops) + 1))
    feed_stream(spark, workspace, start, raw_df.filter(batch_col == 0))
    for batch_index, table in enumerate(stops, 1):
        inject_commit_failure(monkeypatch, table)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            feed_stream(
                spark, workspace, start, raw_df.filter(batch_col == batch_index)
            )
        feed_stream(spark, workspace, start, raw_df.limit(0))
    expected = run_sql(sql, odd_dir)
    actual = read_table(spark, workspace.table("result"))
    assert_same_rows(actual.select(expected.column_names), expected)


@pytest.mark.parametrize(
    "applied", [False, True], ids=["failed write", "stop after the write"]
)
def test_late_quote_merges_only_adjacent_sessions(
    spark, workspace, monkeypatch, applied
):
    def get_session_sizes():
        sessions = read_table(spark, workspace.table("result")).filter("symbol = 'A'")
        return [row.quotes for row in sessions.orderBy("session_start").collect()]

    def failing_apply(table, changes, then=None, token=None):
        if token and not applied:
            changes = changes.withColumn(
                "quotes", F.raise_error("unreadable").cast("long")
            )
        original_apply(table, changes, then, token)
        raise RuntimeError("stopped")

    seconds = [
        0,
        5 * SECONDS_PER_DAY,
        5 * SECONDS_PER_DAY + 10_000,
        9 * SECONDS_PER_DAY,
    ]
    start_query = coverage.start_feed_sessions
    original_apply = Table.apply
    quotes = [make_raw_row(symbol, second, 1) for symbol in "AB" for second in seconds]
    feed_stream(spark, workspace, start_query, make_raw_df(spark, quotes))
    files_before = list_data_files(workspace, "result")

    late_df = make_raw_df(spark, [make_raw_row("A", 5 * SECONDS_PER_DAY + 5000, 1)])
    recomputed_counts = spy_row_counts(monkeypatch, Table, "differences", 1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "apply", failing_apply)
        feed_stream(spark, workspace, start_query, late_df)
    assert get_session_sizes() == ([1, 3, 1] if applied else [1, 1, 1, 1])
    feed_stream(spark, workspace, start_query, late_df)

    assert get_session_sizes() == [1, 3, 1]
    assert max(recomputed_counts) == 2
    files_after = list_data_files(workspace, "result")
    assert [day for day in files_before if files_before[day] != files_after[day]] == [
        "2024-01-06"
    ]


def test_hourly_bars_recompute_only_affected_hours(spark, workspace, monkeypatch):
    full_day_df = make_raw_df(
        spark, [make_raw_row(x, 600 * n, 1) for x in "AB" for n in range(144)]
    )
    feed_stream(spark, workspace, views.start_hourly_bars, full_day_df)
    input_counts = spy_row_counts(monkeypatch, views, "bars", 0)
    duplicates = [make_raw_row("A", 0, 1)] + [
        make_raw_row("A", 60, price) for price in range(1, 50)
    ]
    feed_stream(
        spark, workspace, views.start_hourly_bars, make_raw_df(spark, duplicates)
    )
    assert input_counts == [7]
    assert read_table(spark, workspace.table("result_quotes")).count() == 2 * 144 + 1


def test_feed_health_recomputes_only_affected_windows(spark, workspace, monkeypatch):
    df = make_raw_df(spark, [make_raw_row("A", 600 * n, 1) for n in range(288)])
    df = df.withColumn("loaded_at", F.timestamp_seconds("regularmarkettime"))
    feed_stream(spark, workspace, coverage.start_feed_health, df)
    pane_counts = spy_row_counts(monkeypatch, coverage, "_windows", 0)
    window_counts = spy_row_counts(monkeypatch, Table, "upsert", 1)
    midnight_df = df.orderBy("loaded_at").offset(144).limit(1)
    feed_stream(spark, workspace, coverage.start_feed_health, midnight_df)
    assert (pane_counts, window_counts) == ([7 + 1], [4])


def test_live_indicators_skip_symbols_without_new_quotes(spark, workspace, monkeypatch):
    history = make_typed_rows([1] * 300, "A") + make_typed_rows([1] * 300, "SILENT")
    feed_stream(
        spark, workspace, live.start_live_indicators, make_typed_df(spark, history)
    )
    input_counts = spy_row_counts(monkeypatch, live, "_continued", 0)
    new_rows = make_typed_rows([2], "A", MIDNIGHT.replace(hour=12))
    feed_stream(
        spark, workspace, live.start_live_indicators, make_typed_df(spark, new_rows)
    )
    assert input_counts == [199 + 1]
    assert read_table(spark, workspace.table("result_memory_1")).count() == 2 * 199
