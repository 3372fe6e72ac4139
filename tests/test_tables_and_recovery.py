"""Tests for table layout, incremental partition rewrites and crash recovery."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    list_data_files,
    make_raw_df,
    make_raw_row,
    to_records,
    capture_scan_plans,
    setting,
    make_typed_df,
    make_typed_rows,
    capture_write_plans,
)
from tickloom.operators.joins import BROADCAST_ROWS_SETTING
from tickloom.plans import bronze, compaction, gold, refresh, silver
from tickloom.schema import PAYLOAD_SCHEMA
from tickloom.scratch import materialize, releasing_scratch
from tickloom.sources import tables
from tickloom.sources.tables import SchemaConflictError, Table, read_table
from tickloom.sources.workspace import Workspace
from tickloom.streaming import layers, live, views
from tickloom.streaming.runner import replay

SECONDS_PER_DAY = 86400


class Stopped(Exception):
    """Raised to simulate the application being killed."""


def price(number):
    return 100 + number * 7 % 23


# DENSE fills a window frame within a day; SPARSE takes more than four days.
RAW_ROWS = [make_raw_row("DENSE", n * 180, price(n)) for n in range(480 * 7)] + [
    make_raw_row("SPARSE", n * 1800, price(n)) for n in range(48 * 7)
]


class MedallionHarness:
    def __init__(self, spark, workspace, raw=RAW_ROWS):
        self.spark, self.workspace = spark, workspace
        self.silver = workspace.table("silver")
        self.gold = workspace.table("gold")
        self.raw = list(raw)
        source = workspace.view(make_raw_df(spark, self.raw), "bronze")
        refresh.rebuild_layers(spark, source, self.silver, self.gold)

    def update(self, *rows):
        """Merge raw rows, and return the days of the month rewritten in silver and in gold."""
        files_before = {
            name: list_data_files(self.workspace, name) for name in ("silver", "gold")
        }
        self.raw += rows
        quotes = silver.get_valid_quotes(make_raw_df(self.spark, rows))
        refresh.incremental_refresh(quotes, self.silver, self.gold)
        files_after = {
            name: list_data_files(self.workspace, name) for name in files_before
        }
        return [
            sorted(
                day[-2:]
                for day, files in files_after[name].items()
                if files != old_files.get(day)
            )
            for name, old_files in files_before.items()
        ]

    def assert_like_a_rebuild(self):
        rebuilt_df = silver.to_silver_quotes(make_raw_df(self.spark, self.raw))
        assert_same_rows(read_table(self.spark, self.silver), rebuilt_df, 0, 0)
        assert_same_rows(
            read_table(self.spark, self.gold), gold.gold_features(rebuilt_df), 0, 0
        )


@pytest.fixture
def stored(spark, workspace):
    return MedallionHarness(spark, workspace)


def inject_commit_failure(monkeypatch, table_suffix):
    """Make the next write to the matching table fail mid-commit.

    An overwrite fails after dropping the old partitions but before adding the new ones.
    An append fails after writing half of its rows.
    """
    original_publish = Table._publish
    original_add = Table._add

    def failing_publish(table, rows, partitions):
        if not table.name.endswith(table_suffix):
            return original_publish(table, rows, partitions)
        monkeypatch.undo()
        table._drop_partitions(partitions)
        raise Stopped

    def failing_add(table, rows):
        if not table.name.endswith(table_suffix):
            return original_add(table, rows)
        monkeypatch.undo()
        original_add(table, rows.limit((rows.count() + 1) // 2))
        raise Stopped

    monkeypatch.setattr(Table, "_publish", failing_publish)
    monkeypatch.setattr(Table, "_add", failing_add)


def test_layers_have_expected_partitions_sort_order_and_description(
    spark, workspace, stored
):
    for name, layout in (("silver", silver.SILVER), ("gold", gold.GOLD)):
        assert (
            spark.catalog.getTable(workspace.table(name)).description
            == layout.description
        )
        files = list_data_files(workspace, name)
        assert sorted(files) == [f"2024-01-0{day}" for day in range(1, 8)]
        for path in set().union(*files.values()):
            keys = [
                (row["symbol"], row["event_time"])
                for row in to_records(pq.read_table(path))
            ]
            assert keys == sorted(keys)


def test_rebuild_removes_stale_rows(spark, workspace):
    table = workspace.table("silver")
    initial_rows = [
        make_raw_row("A", 0, 1),
        make_raw_row("A", SECONDS_PER_DAY, 1),
        make_raw_row("A", 10**15, 1),
    ]
    for index, rows in enumerate(
        [initial_rows, [make_raw_row("B", SECONDS_PER_DAY, 2)], []]
    ):
        source = workspace.view(make_raw_df(spark, rows), f"bronze{index}")
        assert silver.rebuild_silver(spark, source, table) == len(rows)
        assert (
            read_table(spark, table).count()
            == len(list_data_files(workspace, "silver"))
            == len(rows)
        )


def test_rebuild_does_not_overwrite_unrelated_table(spark, workspace):
    table = workspace.table("customers")
    spark.range(3).write.saveAsTable(table)
    with pytest.raises(SchemaConflictError):
        silver.rebuild_silver(
            spark, workspace.view(make_raw_df(spark, RAW_ROWS[:1]), "bronze"), table
        )
    assert read_table(spark, table).count() == 3


def test_merge_preserves_other_partitions_of_externally_created_table(spark, workspace):
    table = workspace.table("silver")
    df = silver.to_silver_quotes(
        make_raw_df(
            spark, [make_raw_row("A", 0, 1), make_raw_row("A", SECONDS_PER_DAY, 2)]
        )
    )
    df.write.partitionBy("event_date").saveAsTable(table)
    silver.merge_quotes(
        silver.get_valid_quotes(
            make_raw_df(spark, [make_raw_row("A", SECONDS_PER_DAY, 3, 11)])
        ),
        table,
    )
    assert sorted(row.close for row in read_table(spark, table).collect()) == [1, 3]


def test_failed_silver_job_leaves_both_layers_unchanged(spark, workspace, stored):
    error_col = F.raise_error("unreadable").cast("long")
    failing_df = make_raw_df(spark, RAW_ROWS).withColumn("marketcap", error_col)
    with pytest.raises(Exception, match="unreadable"):
        source = workspace.view(failing_df, "failing")
        refresh.rebuild_layers(spark, source, stored.silver, stored.gold, retry_delay=0)
    stored.assert_like_a_rebuild()


def test_full_refresh_retries_stage_once_and_can_be_rerun(
    spark, workspace, monkeypatch
):
    snapshot = '{"symbol": "A", "regularMarketPrice": 2, "regularMarketTime": 60}'
    payloads = spark.sql("SELECT 1L, 'A', now(), ?", [snapshot]).toDF(
        *spark.createDataFrame([], PAYLOAD_SCHEMA).columns
    )
    table_names = [workspace.table(name) for name in ("bronze", "silver", "gold")]
    rebuild_gold = refresh.rebuild_gold
    failures = [Stopped()]

    def flaky_rebuild_gold(*args):
        if failures:
            raise failures.pop()
        return rebuild_gold(*args)

    monkeypatch.setattr(refresh, "rebuild_gold", flaky_rebuild_gold)
    runs = [
        (payloads.limit(0), (0, 0, 0)),
        (payloads, (1, 1, 1)),
        (payloads, (1, 1, 1)),
    ]
    for batch_df, counts in runs:
        assert refresh.full_refresh(
            batch_df, *table_names, retry_delay=0
        ) == refresh.RefreshReport(*counts)
    with pytest.raises(AnalysisException):
        refresh.rebuild_layers(
            spark, workspace.table("absent"), *table_names[1:], retry_delay=0
        )


def test_updates_rewrite_only_affected_partitions(stored):
    duplicate = RAW_ROWS[5]
    superseded = make_raw_row("DENSE", 0, 7, volume=9)
    invalid = make_raw_row("DENSE", 1, -1)
    assert stored.update(duplicate, superseded, invalid) == [[], []]
    assert stored.update(
        make_raw_row("DENSE", SECONDS_PER_DAY + 280 * 180, 5, volume=11)
    ) == [["02"], ["02"]]
    assert stored.update(
        make_raw_row("DENSE", SECONDS_PER_DAY + 281 * 180, 5, volume=11)
    ) == [["02"], ["02", "03"]]
    assert stored.update(make_raw_row("SPARSE", SECONDS_PER_DAY + 1, 5)) == [
        ["02"],
        ["02", "03", "04", "05", "06"],
    ]
    stored.assert_like_a_rebuild()


def test_unaffected_rows_are_rewritten_without_shuffle(stored, monkeypatch, capsys):
    plans = capture_write_plans(monkeypatch, capsys, stored.gold)
    with setting(stored.spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert stored.update(make_raw_row("DENSE", SECONDS_PER_DAY, 5, volume=11)) == [
            ["02"],
            ["02"],
        ]
    (plan,) = plans
    unaffected_branch = plan.partition("LeftAnti")[2].partition("FileScan")[0]
    assert unaffected_branch and "- Exchange " not in unaffected_branch
    assert "- Exchange " not in plan.partition("Union")[0]
    stored.assert_like_a_rebuild()


@pytest.mark.parametrize("hourly", ["false", "true"])
def test_gold_rewrite_sizes_shards_without_scan(
    spark, workspace, monkeypatch, capsys, hourly
):
    with setting(spark, tables.HOURLY_PARTITIONS_CONF, hourly):
        stored = MedallionHarness(
            spark,
            workspace,
            [*RAW_ROWS[:60], *RAW_ROWS[3360:3366], make_raw_row("DENSE", 10**15, 5)],
        )
    in_shards, size_matches = tables.in_shards, []

    def spy_in_shards(rows, period, spread_by, sizes=None):
        actual_counts = to_records(rows.groupBy(period.alias("period")).count())
        size_matches.append(
            sizes == {row["period"]: row["count"] for row in actual_counts}
        )
        return in_shards(rows, period, spread_by, sizes)

    monkeypatch.setattr(tables, "in_shards", spy_in_shards)
    # With a single change marker, the unchanged symbol is also shuffled and must be counted.
    monkeypatch.setattr(tables, "_CHANGE_MARKS", 1)
    scan_plans = capture_scan_plans(monkeypatch, capsys, stored.gold)
    corrections = [
        make_raw_row(symbol, offset, 5, 11)
        for symbol in ("DENSE", None)
        for offset in (3600, 10**15)
    ]
    stored.update(*corrections * 2)
    stored.assert_like_a_rebuild()
    assert not scan_plans
    assert size_matches == [True, True]


def test_merge_handles_out_of_range_timestamps_and_infinite_prices(stored):
    stored.update(
        make_raw_row("NEW", 9 * SECONDS_PER_DAY, 5),
        make_raw_row("NEW", 10**15, 5),
        make_raw_row("NEW", 10**16, 5),
    )
    stored.update(
        make_raw_row("NEW", 9 * SECONDS_PER_DAY, float("inf"), 11),
        make_raw_row("NEW", 10**15, 6, 11),
    )
    assert "2024-01-10" not in list_data_files(stored.workspace, "gold")
    stored.assert_like_a_rebuild()


def test_merge_preserves_imported_quotes_with_null_event_time(spark, workspace):
    table = workspace.table("silver")
    silver.import_silver(
        make_typed_df(spark, make_typed_rows([1, 2], event_time=None)), table
    )
    silver.merge_quotes(
        silver.get_valid_quotes(make_raw_df(spark, [make_raw_row("A", 10**15, 3)])),
        table,
    )
    assert sorted(row.close for row in read_table(spark, table).collect()) == [1, 2, 3]


@pytest.mark.parametrize("table", ["silver", "gold"])
@pytest.mark.parametrize(
    "second",
    [SECONDS_PER_DAY, 7 * SECONDS_PER_DAY - 9],
    ids=["correction", "new quotes"],
)
def test_next_merge_completes_interrupted_merge(stored, monkeypatch, table, second):
    inject_commit_failure(monkeypatch, table)
    with pytest.raises(Stopped):
        stored.update(
            *(
                make_raw_row("SPARSE", second + n, 5, volume=11)
                for n in (0, 1, SECONDS_PER_DAY + 1)
            )
        )
    stored.update(make_raw_row("DENSE", 7 * SECONDS_PER_DAY, 5))
    stored.assert_like_a_rebuild()


def test_duplicates_stage_no_rows_and_new_quotes_are_appended(
    spark, stored, monkeypatch
):
    staged_counts, stage = [], tables.stage

    def spy_stage(rows, folder):
        staged_counts.append((staged_df := stage(rows, folder)).count())
        return staged_df

    monkeypatch.setattr(tables, "stage", spy_stage)
    assert stored.update(*RAW_ROWS[::50]) == [[], []]
    assert staged_counts == [0]

    files_before = [
        list_data_files(stored.workspace, name)["2024-01-07"]
        for name in ("silver", "gold")
    ]
    for second in 7 * SECONDS_PER_DAY - 60, 7 * SECONDS_PER_DAY - 30:
        stored.update(
            make_raw_row("DENSE", second, 5), make_raw_row("SPARSE", second, 5)
        )
    assert staged_counts == [0, 2, 2, 2, 2]
    for files, name, layout in zip(
        files_before, ("silver", "gold"), (silver.SILVER, gold.GOLD)
    ):
        assert files < list_data_files(stored.workspace, name)["2024-01-07"]
        table = Table(spark, stored.workspace.table(name), layout)
        assert compaction.compact_sorted(table) == [date(2024, 1, 7)]
        assert len(list_data_files(stored.workspace, name)["2024-01-07"]) == 1
    stored.assert_like_a_rebuild()


def test_correction_rewrites_only_affected_hourly_partitions(
    spark, workspace, monkeypatch
):
    with setting(spark, tables.HOURLY_PARTITIONS_CONF, "true"):
        stored = MedallionHarness(spark, workspace, RAW_ROWS[:600])
    folder = Path(urlparse(workspace.path("tables")).path)
    files_before = set(folder.rglob("*.parquet"))
    stored.update(
        make_raw_row("DENSE", SECONDS_PER_DAY + 4 * 3600, 5, volume=11),
        make_raw_row("NEW", 10**15, 5),
    )
    rewritten_partitions = {
        path.relative_to(folder).parts[:3] for path in files_before if not path.exists()
    }
    assert rewritten_partitions == {
        (name, "event_date=2024-01-02", f"partition_hour={hour}")
        for name, hour in [("silver", 4), ("gold", 4), ("gold", 5)]
    }

    inject_commit_failure(monkeypatch, "silver")
    with pytest.raises(Stopped):
        stored.update(
            make_raw_row("DENSE", 0, 5, volume=11),
            make_raw_row("NEW", 10**15, 6, volume=11),
        )
    stored.update(make_raw_row("DENSE", 1, 5))
    stored.assert_like_a_rebuild()


def test_layers_support_dates_in_gregorian_cutover_gap(spark, workspace):
    second = (date(1582, 10, 10) - date(2024, 1, 1)).days * SECONDS_PER_DAY
    stored = MedallionHarness(
        spark,
        workspace,
        [make_raw_row("OLD", second + n * SECONDS_PER_DAY, 5) for n in (-9, 0, 5)],
    )
    stored.assert_like_a_rebuild()
    stored.update(
        make_raw_row("OLD", second, 6, volume=11),
        make_raw_row("OLD", second + SECONDS_PER_DAY, 7),
    )
    stored.assert_like_a_rebuild()


@pytest.mark.parametrize("broadcast_rows", ["0", "1000"])
def test_merge_preserves_timestamp_format_variants_with_or_without_broadcast(
    spark, workspace, broadcast_rows
):
    def make_quotes(*rows):
        schema = "symbol string, regularmarkettime string, regularmarketprice string"
        return silver.get_valid_quotes(spark.createDataFrame(rows, schema))

    table = Table(spark, workspace.table("silver"), silver.SILVER)
    initial_df = make_quotes(("A", "60", "1"), ("A", "060", "2"), ("B", "60", "3"))
    table.replace(silver.deduplicate_quotes(initial_df))
    with setting(spark, BROADCAST_ROWS_SETTING, broadcast_rows):
        silver.merge_quotes(make_quotes(("B", "60", "4"), ("C", "60", "5")), table.name)
    assert sorted(row.close for row in table.read().collect()) == [1, 2, 4, 5]


def test_failed_overwrite_preserves_table_without_date_partitions(spark, workspace):
    table = Table(spark, workspace.table("latest"), views.LATEST_QUOTES_LAYOUT)
    df = spark.range(5).selectExpr("string(id) AS symbol")
    table.replace(df)
    failing_df = df.repartition(2).withColumn(
        "symbol", F.raise_error("unreadable").cast("string")
    )
    with pytest.raises(Exception, match="unreadable"):
        table._publish(table._with_partition_columns(failing_df), [0])
    assert sorted(table.read().collect()) == df.collect()
    assert table.replace(df.limit(0)) == table.read().count() == 0


def test_scratch_is_released_on_context_exit(spark):
    outer_df = materialize(spark.range(3), "kept")
    with releasing_scratch():
        inner_workspace = Workspace(spark)
        inner_df = materialize(outer_df, "released")
        inner_df.write.saveAsTable(inner_workspace.table("rows"))
        scratch_paths = [
            Path(urlparse(path).path)
            for path in (inner_workspace.folder, *inner_df.inputFiles())
        ]
        assert all(path.exists() for path in scratch_paths)
    assert not any(path.exists() for path in scratch_paths)
    assert not spark.catalog.databaseExists(inner_workspace.database)
    assert outer_df.count() == 3


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, workspace, monkeypatch
):
    table = workspace.table("bronze")
    df = make_raw_df(spark, RAW_ROWS[:10])
    for _ in range(2):
        bronze.ingest_snapshots(df, table)
    inject_commit_failure(monkeypatch, "bronze")
    with pytest.raises(Stopped):
        compaction.compact(spark, table)
    bronze.ingest_snapshots(df, table)
    compaction.compact(spark, table)
    assert_same_rows(read_table(spark, table).drop("ingest_date"), to_records(df) * 3)
    assert len(list_data_files(workspace, "bronze")["2024-01-01"]) == 1


def test_backfill_overwrites_only_requested_date_range(spark, workspace, stored):
    table = workspace.table("backfilled")
    sample_df = read_table(spark, stored.gold).limit(1)
    stale_df = sample_df.withColumn("event_date", F.lit(date(2024, 1, 9)))
    Table(spark, table, gold.GOLD).replace(stale_df)
    for start_day, end_day in [(6, 9), (4, 5), (20, 21)]:
        gold.backfill_gold(
            spark,
            stored.silver,
            table,
            date(2024, 1, start_day),
            date(2024, 1, end_day),
        )
    expected = read_table(spark, stored.gold).filter("event_date >= '2024-01-04'")
    assert_same_rows(read_table(spark, table), expected, 0, 0)


def feed_stream(spark, workspace, start_query, *batches):
    """Append each batch to the landing directory and run the streaming query until it catches up."""
    for batch_df in batches:
        batch_df.write.mode("append").parquet(workspace.path("landing"))
        stream = spark.readStream.schema(batch_df.schema).parquet(
            workspace.path("landing")
        )
        start_query(
            stream, workspace.table("result"), workspace.path("state"), None
        ).awaitTermination()


def test_restarted_stream_replays_batch_idempotently(spark, workspace, monkeypatch):
    table_names = workspace.table("silver"), workspace.table("gold")

    def start_query(stream, _, checkpoint, trigger_interval):
        return layers.start_refresh(stream, *table_names, checkpoint, trigger_interval)

    late_df = make_raw_df(spark, RAW_ROWS[::5])
    on_time_df = make_raw_df(spark, [x for x in RAW_ROWS if x not in RAW_ROWS[::5]])
    feed_stream(spark, workspace, start_query, on_time_df)
    inject_commit_failure(monkeypatch, "gold")
    with pytest.raises(StreamingQueryException):
        feed_stream(spark, workspace, start_query, late_df)
    feed_stream(spark, workspace, start_query, late_df.limit(0))
    expected = gold.gold_features(silver.to_silver_quotes(make_raw_df(spark, RAW_ROWS)))
    assert_same_rows(read_table(spark, table_names[1]), expected, 0, 0)


def test_hourly_bars_recover_from_failure_without_rewriting_quotes(
    spark, workspace, monkeypatch
):
    first_batch = make_raw_df(
        spark,
        [make_raw_row("A", 0, 5), make_raw_row("A", 60, 90), make_raw_row("B", 0, 1)],
    )
    second_batch = make_raw_df(
        spark, [make_raw_row("A", 60, 6, volume=11), make_raw_row("A", 120, 4)]
    )
    feed_stream(spark, workspace, views.start_hourly_bars, first_batch)
    files_before = list_data_files(workspace, "result_quotes")["2024-01-01"]
    inject_commit_failure(monkeypatch, "result")
    with pytest.raises(StreamingQueryException):
        feed_stream(spark, workspace, views.start_hourly_bars, second_batch)
    feed_stream(spark, workspace, views.start_hourly_bars, second_batch.limit(0))

    bars = read_table(spark, workspace.table("result")).drop("bar_start", "event_date")
    assert sorted(bars.collect()) == [("A", 5, 6, 4, 4, 3), ("B", 1, 1, 1, 1, 1)]
    assert files_before < list_data_files(workspace, "result_quotes")["2024-01-01"]


def test_alert_is_retracted_when_quote_is_corrected(spark, workspace):
    price_drop_rows = [
        make_raw_row("A", n * 60, 70 if n == 19 else 100) for n in range(20)
    ]
    feed_stream(
        spark, workspace, views.start_signal_alerts, make_raw_df(spark, price_drop_rows)
    )
    assert read_table(spark, workspace.table("result")).count() == 1
    correction = make_raw_df(spark, [make_raw_row("A", 19 * 60, 100, volume=11)])
    feed_stream(spark, workspace, views.start_signal_alerts, correction)
    assert read_table(spark, workspace.table("result")).isEmpty()


def test_live_indicators_recover_from_failure_and_keep_bounded_state(
    spark, workspace, monkeypatch
):
    rows = make_typed_rows(map(price, range(700)), step=200)
    first_batch = make_typed_df(spark, rows[:300])
    second_batch = make_typed_df(spark, rows[300:])
    feed_stream(spark, workspace, live.start_live_indicators, first_batch)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "replace", None)
        feed_stream(spark, workspace, live.start_live_indicators, second_batch)
    feed_stream(spark, workspace, live.start_live_indicators, second_batch.limit(0))

    batch_indicators = gold.quote_indicators(make_typed_df(spark, rows))
    expected = batch_indicators.withColumnRenamed(
        "dist_long_pct", "dist_ma200_pct"
    ).select(*live.LIVE_COLUMNS)
    actual = read_table(spark, workspace.table("result")).drop("event_date")
    assert_same_rows(actual, expected, 0, 0)
    assert read_table(spark, workspace.table("result_memory_1")).count() == 199

    with pytest.raises(StreamingQueryException, match="arrived after a later one"):
        late_df = make_typed_df(
            spark, make_typed_rows([5], start=rows[600]["event_time"].replace(second=1))
        )
        feed_stream(spark, workspace, live.start_live_indicators, late_df)


def test_replaying_empty_input_creates_empty_table(spark, workspace):
    table = workspace.table("bars")
    replay(
        make_raw_df(spark, []),
        "loaded_at",
        workspace.path("stream"),
        lambda stream, checkpoint: views.start_hourly_bars(
            stream, table, checkpoint, None
        ),
    )
    assert read_table(spark, table).isEmpty()


def test_polling_writes_one_payload_per_symbol_per_trigger(spark, workspace):
    symbols = spark.createDataFrame([("A",), ("B",)], "symbol string")
    landing_path = workspace.path("landing")
    query = layers.start_polling(
        symbols, str.lower, landing_path, workspace.path("state"), "1 second"
    )
    while len(query.recentProgress) < 2:
        query.awaitTermination(0.2)
    query.stop()
    polls = spark.read.schema(PAYLOAD_SCHEMA).parquet(landing_path).collect()
    assert {(poll.polled_symbol, poll.payload) for poll in polls} == {
        ("A", "a"),
        ("B", "b"),
    }
    assert len({poll.poll_id for poll in polls}) == len(polls) >= 4
