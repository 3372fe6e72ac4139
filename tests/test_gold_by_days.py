"""Test that gold is written without an extra shuffle and new date partitions are written directly."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    MIDNIGHT,
    assert_same_rows,
    make_raw_df,
    make_raw_row,
    capture_scan_plans,
    make_typed_df,
    make_typed_rows,
    capture_write_plans,
)
from tickloom.operators import shards
from tickloom.operators.series import price_series, split_by_days
from tickloom.plans import gold, refresh, silver
from tickloom.sources.tables import read_table


def test_new_days_are_not_shuffled_after_computing_features(
    spark, workspace, monkeypatch, capsys
):
    table_names = workspace.table("silver"), workspace.table("gold")
    first_batch = [make_raw_row("A", 3600 * n, 100 + n % 7) for n in range(24)]
    second_batch = [make_raw_row("A", 3600 * n + 1, 90 + n % 5) for n in range(23, 72)]
    refresh.incremental_refresh(
        silver.get_valid_quotes(make_raw_df(spark, first_batch)), *table_names
    )
    plans = capture_write_plans(monkeypatch, capsys, table_names[1])
    refresh.incremental_refresh(
        silver.get_valid_quotes(make_raw_df(spark, second_batch)), *table_names
    )

    post_shuffle_plan = plans[-1].partition("- Exchange ")[0]
    assert "- Window " in post_shuffle_plan and "AS llm_summary" in post_shuffle_plan
    expected_df = gold.gold_features(
        silver.to_silver_quotes(make_raw_df(spark, first_batch + second_batch))
    )
    assert_same_rows(read_table(spark, table_names[1]), expected_df, 0, 0)


def test_refresh_counts_silver_once_and_backfills_missing_gold_days(
    spark, workspace, monkeypatch, capsys, short_segments
):
    table_names = workspace.table("silver"), workspace.table("gold")
    silver_only_rows = [make_raw_row("B", 3600 * n, 50 + n % 3) for n in range(48)]
    first_batch = [make_raw_row("A", 3600 * n, 100 + n % 7) for n in range(48)]
    second_batch = [
        make_raw_row("A", 3600 * n + 1, 90 + n % 5) for n in range(40, 96)
    ] * 2
    second_batch += [
        make_raw_row("A", 3600, float("inf"), 11),
        make_raw_row("C", 5 * 86400, float("inf")),
    ]
    second_batch += [
        make_raw_row(None, 0, 5),
        make_raw_row("A", 10**15, 5),
        make_raw_row("B", 3 * 86400, 5, None),
    ]
    silver.merge_quotes(
        silver.get_valid_quotes(make_raw_df(spark, silver_only_rows)), table_names[0]
    )
    refresh.incremental_refresh(
        silver.get_valid_quotes(make_raw_df(spark, first_batch)), *table_names
    )
    scan_plans = capture_scan_plans(monkeypatch, capsys, table_names[0])
    refresh.incremental_refresh(
        silver.get_valid_quotes(make_raw_df(spark, second_batch)), *table_names
    )

    rebuilt_df = silver.to_silver_quotes(
        make_raw_df(spark, silver_only_rows + first_batch + second_batch)
    )
    assert_same_rows(
        read_table(spark, table_names[1]), gold.gold_features(rebuilt_df), 0, 0
    )
    assert len(scan_plans) == 1


def test_gold_segmented_by_days_matches_gold_features_exactly(spark, monkeypatch):
    monkeypatch.setattr(shards, "MAX_SHARD_ROWS", 700)
    quotes_df = make_typed_df(
        spark,
        make_typed_rows((100 + n * 7 % 23 for n in range(5000)), "DENSE", step=300)
        + make_typed_rows((50 + n % 11 for n in range(60)), "RARE", step=20_000)
        + make_typed_rows([3], "RARE", MIDNIGHT - timedelta(30000)),
    )
    segments_df = split_by_days(price_series(quotes_df), 200)
    assert (
        segments_df.filter("symbol = 'DENSE'").select("segment").distinct().count() > 1
    )
    assert_same_rows(
        gold.gold_by_days(quotes_df).drop(shards.SHARD_COLUMN),
        gold.gold_features(quotes_df),
        0,
        0,
    )


@pytest.mark.parametrize("large", ["NULL", "-3"])
def test_sharding_splits_only_oversized_periods(spark, monkeypatch, large):
    monkeypatch.setattr(shards, "MAX_SHARD_ROWS", 200)
    df = spark.range(2000).selectExpr("id", f"if(id < 1000, {large}, id div 50) AS day")
    sharded_df = shards.in_shards(df, F.col("day"), ["id"]).withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = [size for _, size in sharded_df.groupBy("task").count().collect()]
    assert (len(partition_sizes), sum(partition_sizes)) == (10, 2000) and max(
        partition_sizes
    ) < 260
    assert sharded_df.select("day", "task").distinct().count() == 5 + 20
