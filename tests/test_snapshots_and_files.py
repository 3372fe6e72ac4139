"""Tests for snapshot flattening, raw file round trips, polling and compaction."""

import json
import re
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, list_data_files, to_records, run_sql
from tickloom.operators import shards
from tickloom.operators.flatten import conform_types, nested_to_json
from tickloom.plans import bronze, compaction, queries
from tickloom.quality.storage import compact_and_audit
from tickloom.sources.datasets import load
from tickloom.sources.files import FILE_FORMATS, write_files
from tickloom.sources.service import with_retries, poll_quotes
from tickloom.sources.tables import SchemaConflictError, read_table

NESTED_COLUMNS = ("tags", "meta", "venues")


def decoded(rows):
    rows = [
        {**row, **{x: row[x] and json.loads(row[x]) for x in NESTED_COLUMNS}}
        for row in to_records(rows)
    ]
    return [json.loads(json.dumps(row, default=str)) for row in rows]


def snapshots(sample_dir):
    return to_records(pq.read_table(f"{sample_dir}/quote_snapshots.parquet"))


def test_nested_columns_round_trip_through_json(spark, sample_dir):
    expected = json.loads(json.dumps(snapshots(sample_dir), default=str))
    assert_same_rows(
        decoded(queries.snapshot_nested_to_json(spark, sample_dir)), expected, 0, 0
    )


def test_conformed_snapshots_preserve_all_values(spark, sample_dir):
    conformed = queries.snapshot_type_conform(spark, sample_dir)
    assert {dtype for _, dtype in conformed.dtypes} == {
        "string",
        "double",
        "bigint",
        "boolean",
        "timestamp",
    }
    expected = json.loads(json.dumps(snapshots(sample_dir), default=str))
    assert_same_rows(decoded(conformed), expected, 0, 0)


def test_nested_to_json_preserves_nulls_at_every_depth(spark):
    rows = [
        (None, None, None),
        ([], {"k": None}, (None, None)),
        ([None, 1], {}, ("é\\", [None])),
    ]
    schema = "`a.b` array<int>, m map<string, int>, s struct<x: string, y: array<int>>"
    flattened = nested_to_json(spark.createDataFrame(rows, schema)).collect()
    assert [[value and json.loads(value) for value in row] for row in flattened] == [
        [None, None, None],
        [[], {"k": None}, {"x": None, "y": None}],
        [[None, 1], {}, {"x": "é\\", "y": [None]}],
    ]


def test_conform_types_casts_to_supported_nullable_types(spark):
    row = (
        1,
        0.1,
        Decimal("0.00000001"),
        date(999, 1, 2),
        datetime(2024, 1, 1, 5),
        b"\xff",
        None,
    )
    schema = "a tinyint not null, b float, c decimal(12, 10), d date, "
    schema += "e timestamp_ntz, f binary, g void"
    conformed = conform_types(spark.createDataFrame([row], schema))
    assert all(field.nullable for field in conformed.schema)
    assert list(to_records(conformed)[0].values()) == [
        1,
        0.10000000149011612,
        "0.0000000100",
        "0999-01-02",
        datetime(2024, 1, 1, 5, tzinfo=UTC),
        "/w==",
        None,
    ]


def test_csv_and_json_round_trips_are_lossless(spark, workspace, data_dir):
    raw_df = load(spark, data_dir, "bronze_text_quotes")
    table = workspace.table("bronze")
    folders = {file_format: workspace.path(file_format) for file_format in FILE_FORMATS}
    for file_format, folder in folders.items():
        write_files(raw_df, folder, file_format)
    bronze.ingest_files(spark, folders, raw_df.schema, table)
    expected = run_sql(
        "SELECT unnest(['csv', 'json']) AS file_format, loaded_at::DATE AS ingest_date, * "
        "FROM bronze_text_quotes",
        data_dir,
    )
    assert_same_rows(read_table(spark, table).select(expected.column_names), expected)


def test_batch_with_schema_conflict_is_rejected_before_writing(spark, workspace):
    table = workspace.table("bronze")
    df = spark.range(2).withColumn("loaded_at", F.timestamp_seconds("id"))
    bronze.ingest_snapshots(df.withColumn("volume", F.lit(5)), table)
    with pytest.raises(SchemaConflictError):
        bronze.ingest_snapshots(
            df.withColumns({"new": F.lit(1), "volume": F.lit("many")}), table
        )
    stored_df = read_table(spark, table)
    assert stored_df.count() == 2 and "new" not in stored_df.columns


def test_each_symbol_is_fetched_once_on_the_executors(spark):
    def fetch(symbol):
        return None if symbol == "" else f"<{symbol}>"

    symbols = spark.createDataFrame(
        zip(["A", "A", "a", "A ", "", None]), "symbol string"
    )
    assert sorted(poll_quotes(symbols, fetch, tasks=3).collect()) == [
        ("", None),
        ("A", "<A>"),
        ("A ", "<A >"),
        ("a", "<a>"),
    ]


@pytest.mark.parametrize("failures, answer", [(0, "{}"), (1, "{}"), (2, None)])
def test_failed_fetch_is_retried_once(failures, answer):
    calls = []

    def fetch(symbol):
        calls.append(symbol)
        if len(calls) <= failures:
            raise TimeoutError
        return "{}"

    assert with_retries(fetch)("A") == answer
    assert len(calls) == min(failures + 1, 2)


def test_compaction_preserves_row_counts_per_partition(spark, workspace, odd_dir):
    table = workspace.table("bronze")
    for batch_df in load(spark, odd_dir, "bronze_quotes").randomSplit(
        [1.0, 1.0], seed=1
    ):
        bronze.ingest_snapshots(batch_df, table)
    report = compact_and_audit(spark, table).cache()
    expected = run_sql(
        "SELECT loaded_at::DATE AS ingest_date, count(*) AS stored_rows, "
        "count(DISTINCT bronze_quotes) AS distinct_rows FROM bronze_quotes GROUP BY ALL",
        odd_dir,
    )
    assert_same_rows(report.select(expected.column_names), expected)
    assert report.agg(F.max("files_after"), F.max("files_before") > 1).first() == (
        1,
        True,
    )


def test_audit_aggregates_large_partition_in_bounded_shards(
    spark, workspace, monkeypatch, capsys
):
    monkeypatch.setattr(shards, "MAX_SHARD_ROWS", 100)
    table = workspace.table("bronze")
    df = spark.range(600).selectExpr(
        "id div 4 AS poll",
        "double(array('0.0', '-0.0', 'NaN', NULL)[int(id % 4)]) AS price",
        "timestamp_seconds(0) AS loaded_at",
    )
    for _ in range(2):
        bronze.ingest_snapshots(df, table)
    report = compact_and_audit(spark, table)
    report.explain()
    plan = capsys.readouterr().out
    assert re.search(r"Aggregate\(keys=\[poll.*\n.*Exchange \w+\(.*shard.*, 12\)", plan)
    assert report.select("stored_rows", "distinct_rows").collect() == [(1200, 450)]


def test_compaction_uses_target_file_size_and_skips_compacted_partitions(
    spark, workspace
):
    table = workspace.table("bronze")
    df = spark.range(4000).select(
        F.sha1(F.col("id").cast("string")).alias("text"),
        F.timestamp_seconds("id").alias("loaded_at"),
    )
    for _ in range(6):
        bronze.ingest_snapshots(df, table)
    bronze.ingest_snapshots(
        df.withColumn("loaded_at", F.timestamp_seconds(F.lit(86400))), table
    )
    files_before = list_data_files(workspace, "bronze")
    target_bytes = (
        sum(path.stat().st_size for path in files_before["1970-01-01"]) // 2 + 1
    )

    assert compaction.compact(spark, table, target_bytes) == [date(1970, 1, 1)]
    files_after = list_data_files(workspace, "bronze")
    assert len(files_after["1970-01-01"]) == 2
    assert files_after["1970-01-02"] == files_before["1970-01-02"]
    assert read_table(spark, table).count() == 7 * 4000
