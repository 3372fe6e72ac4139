"""Test helpers for comparing results and building small input datasets."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from tickloom.schema import RAW_COLUMNS, RAW_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from tickloom.sources.datasets import SCHEMAS
from tickloom.sources.tables import Table

MIDNIGHT = datetime(2024, 1, 1, tzinfo=UTC)
EPOCH_MIDNIGHT = int(MIDNIGHT.timestamp())


@contextmanager
def setting(spark, key, value):
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        (
            spark.conf.unset(key)
            if previous_value is None
            else spark.conf.set(key, previous_value)
        )


def run_sql(sql, data_dir):
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            if (path := Path(data_dir) / f"{name}.parquet").exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_records(rows):
    """Convert a DataFrame, Arrow table or list to a list of dicts, with timestamps in UTC."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if not isinstance(rows, pa.Table):
        return list(rows)
    utc_type = pa.timestamp("us", "UTC")
    fields = [
        f.with_type(utc_type) if pa.types.is_timestamp(f.type) else f
        for f in rows.schema
    ]
    return rows.cast(pa.schema(fields)).to_pylist()


def assert_same_rows(actual, expected, relative=1e-9, absolute=1e-9):
    """Assert that rows match in any order, comparing floats within the given tolerances."""
    actual, expected = (
        sorted(to_records(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        mismatched_columns = [
            name
            for name in actual_row
            if not _close(actual_row[name], expected_row[name], relative, absolute)
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n{actual_row}\n{expected_row}"


def assert_matches_sql(spark, data_dir, query, sql):
    expected = run_sql(sql, data_dir)
    assert len(expected) > 0
    assert_same_rows(query(spark, data_dir), expected)


def _row_sort_key(row):
    exact_values = [
        str(value) for value in row.values() if not isinstance(value, float | None)
    ]
    return exact_values, [
        f"{x:.6e}" if isinstance(x, float) else str(x) for x in row.values()
    ]


def _close(a, b, relative, absolute):
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=relative, abs_tol=absolute)
    return a == b


def series_by_symbol(rows):
    """Group rows by symbol, with each group sorted by event time."""
    series = {}
    for row in sorted(to_records(rows), key=lambda row: row["event_time"]):
        series.setdefault(row["symbol"], []).append(row)
    return series


def make_typed_rows(closes, symbol="A", start=MIDNIGHT, step=60, **overrides):
    """Build one quote every ``step`` seconds, with high/low at close +/- 1 and volume 10."""
    return [
        {
            "symbol": symbol,
            "close": float(close),
            "high": float(close + 1),
            "low": float(close - 1),
            "volume": 10,
            "event_time": start + timedelta(seconds=i * step),
            **overrides,
        }
        for i, close in enumerate(closes)
    ]


def make_typed_df(spark, rows):
    values = [[row.get(name) for name in SILVER_COLUMNS] for row in rows]
    return spark.createDataFrame(values, SILVER_SCHEMA)


def make_raw_row(symbol, offset_seconds, price, volume=10):
    """Build a raw quote timestamped ``offset_seconds`` after ``MIDNIGHT``."""
    return {
        "symbol": symbol,
        "regularmarkettime": EPOCH_MIDNIGHT + offset_seconds,
        "regularmarketprice": float(price),
        "regularmarketdayhigh": price + 1.0,
        "regularmarketdaylow": price - 1.0,
        "regularmarketvolume": volume,
    }


def make_raw_df(spark, rows):
    values = [[*(row.get(name) for name in RAW_COLUMNS), MIDNIGHT] for row in rows]
    return spark.createDataFrame(values, f"{RAW_SCHEMA}, loaded_at timestamp")


def list_data_files(workspace, table_name):
    """Return the Parquet files of a workspace table, grouped by partition value."""
    files = {}
    for path in Path(urlparse(workspace.path(f"tables/{table_name}")).path).glob(
        "*/*.parquet"
    ):
        files.setdefault(path.parent.name.partition("=")[2], set()).add(path)
    return files


def capture_write_plans(monkeypatch, capsys, table_name):
    """Return a list that captures the query plan of each subsequent write to ``table_name``."""
    plans, original_write = [], Table._write

    def capture_and_write(table, df, overwrite):
        if table.name == table_name:
            df.explain()
            plans.append(capsys.readouterr().out)
        return original_write(table, df, overwrite)

    monkeypatch.setattr(Table, "_write", capture_and_write)
    return plans


def capture_scan_plans(monkeypatch, capsys, table_name):
    """Return a list that captures the plan of each collect or checkpoint scanning the table."""
    plans = []

    def wrap_action(action):
        def wrapper(df):
            df.explain()
            if f"FileScan parquet spark_catalog.{table_name}[" in (
                plan := capsys.readouterr().out
            ):
                plans.append(plan)
            return action(df)

        return wrapper

    for action_name in ("collect", "checkpoint"):
        monkeypatch.setattr(
            ClassicDataFrame,
            action_name,
            wrap_action(getattr(ClassicDataFrame, action_name)),
        )
    return plans
