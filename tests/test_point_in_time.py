"""Test point-in-time gold features against a full rebuild as of each load time."""

import random
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    MIDNIGHT,
    assert_matches_sql,
    make_raw_df,
    make_raw_row,
    setting,
)
from tickloom.operators.joins import BROADCAST_ROWS_SETTING
from tickloom.operators.series import SEGMENT_ROWS_SETTING
from tickloom.quality import raw
from tickloom.quality.definitions import QUOTE_VERSION_HISTORY
from tickloom.quality.queries import quote_version_history
from tickloom.settings import DEFAULT_SETTINGS
from tickloom.signals import point_in_time
from tickloom.signals.definitions import GOLD_ON_ARRIVAL
from tickloom.signals.queries import point_in_time_features


def test_point_in_time_features_match_reference_sql(spark, small_dir):
    assert_matches_sql(spark, small_dir, point_in_time_features, GOLD_ON_ARRIVAL)


def test_handles_backfills_corrections_and_invalid_prices(
    spark, odd_dir, tmp_path, short_segments
):
    rng, rows = random.Random(2), []
    for index in range(800):
        is_backfilled = 450 <= index < 700
        load_index = (
            790 if is_backfilled else index + rng.choice([0] * 12 + [-3, 2, 60])
        )
        for volume in range(rng.choice([1, 1, 1, 1, 2, 3])):
            price = float("inf") if rng.random() < 0.02 else 100 + rng.randrange(40)
            row = make_raw_row(
                "A", 1800 * index, price, rng.choice([volume, volume, None])
            )
            row |= {"regularmarketdayhigh": 150.0 + volume, "regularmarketdaylow": 90.0}
            rows.append(
                {
                    **row,
                    "loaded_at": MIDNIGHT
                    + timedelta(hours=load_index // 4 + 3 * volume),
                }
            )
    schema = pq.read_schema(f"{odd_dir}/quote_updates.parquet")
    table = pa.Table.from_pylist(rows + rows[:9], schema)
    pq.write_table(table, tmp_path / "bronze_quotes.parquet")
    assert_matches_sql(spark, str(tmp_path), point_in_time_features, GOLD_ON_ARRIVAL)


LOAD_HOURS = {
    "in bulk": lambda index: 2000,
    "last quote first": lambda index: -1 if index == 1199 else index,
    "in two passes": lambda index: 2000 + (index % 3 > 0),
}


@pytest.mark.parametrize("loading", LOAD_HOURS)
def test_no_task_processes_full_symbol_history(
    spark, odd_dir, tmp_path, monkeypatch, loading
):
    rows = [
        make_raw_row("A", 3600 * index, 100.0 + index * 7 % 40, 1 + index % 5)
        | {"loaded_at": MIDNIGHT + timedelta(hours=LOAD_HOURS[loading](index))}
        for index in range(1200)
    ]
    schema = pq.read_schema(f"{odd_dir}/quote_updates.parquet")
    pq.write_table(
        pa.Table.from_pylist(rows, schema), tmp_path / "bronze_quotes.parquet"
    )
    original_runs = point_in_time._runs

    def runs_with_size_check(part, settings):
        if len(part) > 600:
            raise AssertionError(f"a part of {len(part)} rows")
        return original_runs(part, settings)

    monkeypatch.setattr(point_in_time, "_runs", runs_with_size_check)
    with setting(spark, SEGMENT_ROWS_SETTING, "100"):
        assert_matches_sql(
            spark, str(tmp_path), point_in_time_features, GOLD_ON_ARRIVAL
        )


@pytest.fixture
def part():
    """A partition where each quote is corrected as the next arrives, so no lookback is shared."""
    quote_index = np.arange(12_000) // 2
    is_first = np.arange(12_000) % 2 == 0
    return pa.table(
        {
            "symbol": ["A"] * len(quote_index),
            "event_time": pa.array(quote_index * 10**6, pa.timestamp("us", "UTC")),
            "event_date": np.zeros(len(quote_index), "datetime64[D]"),
            **dict.fromkeys(("close", "high", "low"), 100.0 + quote_index % 7),
            "volume": 2 - is_first,
            "is_first": is_first,
            "own_day": np.ones(len(quote_index), bool),
            "since": quote_index + ~is_first,
            "until": np.where(is_first, quote_index + 1, 10**9),
        }
    )


def test_lookback_expansion_of_large_partition_uses_bounded_memory(part):
    baseline_bytes = pa.total_allocated_bytes()
    batch_sizes = []
    target_row_count = 0
    for batch in point_in_time._runs(part, DEFAULT_SETTINGS):
        assert pa.total_allocated_bytes() - baseline_bytes < 4 * part.nbytes
        batch_sizes.append(len(batch))
        target_row_count += batch["own"].true_count
    assert target_row_count == 6000 and sum(batch_sizes) > 15 * len(part)


def test_lookback_rows_contain_only_values_used_by_window_frames(part):
    table = pa.Table.from_batches(point_in_time._runs(part[:200], DEFAULT_SETTINGS))
    last_segment = table.filter(table["segment"].to_numpy() == 99 * 10**6)
    non_null_counts = {
        name: len(last_segment) - last_segment[name].null_count
        for name in last_segment.column_names
    }
    assert non_null_counts["close"] == DEFAULT_SETTINGS.signal_lookback + 1
    assert (
        non_null_counts["high"] == non_null_counts["low"] == DEFAULT_SETTINGS.atr_rows
    )
    assert non_null_counts["volume"] == DEFAULT_SETTINGS.band_rows
    assert (
        non_null_counts["since"]
        == non_null_counts["long_mean"]
        == non_null_counts["day_value"]
        == 1
    )


def test_version_history_shuffles_twice_without_skew(spark, capsys):
    bronze_df = make_raw_df(
        spark, [make_raw_row("A", n // 3, 5, n % 2) for n in range(30)]
    )
    raw.build_version_history(bronze_df).explain()
    assert capsys.readouterr().out.count("- Exchange ") == 2


@pytest.mark.parametrize(
    "most_versions, broadcast_rows", [(1000, "9"), (50, "9"), (50, "0")]
)
def test_version_history_handles_skewed_days_and_invalid_rows(
    spark, odd_dir, tmp_path, monkeypatch, most_versions, broadcast_rows
):
    rows = [make_raw_row("A", 60, 5 + n % 3, n * 37 % 101) for n in range(300)]
    for symbol in "AB":
        rows += [
            make_raw_row(symbol, 9000 * (n // 2), 5 + n, n % 4 or None)
            for n in range(40)
        ]
    rows += [
        make_raw_row(None, 60, 5),
        make_raw_row("A", 10**15, 5),
        make_raw_row("A", 60, float("nan"), 999),
    ]
    rows = [
        row | {"loaded_at": MIDNIGHT + timedelta(hours=n // 3)}
        for n, row in enumerate(rows)
    ]
    schema = pq.read_schema(f"{odd_dir}/quote_updates.parquet")
    table = pa.Table.from_pylist(rows * 2, schema)
    # Parquet statistics exclude NaN, so DuckDB would wrongly infer that the file contains none.
    pq.write_table(table, tmp_path / "bronze_quotes.parquet", write_statistics=False)
    monkeypatch.setattr(raw, "_MOST_DAY_VERSIONS", most_versions)
    with setting(spark, BROADCAST_ROWS_SETTING, broadcast_rows):
        assert_matches_sql(
            spark, str(tmp_path), quote_version_history, QUOTE_VERSION_HISTORY
        )


def test_empty_input_returns_no_rows(spark):
    assert point_in_time.build_point_in_time_gold(make_raw_df(spark, [])).isEmpty()
