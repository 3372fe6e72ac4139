"""Test the incremental refresh scope of a change against a row-by-row reference implementation."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import MIDNIGHT, series_by_symbol, make_typed_df, make_typed_rows
from tickloom.functions.clock import SECONDS_PER_HOUR, time_bucket
from tickloom.operators.reach import (
    SYMBOL_DAY_KEYS,
    get_scope_for_changes,
    get_scope_for_days,
)
from tickloom.operators.series import price_series

LOOKBACK_ROWS = 30
DAYS = [MIDNIGHT.date() + timedelta(offset) for offset in range(120)]

# HOURLY fills its lookback window from nearby days, WEEKLY never does, and PAUSED has a long gap.
QUOTES = [
    *make_typed_rows([1] * 24 * 120, "HOURLY", step=3600),
    *make_typed_rows([1] * 17, "WEEKLY", step=7 * 86400),
    *make_typed_rows([1] * 60, "PAUSED", step=3600),
    *make_typed_rows([1] * 60, "PAUSED", MIDNIGHT + timedelta(70), step=3600),
]


def collect_symbol_days(df):
    return set(df.select(*SYMBOL_DAY_KEYS).distinct().collect())


def expected_refresh_scope(changes):
    stale_days, input_days = set(), set()
    for symbol, rows in series_by_symbol(QUOTES).items():
        symbol_days = [(symbol, row["event_time"].date()) for row in rows]
        for index in (
            rows.index(change) for change in changes if change["symbol"] == symbol
        ):
            stale_days.update(symbol_days[index : index + LOOKBACK_ROWS + 1])
        for index in (
            symbol_days.index(day) for day in stale_days.intersection(symbol_days)
        ):
            input_days.update(symbol_days[max(index - LOOKBACK_ROWS, 0) : index + 1])
    return stale_days, input_days


@pytest.mark.parametrize("days", [(0,), (2, 70), (56, 63), (119,)])
def test_scope_is_exact_with_partition_pruning(spark, days):
    rng = random.Random(days[0])
    candidate_rows = [
        row for row in QUOTES if (row["event_time"] - MIDNIGHT).days in days
    ]
    changes = [
        rng.choice(rows)
        for rows in series_by_symbol(candidate_rows).values()
        for _ in days
    ]
    series_df = price_series(make_typed_df(spark, QUOTES))
    scope = get_scope_for_changes(
        series_df, price_series(make_typed_df(spark, changes)), LOOKBACK_ROWS, DAYS
    )
    input_df = scope.inputs(series_df)
    assert (
        collect_symbol_days(scope.stale(input_df)),
        collect_symbol_days(input_df),
    ) == expected_refresh_scope(changes)


def test_change_or_backfill_of_dense_series_prunes_old_partitions(spark, tmp_path):
    source_df = price_series(make_typed_df(spark, QUOTES))
    source_df.repartition("event_date").write.partitionBy("event_date").parquet(
        str(tmp_path / "quotes")
    )
    for path in tmp_path.glob("quotes/event_date=2024-0[123]-*/*.parquet"):
        # Corrupt the file so that the test fails if this partition is read.
        path.write_bytes(b"not parquet")
    series_df = spark.read.schema(source_df.schema).parquet(str(tmp_path / "quotes"))
    changes_df = series_df.filter(F.col("event_date") == DAYS[-1])
    for scope in (
        get_scope_for_changes(series_df, changes_df, LOOKBACK_ROWS, DAYS),
        get_scope_for_days(series_df, DAYS[-1:], LOOKBACK_ROWS),
    ):
        assert scope.stale_days == DAYS[-1:]
        assert scope.inputs(series_df).count() == 3 * 24


def test_backfill_extends_lookback_for_sparse_series(spark):
    series_df = price_series(make_typed_df(spark, QUOTES))
    input_df = get_scope_for_days(series_df, [DAYS[70]], LOOKBACK_ROWS).inputs(
        series_df
    )
    earliest_dates = dict(input_df.groupBy("symbol").agg(F.min("event_date")).collect())
    assert earliest_dates == {"HOURLY": DAYS[68], "WEEKLY": DAYS[0], "PAUSED": DAYS[1]}


def test_scope_reports_hourly_input_counts_and_coverage(spark):
    pre_epoch_rows = make_typed_rows(
        [1] * 3, "WEEKLY", MIDNIGHT - timedelta(30000), step=2000
    )
    series_df = price_series(make_typed_df(spark, QUOTES + pre_epoch_rows))
    scope = get_scope_for_changes(
        series_df,
        series_df.filter(F.col("event_date") == DAYS[70]),
        LOOKBACK_ROWS,
        DAYS,
    )
    counts_df = (
        scope.inputs(series_df)
        .groupBy(*SYMBOL_DAY_KEYS, time_bucket("event_time", SECONDS_PER_HOUR))
        .count()
    )
    assert sorted(scope.per_hour().collect()) == sorted(counts_df.collect())
    assert scope.covers([DAYS[70]], LOOKBACK_ROWS)
    assert DAYS[112] in scope.stale_days and not scope.covers(
        [DAYS[112]], LOOKBACK_ROWS
    )
