"""Tests for the operators that distribute work and the physical plans they produce."""

import math
import random
import re
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    MIDNIGHT,
    assert_same_rows,
    run_sql,
    setting,
    make_typed_df,
    make_typed_rows,
)
from tickloom.indicators import queries as indicators
from tickloom.market import correlation, definitions, risk
from tickloom.operators.components import connected_components
from tickloom.operators.ranks import summarise_lower_tail
from tickloom.operators.series import (
    SEGMENT_ROWS_SETTING,
    has_split_series,
    price_series,
    compute_partition_sizing,
    split_series,
)
from tickloom.plans import queries as layers
from tickloom.plans.gold import gold_features
from tickloom.sources.datasets import load_quote_history


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_skewed_symbol_is_split_into_bounded_segments(spark):
    rows = make_typed_rows([1] * 3000, "BUSY", step=1800) + make_typed_rows(
        [1] * 90, "QUIET", step=86400
    )
    with setting(spark, SEGMENT_ROWS_SETTING, "100"):
        segments = split_series(
            price_series(make_typed_df(spark, rows)), lookback=20, lookahead=1
        )
    sizes = (
        segments.groupBy("symbol", "segment")
        .agg(F.count("*"), F.count_if("own"))
        .collect()
    )
    assert has_split_series(segments)
    assert sum(owned_count for *_, owned_count in sizes) == len(rows)
    assert [row.segment for row in sizes if row.symbol == "QUIET"] == [0]
    # A day has 48 quotes. A segment may exceed the limit by one day, plus a day of overlap per side.
    assert max(total for _, _, total, _ in sizes) <= 100 + 3 * 48


def test_segment_overlap_is_limited_to_hours_in_window_frame(spark):
    series = price_series(make_typed_df(spark, make_typed_rows([1] * 3 * 1440)))
    with setting(spark, SEGMENT_ROWS_SETTING, "1000"):
        overlap_df = split_series(series, lookback=61, lookahead=60).where("NOT own")
    sizes = overlap_df.groupBy("segment").count().collect()
    assert sorted(sizes) == [(0, 60), (1440, 180), (2880, 120)]


def test_gold_is_identical_regardless_of_segmentation_and_row_order(spark, odd_dir):
    quotes = load_quote_history(spark, odd_dir)
    unsplit_df = gold_features(quotes)
    with setting(spark, SEGMENT_ROWS_SETTING, "1"):
        split_df = gold_features(quotes.repartition(7, "close"))
    assert_same_rows(split_df, unsplit_df, 0, 0)


def test_window_frames_span_multi_year_gaps(spark):
    starts = [
        MIDNIGHT + timedelta(days=days) for days in (-30000, -700, -33, 0, 31, 64, 9000)
    ]
    rows = [
        row
        for x in starts
        for row in make_typed_rows(range(1, 60), start=x, step=5 * 3600)
    ]
    unsplit_df = gold_features(make_typed_df(spark, rows))
    with setting(spark, SEGMENT_ROWS_SETTING, "25"):
        assert_same_rows(gold_features(make_typed_df(spark, rows)), unsplit_df, 0, 0)


def test_gold_is_independent_of_future_quotes_and_other_symbols(spark, odd_dir):
    predicate = (F.col("symbol") == "BUSY") & (
        F.col("event_time") < "2025-02-26 12:00:00Z"
    )
    quotes = load_quote_history(spark, odd_dir)
    assert_same_rows(
        gold_features(quotes.where(predicate)),
        gold_features(quotes).where(predicate),
        0,
        0,
    )


@pytest.mark.parametrize("segment_rows", ["100", "100000"])
def test_gold_plan_has_one_shuffle_one_sort_and_no_python_udfs(
    spark, sample_dir, capsys, segment_rows
):
    with setting(spark, SEGMENT_ROWS_SETTING, segment_rows):
        plan = get_query_plan(layers.gold_features(spark, sample_dir), capsys)
    assert (plan.count("- Exchange "), plan.count("- Sort ")) == (1, 1)
    assert not re.search("Python|Arrow|Pandas|SinglePartition", plan)


def test_only_split_symbols_use_salted_join_without_broadcast(
    spark, odd_dir, capsys, short_segments, no_broadcast
):
    plan = get_query_plan(layers.gold_features(spark, odd_dir), capsys)
    above_union, below_union = plan.split("Union")
    split_branch, unsplit_branch = re.split(r"\n +\+- ", below_union, maxsplit=1)
    assert above_union.count("- Exchange ") == 1
    assert "LeftAnti" in unsplit_branch and "- Exchange " not in unsplit_branch
    assert re.search(
        r"hashpartitioning\(symbol#\d+, span#\d+L, salt#.*LeftSemi",
        split_branch,
        re.DOTALL,
    )


def test_split_series_counts_rows_in_one_scan(spark, odd_dir, short_segments):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    series = price_series(load_quote_history(spark, odd_dir))
    assert has_split_series(
        split_series(series.mapInArrow(count_rows, series.schema), lookback=5)
    )
    assert rows_read.value == series.count()


def test_partition_count_scales_with_row_count(spark):
    assert compute_partition_sizing(spark, 10**12) == (500_000, 500_000)


def test_gold_codegen_stays_below_jit_method_size_limit(spark, odd_dir, capsys):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        layers.gold_features(spark, odd_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_single_indicator_prunes_unused_columns_and_windows(spark, sample_dir, capsys):
    plan = get_query_plan(indicators.log_returns(spark, sample_dir), capsys)
    assert "struct<symbol:string,close:double,event_time:timestamp>" in plan
    assert plan.count("- Window ") == 1 and "avg(" not in plan


def test_risk_profile_scans_quotes_once(spark, odd_dir, capsys):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        plan = get_query_plan(
            risk.compute_risk_profile(load_quote_history(spark, odd_dir)), capsys
        )
    assert plan.count("FileScan") == 1


def test_partial_deduplication_runs_before_shuffle(spark, sample_dir, capsys):
    plan = get_query_plan(layers.dedup_best_row(spark, sample_dir), capsys)
    assert re.search(r"Exchange .*WindowGroupLimit .*Partial", plan, re.DOTALL)


@pytest.mark.parametrize("one_in", [1, 2, 20])
def test_lower_tail_summary_is_exact(spark, one_in):
    rng = random.Random(one_in)
    groups = {
        "mixed": [rng.gauss(0, 1) * 10 ** rng.randint(-9, 3) for _ in range(999)],
        "narrow": [1 + rng.randint(0, 50) * 1e-9 for _ in range(400)],
        "zeros": [0.0] * 70 + [-0.0, -1.0, 5e-324],
        "single": [3.0],
    }
    rows = [(name, x) for name, values in groups.items() for x in [*values, None]]
    expected = []
    for name, values in groups.items():
        tail = sorted(values)[: math.ceil(len(values) / one_in)]
        expected.append(
            {"name": name, "highest": tail[-1], "mean": sum(tail) / len(tail)}
        )
    df = spark.createDataFrame(rows, "name string, x double")
    actual = summarise_lower_tail(df, ["name"], "x", one_in)
    assert_same_rows(actual, expected, 1e-12, 0)


def test_long_chain_forms_one_connected_component(spark):
    edges = [(n, n + 1) for n in range(299)] + [(400, n) for n in range(400, 450)]
    components = connected_components(
        spark.range(500).toDF("node"),
        spark.createDataFrame(edges, "a bigint, b bigint"),
    )
    sizes = components.groupBy("component").count().collect()
    assert sorted(size for _, size in sizes) == [1] * 150 + [50, 300]


def test_connected_components_handles_hubs_and_chains_without_broadcast(
    spark, no_broadcast
):
    edges = [(0, n) for n in range(1, 1500)] + [(n, 2999) for n in range(1500, 2999)]
    edges += [(1499, 3000), *((n, n + 1) for n in range(3000, 3008)), (3010, 3011)]
    components = connected_components(
        spark.range(3013).toDF("node"),
        spark.createDataFrame(edges, "a bigint, b bigint"),
    )
    groups = (
        components.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert all(component in members for component, members in groups)
    assert sorted(members for _, members in groups) == [
        [*range(1500), *range(3000, 3009)],
        [*range(1500, 3000)],
        [3009],
        [3010, 3011],
        [3012],
    ]


def test_correlations_are_numerically_stable_for_low_variance_returns(spark):
    noise = np.random.default_rng(0).normal(size=(3, 1500)) * [[1e-7], [1e-7], [1e-2]]
    closes = np.exp(np.cumsum(0.01 + noise + noise[0], axis=1))
    rows = [
        row
        for symbol, prices in zip("ABC", closes)
        for row in make_typed_rows(prices, symbol, step=3600)
    ]
    expected = np.corrcoef(np.log(closes[:, 1:] / closes[:, :-1]))
    peers = correlation.find_correlated_peers(
        make_typed_df(spark, rows), block_symbols=2
    ).collect()
    assert len(peers) == 6
    for row in peers:
        pair = "ABC".index(row.symbol), "ABC".index(row.peer)
        assert row.correlation == pytest.approx(expected[pair], abs=1e-8)


def test_correlations_are_independent_of_block_size(spark, data_dir):
    quotes = load_quote_history(spark, data_dir)
    peers = correlation.find_correlated_peers(quotes, block_symbols=3)
    assert_same_rows(peers, run_sql(definitions.CORRELATED_PEERS, data_dir))
    groups = correlation.find_correlated_groups(quotes, block_symbols=3)
    assert_same_rows(groups, run_sql(definitions.CORRELATED_SYMBOL_GROUPS, data_dir))
