"""Tests for CLI commands, run sequentially against the same tables as a scheduler would."""

import json

import pytest

from tests.support import (
    EPOCH_MIDNIGHT,
    MIDNIGHT,
    assert_same_rows,
    list_data_files,
    make_raw_df,
    make_raw_row,
)
from tickloom.catalog import all_queries
from tickloom.cli import main
from tickloom.schema import PAYLOAD_SCHEMA
from tickloom.sources.tables import read_table


def run(command, *flags, **options):
    main(
        [
            command,
            *flags,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def write_payloads(spark, output_dir, prices):
    """Append one synthetic response per (minute, price) entry, plus one non-JSON payload."""
    responses = [
        {
            "symbol": "A",
            "regularMarketPrice": price,
            "regularMarketTime": EPOCH_MIDNIGHT + 60 * n,
        }
        for n, price in prices.items()
    ]
    payloads = [*map(json.dumps, responses), "Try again later"]
    rows = [
        (100 * min(prices) + n, "A", MIDNIGHT, payload)
        for n, payload in enumerate(payloads)
    ]
    spark.createDataFrame(rows, PAYLOAD_SCHEMA).write.mode("append").parquet(output_dir)


def closes(spark, gold):
    return [
        row.price_close
        for row in read_table(spark, gold).orderBy("event_time").collect()
    ]


def test_batch_commands_end_to_end(spark, workspace, capsys):
    bronze, silver, gold = map(workspace.table, ("bronze", "silver", "gold"))
    payloads_dir = workspace.path("payloads")
    corrections_dir = workspace.path("corrections")
    write_payloads(spark, payloads_dir, {0: 10, 1: 11})
    for _ in range(2):
        run("refresh", payloads=payloads_dir, bronze=bronze, silver=silver, gold=gold)
    assert "rows_loaded=2, silver_rows=2, gold_rows=2" in capsys.readouterr().out

    run("compact", bronze=bronze)
    assert len(list_data_files(workspace, "bronze")["2024-01-01"]) == 1
    run("quarantine", payloads=payloads_dir, table=workspace.table("rejected"))
    assert "1 rejected" in capsys.readouterr().out

    make_raw_df(spark, [make_raw_row("A", 60, 12)]).write.parquet(corrections_dir)
    run("merge", raw=corrections_dir, silver=silver, gold=gold)
    gold_copy = workspace.table("copy")
    run(
        "backfill",
        silver=silver,
        gold=gold_copy,
        first_day="2024-01-01",
        last_day="2024-01-01",
    )
    assert closes(spark, gold) == closes(spark, gold_copy) == [10, 12]

    run("rebuild", bronze=bronze, silver=silver, gold=gold)
    assert closes(spark, gold) == [10, 11]

    run("verify", silver=silver, gold=gold)
    with pytest.raises(SystemExit, match="out of date"):
        run("verify", silver=silver, gold=gold_copy)
    assert (
        "2024-01-01: 0 missing, 0 surplus and 1 changed rows" in capsys.readouterr().out
    )


def test_follow_ingests_each_file_once(spark, workspace):
    tables = {name: workspace.table(name) for name in ("bronze", "silver", "gold")}
    paths = {name: workspace.path(name) for name in ("payloads", "checkpoint")}
    for prices in ({0: 10, 2: 12}, {1: 11}):
        write_payloads(spark, paths["payloads"], prices)
        run("follow", "--once", **paths, **tables)
    assert read_table(spark, tables["bronze"]).count() == 3
    assert closes(spark, tables["gold"]) == [10, 11, 12]


def test_runs_query_by_name(spark, workspace, odd_dir):
    run("query", name="daily_vwap", data_dir=odd_dir, output=workspace.path("result"))
    result_df = spark.read.parquet(workspace.path("result"))
    assert_same_rows(result_df, all_queries()["daily_vwap"](spark, odd_dir))


def test_lists_all_queries_with_descriptions(capsys):
    run("queries")
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())


@pytest.mark.parametrize(
    "arguments", [[], ["compact"], ["query", "--name=x", "--data-dir=y"]]
)
def test_exits_on_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
