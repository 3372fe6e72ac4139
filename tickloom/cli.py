"""Command-line entry point for running jobs from a scheduler."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.catalog import all_queries
from tickloom.plans import compaction
from tickloom.plans.bronze import quarantine_payloads
from tickloom.plans.gold import GOLD, backfill_gold
from tickloom.plans.refresh import full_refresh, incremental_refresh, rebuild_layers
from tickloom.plans.silver import SILVER, get_valid_quotes
from tickloom.quality.storage import find_stale_gold_days
from tickloom.schema import PAYLOAD_SCHEMA
from tickloom.scratch import releasing_scratch
from tickloom.session import build_session
from tickloom.sources.tables import Table, read_table
from tickloom.streaming import layers
from tickloom.streaming.runner import EVERY_MINUTE


def poll(
    spark: SparkSession, symbols: str, fetch: str, payloads: str, checkpoint: str
) -> None:
    """Poll the quote service every minute and write the responses to the landing directory."""
    symbols_df = spark.read.text(symbols).toDF("symbol")
    polling_query = layers.start_polling(
        symbols_df, pkgutil.resolve_name(fetch), payloads, checkpoint
    )
    polling_query.awaitTermination()


def refresh(
    spark: SparkSession,
    payloads: str,
    bronze: str,
    silver: str,
    gold: str,
    rejects: str | None = None,
) -> None:
    """Append a directory of payloads to bronze, then rebuild silver and gold."""
    print(
        full_refresh(
            _read_payloads(spark, payloads), bronze, silver, gold, quarantine=rejects
        )
    )


def follow(
    spark: SparkSession,
    payloads: str,
    bronze: str,
    silver: str,
    gold: str,
    checkpoint: str,
    once: bool = False,
    rejects: str | None = None,
) -> None:
    """Incrementally stream new files from a landing directory through bronze, silver and gold."""
    stream_df = spark.readStream.schema(PAYLOAD_SCHEMA).parquet(payloads)
    trigger_interval = None if once else EVERY_MINUTE
    layers.start_all_layers(
        stream_df,
        bronze,
        silver,
        gold,
        checkpoint,
        trigger_interval,
        quarantine=rejects,
    ).awaitTermination()


def rebuild(spark: SparkSession, bronze: str, silver: str, gold: str) -> None:
    """Rebuild silver and gold from bronze."""
    print(
        "{} silver rows, {} gold rows".format(
            *rebuild_layers(spark, bronze, silver, gold)
        )
    )


def merge(spark: SparkSession, raw: str, silver: str, gold: str) -> None:
    """Merge raw quotes into silver and recompute the affected gold partitions."""
    incremental_refresh(get_valid_quotes(spark.read.parquet(raw)), silver, gold)


def backfill(
    spark: SparkSession, silver: str, gold: str, first_day: date, last_day: date
) -> None:
    """Recompute gold for a date range."""
    print(backfill_gold(spark, silver, gold, first_day, last_day), "gold rows")


def verify(spark: SparkSession, silver: str, gold: str) -> None:
    """Compare gold with a rebuild from silver, and fail if any day needs a backfill."""
    stale_days = sorted(
        find_stale_gold_days(
            read_table(spark, silver), read_table(spark, gold)
        ).collect()
    )
    for day in stale_days:
        print("{}: {} missing, {} surplus and {} changed rows".format(*day))
    if stale_days:
        raise SystemExit(f"{gold} is out of date")
    print(gold, "is up to date")


def quarantine(spark: SparkSession, payloads: str, table: str) -> None:
    """Quarantine payloads that cannot be ingested into bronze, with the rejection reason."""
    print(
        quarantine_payloads(_read_payloads(spark, payloads), table), "rejected payloads"
    )


def compact(
    spark: SparkSession,
    bronze: str,
    silver: str | None = None,
    gold: str | None = None,
    target_mb: int = 128,
) -> None:
    """Compact small files in bronze and, if specified, in silver and gold."""
    compacted_days = compaction.compact(spark, bronze, target_mb * 2**20)
    for table_name, layout in (silver, SILVER), (gold, GOLD):
        if table_name:
            compacted_days += compaction.compact_sorted(
                Table(spark, table_name, layout), target_mb * 2**20
            )
    print(len(compacted_days), "days compacted")


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a built-in query against a data directory."""
    with releasing_scratch():
        result_df = all_queries()[name](spark, data_dir)
        if output:
            result_df.write.parquet(output)
        else:
            result_df.show(truncate=False)


def queries() -> None:
    """List the built-in queries and their descriptions."""
    for name, function in all_queries().items():
        print(f"{name}: {inspect.getdoc(function)}")


# Each command's options are derived from its function's parameters, excluding the Spark session.
_JOBS = (
    poll,
    refresh,
    follow,
    rebuild,
    merge,
    backfill,
    verify,
    quarantine,
    compact,
    query,
)
_COMMANDS = (*_JOBS, queries)
_OPTIONS = {
    "symbols": {"help": "text file with one symbol per line"},
    "fetch": {"help": "module:function that returns the JSON answer for a symbol"},
    "payloads": {"help": f"Parquet folder with the columns {PAYLOAD_SCHEMA}"},
    "raw": {"help": "Parquet folder with the vendor's fields, named as in bronze"},
    "bronze": {"help": "name of the bronze table"},
    "silver": {"help": "name of the silver table"},
    "gold": {"help": "name of the gold table"},
    "table": {"help": "name of the table to append to"},
    "rejects": {
        "help": "name of a table that keeps the payloads which bronze cannot take"
    },
    "checkpoint": {"help": "shared folder in which the stream keeps its progress"},
    "once": {"help": "catch up and stop", "action": "store_true"},
    "first_day": {"help": "first UTC day, as YYYY-MM-DD", "type": date.fromisoformat},
    "last_day": {"help": "last UTC day, included", "type": date.fromisoformat},
    "target_mb": {
        "help": "size of the merged files (default: %(default)s)",
        "type": int,
    },
    "name": {
        "help": "one of: %(choices)s",
        "choices": sorted(all_queries()),
        "metavar": "NAME",
    },
    "data_dir": {"help": "folder that holds the input tables as <table>.parquet"},
    "output": {
        "help": "new Parquet folder for the result; without it the first rows are shown"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    command = options.pop("command")
    if command in _JOBS:
        options["spark"] = SparkSession.getActiveSession() or build_session()
    command(**options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tickloom", description="Market-quote jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in _COMMANDS:
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=required,
                default=None if required else parameter.default,
                **_OPTIONS[parameter.name],
            )
    return parser


def _read_payloads(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PAYLOAD_SCHEMA).parquet(path)
