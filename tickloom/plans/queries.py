"""Query entry points that run the layer jobs against a data directory.

Queries that write tables do so in a new ``Workspace`` and return the data read back from it.
"""

from __future__ import annotations

from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.flatten import conform_types, nested_to_json
from tickloom.operators.series import price_series
from tickloom.plans import bronze, gold, refresh, silver
from tickloom.schema import SILVER_COLUMNS
from tickloom.scratch import new_scratch_path
from tickloom.sources import datasets
from tickloom.sources.columns import DECLARED_TYPES
from tickloom.sources.payloads import infer_fields
from tickloom.sources.service import RecordedService, poll_quotes
from tickloom.sources.tables import TableLayout, Table, read_table
from tickloom.sources.workspace import Workspace

_CHANGE_LOG = TableLayout("The rows that merges put into silver.")


def quote_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll every known symbol, replaying recorded responses instead of calling the service."""
    payloads = datasets.payloads(spark, data_dir)
    service = RecordedService.record(payloads, new_scratch_path(spark, "recording"))
    symbols = payloads.select(F.col("polled_symbol").alias("symbol"))
    return poll_quotes(symbols, service, tasks=service.shards, threads=1)


def snapshot_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the payload schema: every key, its column type and when it first appeared."""
    return infer_fields(datasets.payloads(spark, data_dir))


def snapshot_nested_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the nested columns of parsed snapshots as JSON strings."""
    return nested_to_json(datasets.load(spark, data_dir, "quote_snapshots"))


def snapshot_type_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast parsed snapshots to the five column types that bronze supports."""
    return conform_types(datasets.load(spark, data_dir, "quote_snapshots"))


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the payloads in daily batches and return the bronze table's declared fields."""
    table = Workspace(spark).table("bronze")
    bronze.ingest_daily_batches(datasets.payloads(spark, data_dir), table)
    return select_declared_fields(read_table(spark, table))


def bronze_schema_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the payloads in daily batches and report each batch's row counts and new fields."""
    table = Workspace(spark).table("bronze")
    reports = bronze.ingest_daily_batches(datasets.payloads(spark, data_dir), table)
    running_totals = accumulate(report.rows_written for report in reports.values())
    return spark.createDataFrame(
        [
            (
                day,
                report.rows_written,
                total,
                ",".join(report.new_fields),
                report.field_count,
            )
            for (day, report), total in zip(reports.items(), running_totals)
        ],
        "ingest_date date, rows_written bigint, rows_total bigint, "
        "new_fields string, field_count bigint",
    )


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the payloads that bronze rejects, with the rejection reason."""
    table = Workspace(spark).table("quarantine")
    bronze.quarantine_payloads(datasets.payloads(spark, data_dir), table)
    return read_table(spark, table).drop("ingest_date")


def typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every string-typed raw quote to the silver schema; invalid values become null."""
    raw_quotes = datasets.load(spark, data_dir, "bronze_text_quotes")
    return silver.to_typed_quotes(raw_quotes).select(*SILVER_COLUMNS)


def valid_quote_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid raw quotes, typed but not yet deduplicated."""
    return silver.get_valid_quotes(datasets.load_raw_quotes(spark, data_dir)).select(
        *SILVER_COLUMNS
    )


def dedup_best_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked version of each valid raw quote without writing a table."""
    return silver.to_silver_quotes(datasets.load_raw_quotes(spark, data_dir)).select(
        *SILVER_COLUMNS
    )


def series_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price series that gold is computed from."""
    series = price_series(datasets.load_quote_history(spark, data_dir))
    return series.select(
        "symbol", "event_time", "event_date", "close", "high", "low", "volume"
    )


def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from the raw quotes."""
    return _rebuild_and_read_silver(datasets.load_raw_quotes(spark, data_dir))


def silver_rebuild_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from raw quotes whose fields are all strings."""
    return _rebuild_and_read_silver(
        datasets.load(spark, data_dir, "bronze_text_quotes")
    )


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the updates into the quote history and return each quote with its merge outcome."""
    workspace = Workspace(spark)
    table = workspace.table("silver")
    change_log = Table(spark, workspace.table("changes"), _CHANGE_LOG)
    silver.import_silver(datasets.load_quote_history(spark, data_dir), table)
    join_keys = ["symbol", "event_time"]
    silver.merge_quotes(
        _load_timestamped_updates(spark, data_dir),
        table,
        lambda changes: change_log.append(
            changes.select(*join_keys, "outcome", "event_date")
        ),
    )
    return (
        read_table(spark, table)
        .filter(F.col("event_time").isNotNull())
        .join(change_log.read().drop("event_date"), join_keys, "left")
        .select(
            *SILVER_COLUMNS, F.coalesce("outcome", F.lit("unchanged")).alias("outcome")
        )
    )


def gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gold rows from the quote history without writing a table."""
    return gold.gold_features(datasets.load_quote_history(spark, data_dir)).select(
        *gold.GOLD_COLUMNS
    )


def gold_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold from the quote history."""
    workspace = Workspace(spark)
    source = workspace.view(datasets.load_quote_history(spark, data_dir), "silver")
    gold.rebuild_gold(spark, source, workspace.table("gold"))
    return read_gold(spark, workspace)


def gold_date_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 2, 24),
    last_day: date = date(2025, 2, 26),
) -> DataFrame:
    """Backfill gold for a date range from the quote history."""
    workspace = Workspace(spark)
    source = workspace.view(datasets.load_quote_history(spark, data_dir), "silver")
    gold.backfill_gold(spark, source, workspace.table("gold"), first_day, last_day)
    return read_gold(spark, workspace)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold from the quote history, then apply the updates incrementally."""
    workspace = Workspace(spark)
    silver_table = workspace.table("silver")
    gold_table = workspace.table("gold")
    silver.import_silver(datasets.load_quote_history(spark, data_dir), silver_table)
    gold.rebuild_gold(spark, silver_table, gold_table)
    refresh.incremental_refresh(
        _load_timestamped_updates(spark, data_dir), silver_table, gold_table
    )
    return read_gold(spark, workspace)


def bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from the raw quotes, then gold from silver."""
    workspace = Workspace(spark)
    source = workspace.view(datasets.load_raw_quotes(spark, data_dir), "bronze")
    refresh.rebuild_layers(
        spark, source, workspace.table("silver"), workspace.table("gold")
    )
    return read_gold(spark, workspace)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze, silver and gold from the payloads, starting with no existing tables."""
    workspace = Workspace(spark)
    tables = map(workspace.table, ("bronze", "silver", "gold"))
    refresh.full_refresh(datasets.payloads(spark, data_dir), *tables)
    return read_gold(spark, workspace)


def select_declared_fields(bronze_df: DataFrame) -> DataFrame:
    """Select the declared bronze columns, filling any not yet in the schema with nulls."""
    fields = (
        (F.col(key.lower()) if key.lower() in bronze_df.columns else F.lit(None))
        .cast(column_type)
        .alias(key.lower())
        for key, column_type in DECLARED_TYPES.items()
    )
    return bronze_df.select("poll_id", "ingest_date", *fields)


def read_gold(spark: SparkSession, workspace: Workspace) -> DataFrame:
    """Read the published columns of a workspace's gold table."""
    return read_table(spark, workspace.table("gold")).select(*gold.GOLD_COLUMNS)


def _rebuild_and_read_silver(raw_quotes: DataFrame) -> DataFrame:
    spark = raw_quotes.sparkSession
    workspace = Workspace(spark)
    table = workspace.table("silver")
    silver.rebuild_silver(spark, workspace.view(raw_quotes, "bronze"), table)
    return read_table(spark, table).select(*SILVER_COLUMNS)


def _load_timestamped_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.get_timestamped_quotes(
        datasets.load(spark, data_dir, "quote_updates")
    )
