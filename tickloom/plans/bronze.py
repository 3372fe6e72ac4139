"""Bronze layer: the append-only log of raw quotes, partitioned by ingest date."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.clock import utc_date
from tickloom.operators.flatten import conform_types
from tickloom.scratch import scratch_folder, staged
from tickloom.sources.columns import (
    METADATA_COLUMNS,
    BatchProfile,
    to_bronze_columns,
    to_column_name,
    profile_batches,
)
from tickloom.sources.files import read_files
from tickloom.sources.payloads import filter_accepted_payloads, screened_payloads
from tickloom.sources.tables import TableLayout, Table

log = logging.getLogger(__name__)

BRONZE = TableLayout(
    "Raw quotes as they were loaded, never updated.", "ingest_date", key=("poll_id",)
)
QUARANTINE = TableLayout(
    "Answers of the quote service that bronze could not take.",
    "ingest_date",
    key=("poll_id",),
)


@dataclass(frozen=True)
class LoadReport:
    """Metrics for one batch: rows written and rejected, new fields and the resulting field count."""

    rows_written: int
    new_fields: tuple[str, ...]
    field_count: int
    rows_rejected: int = 0


def ingest_payloads(
    payloads: DataFrame,
    table: str,
    batch_id: int | None = None,
    quarantine: str | None = None,
) -> LoadReport:
    """Append valid payloads, with one lowercase column per top-level key.

    A new key adds a column whose type is inferred from its values; existing columns never change.
    With a ``batch_id``, retrying an interrupted batch is idempotent. Rejected payloads are
    counted, and written to the ``quarantine`` table if one is given.
    """
    with (
        screened_payloads(payloads) as screened_df,
        staged(screened_df, "screened") as staged_df,
    ):
        return ingest_screened(staged_df, table, batch_id, quarantine)


def ingest_screened(
    screened_df: DataFrame,
    table: str,
    batch_id: int | None = None,
    quarantine: str | None = None,
) -> LoadReport:
    """Like ``ingest_payloads``, for staged ``screened_payloads``. Call inside their ``with`` block."""
    if quarantine:
        _write_quarantine(screened_df, quarantine)
    profile = profile_batches(screened_df, F.lit(True))[True]
    return _append_batch(
        filter_accepted_payloads(screened_df), profile, table, batch_id
    )


def ingest_daily_batches(
    payloads: DataFrame, table: str, quarantine: str | None = None
) -> dict[date, LoadReport]:
    """Load a backlog as one batch per UTC day of ``polled_at``, oldest first."""
    spark = payloads.sparkSession
    ingest_date = F.col("ingest_date")
    dated_df = payloads.withColumn("ingest_date", utc_date("polled_at"))
    # Validate and partition the backlog by date once, so each batch scans only its own partition.
    with (
        screened_payloads(dated_df) as screened_df,
        scratch_folder(spark, "backlog") as staging_dir,
    ):
        screened_df.write.partitionBy("ingest_date").parquet(staging_dir)
        backlog_df = spark.read.schema(screened_df.schema).parquet(staging_dir)
        if not (profiles := profile_batches(backlog_df, ingest_date)):
            ingest_screened(backlog_df, table)
        if quarantine:
            _write_quarantine(backlog_df, quarantine)
        accepted_df = filter_accepted_payloads(backlog_df)
        return {
            day: _append_batch(
                accepted_df.filter(ingest_date == day), profiles[day], table
            )
            for day in sorted(profiles)
        }


def ingest_snapshots(
    snapshots_df: DataFrame, table: str, load_time_column: str = "loaded_at"
) -> int:
    """Append already parsed snapshots of any schema, and return the number of rows."""
    dated_df = conform_types(snapshots_df).withColumn(
        "ingest_date", utc_date(load_time_column)
    )
    return Table(snapshots_df.sparkSession, table, BRONZE).append(dated_df)


def ingest_files(
    spark: SparkSession,
    folders_by_format: Mapping[str, str],
    schema: StructType | str,
    table: str,
) -> int:
    """Append raw files from one folder per format, recording each row's ``file_format``."""
    source_dfs = (
        read_files(spark, folder, file_format, schema).withColumn(
            "file_format", F.lit(file_format)
        )
        for file_format, folder in folders_by_format.items()
    )
    return ingest_snapshots(reduce(DataFrame.unionByName, source_dfs), table)


def quarantine_payloads(payloads: DataFrame, table: str) -> int:
    """Store the payloads that ``ingest_payloads`` rejects, unchanged and with the rejection reason.

    Each ``poll_id`` is stored once, so reruns are idempotent. Returns the number of new rows.
    """
    with (
        screened_payloads(payloads) as screened_df,
        staged(screened_df.filter("reason IS NOT NULL"), "rejected") as rejected_df,
    ):
        return _write_quarantine(rejected_df, table)


def _write_quarantine(screened_df: DataFrame, table: str) -> int:
    source_columns = [
        name
        for name in screened_df.columns
        if name not in ("kinds", "bad_field", "reason")
    ]
    rejected_df = screened_df.filter("reason IS NOT NULL").select(
        *source_columns, "reason", "bad_field"
    )
    dated_df = rejected_df.withColumn("ingest_date", utc_date("polled_at"))
    return Table(screened_df.sparkSession, table, QUARANTINE).append_new(dated_df)


def _append_batch(
    accepted_df: DataFrame,
    profile: BatchProfile,
    table: str,
    batch_id: int | None = None,
) -> LoadReport:
    bronze = Table(accepted_df.sparkSession, table, BRONZE)
    stored_types = dict(bronze.read().dtypes) if bronze.exists() else {}
    batch_df = to_bronze_columns(accepted_df, profile, stored_types)
    rows_written = (
        bronze.append(batch_df)
        if batch_id is None
        else bronze.append_once(batch_df, batch_id)
    )

    new_fields = sorted(
        name for name in profile.fields if to_column_name(name) not in stored_types
    )
    field_count = len(stored_types.keys() - set(METADATA_COLUMNS)) + len(new_fields)
    # Warn when most payloads are rejected, so a service outage is not mistaken for a quiet market.
    level = logging.WARNING if profile.rejected > rows_written else logging.INFO
    counts = rows_written, profile.rejected, len(new_fields)
    log.log(level, "%s: %d rows written, %d rejected, %d new fields", table, *counts)
    return LoadReport(rows_written, tuple(new_fields), field_count, profile.rejected)
