"""Compact the small files created by frequent appends."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.plans.bronze import BRONZE
from tickloom.sources.tables import Day, Table, distinct_days, read_table

TARGET_FILE_BYTES = 128 * 1024 * 1024


def get_file_statistics(spark: SparkSession, table: str) -> DataFrame:
    """Return the number of data ``files`` and their total ``bytes`` per ingest date."""
    return (
        read_table(spark, table)
        .select("ingest_date", "_metadata.file_path", "_metadata.file_size")
        .distinct()
        .groupBy("ingest_date")
        .agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes"))
    )


def compact_sorted(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> list[Day]:
    """Compact a silver, gold or other table with sorted files, and return the rewritten days.

    A day is rewritten if any of its partitions has more than twice the target file count for its size.
    """
    table.recover()
    day_column = table.layout.day_column
    file_path = F.input_file_name().alias("path")
    splits_df = table.read().select(
        day_column, file_path, F.input_file_block_start(), F.input_file_block_length()
    )
    fragmented_df = (
        splits_df.toDF(day_column, "path", "start", "bytes")
        .distinct()
        .groupBy(day_column, F.regexp_replace("path", "[^/]*$", ""))
        .agg(F.countDistinct("path").alias("files"), F.sum("bytes").alias("bytes"))
        .filter(F.col("files") > 2 * F.ceil(F.col("bytes") / target_bytes))
    )
    if days := distinct_days(fragmented_df, day_column):
        table.rewrite_days(table.read_days(days))
    return days


def compact(
    spark: SparkSession, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> list[date]:
    """Rewrite bronze partitions that exceed the target file count for their size; return their dates."""
    bronze = Table(spark, table, BRONZE)
    bronze.recover()
    # Output files are numbered across all days; each day maps to (first file index, file count).
    file_ranges, total_files = {}, 0
    for day, file_count, size_bytes in sorted(
        get_file_statistics(spark, table).collect()
    ):
        target_files = math.ceil(size_bytes / target_bytes)
        if file_count > target_files:
            file_ranges[day] = (total_files, target_files)
            total_files += target_files

    if file_ranges:
        map_entries = ", ".join(
            f"DATE '{day}', array{file_range}"
            for day, file_range in file_ranges.items()
        )
        file_range = F.expr(f"map({map_entries})[ingest_date]")
        # Hashing the source file and row index spreads duplicates evenly and is deterministic on retry.
        row_hash = F.hash("_metadata.file_path", "_metadata.row_index")
        assigned_df = bronze.read_days(file_ranges).withColumn(
            "_file", file_range[0] + F.pmod(row_hash, file_range[1])
        )
        bronze.rewrite_days(
            assigned_df,
            lambda staged_df: staged_df.repartitionById(total_files, "_file"),
        )
    return list(file_ranges)
