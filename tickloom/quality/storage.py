"""Integrity checks for stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.shards import SHARD_COLUMN, in_shards
from tickloom.plans.compaction import TARGET_FILE_BYTES, compact, get_file_statistics
from tickloom.plans.gold import GOLD_COLUMNS, gold_features
from tickloom.scratch import truncate_lineage
from tickloom.settings import DEFAULT_SETTINGS, IndicatorSettings
from tickloom.sources.tables import read_table


def compact_and_audit(
    spark: SparkSession, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a bronze table and count rows, distinct rows and files per ingest date."""

    def get_file_counts(alias: str) -> DataFrame:
        return get_file_statistics(spark, table).select(
            "ingest_date", F.col("files").alias(alias)
        )

    files_before = truncate_lineage(get_file_counts("files_before"))
    compact(spark, table, target_bytes)
    compacted = read_table(spark, table)
    # Shard first: most rows are distinct, so map-side aggregation would buffer whole files uncompressed.
    return (
        in_shards(compacted, F.unix_date("ingest_date"), compacted.columns)
        .groupBy(*compacted.columns, SHARD_COLUMN)
        .agg(F.count("*").alias("_copies"))
        .groupBy("ingest_date")
        .agg(F.sum("_copies").alias("stored_rows"), F.count("*").alias("distinct_rows"))
        .join(files_before, "ingest_date")
        .join(get_file_counts("files_after"), "ingest_date")
    )


def find_stale_gold_days(
    silver: DataFrame, gold: DataFrame, settings: IndicatorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the dates that need a backfill because stored gold differs from a rebuild.

    Rows are compared by a 64-bit hash of their values, so only keys and hashes are shuffled.
    """
    join_keys = ["event_date", "symbol", "event_time"]
    value_columns = [F.col(name) for name in GOLD_COLUMNS if name not in join_keys]
    # xxhash64 skips nulls, so include a null flag for each column.
    row_hash = F.xxhash64(
        *value_columns, *(column.isNull() for column in value_columns)
    )
    rebuilt = gold_features(silver, settings).select(
        *join_keys, row_hash.alias("rebuilt")
    )
    return (
        rebuilt.join(
            gold.select(*join_keys, row_hash.alias("stored")), join_keys, "full"
        )
        .filter(~F.col("rebuilt").eqNullSafe(F.col("stored")))
        .groupBy("event_date")
        .agg(
            F.count_if(F.col("stored").isNull()).alias("missing_rows"),
            F.count_if(F.col("rebuilt").isNull()).alias("surplus_rows"),
            F.count_if(F.col("rebuilt") != F.col("stored")).alias("changed_rows"),
        )
    )
