"""Shared helpers for reading, identifying, sampling and filtering documents.

Operators read only ``doc_id`` and ``text``, so other input columns cannot cause name collisions.
Null text is treated as an empty string. IDs may be null or duplicated, so rows are identified by a
composite key of the ID and a text hash, ``text_key``. Rows that match on both are duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.joins import fits_broadcast
from tickloom.scratch import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``pages`` from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str | Column) -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("string"), F.lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` (with nulls as empty strings) and any ``extra_cols``."""
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text"), *extra_cols
    )


def text_key() -> Column:
    """Return the text hash used to distinguish rows with the same ID."""
    return F.xxhash64(text_or_empty("text")).alias("text_key")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check if the ID string's CRC-32 modulo ``num_folds`` is ``fold``. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def bounded_sample(df: DataFrame, limit: int, seed: int) -> DataFrame:
    """Deterministically sample up to ``limit`` rows of a narrow DataFrame by hashing ``doc_id``."""
    sample_key = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2**52)) / 2**52
    # Pre-filter to avoid sending ``limit`` rows from every task to the final task.
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(sample_key < fraction).orderBy(sample_key, *df.columns).limit(limit)
    )


def keep_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter ``docs`` to the rows marked as kept in ``keep_flags``, preserving all columns.

    ``keep_flags`` has ``doc_id``, ``text_key`` and ``kept`` for each row. Duplicates with mixed
    flags are deduplicated to one row. Texts are shuffled for the join only if there are too many
    dropped keys to broadcast.
    """
    dropped_keys = materialize(
        keep_flags.groupBy("doc_id", "text_key")
        .agg(F.bool_and("kept").alias("always"), F.bool_or("kept").alias("once"))
        .filter(~F.col("always")),
        "dropped-documents",
    )
    num_dropped, num_mixed = dropped_keys.agg(F.count("*"), F.count_if("once")).first()
    join_hint = (
        "broadcast" if fits_broadcast(docs.sparkSession, num_dropped) else "merge"
    )
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"), text_key(), F.struct("*").alias("row")
    )

    def join_on_keys(keys: DataFrame, how: str) -> DataFrame:
        keys = keys.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
        condition = F.col("doc_id").eqNullSafe(F.col("id")) & (
            F.col("text_key") == F.col("key")
        )
        return keyed_docs.join(keys.hint(join_hint), condition, how)

    retained_docs = join_on_keys(dropped_keys, "left_anti")
    if num_mixed:
        deduped = join_on_keys(dropped_keys.filter("once"), "left_semi").dropDuplicates(
            ["doc_id", "text_key"]
        )
        retained_docs = retained_docs.unionByName(deduped)
    return retained_docs.select("row.*")
