"""Exact deduplication with heavy-hitter skew handling, using only the DataFrame API.

A Misra-Gries summary identifies candidate frequent digests. Their exact counts and canonical rows
are then computed and broadcast, so even a text that makes up a third of the corpus is deduplicated
map-side. Only the remaining low-frequency digests are shuffled, never the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.corpus import WHITE_SPACE, keep_documents, text_key, select_texts
from tickloom.scratch import truncate_lineage, materialize

COUNTERS = 1024
_SAMPLE_ROWS_PER_COUNTER = 8
_FAN_IN = 64


def exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Map each row to the canonical row among those with identical text, ignoring whitespace.

    The canonical row has the longest original text, with ties broken by smallest ID (nulls last).
    Null, empty and blank texts are equal. Duplicate rows each count toward ``group_size``, and only
    one is marked ``kept``. Small and empty inputs are supported. ``counters`` bounds the broadcast
    size without affecting the result: no shuffled digest exceeds ``1 / (counters + 1)`` of the rows.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256, text_key``.
    """
    normalized = F.regexp_replace("text", f"[{WHITE_SPACE}]+", "")
    sort_key = F.struct(
        (-F.length("text")).alias("brevity"),
        F.col("doc_id").isNull().alias("anonymous"),
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
    )
    digests = materialize(
        select_texts(docs).select(
            F.unhex(F.sha2(normalized, 256)).alias("digest"),
            sort_key.alias("rank"),
            text_key(),
        ),
        "digests",
    )
    num_rows = digests.count()
    candidates = heavy_hitters(digests, "digest", num_rows, counters).select("digest")
    min_rank, group_size = F.min("rank"), F.count("*")
    hot_keys = truncate_lineage(
        digests.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(min_rank.alias("winner"), group_size.alias("group_size"))
        .filter(F.col("group_size") * (counters + 1) > num_rows)
    )

    digest_window = Window.partitionBy("digest")
    non_skewed = digests.join(F.broadcast(hot_keys), "digest", "left_anti").withColumns(
        {
            "winner": min_rank.over(digest_window),
            "group_size": group_size.over(digest_window),
        }
    )
    return non_skewed.unionByName(digests.join(F.broadcast(hot_keys), "digest")).select(
        "rank.doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("rank.row") == F.col("winner.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_key",
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Deduplicate ``docs`` using ``exact_duplicates``, preserving all columns."""
    return keep_documents(docs, exact_duplicates(docs, counters))


def heavy_hitters(
    df: DataFrame, column: str, num_rows: int, counters: int
) -> DataFrame:
    """Compute a Misra-Gries summary with at most ``counters`` values and their estimated counts.

    ``df`` must be materialized and have ``num_rows`` rows. Estimates undercount by at most
    ``num_rows / (counters + 1)``, so every value more frequent than that is included. Blocks of
    rows are summarized independently and merged in a tree (Agarwal et al., "Mergeable Summaries",
    2012), so each step processes a bounded number of summaries.
    """
    num_blocks = max(1, -(-num_rows // (_SAMPLE_ROWS_PER_COUNTER * counters)))
    # Assign contiguous chunks of rows to blocks so tasks can pre-aggregate before the shuffle.
    chunk_id = F.floor(F.monotonically_increasing_id() / counters)
    block_id = F.pmod(F.xxhash64(chunk_id), F.lit(num_blocks))
    summary = df.select(column, block_id.alias("block"), F.lit(1).alias("estimate"))
    while True:
        summary = _merge_summaries(summary, column, counters)
        if num_blocks == 1:
            return summary.drop("block")
        summary = summary.withColumn("block", F.floor(F.col("block") / _FAN_IN))
        num_blocks = -(-num_blocks // _FAN_IN)


def _merge_summaries(summary: DataFrame, column: str, counters: int) -> DataFrame:
    """Sum each block's counters, then decrement them so at most ``counters`` remain positive."""
    merged = summary.groupBy("block", column).agg(F.sum("estimate").alias("estimate"))
    block_window = (
        Window.partitionBy("block")
        .orderBy(F.desc("estimate"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    decrement = F.coalesce(
        F.nth_value("estimate", counters + 1).over(block_window), F.lit(0)
    )
    return merged.withColumn("estimate", F.col("estimate") - decrement).filter(
        "estimate > 0"
    )
