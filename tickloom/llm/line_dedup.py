"""Deduplicate lines shared by many documents, using only DataFrame functions.

The line index is an LSM-style set of sorted runs organized in levels. Each batch finds its new
lines with a sort-merge anti-join against the existing runs, then writes a new run. Full levels are
compacted, so a batch joins a logarithmic number of runs and earlier batches are never reread.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.corpus import WHITE_SPACE, text_key, select_texts
from tickloom.llm.partitioning import id_bounds, id_range_index, skew_join
from tickloom.scratch import materialize, new_scratch_path
from tickloom.sources.workspace import Workspace

MIN_LENGTH = 40
MIN_DOCUMENTS = 5

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class LineIndex:
    """Incremental index of the owner and document count of each line hash.

    The owner is the largest document id in the first batch containing the line. Runs are tables
    bucketed and sorted by hash, so joins shuffle only the incoming batch. A document must not span
    batches. Once a level has ``fanout`` runs, they are compacted into one run in the next level.
    """

    def __init__(
        self, spark: SparkSession, fanout: int = 2, buckets: int | None = None
    ):
        self.spark = spark
        self.fanout = fanout
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []
        self._workspace = Workspace(spark)
        self._numbers = count()

    def runs(self) -> list[DataFrame]:
        """Return the stored runs, oldest and largest first."""
        return [
            self.spark.table(name) for level in reversed(self.levels) for name in level
        ]

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return the rows of ``lines`` whose ``line_hash`` is not yet indexed."""
        for run in self.runs():
            lines = lines.join(
                run.select("line_hash").hint("merge"), "line_hash", "left_anti"
            )
        return lines

    def add(self, lines: DataFrame) -> None:
        """Index a batch of ``line_hashes``, assigning owners to new lines and updating counts."""
        batch = (
            lines.select("line_hash", "doc_id")
            .distinct()
            .groupBy("line_hash")
            .agg(F.max("doc_id").alias("owner"), F.count("*").alias("documents"))
            .repartition(self.buckets, "line_hash")
        )
        new_lines = self.unseen(batch).withColumn("documents", F.lit(0))
        run = self._store(
            _merged(new_lines, batch.withColumn("owner", F.lit(None).cast("long")))
        )
        for level in self.levels:
            level.append(run)
            if len(level) < self.fanout:
                return
            run = self._store(reduce(_merged, map(self.spark.table, level)))
            while level:
                self.spark.sql(f"DROP TABLE {level.pop()}")
        self.levels.append([run])

    def shared_lines(self, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
        """Return ``line_hash, owner, documents`` for lines in at least ``min_documents`` docs."""
        empty = self.spark.createDataFrame(
            [], "line_hash binary, owner long, documents long"
        )
        return reduce(_merged, self.runs() or [empty]).filter(
            F.col("documents") >= min_documents
        )

    def _store(self, run: DataFrame) -> str:
        table_name = self._workspace.table(f"run_{next(self._numbers)}")
        writer = run.write.format("parquet").bucketBy(self.buckets, "line_hash")
        writer.sortBy("line_hash").saveAsTable(table_name)
        return table_name


def line_hashes(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``doc_id, text_key, line_number, line_hash`` for each sufficiently long line.

    Lines are trimmed and ASCII-lowercased before hashing. ``min_length`` applies after trimming.
    """
    exploded = F.posexplode(_split_lines()).alias("line_number", "line")
    lines = select_texts(docs, text_key()).select("doc_id", "text_key", exploded)
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
    # For ASCII lines, ``lower`` gives the same result as ``translate`` and is much faster.
    normalized = F.when(
        F.length("line") == F.octet_length("line"), F.lower("line")
    ).otherwise(F.translate("line", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()))
    eligible_lines = trimmed.filter(F.length("line") >= min_length)
    return eligible_lines.withColumn("line_hash", F.unhex(F.md5(normalized))).drop(
        "line"
    )


def remove_lines(
    docs: DataFrame, lines: DataFrame, shared_lines: DataFrame
) -> DataFrame:
    """Remove each shared line from every document except its owner.

    ``lines`` must be the ``line_hashes`` of ``docs``.
    """
    lines_to_drop = (
        skew_join(
            lines, materialize(shared_lines, "shared-lines"), ["line_hash"], "documents"
        )
        .filter(~F.col("doc_id").eqNullSafe(F.col("owner")))
        .groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
        .agg(F.collect_set("line_number").alias("dropped"))
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("id")) & (
        F.col("text_key") == F.col("key")
    )
    joined = select_texts(docs, text_key()).join(
        lines_to_drop.hint("merge"), join_condition, "left"
    )
    split_docs = joined.select(
        "doc_id",
        _split_lines().alias("lines"),
        F.sort_array(F.coalesce("dropped", F.array().cast("array<int>"))).alias(
            "dropped_lines"
        ),
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped_lines"
    )
    return split_docs.select(
        "doc_id",
        F.array_join(
            F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
        ).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        "dropped_lines",
    )


def drop_shared_lines(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = 3,
) -> DataFrame:
    """Deduplicate lines that appear in at least ``min_documents`` documents.

    Each such line is kept only in the document with the largest id. The corpus is loaded into a
    new index in ``batches`` descending id ranges; the batch count does not affect the result.

    A null or empty text counts as one empty line. Rows with the same id count as one document, but
    each produces its own output row. Null ids sort lowest. Empty input produces no rows.

    Returns ``doc_id, text, n_lines, dropped_lines``. ``dropped_lines`` has zero-based line numbers.
    """
    spark = docs.sparkSession
    bounds = id_bounds(docs, batches)
    hashed_lines = line_hashes(docs, min_length).withColumn(
        "batch", id_range_index(bounds)
    )
    scratch_path = new_scratch_path(spark, "line-hashes")
    hashed_lines.write.partitionBy("batch").parquet(scratch_path)
    lines = spark.read.schema(hashed_lines.schema).parquet(scratch_path)

    index = LineIndex(spark)
    for batch_id in reversed(range(max(len(bounds), 1))):
        index.add(lines.filter(F.col("batch") == batch_id))
    return remove_lines(docs, lines, index.shared_lines(min_documents))


def _merged(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Merge two runs, summing document counts and keeping each line's earliest owner."""
    newer = newer.withColumnsRenamed({"owner": "later_owner", "documents": "more"})
    return older.join(newer.hint("merge"), "line_hash", "full").select(
        "line_hash",
        F.coalesce("owner", "later_owner").alias("owner"),
        (F.zeroifnull("documents") + F.zeroifnull("more")).alias("documents"),
    )


def _split_lines() -> Column:
    return F.split("text", "\n")
