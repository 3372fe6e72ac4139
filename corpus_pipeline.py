"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage consumes the output of the previous stage. All stages except the last return a subset
of their input rows with the schema unchanged. ``sf_dir`` is the directory containing the
``documents`` and ``labels`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.corpus import keep_documents, read_table
from tickloom.llm.exact_dedup import drop_exact_duplicates
from tickloom.llm.near_dedup import drop_near_duplicates
from tickloom.llm.queries import packing_layout, classify_quality, train_toxicity_model
from tickloom.llm.toxicity import drop_toxic
from tickloom.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely than not to be low quality, or that contain no words."""
    return keep_documents(
        docs, classify_quality(docs, read_table(spark, sf_dir, "labels"))
    )


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on this stage's input and drop the documents it flags."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match, ignoring whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece a training sequence and an offset within it."""
    return packing_layout(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("toxicity", filter_toxicity),
    ("exact_dedup", remove_copies),
    ("minhash_near_dedup", remove_near_copies),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
