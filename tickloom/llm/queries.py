"""Predefined corpus queries over a directory of ``documents``, ``labels`` and ``pages`` tables.

Tokenizer files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment
variable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import bpe, packing, toxicity
from tickloom.llm.corpus import in_fold, read_table
from tickloom.llm.exact_dedup import exact_duplicates
from tickloom.llm.language_model import fit_language_model, score_texts
from tickloom.llm.line_dedup import drop_shared_lines
from tickloom.llm.near_dedup import near_duplicates
from tickloom.llm.quality import fit_quality, score_quality
from tickloom.llm.wrappers import extract_main_text

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# Holdout splits, given as the (number of folds, remainder) arguments to ``in_fold``.
LABEL_FOLD = 3, 1
TEXT_FOLD = 7, 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a third of the labels held out from training."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        in_fold(*LABEL_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate cluster and flag one per cluster to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents")).drop("text_key")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack every document into 2048-token sequences, with a checksum for each piece."""
    return packing_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning hashes of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(
        docs, _tokenizer(tokenizer_dir, BYTE_TOKENIZER), decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model, holding out a seventh of them from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*TEXT_FOLD)
    model = fit_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every document to the canonical one among its exact duplicates, ignoring whitespace."""
    return exact_duplicates(read_table(spark, data_dir, "documents")).drop("text_key")


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by at least five documents and hash each document's remaining text."""
    return drop_shared_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, with a third of the labels held out from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = classify_quality(docs, read_table(spark, data_dir, "labels"))
    return predictions.drop("text_key").withColumn("held_out", in_fold(*LABEL_FOLD))


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the training split.

    Toxic labels are the confirmed positives. Other labels are only used to estimate the prior.
    """
    train_docs = docs.filter(~in_fold(*LABEL_FOLD))
    train_labels = labels.select("doc_id", "toxic").join(
        train_docs.select("doc_id"), "doc_id", "left_semi"
    )
    prior = train_labels.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0] or 0.0
    return toxicity.fit_toxicity(train_docs, train_labels.filter("toxic = 1"), prior)


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit and score quality for documents without URLs, with ``source``/``lang`` as host/path."""
    model = fit_quality(docs, labels.filter(~in_fold(*LABEL_FOLD)))
    return score_quality(docs, model, host="source", path="lang")


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Compute the packing layout, replacing token ids with a checksum to avoid shuffling them."""
    pieces = packing.token_pieces(docs, _tokenizer(tokenizer_dir, WORD_TOKENIZER))
    return packing.place_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def _tokenizer(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
