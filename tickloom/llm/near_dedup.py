"""Cluster near-duplicates using BagMinHash LSH and exact weighted Jaccard verification.

Documents with identical shingle bags are deduplicated first. The rest are grouped into LSH band
buckets, shuffling only one byte per signature component, and likely matches form candidate
clusters. Only then are full texts shuffled, once each and within their cluster, for exact
comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import bag_minhash
from tickloom.llm.batches import (
    array_from_bytes,
    in_small_batches,
    counts_to_offsets,
    slice_batches,
    with_columns,
)
from tickloom.llm.corpus import keep_documents, text_key, select_texts
from tickloom.llm.linking import spanning_edges
from tickloom.llm.partitioning import skew_join
from tickloom.operators.components import connected_components
from tickloom.operators.joins import fits_broadcast
from tickloom.scratch import materialize

_SHINGLES_PER_LOAD = 4096


@dataclass(frozen=True)
class NearDedupSettings:
    """Similarity and LSH settings for near-duplicate detection.

    With the defaults, the false-negative rate for a pair exactly at the threshold is below two in
    a million. ``block_rows`` bounds task memory and does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows_per_band: int = 4
    block_rows: int = 256

    @property
    def components(self) -> int:
        """The length of a signature."""
        return self.bands * self.rows_per_band

    @property
    def least_agreement(self) -> float:
        """The minimum number of matching signature components for a candidate pair.

        This is five standard deviations below the expected count for a pair at the threshold.
        """
        expected = self.components * self.threshold
        return expected - 5 * math.sqrt(expected * (1 - self.threshold))


@in_small_batches
def near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Assign each row to a cluster of transitively connected near-duplicates.

    Two texts are near-duplicates if the weighted Jaccard similarity of their shingle counts meets
    the threshold. Case and whitespace are normalized, and a text shorter than a shingle matches
    only its duplicates. Null, empty and blank texts form one cluster. ``class_id`` is the smallest
    id in the cluster, with nulls last. Exactly one row with that id is marked ``kept``, even if
    the row is duplicated. Empty input produces no rows.

    Returns ``doc_id, class_id, class_size, kept, text_key``.
    """
    signatures = materialize(_compute_signatures(docs, settings), "signatures")
    sort_key = F.struct(F.col("doc_id").isNull().alias("anonymous"), "doc_id", "node")
    first_row = F.min(sort_key).alias("first")
    row_count = F.count("*").alias("copies")
    bags = materialize(signatures.groupBy("digest").agg(first_row, row_count), "bags")
    bags = bags.withColumn("node", F.col("first.node"))
    deduplicated = materialize(
        signatures.join(bags, "node", "left_semi"), "distinct-signatures"
    )

    edges = _verified_edges(
        docs, deduplicated, _candidate_clusters(deduplicated, settings), settings
    )
    clustered_bags = materialize(
        bags.join(_connected_components(edges), "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        ),
        "classed-bags",
    )
    clusters = materialize(
        clustered_bags.groupBy("component").agg(
            F.min("first").alias("winner"),
            F.sum("copies").alias("class_size"),
            F.count("*").alias("bags"),
        ),
        "classes",
    )
    assignments = materialize(
        skew_join(clustered_bags, clusters, ["component"], "bags").select(
            "digest", "copies", "winner", "class_size"
        ),
        "bag-verdicts",
    )
    return skew_join(signatures, assignments, ["digest"], "copies").select(
        "doc_id",
        F.col("winner.doc_id").alias("class_id"),
        "class_size",
        (F.col("node") == F.col("winner.node")).alias("kept"),
        "text_key",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return one row per near-duplicate cluster, preserving all input columns."""
    return keep_documents(docs, near_duplicates(docs, settings))


def _compute_signatures(docs: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Compute each row's shingle bag digest, LSH band keys, sketch and unique ``node`` id."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=256 << 10):
            shingles, counts = bag_minhash.shingle_bags(
                batch["text"], settings.shingle_words
            )
            signatures = bag_minhash.signatures(shingles, counts, settings.components)
            band_keys = bag_minhash.band_keys(signatures, settings.bands)
            bags = (
                shingles[start:end]
                for start, end in pairwise(counts_to_offsets(counts))
            )
            row_offsets = np.arange(len(batch) + 1)
            yield with_columns(
                batch,
                digest=[xxhash.xxh3_128_digest(bag) for bag in bags],
                shingles=counts,
                bands=pa.ListArray.from_arrays(
                    row_offsets * settings.bands, band_keys.ravel()
                ),
                sketch=array_from_bytes(
                    signatures.astype(np.uint8),
                    row_offsets * settings.components,
                    pa.binary(),
                ),
            )

    schema = "doc_id long, text_key long, digest binary, shingles long, bands array<long>, sketch binary"
    hashed_docs = select_texts(docs, text_key()).mapInArrow(hash_partition, schema)
    return hashed_docs.withColumn("node", F.monotonically_increasing_id())


def _candidate_clusters(
    signatures: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Cluster bags that share an LSH band and have enough matching signature components."""
    return _connected_components(
        spanning_edges(
            signatures.select(
                F.explode("bands").alias("group"), "node", F.lit(1).alias("load")
            ),
            signatures.select("node", F.col("sketch").alias("payload")),
            lambda sketches: bag_minhash.sketch_match_counts(sketches)
            >= settings.least_agreement,
            2 * settings.block_rows,
        )
    )


def _verified_edges(
    docs: DataFrame,
    signatures: DataFrame,
    candidates: DataFrame,
    settings: NearDedupSettings,
) -> DataFrame:
    members = materialize(
        signatures.join(candidates, "node").select(
            F.col("component").alias("group"),
            "node",
            F.ceil(F.col("shingles") / _SHINGLES_PER_LOAD).alias("load"),
            F.col("doc_id").alias("id"),
            F.col("text_key").alias("key"),
        ),
        "neighbourhoods",
    )
    join_strategy = (
        "broadcast" if fits_broadcast(docs.sparkSession, members.count()) else "merge"
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("id")) & (
        F.col("text_key") == F.col("key")
    )
    payloads = materialize(
        select_texts(docs, text_key())
        .join(members.hint(join_strategy), join_condition)
        .select("node", F.col("text").alias("payload"))
        .dropDuplicates(["node"]),
        "candidate-texts",
    )

    def match_texts(texts: list[str]) -> np.ndarray:
        return (
            bag_minhash.weighted_jaccard(texts, settings.shingle_words)
            >= settings.threshold
        )

    return spanning_edges(
        members.drop("id", "key"), payloads, match_texts, settings.block_rows
    )


def _connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node with at least one edge."""
    edges = materialize(edges.distinct(), "distinct-links")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return connected_components(nodes, edges)
