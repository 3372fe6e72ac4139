"""Build similarity edges within groups of any size without materializing all pairs.

Each task compares the members of a bounded block and emits one edge per member, to the root of its
component in that block. Larger groups are hash-partitioned into blocks, with a few pivots
replicated to every block. For a group of duplicates of any size, this connects every member to one
pivot in linear time. Members outside the main component are then compared against every block, so
no connection is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import iter_tuples
from tickloom.llm.partitioning import skew_join
from tickloom.scratch import materialize

SimilarityFn = Callable[[Sequence], np.ndarray]

_NUM_PIVOTS = 8
_EDGE_COLUMNS = ("group", "blocks", "node", "load", "root")


def spanning_edges(
    members: DataFrame,
    payloads: DataFrame,
    similarity_fn: SimilarityFn,
    block_load: int,
) -> DataFrame:
    """Return edges ``a, b`` with the same connected components as all within-group similar pairs.

    ``members`` has ``group, node, load`` and ``payloads`` has ``node, payload``; both are read
    more than once. ``similarity_fn`` maps payloads to a symmetric boolean matrix. ``block_load``
    is the approximate total load per block.
    """
    groups = materialize(
        members.groupBy("group")
        .agg(F.count("*").alias("members"), _block_count(block_load).alias("blocks"))
        .filter("members > 1"),
        "groups",
    )
    members_with_counts = skew_join(members, groups, ["group"], "members")
    # Hash only the node so heavily overlapping groups share pivots and emit the same edges.
    hash_fraction = F.pmod(F.xxhash64("node"), F.lit(2**52)) / 2**52
    is_pivot = (F.col("blocks") > 1) & (hash_fraction * F.col("members") < _NUM_PIVOTS)
    block_ids = F.when(is_pivot, _bucket_ids("blocks")).otherwise(
        F.array(_hash_bucket("blocks"))
    )
    block_members = members_with_counts.withColumn("pivot", is_pivot).withColumn(
        "block", F.explode(block_ids)
    )
    edges = materialize(
        _find_block_roots(block_members, payloads, similarity_fn), "links"
    )

    multi_block_edges = edges.filter("blocks > 1")
    if not multi_block_edges.isEmpty():
        edges = edges.unionByName(
            _find_block_roots(
                _cross_block_tiles(multi_block_edges, block_load),
                payloads,
                similarity_fn,
            )
        )
    return edges.select(F.col("root").alias("a"), F.col("node").alias("b")).filter(
        "a != b"
    )


def _cross_block_tiles(edges: DataFrame, block_load: int) -> DataFrame:
    """Pair each block of a group with the members not attached to its highest-load root."""
    root_stats = edges.groupBy("group", "root").agg(
        F.count("*").alias("members"), F.sum("load").alias("load")
    )
    groups = materialize(
        root_stats.groupBy("group")
        .agg(
            F.max_by("root", "load").alias("main_root"),
            F.sum("members").alias("members"),
            F.ceil((F.sum("load") - F.max("load")) / block_load).alias("loose_blocks"),
        )
        .filter("loose_blocks > 0"),
        "loose-groups",
    )
    num_blocks = F.col("blocks")
    block_tiles = F.transform(
        _bucket_ids("loose_blocks"), lambda i: i * num_blocks + _hash_bucket("blocks")
    )
    unmatched_tiles = F.transform(
        _bucket_ids("blocks"),
        lambda j: _hash_bucket("loose_blocks", 2) * num_blocks + j,
    )
    is_unmatched = F.col("root") != F.col("main_root")
    tiles = F.when(is_unmatched, F.array_union(block_tiles, unmatched_tiles)).otherwise(
        block_tiles
    )
    return (
        skew_join(edges, groups, ["group"], "members")
        .withColumn("block", F.explode(tiles))
        .withColumns({"pivot": F.lit(False), "blocks": F.lit(1).cast("long")})
    )


def _find_block_roots(
    block_members: DataFrame, payloads: DataFrame, similarity_fn: SimilarityFn
) -> DataFrame:
    """Find each member's root per block: its component's first pivot, or smallest node if none."""

    def iter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (group, _, num_blocks), rows in groupby(
            iter_tuples(batches), itemgetter(0, 1, 2)
        ):
            *_, nodes, loads, block_payloads = zip(*rows)
            for node, load, root_index in zip(
                nodes, loads, _component_roots(similarity_fn(block_payloads))
            ):
                if num_blocks > 1 or node != nodes[root_index]:
                    yield group, num_blocks, node, load, nodes[root_index]

    def iter_edge_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = iter_edges(batches)
        while chunk := list(islice(rows, 10_000)):
            yield pa.record_batch(dict(zip(_EDGE_COLUMNS, zip(*chunk))))

    return (
        block_members.join(payloads, "node")
        .repartition("group", "block")
        .sortWithinPartitions("group", "block", F.desc("pivot"), "node")
        .select("group", "block", "blocks", "node", "load", "payload")
        .mapInArrow(
            iter_edge_batches, ", ".join(f"`{name}` long" for name in _EDGE_COLUMNS)
        )
    )


def _component_roots(adjacency: np.ndarray) -> list[int]:
    """For each row of an adjacency matrix, return the lowest index in its connected component."""
    if adjacency[0].all():
        return [0] * len(adjacency)
    np.fill_diagonal(adjacency, True)
    labels = adjacency.argmax(axis=1).astype(np.int32)
    while True:
        new_labels = labels[np.where(adjacency, labels, len(adjacency)).min(axis=1)]
        if (new_labels == labels).all():
            return labels.tolist()
        labels = new_labels


def _block_count(block_load: int) -> Column:
    return F.least(
        F.ceil(F.sum("load") / block_load), F.ceil(F.count("*") / _NUM_PIVOTS)
    )


def _hash_bucket(num_buckets_col: str, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("group", "node", F.lit(seed)), F.col(num_buckets_col))


def _bucket_ids(num_buckets_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(num_buckets_col) - 1)
