"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020)."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.joins import fits_broadcast
from tickloom.scratch import truncate_lineage

_EDGES_PER_TASK = 250_000
_MIN_HUB_ROWS = 1000
_MAX_HUBS = 16_384


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a ``component``: a representative reachable via ``edges`` (a, b).

    Each step relabels every node with the lowest-hash node among itself and its neighbours. This
    shrinks the graph by a constant fraction, so even a chain takes a logarithmic number of steps.
    The first step compares node IDs instead, which collapses a star centred on its smallest node.
    Labels are then resolved from the last step backwards, so ``nodes`` is joined only once.
    """
    labels = nodes.select("node", F.col("node").alias("component"))
    return _resolve_components(
        labels, "component", truncate_lineage(_clean_edges(edges)), step=0
    )


def _resolve_components(
    df: DataFrame, column: str, edges: DataFrame, step: int
) -> DataFrame:
    """Replace each node in ``column`` with its component label, given materialized ``edges``."""
    if not (num_edges := edges.count()):
        return df

    # The graph shrinks quickly, so coalesce to avoid mostly empty tasks in later steps.
    num_partitions = math.ceil(num_edges / _EDGES_PER_TASK)
    edges = edges.coalesce(num_partitions)
    endpoint_keys = (
        F.struct(
            (F.xxhash64(endpoint, F.lit(step)) if step else F.lit(0)),
            F.col(endpoint).alias("near"),
        )
        for endpoint in "ab"
    )
    labels = truncate_lineage(
        edges.withColumn("old", F.explode(F.array("a", "b")))
        .groupBy("old")
        .agg(F.min(F.least(*endpoint_keys))["near"].alias("new"))
        .coalesce(num_partitions)
    )
    contracted = truncate_lineage(
        _clean_edges(_relabel_nodes(edges, ["a", "b"], labels, 2 * num_edges)).coalesce(
            num_partitions
        )
    )
    resolved = _resolve_components(labels, "new", contracted, step + 1)
    return _relabel_nodes(
        df,
        [column],
        labels if resolved is labels else truncate_lineage(resolved),
        2 * num_edges,
    )


def _clean_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("a") != F.col("b")).select("a", "b").distinct()


def _relabel_nodes(
    df: DataFrame, columns: Sequence[str], labels: DataFrame, max_labels: int
) -> DataFrame:
    """Relabel the nodes in ``columns`` using ``labels``, which has at most ``max_labels`` rows.

    If it is too large to broadcast, broadcast only the hub labels to avoid shuffling skewed keys.
    """
    if fits_broadcast(df.sparkSession, max_labels):
        for column in columns:
            df = _joined(df, column, labels, "broadcast")
        return df

    hubs = truncate_lineage(
        df.select(F.explode(F.array(*columns)).alias("old"))
        .groupBy("old")
        .count()
        .filter(F.col("count") >= _MIN_HUB_ROWS)
        .orderBy(F.desc("count"), "old")
        .limit(_MAX_HUBS)
        .select("old")
    )
    hub_labels = labels.join(F.broadcast(hubs), "old", "semi")
    for column in columns:
        hub_keys = F.broadcast(hubs.toDF(column))
        hub_df = _joined(
            df.join(hub_keys, column, "semi"), column, hub_labels, "broadcast"
        )
        non_hub_df = _joined(df.join(hub_keys, column, "anti"), column, labels, "merge")
        df = non_hub_df.unionByName(hub_df).select(df.columns)
    return df


def _joined(df: DataFrame, column: str, labels: DataFrame, join_hint: str) -> DataFrame:
    labels = labels.select(F.col("old").alias(column), F.col("new").alias("name"))
    joined_df = df.join(labels.hint(join_hint), column, "left")
    return joined_df.withColumn(column, F.coalesce("name", column)).select(df.columns)
