"""Exact all-pairs correlation of hourly returns, without materializing the symbol pairs.

Symbols are hash-partitioned into blocks, which are shuffled once and written to storage. Each task
keeps one block in memory and streams several others, correlating two blocks at a time with matrix
products. It emits only what the result needs: a few rows per symbol, regardless of its peer count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import SECONDS_PER_HOUR, time_bucket
from tickloom.functions.indicators import log_return
from tickloom.operators.components import connected_components
from tickloom.operators.dedup import get_latest_values, top_n_per_key
from tickloom.operators.series import price_series
from tickloom.scratch import truncate_lineage, materialize, new_scratch_path

MIN_COMMON_HOURS = 24
BLOCK_SYMBOLS = 1024

# Use smaller blocks when symbols have long histories, to keep task memory bounded.
_BLOCK_RETURNS = 8_000_000
_BLOCKS_PER_PASS = 16
_MAX_TASKS = 20_000
_PAIRS_PER_RECHECK = 1024
_HOURS_PER_PRODUCT = 1024
# Below this ratio of centred to raw sum of squares, the one-pass formula loses too much precision.
_CONDITIONING_THRESHOLD = 1e-4
# Round correlations to this precision so that equal peers tie regardless of block assignment.
_DECIMALS = 12


class Tile(NamedTuple):
    """Correlations between two blocks of symbols in code point order; NaN where undefined."""

    left: np.ndarray
    right: np.ndarray
    correlation: np.ndarray
    common_hours: np.ndarray

    def sides(self) -> list[Tile]:
        """Return the tile and, if its two blocks differ, its transpose."""
        if self.left is self.right:
            return [self]
        return [
            self,
            Tile(self.right, self.left, self.correlation.T, self.common_hours.T),
        ]


def find_correlated_peers(
    quotes: DataFrame,
    top_n: int = 5,
    min_hours: int = MIN_COMMON_HOURS,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Return each symbol's ``top_n`` peers, ranked by correlation of hourly returns."""

    def select_top_peers(tile: Tile) -> dict[str, np.ndarray]:
        top_indices = np.argsort(-tile.correlation, axis=1, kind="stable")[:, :top_n]
        row, rank = np.nonzero(
            ~np.isnan(np.take_along_axis(tile.correlation, top_indices, axis=1))
        )
        column = top_indices[row, rank]
        return {
            "symbol": tile.left[row],
            "peer": tile.right[column],
            "correlation": tile.correlation[row, column],
            "common_hours": tile.common_hours[row, column].astype(np.int64),
        }

    candidates = _map_tiles(
        hourly_returns(quotes),
        lambda tile: [select_top_peers(side) for side in tile.sides()],
        "symbol string, peer string, correlation double, common_hours bigint",
        min_hours,
        block_symbols,
    )
    ranked = top_n_per_key(
        candidates, ["symbol"], [F.desc("correlation"), F.asc("peer")], top_n
    )
    return ranked.select("symbol", "place", "peer", "correlation", "common_hours")


def find_correlated_groups(
    quotes: DataFrame,
    min_correlation: float = 0.5,
    min_hours: int = MIN_COMMON_HOURS,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Group symbols into connected components, linking pairs that reach ``min_correlation``.

    Each tile emits a symbol's degree and the root of its component within that tile, so even a
    fully connected market produces at most one edge per symbol per tile.
    """

    def find_local_components(tile: Tile) -> list[dict[str, np.ndarray]]:
        adjacency = tile.correlation >= min_correlation
        roots_by_side = _find_component_roots(
            adjacency, same_block=tile.left is tile.right
        )
        edge_batches = []
        for side, roots in zip(tile.sides(), roots_by_side):
            degrees = (side.correlation >= min_correlation).sum(axis=1)
            has_edges = degrees > 0
            edge_batches.append(
                {
                    "a": side.left[has_edges],
                    "b": tile.left[roots[has_edges]],
                    "links": degrees[has_edges],
                }
            )
        return edge_batches

    returns = hourly_returns(quotes)
    schema = "a string, b string, links bigint"
    edges = truncate_lineage(
        _map_tiles(returns, find_local_components, schema, min_hours, block_symbols)
    )
    members = connected_components(returns.select(F.col("symbol").alias("node")), edges)
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_symbol"), F.count("*").alias("group_size")
    )
    degrees = edges.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    return (
        members.join(groups, "component")
        .join(degrees, "node", "left")
        .select(F.col("node").alias("symbol"), "group_symbol", "group_size", "links")
        .fillna(0, ["links"])
    )


def hourly_returns(quotes: DataFrame) -> DataFrame:
    """Materialize one row per symbol with parallel arrays of ``hours`` and log ``returns``.

    An hour is included only if the previous hour has a price. Regardless of quote frequency, the
    arrays grow by at most 8,784 entries per year.
    """
    hourly = price_series(quotes).withColumn(
        "hour", time_bucket("event_time", SECONDS_PER_HOUR).cast("int")
    )
    by_hour = Window.partitionBy("symbol").orderBy("hour")
    hourly_return = log_return(F.col("close"), F.lag("close").over(by_hour))
    entry = F.when(
        F.lag("hour").over(by_hour) == F.col("hour") - 1,
        F.struct("hour", hourly_return.alias("change")),
    )
    return materialize(
        get_latest_values(hourly, ["symbol", "hour"], ["close"])
        .withColumn("entry", entry)
        .groupBy("symbol")
        .agg(F.collect_list("entry").alias("entries"))
        .selectExpr("symbol", "entries.hour AS hours", "entries.change AS returns"),
        "hourly-returns",
    )


def _map_tiles(
    returns: DataFrame,
    func: Callable[[Tile], list[dict[str, np.ndarray]]],
    schema: str,
    min_hours: int,
    block_symbols: int,
) -> DataFrame:
    """Apply ``func`` to the correlation tile of every pair of blocks, including self-pairs."""
    eligible = returns.filter(F.size("hours") >= min_hours)
    num_symbols, num_returns = eligible.agg(
        F.count("*"), F.sum(F.size("hours"))
    ).first()
    num_blocks = math.ceil(
        max(num_symbols / block_symbols, (num_returns or 0) / _BLOCK_RETURNS, 1)
    )

    spark = returns.sparkSession
    blocks_path = new_scratch_path(spark, "return-blocks")
    bucketed = eligible.withColumn("block", F.pmod(F.hash("symbol"), F.lit(num_blocks)))
    bucketed.repartitionById(num_blocks, "block").write.partitionBy("block").parquet(
        blocks_path
    )
    block_ranges = sorted(
        tuple(row)
        for row in bucketed.groupBy("block")
        .agg(F.min(F.array_min("hours")), F.max(F.array_max("hours")))
        .collect()
    )

    def read_block(block_id: int) -> _ReturnsBlock:
        return _ReturnsBlock.of(
            pq.read_table(f"{blocks_path}/block={block_id}").sort_by("symbol")
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for task in (task for batch in batches for task in batch.to_pylist()):
            left_id, left_start, left_end = block_ranges[task["id"]]
            left = read_block(left_id)
            for right_id, right_start, right_end in block_ranges[task["first"] :][
                :_BLOCKS_PER_PASS
            ]:
                if (
                    min(right_end, left_end) - max(right_start, left_start) + 1
                    >= min_hours
                ):
                    tile = _correlate(
                        left,
                        left if right_id == left_id else read_block(right_id),
                        min_hours,
                    )
                    yield from (
                        pa.record_batch(_to_arrow_arrays(part)) for part in func(tile)
                    )

    num_tasks = sum(
        math.ceil(remaining / _BLOCKS_PER_PASS)
        for remaining in range(1, len(block_ranges) + 1)
    )
    start_indices = F.sequence(
        "id", F.lit(len(block_ranges) - 1), F.lit(_BLOCKS_PER_PASS)
    )
    tasks = spark.range(len(block_ranges)).withColumn("first", F.explode(start_indices))
    return tasks.repartition(min(max(num_tasks, 1), _MAX_TASKS)).mapInArrow(
        process_partition, schema
    )


def _to_arrow_arrays(columns: dict[str, np.ndarray]) -> dict[str, pa.Array]:
    return {
        name: pa.array(values, pa.string() if values.dtype == object else None)
        for name, values in columns.items()
    }


class _ReturnsBlock(NamedTuple):
    """A block's returns in sparse form: one entry per symbol and hour, sorted by symbol."""

    symbols: np.ndarray
    owner: np.ndarray
    hours: np.ndarray
    returns: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _ReturnsBlock:
        hours, returns = (table[name].combine_chunks() for name in ("hours", "returns"))
        symbol_indices = np.repeat(
            np.arange(len(table)), hours.value_lengths().to_numpy()
        )
        symbols = table["symbol"].to_numpy()
        return cls(
            symbols,
            symbol_indices,
            hours.flatten().to_numpy(),
            returns.flatten().to_numpy(),
        )

    def dense(self, hours: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a symbol-by-hour presence mask and zero-filled returns for the sorted ``hours``."""
        entry = np.flatnonzero((self.hours >= hours[0]) & (self.hours <= hours[-1]))
        column = np.searchsorted(hours, self.hours[entry])
        matched = hours[column] == self.hours[entry]
        entry, column = entry[matched], column[matched]
        present, values = np.zeros((2, len(self.symbols), len(hours)))
        present[self.owner[entry], column] = 1
        values[self.owner[entry], column] = self.returns[entry]
        return present, values

    def series(self, symbol_index: int) -> tuple[np.ndarray, np.ndarray]:
        start, end = np.searchsorted(self.owner, [symbol_index, symbol_index + 1])
        return self.hours[start:end], self.returns[start:end]


def _correlate(left: _ReturnsBlock, right: _ReturnsBlock, min_hours: int) -> Tile:
    """Compute the Pearson correlation of each symbol pair over the hours they have in common."""
    n, sx, sy, sxx, syy, sxy = np.zeros((6, len(left.symbols), len(right.symbols)))
    common_hours = np.intersect1d(left.hours, right.hours)
    starts = range(
        0,
        len(common_hours) if len(common_hours) >= min_hours else 0,
        _HOURS_PER_PRODUCT,
    )
    hour_chunks = [common_hours[start : start + _HOURS_PER_PRODUCT] for start in starts]
    for hours in hour_chunks:
        (has_x, x), (has_y, y) = left.dense(hours), right.dense(hours)
        n += has_x @ has_y.T
        sx += x @ has_y.T
        sy += has_x @ y.T
        sxx += (x * x) @ has_y.T
        syy += has_x @ (y * y).T
        sxy += x @ y.T

    is_valid = (n >= min_hours) & (sxx > 0) & (syy > 0)
    if left is right:
        is_valid = np.triu(is_valid, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        centred_sxx = sxx - sx * sx / n
        centred_syy = syy - sy * sy / n
        correlation = np.where(
            is_valid, (sxy - sx * sy / n) / np.sqrt(centred_sxx * centred_syy), np.nan
        )
    ill_conditioned = (centred_sxx < _CONDITIONING_THRESHOLD * sxx) | (
        centred_syy < _CONDITIONING_THRESHOLD * syy
    )
    if len((pairs := np.nonzero(is_valid & ill_conditioned))[0]):
        means = np.stack([sx[pairs], sy[pairs]]) / n[pairs]
        correlation[pairs] = _compute_centred_correlations(
            left, right, hour_chunks, pairs, means
        )
    if left is right:
        correlation = np.fmax(correlation, correlation.T)
    return Tile(left.symbols, right.symbols, correlation.round(_DECIMALS), n)


def _compute_centred_correlations(
    left: _ReturnsBlock,
    right: _ReturnsBlock,
    hour_chunks: list[np.ndarray],
    pairs: tuple,
    means: np.ndarray,
) -> np.ndarray:
    """Recompute the correlations of ``pairs`` in a second pass that first subtracts ``means``."""
    products = np.zeros(means.shape[1])
    squares = np.zeros(means.shape)
    minima = np.full(means.shape, np.inf)
    maxima = np.full(means.shape, -np.inf)
    for hours in hour_chunks:
        (has_x, x), (has_y, y) = left.dense(hours), right.dense(hours)
        for start in range(0, len(products), _PAIRS_PER_RECHECK):
            batch = slice(start, start + _PAIRS_PER_RECHECK)
            rows, columns = pairs[0][batch], pairs[1][batch]
            has_both = has_x[rows] * has_y[columns] > 0
            values = np.stack([x[rows], y[columns]])
            centred = (values - means[:, batch, None]) * has_both
            products[batch] += centred.prod(axis=0).sum(axis=1)
            squares[:, batch] += (centred**2).sum(axis=2)
            minima[:, batch] = np.minimum(
                minima[:, batch], np.where(has_both, values, np.inf).min(2)
            )
            maxima[:, batch] = np.maximum(
                maxima[:, batch], np.where(has_both, values, -np.inf).max(2)
            )
    has_variance = (maxima > minima).all(axis=0)
    return products / np.sqrt(np.where(has_variance, squares.prod(axis=0), np.nan))


def _find_component_roots(
    adjacency: np.ndarray, same_block: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Label each linked row and column with the lowest row index in its connected component."""
    row_roots = np.full(adjacency.shape[0], -1)
    column_roots = np.full(adjacency.shape[1], -1)
    if same_block:
        adjacency = adjacency | np.eye(len(adjacency), dtype=bool)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        rows = np.array([root] if row_roots[root] < 0 else [], dtype=int)
        while len(rows):
            row_roots[rows] = root
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & (column_roots < 0))
            column_roots[columns] = root
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & (row_roots < 0))
    return row_roots, column_roots
