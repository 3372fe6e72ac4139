"""Helpers for skewed joins and order-preserving range partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.scratch import truncate_lineage

MAX_HOT_KEYS = 16_384
_MAX_HOT_KEY_CANDIDATES = 2**20


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Inner-join ``df`` to a narrow ``lookup`` table with one row per key, handling key skew.

    ``count_col`` is the ``lookup`` column holding each key's row count in ``df``. Up to
    ``MAX_HOT_KEYS`` of the most frequent keys use a broadcast join, so only low-frequency keys are
    shuffled. Both inputs are read more than once and should be materialised.
    """
    keys = list(keys)
    total_rows = lookup.agg(F.sum(count_col)).scalar()
    candidates = lookup.filter(F.col(count_col) >= total_rows / _MAX_HOT_KEY_CANDIDATES)
    hot_lookup = truncate_lineage(
        candidates.orderBy(F.desc(count_col), *keys).limit(MAX_HOT_KEYS)
    )
    non_skewed = df.join(F.broadcast(hot_lookup.select(keys)), keys, "left_anti")
    return non_skewed.join(lookup, keys).unionByName(
        df.join(F.broadcast(hot_lookup), keys)
    )


def id_bounds(docs: DataFrame, num_ranges: int) -> list[int]:
    """Return sorted lower bounds for at most ``num_ranges`` id ranges with similar row counts."""
    fractions = [i / num_ranges for i in range(num_ranges)]
    quantiles = F.percentile_approx(
        F.col("doc_id").cast("long"), fractions, max(10_000, 4 * num_ranges)
    )
    approx_bounds = sorted(set(docs.agg(quantiles).first()[0] or []))
    # Quantiles are computed as doubles, so for large ids they may not match an actual id.
    min_ids = (
        docs.groupBy(id_range_index(approx_bounds))
        .agg(F.min(F.col("doc_id").cast("long")))
        .dropna()
    )
    return sorted(min_id for _, min_id in min_ids.collect())


def id_range_index(bounds: Sequence[int]) -> Column:
    """Find the index of the range containing ``doc_id`` by binary search. Null ids map to 0."""
    split_points = F.expr(f"array({', '.join(map(str, bounds[1:]))})").cast(
        "array<long>"
    )
    steps = [2**power for power in range(len(bounds).bit_length(), -1, -1)]

    def advance(index: Column, step: Column) -> Column:
        can_advance = F.try_element_at(split_points, index + step) <= F.col("doc_id")
        return F.when(can_advance, index + step).otherwise(index)

    return F.aggregate(F.lit(steps), F.lit(0), advance)
