"""Determine which (symbol, day) pairs to recompute and which to read as input.

Window frames are row-based, so a change affects a fixed number of later quotes, whether they span
a minute or a year. Daily quote counts per symbol convert that row range into whole days. The same
scan collects hourly counts, which are later used to split the series into segments.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    SECONDS_PER_HOUR,
    date_partition_filter,
    time_bucket,
)
from tickloom.functions.rolling import before, expanding_window
from tickloom.operators.joins import join_lookup
from tickloom.operators.series import price_series, with_offsets
from tickloom.scratch import truncate_lineage

SYMBOL_DAY_KEYS = ["symbol", "event_date"]

# A symbol that is quoted at least hourly fills the longest default frame within this many days.
NEAR_DAYS = 9

# Below this limit, symbols are pushed down to the scan as an IN filter; otherwise all are read.
MAX_LISTED_SYMBOLS = 500


class RecomputeScope:
    """The stale (symbol, day) pairs and the earlier pairs needed to recompute them.

    ``complete_days`` are the days for which ``daily_counts_df`` is known to include every symbol.
    """

    def __init__(
        self,
        daily_counts_df: DataFrame,
        lookback: int,
        complete_days: Collection[date] = (),
    ):
        self._lookback = lookback
        self._complete_days = set(complete_days)
        self._ledger = truncate_lineage(_mark_lookback_days(daily_counts_df, lookback))
        self._pairs = self._ledger.filter("needed")
        groups = self._ledger.groupBy("event_date", "stale", "needed").count().collect()
        needed_groups = [row for row in groups if row.needed]
        self._size = sum(row["count"] for row in needed_groups)
        self._days = {row.event_date for row in needed_groups}
        self._whole_days = self._complete_days - {
            row.event_date for row in groups if not row.stale
        }
        self._all_stale = all(row.stale for row in needed_groups)
        self.stale_days = sorted(row.event_date for row in needed_groups if row.stale)

    def covers(self, days: Collection[date], lookback: int) -> bool:
        """Return whether this scope uses ``lookback`` and marks every quote on ``days`` as stale."""
        return lookback == self._lookback and self._whole_days.issuperset(days)

    def within(self, days: Collection[date]) -> RecomputeScope:
        """Return a scope restricted to the stale pairs on ``days``."""
        if set(days).issuperset(self.stale_days):
            return self
        is_stale = F.col("stale") & date_partition_filter("event_date", days)
        return RecomputeScope(self._pairs.withColumn("stale", is_stale), self._lookback)

    def per_hour(self) -> DataFrame:
        """Return the ``count`` of valid quotes in ``inputs`` per ``symbol`` and ``hour``."""
        return _explode_hourly_counts(self._pairs)

    def census(self, days: Collection[date]) -> DataFrame | None:
        """Return every symbol's hourly ``count`` of valid quotes on ``days``, or None if unknown."""
        if not self._complete_days.issuperset(days):
            return None
        hourly_df = _explode_hourly_counts(
            self._ledger.filter(date_partition_filter("event_date", days))
        )
        return hourly_df.withColumn(
            "event_time", F.timestamp_seconds(F.col("hour") * SECONDS_PER_HOUR)
        )

    def first_changes(self) -> DataFrame:
        """Return each changed symbol's ``first_change``, for a scope from ``get_scope_for_changes``."""
        return self._pairs.groupBy("symbol").agg(
            F.min("first_change").alias("first_change")
        )

    def inputs(self, series_df: DataFrame) -> DataFrame:
        """Filter ``series_df`` to the rows needed for recomputation, pruning other date partitions."""
        return self._joined(
            series_df.filter(date_partition_filter("event_date", self._days)),
            self._pairs,
            "semi",
        )

    def stale(self, results_df: DataFrame) -> DataFrame:
        """Filter results computed from ``inputs`` to the stale pairs."""
        return results_df if self._all_stale else self.affected(results_df)

    def affected(self, df: DataFrame) -> DataFrame:
        """Filter arbitrary rows to the stale pairs."""
        return self._joined(df, self._pairs.filter("stale"), "semi")

    def _joined(self, df: DataFrame, pairs_df: DataFrame, how: str) -> DataFrame:
        return join_lookup(
            df,
            pairs_df.select(*SYMBOL_DAY_KEYS),
            SYMBOL_DAY_KEYS,
            how,
            at_most=self._size,
        )


def get_scope_for_days(
    quotes_df: DataFrame,
    days: Collection[date],
    lookback: int,
    existing_scope: RecomputeScope | None = None,
) -> RecomputeScope:
    """Return the scope for whole ``days``, where each row depends on the preceding ``lookback`` rows.

    Distant history is read only for symbols too sparse to fill the lookback from nearby days.
    Nothing is read if an ``existing_scope`` for the same quotes covers the days.
    """
    if existing_scope and existing_scope.covers(days, lookback):
        return existing_scope.within(days)

    day = F.col("event_date")
    is_stale = date_partition_filter("event_date", days)
    series_df = price_series(quotes_df)
    first_day, last_day = (
        F.lit(str(func(days, default=date.min))).cast("date") for func in (min, max)
    )
    is_distant = day < F.date_sub(first_day, NEAR_DAYS)
    nearby_df = truncate_lineage(
        _count_quotes_per_day(series_df.filter(~is_distant & (day <= last_day)))
    )
    sparse_df = with_offsets(nearby_df, "event_date").filter(
        is_stale & (F.col("rows_before") < lookback)
    )
    counts_df = with_offsets(
        nearby_df.unionByName(
            _count_distant_quotes(series_df.filter(is_distant), sparse_df)
        ),
        "event_date",
    )
    return RecomputeScope(counts_df.withColumn("stale", is_stale), lookback)


def get_scope_for_changes(
    quotes_df: DataFrame,
    changes_df: DataFrame,
    lookback: int,
    stored_days: Collection[date | None] = (),
) -> RecomputeScope:
    """Return the scope for changes that each invalidate their own day and the next ``lookback`` rows.

    ``quotes_df`` must already include the changes. Each row depends on the preceding ``lookback``
    rows. If ``stored_days`` lists the quotes' date partitions, days far from any change are read
    only for symbols too sparse to fill the lookback from nearby days.
    """
    changes_df = changes_df.filter(F.col("event_time").isNotNull())
    is_changed = F.col("last_change").isNotNull()
    last_affected_row = F.when(
        is_changed, F.col("rows_before") + F.col("up_to_change") + lookback
    )
    earlier_days = before(Window.partitionBy("symbol").orderBy("event_date"))
    is_affected = F.max(last_affected_row).over(earlier_days) > F.col("rows_before")
    counts_df, complete_days = _count_quotes_around_changes(
        price_series(quotes_df), changes_df, lookback, stored_days
    )
    is_stale = is_changed | is_affected.eqNullSafe(True)
    flagged_df = with_offsets(counts_df, "event_date").withColumn("stale", is_stale)
    return RecomputeScope(flagged_df, lookback, complete_days)


def _count_quotes_around_changes(
    series_df: DataFrame,
    changes_df: DataFrame,
    lookback: int,
    stored_days: Collection[date | None],
) -> tuple[DataFrame, set[date]]:
    """Count quotes per symbol and day, covering at least ``lookback`` quotes around each changed day.

    Also returns the days that were counted for every symbol.
    """
    event_time = F.col("event_time")
    bound_aggs = F.min(event_time).alias("first_change"), F.max(event_time).alias(
        "last_change"
    )
    change_bounds_df = truncate_lineage(
        changes_df.groupBy(*SYMBOL_DAY_KEYS).agg(*bound_aggs)
    )
    pair_counts_by_day = dict(change_bounds_df.groupBy("event_date").count().collect())
    distant_days = _find_distant_days(stored_days, pair_counts_by_day)
    is_distant = date_partition_filter("event_date", distant_days)
    complete_days = {*stored_days, *pair_counts_by_day} - {None, *distant_days}

    pair_count = sum(pair_counts_by_day.values())
    nearby_df = join_lookup(
        series_df.filter(~is_distant),
        change_bounds_df,
        SYMBOL_DAY_KEYS,
        "left",
        at_most=pair_count,
    )
    counts_df = _count_quotes_per_day(
        # Include every changed day, since a change can remove a day's only valid quote.
        nearby_df.unionByName(change_bounds_df, allowMissingColumns=True),
        F.min("first_change").alias("first_change"),
        F.max("last_change").alias("last_change"),
        F.count_if(event_time <= F.col("last_change")).alias("up_to_change"),
    )
    if not distant_days:
        return counts_df, complete_days

    counts_df = truncate_lineage(counts_df)
    distant_df = _count_distant_quotes(
        series_df.filter(is_distant),
        _find_sparse_symbols(counts_df, lookback, distant_days),
    )
    return counts_df.unionByName(distant_df, allowMissingColumns=True), complete_days


def _count_quotes_per_day(series_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate the quote ``count``, hourly counts (``hours``) and ``extra_aggs`` per symbol and day."""
    hourly_counts = F.array(
        *(F.count_if(F.col("hour") == hour).cast("int") for hour in range(24))
    )
    return (
        series_df.withColumn(
            "hour", F.pmod(time_bucket("event_time", SECONDS_PER_HOUR), F.lit(24))
        )
        .groupBy(*SYMBOL_DAY_KEYS)
        .agg(
            F.count("event_time").alias("count"),
            hourly_counts.alias("hours"),
            *extra_aggs,
        )
    )


def _explode_hourly_counts(daily_counts_df: DataFrame) -> DataFrame:
    """Explode the output of ``_count_quotes_per_day`` into one row per non-empty epoch ``hour``."""
    return (
        daily_counts_df.select(
            *SYMBOL_DAY_KEYS, F.posexplode("hours").alias("hour", "count")
        )
        .filter(F.col("count") > 0)
        .withColumn(
            "hour", F.unix_date("event_date").cast("bigint") * 24 + F.col("hour")
        )
    )


def _count_distant_quotes(distant_df: DataFrame, sparse_df: DataFrame) -> DataFrame:
    """Count daily quotes for at least the symbols in ``sparse_df``. Opens no files if it is empty."""
    symbols = [
        row.symbol
        for row in sparse_df.select("symbol").distinct().take(MAX_LISTED_SYMBOLS)
    ]
    if len(symbols) < MAX_LISTED_SYMBOLS:
        distant_df = distant_df.filter(F.col("symbol").isin(symbols))
    return _count_quotes_per_day(distant_df)


def _find_distant_days(
    stored_days: Collection[date | None], changed_days: Collection[date]
) -> list[date]:
    """Return the stored days far from any change, or an empty list if too few to be worth pruning."""
    offsets = range(-NEAR_DAYS, NEAR_DAYS + 1)
    nearby_ordinals = {
        day.toordinal() + offset for day in changed_days for offset in offsets
    }
    distant_days = [
        day for day in stored_days if day and day.toordinal() not in nearby_ordinals
    ]
    return distant_days if 2 * len(distant_days) > len(stored_days) else []


def _find_sparse_symbols(
    counts_df: DataFrame, lookback: int, distant_days: Collection[date]
) -> DataFrame:
    """Find symbols whose ``lookback`` quotes around a changed day may extend into a distant day."""
    day = F.col("event_date")
    day_window = Window.partitionBy("symbol").orderBy(F.unix_date(day))
    count_before, count_after = (
        F.coalesce(F.sum("count").over(day_window.rangeBetween(start, end)), F.lit(0))
        for start, end in ((-NEAR_DAYS, -1), (1, NEAR_DAYS))
    )
    is_sparse = (count_before < lookback) & (day > min(distant_days)) | (
        count_after < lookback
    ) & (day < max(distant_days))
    is_changed = F.col("last_change").isNotNull()
    return counts_df.withColumn("extends", is_sparse).filter(
        F.col("extends") & is_changed
    )


def _mark_lookback_days(daily_counts_df: DataFrame, lookback: int) -> DataFrame:
    """Flag a day as ``needed`` if it is stale or overlaps the ``lookback`` rows before a stale day."""
    later_days = expanding_window(
        Window.partitionBy("symbol").orderBy(F.desc("event_date"))
    )
    next_stale_offset = F.min(F.when(F.col("stale"), F.col("rows_before"))).over(
        later_days
    )
    is_needed = F.col("stale") | (F.col("rows_through") > next_stale_offset - lookback)
    return daily_counts_df.withColumn("needed", is_needed)
