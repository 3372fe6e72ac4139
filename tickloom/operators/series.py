"""Build price series and split long ones into segments for parallel processing.

A window partitioned by symbol puts a symbol's whole history into one task. ``split_series`` splits
long histories at day boundaries instead, and copies the adjacent hours that a window frame needs
into each segment as context rows. Windows over ``segment_window`` then give the segment's own rows
exactly the same values as in the unsplit series, without a shuffle to number the rows.

A symbol has at most one quote per second, and therefore at most 86,400 per day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    time_bucket,
    utc_date,
)
from tickloom.functions.numbers import INFINITY
from tickloom.functions.rolling import expanding_window
from tickloom.operators.joins import join_lookup, fits_broadcast
from tickloom.operators.shards import MAX_SHARD_ROWS, in_shards
from tickloom.scratch import truncate_lineage

SEGMENT_ROWS_SETTING = "spark.tickloom.segmentRows"
_MIN_SEGMENT_ROWS = 20_000
_MAX_SEGMENT_ROWS = 500_000
_MIN_TASK_ROWS = 10_000
_MIN_TASKS = 8
# Range join bin size. A quote is joined only to the segments that read from its time span, so the
# cost per quote does not grow with the length of its series.
_SPAN_HOURS = 32 * 24
# Split symbols are hashed into this many buckets, which bounds the size of the broadcast filter.
_SYMBOL_HASH_BUCKETS = 2**22
# Candidate block lengths in days; the last one exceeds the entire calendar range.
_BLOCK_DAYS = (*(2**power for power in range(13)), 2**22)
_MAX_CONTEXT_SHARE = 0.25


def to_dated_quotes(quotes_df: DataFrame) -> DataFrame:
    """Return typed quotes with a non-null symbol and time, with their UTC date as ``event_date``."""
    valid_df = quotes_df.filter(
        F.col("symbol").isNotNull() & F.col("event_time").isNotNull()
    )
    if "event_date" in quotes_df.columns:
        return valid_df
    return valid_df.withColumn("event_date", utc_date("event_time"))


def price_series(quotes_df: DataFrame) -> DataFrame:
    """Return the quotes that indicators use: those with a timestamp and a finite, positive price."""
    return to_dated_quotes(quotes_df).filter(
        (F.col("close") > 0) & (F.col("close") < INFINITY)
    )


def segment_window(*extra_keys: str) -> WindowSpec:
    """Return a time-ordered window per segment. Ordering by date lets daily windows reuse the sort."""
    return Window.partitionBy("symbol", "segment", *extra_keys).orderBy(
        "event_date", "event_time"
    )


def drop_context_rows(segments_df: DataFrame) -> DataFrame:
    """Drop the context rows. Call this after the last window that needs them."""
    return segments_df.filter("own")


def as_one_segment(series_df: DataFrame) -> DataFrame:
    """Treat every series as a single segment, for input that is known to be short."""
    return series_df.withColumns(
        {"segment": F.lit(0).cast("bigint"), "own": F.lit(True)}
    )


def has_split_series(segments_df: DataFrame) -> bool:
    """Return whether ``split_series`` split any series, so state must carry across segments."""
    return "continued" in segments_df.columns


def split_series(
    series_df: DataFrame,
    lookback: int = 0,
    lookahead: int = 0,
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Partition dated rows into segments with at least ``lookback`` and ``lookahead`` context rows.

    Eagerly scans the input once for its ``hourly_counts`` unless ``counts`` is given. Adds
    ``segment``, the offset of the segment's first own row within its series, and ``own``, which is
    false for context rows. If any series is split, ``continued`` flags segments with a successor.
    ``enrich`` can add columns before the shuffle and is not evaluated for the count.
    """
    counts = hourly_counts(series_df) if counts is None else counts
    total_rows, max_length = (
        x or 0 for x in counts.agg(F.sum("length"), F.max("length")).first()
    )
    segment_rows, num_partitions = compute_partition_sizing(
        series_df.sparkSession, total_rows
    )
    enriched_df = enrich(series_df)
    if max_length <= segment_rows:
        return as_one_segment(enriched_df.repartition(num_partitions, "symbol"))

    long_series_df = counts.filter(F.col("length") > segment_rows)
    bounds_df = _compute_segment_bounds(
        long_series_df, segment_rows, lookback, lookahead
    )
    return (
        _assign_segments(enriched_df, bounds_df)
        .drop("own_from")
        .repartition(num_partitions, "symbol", "segment")
    )


def split_by_days(
    series_df: DataFrame, lookback: int, counts: DataFrame | None = None
) -> DataFrame:
    """Split like ``split_series``, but so that date-partitioned writes need no further shuffle.

    Every series is also split at the end of each block of days, and each task gets the segments of
    one block or adjacent blocks. Windows over the result must also partition by ``SHARD_COLUMN``.
    """
    counts = hourly_counts(series_df) if counts is None else counts
    block_hours = 24 * _choose_block_days(counts, lookback)

    def get_block_index(hour: Column) -> Column:
        return F.floor(hour / block_hours)

    hourly_df = counts.select(F.inline("hours"))
    block_sizes = dict(
        hourly_df.groupBy(get_block_index(F.col("hour"))).sum("count").collect()
    )
    segment_rows = min(
        compute_partition_sizing(series_df.sparkSession, sum(block_sizes.values()))[0],
        MAX_SHARD_ROWS // 4,
    )
    crosses_blocks = get_block_index(F.array_min("hours.hour")) < get_block_index(
        F.array_max("hours.hour")
    )
    to_split_df = counts.filter(crosses_blocks | (F.col("length") > segment_rows))
    hour = time_bucket("event_time", SECONDS_PER_HOUR)
    if to_split_df.isEmpty():
        return as_one_segment(
            in_shards(series_df, get_block_index(hour), ["symbol"], block_sizes)
        )

    bounds_df = _compute_segment_bounds(
        to_split_df, segment_rows, lookback, 0, get_block_index
    )
    segment_block = get_block_index(F.coalesce("own_from", hour))
    segments_df = in_shards(
        _assign_segments(series_df, bounds_df),
        segment_block,
        ["symbol", "segment"],
        block_sizes,
    )
    return segments_df.drop("own_from")


def hourly_counts(
    series_df: DataFrame, hourly_df: DataFrame | None = None
) -> DataFrame:
    """Materialize one row per symbol with its ``length`` and its ``hours`` as (hour, count) structs.

    Each array grows by at most 8,784 entries per year, regardless of quote frequency. The series
    is not read if ``hourly_df`` provides its ``count`` per ``symbol`` and ``hour``.
    """
    if hourly_df is None:
        hourly_df = series_df.groupBy(
            "symbol", time_bucket("event_time", SECONDS_PER_HOUR).alias("hour")
        ).count()
    hours = F.collect_list(F.struct("hour", "count")).alias("hours")
    return truncate_lineage(
        hourly_df.groupBy("symbol").agg(F.sum("count").alias("length"), hours)
    )


def with_offsets(counts: DataFrame, period_column: str) -> DataFrame:
    """Add cumulative counts per symbol: ``rows_before`` (exclusive) and ``rows_through`` (inclusive)."""
    running_total = F.sum("count").over(
        expanding_window(Window.partitionBy("symbol").orderBy(period_column))
    )
    return counts.withColumn("rows_through", running_total).withColumn(
        "rows_before", F.col("rows_through") - F.col("count")
    )


def compute_partition_sizing(spark: SparkSession, total_rows: int) -> tuple[int, int]:
    """Return rows per segment and partition count, for a few segments per task on any cluster size."""
    parallelism = spark.sparkContext.defaultParallelism
    default_segment_rows = min(
        max(total_rows // (16 * parallelism), _MIN_SEGMENT_ROWS), _MAX_SEGMENT_ROWS
    )
    min_partitions = max(min(total_rows // _MIN_TASK_ROWS, parallelism), _MIN_TASKS)
    num_partitions = max(total_rows // (4 * default_segment_rows), min_partitions)
    return (
        int(spark.conf.get(SEGMENT_ROWS_SETTING, str(default_segment_rows))),
        num_partitions,
    )


def _choose_block_days(counts: DataFrame, lookback: int) -> int:
    """Return the shortest block length that duplicates only a small fraction of rows as context."""
    days_df = counts.selectExpr(
        "length",
        "array_distinct(transform(hours.hour, hour -> floor(hour / 24))) AS days",
    )
    split_count_exprs = (
        f"sum(size(array_distinct(transform(days, day -> floor(day / {block_days})))) - 1)"
        for block_days in _BLOCK_DAYS
    )
    total_rows, *split_counts = (
        x or 0 for x in days_df.selectExpr("sum(length)", *split_count_exprs).first()
    )
    candidates = (
        days
        for days, n in zip(_BLOCK_DAYS, split_counts)
        if n * lookback <= total_rows * _MAX_CONTEXT_SHARE
    )
    return next(candidates, _BLOCK_DAYS[-1])


def _assign_segments(df: DataFrame, bounds_df: DataFrame) -> DataFrame:
    """Replicate each row to every segment that reads it. A symbol without bounds is one segment."""
    hour = time_bucket("event_time", SECONDS_PER_HOUR)
    return (
        _join_bounds(
            df.withColumn("span", _span_index(hour)), _explode_spans(bounds_df)
        )
        .filter(
            F.col("segment").isNull()
            | hour.between(F.col("read_from"), F.col("read_to"))
        )
        .withColumn("own", hour.between(F.col("own_from"), F.col("own_to")))
        .selectExpr(*df.columns, "segment", "own", "continued", "own_from")
        .fillna({"segment": 0, "own": True, "continued": False})
    )


def _join_bounds(df: DataFrame, bounds_df: DataFrame) -> DataFrame:
    """Left-join the bounds. If a shuffle is required, it is salted and unsplit symbols bypass it."""
    join_keys = ["symbol", "span"]
    bounds_df = truncate_lineage(bounds_df)
    bounds_count = bounds_df.count()
    if fits_broadcast(df.sparkSession, bounds_count):
        return join_lookup(df, bounds_df, join_keys, "left", at_most=bounds_count)

    symbol_hash = F.pmod(F.hash("symbol"), F.lit(_SYMBOL_HASH_BUCKETS))
    hashes_df = F.broadcast(
        truncate_lineage(bounds_df.select(symbol_hash.alias("mark")).distinct())
    )
    split_df, unsplit_df = (
        df.join(hashes_df, symbol_hash == F.col("mark"), how)
        for how in ("semi", "anti")
    )
    joined_df = join_lookup(
        split_df,
        bounds_df,
        join_keys,
        "left",
        spread_by=F.col("event_time"),
        at_most=bounds_count,
    )
    return joined_df.unionByName(unsplit_df, allowMissingColumns=True)


def _compute_segment_bounds(
    long_series_df: DataFrame,
    segment_rows: int,
    lookback: int,
    lookahead: int,
    get_block_index: Callable[[Column], Column] = lambda hour: F.lit(0),
) -> DataFrame:
    """Return one row per segment of a long series, with the hour ranges it owns and reads.

    The hours that a segment owns all fall in one block, as defined by ``get_block_index``.
    """
    symbol_window = Window.partitionBy("symbol")
    hour = F.col("hour")
    hour_window = symbol_window.orderBy(hour)
    day_window = Window.partitionBy(
        "symbol", F.floor(hour * SECONDS_PER_HOUR / SECONDS_PER_DAY)
    )
    # A frame that extends past an hour's first or last row also needs the adjacent hour.
    lookback_window = symbol_window.orderBy("rows_before").rangeBetween(1 - lookback, 0)
    lookahead_window = symbol_window.orderBy("rows_through").rangeBetween(
        0, lookahead - 1
    )
    return (
        with_offsets(
            long_series_df.select("symbol", "length", F.inline("hours")), "hour"
        )
        .withColumns(
            {
                "previous": F.coalesce(F.lag(hour).over(hour_window), hour),
                "next": F.coalesce(F.lead(hour).over(hour_window), hour),
            }
        )
        .withColumns(
            {
                "part": F.floor(F.min("rows_before").over(day_window) / segment_rows),
                "read_from": (
                    F.min("previous").over(lookback_window) if lookback else hour
                ),
                "read_to": F.max("next").over(lookahead_window) if lookahead else hour,
            }
        )
        .withColumn("block", get_block_index(hour))
        .groupBy("symbol", "part", "block")
        .agg(
            F.min("rows_before").alias("segment"),
            F.min("read_from").alias("read_from"),
            F.min(hour).alias("own_from"),
            F.max(hour).alias("own_to"),
            F.max("read_to").alias("read_to"),
            (F.max("rows_through") < F.max("length")).alias("continued"),
            F.collect_set(_span_index(hour)).alias("spans"),
        )
        .drop("part", "block")
    )


def _explode_spans(bounds_df: DataFrame) -> DataFrame:
    """Explode each segment into one row per non-empty ``span`` that it reads."""
    symbol_spans = F.flatten(F.collect_list("spans").over(Window.partitionBy("symbol")))
    first_span = _span_index(F.col("read_from"))
    last_span = _span_index(F.col("read_to"))
    read_spans = F.array_distinct(
        F.filter("spans", lambda span: span.between(first_span, last_span))
    )
    return (
        bounds_df.withColumn("spans", symbol_spans)
        .withColumn("span", F.explode(read_spans))
        .drop("spans")
    )


def _span_index(hour: Column) -> Column:
    return F.floor(hour / _SPAN_HOURS)
