"""Point-in-time gold rows, as of each quote's arrival and before any corrections or late data.

Each quote is evaluated against a snapshot of the history at its arrival. Usually that is the
previous quote's snapshot plus the quote itself, and such quotes form a run. Each run becomes a
segment with its own context rows and uses the same window functions as gold. Only the long moving
average and the daily totals are computed directly from the snapshots.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import utc_date
from tickloom.functions.indicators import distance_pct
from tickloom.indicators.rolling import with_indicators
from tickloom.operators.joins import join_lookup
from tickloom.operators.reach import SYMBOL_DAY_KEYS
from tickloom.operators.series import (
    price_series,
    compute_partition_sizing,
    with_offsets,
)
from tickloom.plans.gold import published
from tickloom.quality.raw import build_version_history
from tickloom.schema import VERSION_RANKING
from tickloom.scratch import truncate_lineage, materialize
from tickloom.settings import DEFAULT_SETTINGS, IndicatorSettings

_MAX_TIMESTAMP = 2**63 - 1
_SNAPSHOTS_PER_BATCH = 256
_MAX_CELLS = 2**21
_SAMPLES_PER_WAVE = 32
_WAVE_DAY_KEYS = (*SYMBOL_DAY_KEYS, "wave")
_PRICE_COLUMNS = (
    "symbol",
    "event_time",
    "event_date",
    "close",
    "high",
    "low",
    "volume",
)
_RUN_SCHEMA = (
    "symbol string, event_time timestamp, close double, high double, low double, "
    "volume bigint, since bigint, segment bigint, own boolean, "
    "long_mean double, day_volume double, day_value double"
)


def build_point_in_time_gold(
    bronze: DataFrame, settings: IndicatorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build each quote's gold row from the data available at its first load time, ``known_at``."""
    ranking = VERSION_RANKING[: VERSION_RANKING.index("low") + 1]
    history = build_version_history(bronze, ranking, highest_close=F.max("close"))
    history = history.withColumn("stays_usable", F.col("highest_close") < float("inf"))
    versions = price_series(history).select(
        *_PRICE_COLUMNS,
        (F.col("version") == 1).alias("is_first"),
        "stays_usable",
        F.unix_micros("known_from").alias("since"),
        F.coalesce(F.unix_micros("known_until"), F.lit(_MAX_TIMESTAMP)).alias("until"),
    )
    observation = Observation()
    versions = materialize(
        versions.observe(observation, F.count("*").alias("rows")), "versions"
    )
    target_rows, num_tasks = compute_partition_sizing(
        bronze.sparkSession, observation.get["rows"]
    )

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _runs(pa.Table.from_batches(batches), settings)

    segments = (
        _partition_versions(versions, target_rows, settings.lookback)
        .repartition(num_tasks, "symbol", "part")
        .groupBy("symbol", "part")
        .applyInArrow(build_segments, _RUN_SCHEMA)
        .withColumn("day_vwap", F.try_divide("day_value", "day_volume"))
        .drop("day_value", "day_volume")
        .repartition(num_tasks, "symbol", "segment")
        .withColumn("event_date", utc_date("event_time"))
    )
    return (
        with_indicators(segments, settings)
        .filter("own")
        .withColumn("vwap", F.col("day_vwap"))
        .withColumn("dist_long_pct", distance_pct(F.col("close"), F.col("long_mean")))
        .select(F.timestamp_micros("since").alias("known_at"), *published())
    )


def _partition_versions(
    versions: DataFrame, target_rows: int, lookback: int
) -> DataFrame:
    """Replicate each version to every partition (``part``) that reads it.

    ``own_day`` flags the copy in the partition that owns the version.
    """
    versions = _assign_arrival_waves(versions, target_rows)
    partition_days = _plan_partition_days(versions, target_rows, lookback)
    return join_lookup(versions, partition_days, _WAVE_DAY_KEYS).drop("wave")


def _assign_arrival_waves(versions: DataFrame, target_rows: int) -> DataFrame:
    """Bucket each symbol's versions by arrival time, with about ``target_rows`` per ``wave``.

    Boundaries are sampled and only affect how the work is distributed. A load on a boundary gets
    its own wave, so that a bulk load is not mixed with earlier arrivals.
    """
    sample_interval = max(target_rows // _SAMPLES_PER_WAVE, 1)
    arrival_rank = F.row_number().over(Window.partitionBy("symbol").orderBy("since"))
    boundaries = (
        versions.filter(
            F.pmod(F.xxhash64("event_time", "since"), F.lit(sample_interval)) == 0
        )
        .withColumn("place", arrival_rank)
        .filter(F.col("place") % (target_rows // sample_interval) == 0)
        .groupBy("symbol")
        .agg(F.collect_set("since").alias("cuts"))
    )
    num_prior_boundaries = F.array_size(F.filter("cuts", lambda x: x < F.col("since")))
    wave = 2 * num_prior_boundaries + F.array_contains("cuts", F.col("since")).cast(
        "int"
    )
    return (
        join_lookup(
            versions, boundaries, ["symbol"], "left", spread_by=F.col("event_time")
        )
        .withColumn("wave", F.zeroifnull(wave))
        .drop("cuts")
    )


def _plan_partition_days(
    versions: DataFrame, target_rows: int, lookback: int
) -> DataFrame:
    """Partition each series by whole days and waves, listing the pairs that each ``part`` reads.

    Besides its own days, a partition reads enough earlier days to cover ``lookback`` quotes that
    are guaranteed to have been loaded by its first arrival. Waves after its last arrival are
    excluded.
    """
    arrival = F.when(F.col("is_first"), F.col("since"))
    usable_arrival = F.when(F.col("stays_usable"), arrival)
    day_stats = versions.groupBy(*_WAVE_DAY_KEYS).agg(
        F.count("*").alias("count"),
        F.count(usable_arrival).alias("usable"),
        F.min("since").alias("earliest"),
        F.median(usable_arrival).alias("halfway"),
        F.min(arrival).alias("first_arrival"),
        F.max(arrival).alias("last_arrival"),
    )
    day_offset = F.min("rows_before").over(Window.partitionBy(*SYMBOL_DAY_KEYS))
    day_stats = truncate_lineage(
        with_offsets(day_stats, "event_date").withColumn(
            "home", F.floor(day_offset / target_rows)
        )
    )
    partition_id = F.concat_ws("/", "home", "wave")
    partition_bounds = (
        day_stats.filter(F.col("first_arrival").isNotNull())
        .groupBy("symbol", partition_id.alias("part"))
        .agg(
            F.min("first_arrival").alias("opens"),
            F.max("last_arrival").alias("closes"),
            F.min("event_date").alias("first_day"),
            F.max("event_date").alias("last_day"),
        )
    )
    min_loaded_quotes = (
        F.when(F.col("event_date") >= F.col("first_day"), 0)
        .when(F.col("last_arrival") <= F.col("opens"), F.col("usable"))
        .when(F.col("halfway") <= F.col("opens"), F.ceil(F.col("usable") / 2))
    )
    later_days_window = (
        Window.partitionBy("symbol", "part")
        .orderBy(-F.unix_date("event_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        day_stats.join(partition_bounds, "symbol")
        .filter(
            (F.col("event_date") <= F.col("last_day"))
            & (F.col("earliest") <= F.col("closes"))
        )
        .withColumn(
            "nearer", F.zeroifnull(F.sum(min_loaded_quotes).over(later_days_window))
        )
        .filter(F.col("nearer") < lookback)
        .select(
            *_WAVE_DAY_KEYS, "part", (partition_id == F.col("part")).alias("own_day")
        )
    )


def _runs(rows: pa.Table, settings: IndicatorSettings) -> Iterator[pa.RecordBatch]:
    """Yield a partition's segments: each quote's first version, plus context at segment starts.

    Context rows can make the output many times larger than the partition, so it is emitted in
    small batches of quotes.
    """
    rows = rows.sort_by([("event_time", "ascending"), ("since", "ascending")])
    first_version_idx = np.flatnonzero(
        rows["is_first"].to_numpy() & rows["own_day"].to_numpy()
    )
    snapshots = _PointInTimeSnapshots(rows, settings)
    event_times = rows["event_time"].cast(pa.int64()).to_numpy()
    # Number of most recent rows in a frame that need each column. Older rows are left null.
    window_sizes = {
        "high": settings.atr_rows,
        "low": settings.atr_rows,
        "volume": settings.band_rows,
        "since": 1,
    }
    last_frame, last_segment_id = None, 0
    for start in range(0, len(first_version_idx), _SNAPSHOTS_PER_BATCH):
        quotes = first_version_idx[start : start + _SNAPSHOTS_PER_BATCH]
        frames, aggregates = (
            np.concatenate(arrays) for arrays in zip(*snapshots.describe(quotes))
        )
        starts_run = np.empty(len(quotes), bool)
        starts_run[0] = last_frame is None or (frames[0, 1:] != last_frame[:-1]).any()
        starts_run[1:] = (frames[1:, 1:] != frames[:-1, :-1]).any(axis=1)
        segment_ids = np.append(last_segment_id, event_times[quotes[starts_run]])[
            np.cumsum(starts_run)
        ]
        last_frame = frames[-1].copy()
        last_segment_id = segment_ids[-1]

        frames[~starts_run, 1:] = -1
        quote_idx, lag = np.nonzero(frames >= 0)
        row_idx = frames[quote_idx, lag]
        columns = {
            "symbol": rows["symbol"].take(row_idx),
            "event_time": pa.array(event_times[row_idx], pa.timestamp("us", "UTC")),
            "close": rows["close"].take(row_idx),
            "segment": segment_ids[quote_idx],
            "own": lag == 0,
        }
        for name, window_size in window_sizes.items():
            columns[name] = rows[name].take(pa.array(row_idx, mask=lag >= window_size))
        for name, values in zip(("long_mean", "day_volume", "day_value"), aggregates.T):
            columns[name] = pa.array(values[quote_idx], mask=lag > 0)
        yield from pa.table(columns).to_batches()


class _PointInTimeSnapshots:
    """As-of lookups over time-ordered versions, each valid in silver during ``[since, until)``."""

    def __init__(self, rows: pa.Table, settings: IndicatorSettings):
        self.settings = settings
        self.since = rows["since"].to_numpy()
        self.until = rows["until"].to_numpy()
        self.day = rows["event_date"].to_numpy()
        self.close = rows["close"].to_numpy()
        volume = rows["volume"].fill_null(0).to_numpy().astype(float)
        self.amounts = np.column_stack([volume, volume * self.close])

    def describe(self, quotes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the window frames and aggregates for the row indices in ``quotes``.

        A frame holds the indices of the latest versions visible to a quote, newest first. The
        aggregates are the long moving average and the day's cumulative volume and traded value.
        """
        context_rows = max(self.settings.signal_lookback, self.settings.atr_rows)
        frames = np.full((len(quotes), context_rows + 1), -1)
        as_of = self.since[quotes, None]
        since = self.since[: quotes[-1] + 1]
        until = self.until[: quotes[-1] + 1]
        # Versions beyond the lookback that are visible to all these quotes only need a single sum.
        common_idx = np.flatnonzero(
            ((since <= as_of.min()) & (until > as_of.max()))[: quotes[0]]
        )
        old_idx = common_idx[: -self.settings.lookback]
        is_candidate = (since <= as_of.max()) & (until > as_of.min())
        is_candidate[old_idx] = False
        candidates = np.flatnonzero(is_candidate)[::-1]
        if len(quotes) > 1 and len(quotes) * len(candidates) > _MAX_CELLS:
            for half in np.array_split(quotes, 2):
                yield from self.describe(half)
            return

        visible = (
            (since[candidates] <= as_of)
            & (until[candidates] > as_of)
            & (candidates <= quotes[:, None])
        )
        lag = np.cumsum(visible, axis=1) - 1
        quote_idx, candidate_idx = np.nonzero(visible & (lag < frames.shape[1]))
        frames[quote_idx, lag[quote_idx, candidate_idx]] = candidates[candidate_idx]
        ma_mask = visible & (lag < self.settings.long_rows)
        day = self.day[quotes, None]
        totals = (visible & (self.day[candidates] == day)) @ self.amounts[candidates]
        totals += (day == day[0]) * self.amounts[
            old_idx[self.day[old_idx] == day[0]]
        ].sum(axis=0)
        yield frames, np.column_stack(
            [ma_mask @ self.close[candidates] / ma_mask.sum(axis=1), totals]
        )
