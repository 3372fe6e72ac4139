"""UTC date and time helpers that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Inclusive bounds of the years 1 to 9999, in epoch seconds.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799
_GREGORIAN_CUTOVER = date(1582, 10, 15)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; null outside years 1 to 9999 (e.g. epoch millis)."""
    return F.when(
        seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS),
        F.timestamp_seconds(seconds),
    )


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned, ``seconds``-long bucket containing ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned, ``seconds``-long bucket."""
    return F.timestamp_seconds(time_bucket(timestamp, seconds) * seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in whole epoch seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def date_partition_filter(date_col: str, dates: Iterable[date | None]) -> Column:
    """Build a partition-pruning predicate for ``dates``, where ``None`` matches null dates."""
    dates = set(dates)
    non_null_dates = sorted(dates - {None})
    # During Parquet filter pushdown, Spark would shift dates skipped by the Gregorian cutover.
    template = (
        "unix_date({})"
        if non_null_dates and non_null_dates[0] < _GREGORIAN_CUTOVER
        else "{}"
    )
    in_list = ", ".join(template.format(f"DATE '{day}'") for day in non_null_dates)
    predicate = (
        F.expr(f"{template.format(f'`{date_col}`')} IN ({in_list})")
        if non_null_dates
        else F.lit(False)
    )
    return predicate | F.col(date_col).isNull() if None in dates else predicate
