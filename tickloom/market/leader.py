"""Beta and correlation of each symbol to the leader, the symbol with the most quotes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import SECONDS_PER_HOUR, utc_date
from tickloom.functions.indicators import log_return
from tickloom.functions.rolling import before, pearson, expanding_window
from tickloom.operators.joins import join_lookup
from tickloom.operators.series import (
    hourly_counts,
    drop_context_rows,
    price_series,
    segment_window,
    compute_partition_sizing,
    split_series,
)
from tickloom.scratch import truncate_lineage


def compute_beta_to_leader(quotes: DataFrame) -> DataFrame:
    """Compute each symbol's beta and correlation to the leader, sampled at its own quote times."""
    series = price_series(quotes).select("symbol", "event_date", "event_time", "close")
    counts = hourly_counts(series)
    leader = counts.agg(F.min(F.struct(-F.col("length"), "symbol"))["symbol"]).first()[
        0
    ]

    def with_leader_price(df: DataFrame) -> DataFrame:
        return join_prices_as_of(df, leader, counts)

    segments = split_series(series, lookback=1, enrich=with_leader_price, counts=counts)

    def compute_return(price_col: str) -> Column:
        return log_return(F.col(price_col), F.lag(price_col).over(segment_window()))

    x = F.col("leader_return")
    y = F.when(x.isNotNull(), F.col("own_return"))
    return_cols = {
        "leader_return": compute_return("price"),
        "own_return": compute_return("close"),
    }
    covariance = F.covar_pop(x, y)
    return (
        drop_context_rows(segments.withColumns(return_cols))
        .groupBy("symbol")
        .agg(
            F.lit(leader).cast("string").alias("leader"),
            F.count(x).alias("pairs"),
            F.try_divide(covariance, _variance_or_null(x)).alias("beta"),
            pearson(covariance, _variance_or_null(x), _variance_or_null(y)).alias(
                "correlation"
            ),
        )
    )


def join_prices_as_of(
    series: DataFrame, symbol: str | None, counts: DataFrame | None = None
) -> DataFrame:
    """Add the latest ``price`` of ``symbol`` as of each row's ``event_time`` to ``series``.

    Each day is forward-filled independently, seeded with the symbol's last price before that day.
    Skewed days are salted into buckets (``lane``), with the day's prices replicated to each one.
    A bucket has at least roughly as many rows as replicated prices. Pass ``counts`` to reuse
    precomputed ``hourly_counts`` for the series.
    """
    days = _days(series, symbol, hourly_counts(series) if counts is None else counts)
    joined_df = join_lookup(series, days, ["event_date"], at_most=days.count())
    salt = F.pmod(F.hash("symbol", "event_time"), F.col("lanes")).alias("lane")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane")
    prices = joined_df.filter(F.col("symbol") == F.lit(symbol)).select(
        "event_date", "event_time", F.col("close").alias("price"), all_salts
    )
    previous_closes = days.select(
        "event_date", F.col("opening").alias("price"), all_salts
    )
    sort_order = F.asc_nulls_first("event_time"), F.asc_nulls_last("price")
    fill_window = expanding_window(
        Window.partitionBy("event_date", "lane").orderBy(*sort_order)
    )
    return (
        joined_df.select(*series.columns, salt)
        .unionByName(prices, allowMissingColumns=True)
        .unionByName(previous_closes, allowMissingColumns=True)
        .select(
            *series.columns,
            F.last("price", ignorenulls=True).over(fill_window).alias("price"),
        )
        .filter(F.col("symbol").isNotNull())
    )


def _days(series: DataFrame, symbol: str | None, counts: DataFrame) -> DataFrame:
    """Return each day's salt count (``lanes``) and the symbol's previous close (``opening``)."""
    rows_per_bucket, _ = compute_partition_sizing(
        series.sparkSession, counts.agg(F.sum("length")).first()[0] or 0
    )
    daily_closes = (
        series.filter(F.col("symbol") == F.lit(symbol))
        .groupBy("event_date")
        .agg(
            F.count("*").alias("prices"),
            F.max(F.struct("event_time", "close")).alias("last"),
        )
    )
    # A single-partition window is safe here: there is only one row per calendar day.
    earlier_days = before(
        Window.partitionBy(F.col("event_date").isNull()).orderBy("event_date")
    )
    return truncate_lineage(
        counts.select(F.inline("hours"))
        .groupBy(
            utc_date(F.timestamp_seconds(F.col("hour") * SECONDS_PER_HOUR)).alias(
                "event_date"
            )
        )
        .agg(F.sum("count").alias("quotes"))
        .join(daily_closes, "event_date", "left")
        .select(
            "event_date",
            F.ceil(
                F.col("quotes") / F.greatest("prices", F.lit(rows_per_bucket))
            ).alias("lanes"),
            F.last("last.close", ignorenulls=True).over(earlier_days).alias("opening"),
        )
    )


def _variance_or_null(x: Column) -> Column:
    """Return the variance, or null for constant input despite rounding in partial aggregates."""
    return F.when(F.max(x) > F.min(x), F.var_pop(x))
