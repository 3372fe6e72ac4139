"""Daily per-symbol and market-wide views, derived from the vendor's day-level fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import finite_or_null, is_finite
from tickloom.operators.dedup import get_latest_values, top_n_per_key
from tickloom.operators.reach import SYMBOL_DAY_KEYS
from tickloom.operators.series import to_dated_quotes, price_series


def find_volume_spikes(quotes: DataFrame, min_ratio: float = 2.0) -> DataFrame:
    """Return the days on which a symbol's volume reached ``min_ratio`` times its 10-day average."""
    ratio = F.col("volume") / F.col("avg_volume_10d")
    is_spike = ratio >= min_ratio
    return (
        to_dated_quotes(quotes)
        .filter(F.col("volume").isNotNull() & (F.col("avg_volume_10d") > 0))
        # Non-spike rows are only counted, so aggregate them into one row per symbol and day.
        .groupBy(*SYMBOL_DAY_KEYS, F.when(is_spike, ratio).alias("ratio"))
        .agg(F.count("*").alias("quotes"), F.min("event_time").alias("time"))
        .groupBy(*SYMBOL_DAY_KEYS)
        .agg(
            F.sum("quotes").alias("quotes"),
            F.sum(F.when(F.col("ratio").isNotNull(), F.col("quotes"))).alias(
                "spike_quotes"
            ),
            F.min(F.when(F.col("ratio").isNotNull(), F.col("time"))).alias(
                "first_spike"
            ),
            F.max("ratio").alias("peak_ratio"),
            F.max_by("time", "ratio").alias("peak_time"),
        )
        .filter(F.col("peak_ratio").isNotNull())
    )


def yearly_range_position(quotes: DataFrame) -> DataFrame:
    """Return the position of each symbol's daily close within the vendor's 52-week range."""
    close = F.col("close")
    high = F.col("high_52w")
    low = F.col("low_52w")
    has_valid_range = is_finite(high) & (low > 0) & (low < high)
    zone = F.when(close >= high, "top").when(close <= low, "bottom").otherwise("inside")
    daily_closes = get_latest_values(
        price_series(quotes), SYMBOL_DAY_KEYS, ["close", "high_52w", "low_52w"]
    )
    return daily_closes.select(
        *SYMBOL_DAY_KEYS,
        "close",
        F.when(has_valid_range, (close - low) / (high - low)).alias("range_position"),
        F.when(has_valid_range, (high - close) / high * 100).alias("below_high_pct"),
        F.when(has_valid_range, zone).otherwise("unknown").alias("range_zone"),
    )


def rank_top_movers(quotes: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's top gainers and losers by the vendor's last reported daily change."""
    value_cols = ["change_pct", "close", "volume"]
    movers = (
        get_latest_values(
            to_dated_quotes(quotes).filter(is_finite("change_pct")),
            SYMBOL_DAY_KEYS,
            value_cols,
        )
        .filter(F.col("change_pct") != 0)
        .withColumn(
            "side", F.when(F.col("change_pct") > 0, "gainer").otherwise("loser")
        )
    )
    order_by = [F.abs("change_pct").desc(), F.asc("symbol")]
    ranked = top_n_per_key(movers, ["event_date", "side"], order_by, top_n)
    return ranked.select("event_date", "side", "place", "symbol", *value_cols)


def market_breadth(quotes: DataFrame) -> DataFrame:
    """Return daily advancers, decliners, total market cap, cap-weighted change and cap leader."""
    value_cols = ["close", "change_pct", "avg_200d", "market_cap"]
    close, change, avg_200d = (finite_or_null(F.col(name)) for name in value_cols[:3])
    cap = F.when(F.col("market_cap") > 0, F.col("market_cap"))
    weight = cap.cast("double")
    largest_by_cap = F.min(F.when(cap.isNotNull(), F.struct(-cap, "symbol")))
    return (
        get_latest_values(to_dated_quotes(quotes), SYMBOL_DAY_KEYS, value_cols)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("symbols"),
            F.count_if(change > 0).alias("advancers"),
            F.count_if(change < 0).alias("decliners"),
            F.count_if(close > avg_200d).alias("above_200d"),
            F.sum(weight).alias("total_cap"),
            (F.sum(weight * change) / F.sum(F.when(change.isNotNull(), weight))).alias(
                "weighted_change_pct"
            ),
            largest_by_cap["symbol"].alias("leader"),
            (F.max(weight) / F.sum(weight)).alias("leader_share"),
        )
    )
