"""Volume confirmation of price trends, which a single quote's relative volume cannot show."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.indicators import log_return
from tickloom.functions.rolling import (
    rolling_correlation,
    rolling_covariance,
    rolling_stddev,
)
from tickloom.operators.series import (
    drop_context_rows,
    price_series,
    segment_window,
    split_series,
)


def price_volume_correlation(quotes_df: DataFrame, rows: int = 20) -> DataFrame:
    """Compute rolling volatility, covariance and correlation of log price and volume changes.

    A change is included only if both the current and previous volumes are positive.
    """
    window = segment_window()
    close = F.col("close")
    log_volume = F.ln("volume")
    volume_change = log_volume - F.lag(log_volume).over(window)
    price_change = F.when(
        volume_change.isNotNull(), log_return(close, F.lag(close).over(window))
    )
    changes = {"price_change": price_change, "volume_change": volume_change}

    x, y = map(F.col, changes)
    moments = {
        "price_volatility": rolling_stddev(x, rows, window),
        "volume_volatility": rolling_stddev(y, rows, window),
        "covariance": rolling_covariance(x, y, rows, window),
        "correlation": rolling_correlation(x, y, rows, window),
    }
    segments_df = split_series(price_series(quotes_df), lookback=rows)
    return drop_context_rows(
        segments_df.withColumns(changes).withColumns(moments)
    ).select("symbol", "event_time", *moments)
