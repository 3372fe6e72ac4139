"""Per-symbol autoregressive models, fitted from aggregated means and covariances."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.indicators import log_return
from tickloom.operators.series import (
    drop_context_rows,
    price_series,
    segment_window,
    split_series,
)

# A lag is collinear if its residual variance is at most this fraction of its mean square.
_COLLINEARITY_TOLERANCE = 1e-13


def fit_symbol_autoregression(
    quotes: DataFrame, lags: int = 3, min_examples: int = 50
) -> DataFrame:
    """Regress each symbol's log return on its last ``lags`` returns, and forecast the next one.

    Only means and covariances are shuffled, so fitting a long series is distributed across tasks.
    The fitted values are null if there is no unique solution.
    """
    window = segment_window()
    current_return = log_return(F.col("close"), F.lag("close").over(window))
    # Terms 0 to lags - 1 are the lagged returns, most recent first; the last term is the target.
    terms = [F.col(f"x{i}") for i in range(lags + 1)]
    lag_cols = {f"x{i}": F.lag("change", i + 1).over(window) for i in range(lags)}
    examples = drop_context_rows(
        split_series(price_series(quotes), lookback=lags + 1)
        .withColumn("change", current_return)
        .withColumns({**lag_cols, f"x{lags}": F.col("change")})
    ).filter(terms[lags - 1].isNotNull())

    cov_indices = list(combinations_with_replacement(range(lags + 1), 2))
    fit_df = (
        examples.groupBy("symbol")
        .agg(
            F.count("*").alias("examples"),
            *(F.avg(x).alias(f"mean{i}") for i, x in enumerate(terms)),
            *(F.max_by(x, "event_time").alias(f"last{i}") for i, x in enumerate(terms)),
            *(
                F.covar_pop(terms[i], terms[j]).alias(f"c{i}_{j}")
                for i, j in cov_indices
            ),
        )
        .filter(F.col("examples") >= min_examples)
    )

    def cov(i: int, j: int) -> Column:
        return F.col(f"c{i}_{j}")

    # Gaussian elimination on the covariance matrix. A near-zero pivot makes the whole fit null.
    pivot_thresholds = {
        f"floor{i}": _COLLINEARITY_TOLERANCE * (cov(i, i) + F.col(f"mean{i}") ** 2)
        for i in range(lags)
    }
    fit_df = fit_df.withColumns(pivot_thresholds)
    for k in range(lags):
        fit_df = fit_df.withColumn(
            f"c{k}_{k}", F.when(cov(k, k) > F.col(f"floor{k}"), cov(k, k))
        )
        reduced_entries = {
            f"c{i}_{j}": cov(i, j) - cov(k, i) * cov(k, j) / cov(k, k)
            for i, j in cov_indices
            if i > k
        }
        fit_df = fit_df.withColumns(reduced_entries)
    weights = [F.col(f"lag_{i + 1}") for i in range(lags)]
    for k in reversed(range(lags)):
        solved_sum = sum(cov(k, j) * weights[j] for j in range(k + 1, lags))
        fit_df = fit_df.withColumn(
            f"lag_{k + 1}", (cov(k, lags) - solved_sum) / cov(k, k)
        )

    intercept = F.col(f"mean{lags}") - sum(
        w * F.col(f"mean{i}") for i, w in enumerate(weights)
    )
    latest_returns = [F.col(f"last{i}") for i in (lags, *range(lags - 1))]
    return fit_df.select(
        "symbol",
        "examples",
        intercept.alias("intercept"),
        *weights,
        F.sqrt(F.abs(cov(lags, lags))).alias("rmse"),
        (intercept + sum(w * x for w, x in zip(weights, latest_returns))).alias(
            "next_return"
        ),
    )
