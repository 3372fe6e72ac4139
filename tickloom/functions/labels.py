"""Decision signal, trend regime and text summary, all computed from unrounded values."""

from __future__ import annotations

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.numbers import TOLERANCE, format_fixed_point
from tickloom.settings import DEFAULT_SETTINGS, IndicatorSettings

# The published signal labels, in Portuguese. "ALTA" marks low volatility in either direction.
COMPRESSED = "ALTA"
OVERBOUGHT = "SOBRECOMPRA EXTREMA"
OVERSOLD = "SOBREVENDA EXTREMA"
BUY = "COMPRA (Tendência)"
SELL = "VENDA (Tendência)"
NEUTRAL = "NEUTRO"

# The published regime labels. The values mean strong uptrend, strong downtrend and sideways.
STRONG_RISE = "Alta Forte"
STRONG_UPTREND = "Baixa Forte"
STRONG_DOWNTREND = "Consolidação"

# The published one-line summary.
SUMMARY_TEMPLATE = (
    "Ativo {symbol}. ${close:.2f}. RSI: {rsi:.0f}. MACD Hist: {macd_hist:.2f}. "
    "Volatilidade (ATR): {atr:.2f}. Z-Score: {z_score:.2f}. Tendência (Slope): {slope:.4f}. "
    "O mercado está em {regime}."
)


def price_sign(value: Column, close: Column) -> Column:
    """Return the sign (1, -1 or 0) of a value in price units; 0 if null or within tolerance."""
    tolerance = close * TOLERANCE
    return F.when(value > tolerance, 1).when(value < -tolerance, -1).otherwise(0)


def is_compressed(
    bandwidth: Column, settings: IndicatorSettings = DEFAULT_SETTINGS
) -> Column:
    """Check whether the Bollinger bandwidth is below the squeeze threshold; never null."""
    return F.coalesce(
        bandwidth < settings.compressed_bandwidth - TOLERANCE, F.lit(False)
    )


def decision_signal(
    close: Column,
    bandwidth: Column,
    rsi: Column,
    z_score: Column,
    macd_hist: Column,
    slope: Column,
    settings: IndicatorSettings = DEFAULT_SETTINGS,
) -> Column:
    """Return the signal label by precedence: squeeze, then overbought or oversold, then trend."""
    z_threshold = settings.extreme_z_score + TOLERANCE
    momentum = price_sign(macd_hist, close) + price_sign(slope, close)
    return (
        F.when(is_compressed(bandwidth, settings), COMPRESSED)
        .when(
            (rsi > settings.overbought_rsi + TOLERANCE) & (z_score > z_threshold),
            OVERBOUGHT,
        )
        .when(
            (rsi < settings.oversold_rsi - TOLERANCE) & (z_score < -z_threshold),
            OVERSOLD,
        )
        .when(momentum == 2, BUY)
        .when(momentum == -2, SELL)
        .otherwise(NEUTRAL)
    )


def trend_regime(
    slope: Column, r_squared: Column, settings: IndicatorSettings = DEFAULT_SETTINGS
) -> Column:
    """Label a strong uptrend or downtrend if R-squared exceeds the threshold, else sideways."""
    direction = F.when(slope > 0, STRONG_RISE).otherwise(STRONG_UPTREND)
    return F.when(
        r_squared > settings.strong_r_squared + TOLERANCE, direction
    ).otherwise(STRONG_DOWNTREND)


def format_text(template: str, values: Mapping[str, Column] | None = None) -> Column:
    """Fill ``{name}`` and ``{name:.2f}`` placeholders from ``values`` or the matching columns.

    The result is null if any value is null or any number is not finite.
    """
    parts = []
    for literal, name, spec, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name:
            value = (values or {}).get(name, F.col(name))
            parts.append(format_fixed_point(value, int(spec[1:-1])) if spec else value)
    return F.concat(*parts)
