"""Window sizes and thresholds for the indicators and signals."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class IndicatorSettings:
    """Indicator parameters. Windows are row-based, not time-based, and include the current row."""

    fast_rows: int = 12
    slow_rows: int = 26
    signal_rows: int = 9
    long_rows: int = 200
    # Bollinger Bands, z-score, trend line and relative volume share one window size.
    band_rows: int = 20
    rsi_rows: int = 14
    atr_rows: int = 14

    band_deviations: float = 2.0
    stop_ranges: float = 2.0

    compressed_bandwidth: float = 0.05
    overbought_rsi: float = 70.0
    oversold_rsi: float = 30.0
    extreme_z_score: float = 2.0
    strong_r_squared: float = 0.6

    @property
    def signal_lookback(self) -> int:
        """The number of preceding quotes needed to compute the decision signal."""
        macd_lookback = max(self.fast_rows, self.slow_rows) + self.signal_rows - 2
        return max(macd_lookback, self.band_rows - 1, self.rsi_rows)

    @property
    def lookback(self) -> int:
        """The number of preceding quotes needed to compute all indicators except daily VWAP."""
        return max(self.signal_lookback, self.long_rows - 1, self.atr_rows)


DEFAULT_SETTINGS = IndicatorSettings()
