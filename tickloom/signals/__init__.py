"""Time-series analysis and backtesting of trading signals."""
