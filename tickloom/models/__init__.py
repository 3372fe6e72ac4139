"""Models trained on the indicators, always evaluated on data after the training period."""
