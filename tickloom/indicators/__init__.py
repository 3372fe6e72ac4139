"""Per-quote indicators using row-based windows, time-based windows and recursive smoothing."""
