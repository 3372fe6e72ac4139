"""Column expressions for casts, dates and times, rounding, indicator formulas and labels."""
