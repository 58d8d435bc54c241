"""Column expressions for exact arithmetic, dates, strict JSON and CSV handling, and time series."""
