"""Snapshot analytics: per-country time series, period summaries and daily totals."""
