"""Data quality: key validation for the marts and profiling of the raw history."""
