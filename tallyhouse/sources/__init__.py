"""Readers and writers for input tables, the source API, landing files and stored tables."""
