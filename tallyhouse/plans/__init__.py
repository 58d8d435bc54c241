"""End-to-end jobs that write under a root directory: ingestion, refresh and maintenance."""
