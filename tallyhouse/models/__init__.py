"""The warehouse models: typed staging, a star schema and the reporting marts."""
