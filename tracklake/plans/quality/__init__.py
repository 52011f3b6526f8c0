"""Data quality checks and profiling for ingested records."""
