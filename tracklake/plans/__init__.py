"""Batch jobs for the lake, grouped by subject area.

Each job consists of a DataFrame transformation and an entry point ``job(spark, source)`` that
loads its input from a source directory. Entry points that write tables also take ``lake_root``; if it
is omitted, they use a new lake in the shared checkpoint directory. Those that take ``days`` overwrite
only those dates, defaulting to every date in their input.
"""
