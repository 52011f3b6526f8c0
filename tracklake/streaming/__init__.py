"""Structured Streaming versions of the daily jobs.

Each module has a ``start_*`` function that runs its job on any streaming DataFrame, and an
entry point that processes all available data in a source directory and stops. Late data is never dropped.
State is kept in the state store, so a micro-batch's cost depends on its own size rather than the whole
day's data. Each micro-batch writes to its own directories, so replaying it after a restart
overwrites its earlier output instead of duplicating it.
"""
