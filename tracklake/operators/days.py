"""Run date helpers and comparison of consecutive snapshots.

A lake gains one run date per day regardless of data volume, so the list of run dates is safe to
collect and broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    nullif,
    struct,
    when,
)

from tracklake.sources.small_tables import create_local_df


def collect_run_dates(*dfs: DataFrame) -> list[date]:
    """Return the sorted, distinct run dates across all given DataFrames."""
    run_dates_df = reduce(DataFrame.union, [df.select("run_date") for df in dfs])
    return sorted(
        run_date for (run_date,) in run_dates_df.distinct().collect() if run_date
    )


def filter_run_dates(df: DataFrame, run_dates: Iterable[date] | None) -> DataFrame:
    """Filter to the given run dates, or return all rows if ``run_dates`` is ``None``."""
    return df if run_dates is None else df.where(col("run_date").isin(list(run_dates)))


def with_calendar(df: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Add ``day_no``, ``day_before`` and ``day_after`` from each row's position in the sorted ``run_dates``."""
    calendar_rows = zip(
        run_dates, range(len(run_dates)), [None, *run_dates], [*run_dates[1:], None]
    )
    calendar_df = create_local_df(
        df.sparkSession,
        calendar_rows,
        "run_date date, day_no int, day_before date, day_after date",
    )
    return df.join(broadcast(calendar_df), "run_date")


def compare_consecutive_snapshots(
    snapshots_df: DataFrame, keys: Sequence[str], run_dates: Sequence[date]
) -> DataFrame:
    """Compare each run date's snapshot with the previous one. Expects at most one row per key and date.

    Returns a row for each key present on either date. ``old`` and ``new`` hold its non-key columns
    on ``previous_date`` and ``run_date``, and are null where the key is absent. ``seen_before``
    indicates whether the key occurs on any earlier date. Key comparison is null-safe.
    """
    value_columns = [
        name for name in snapshots_df.columns if name not in (*keys, "run_date")
    ]
    key_window = Window.partitionBy(*keys).orderBy("run_date")
    history_df = (
        with_calendar(snapshots_df, run_dates)
        .withColumn("state", struct(*value_columns))
        .withColumns(
            {
                "last_seen": lag("run_date").over(key_window),
                "last_state": lag("state").over(key_window),
                "next_seen": lead("run_date").over(key_window),
            }
        )
    )
    current_record = struct(
        "run_date",
        col("day_before").alias("previous_date"),
        when(col("last_seen") == col("day_before"), col("last_state")).alias("old"),
        col("state").alias("new"),
        isnotnull("last_seen").alias("seen_before"),
    )
    deletion_record = struct(
        nullif("day_after", "next_seen").alias("run_date"),
        col("run_date").alias("previous_date"),
        col("state").alias("old"),
        lit(None).alias("new"),
        lit(True).alias("seen_before"),
    )
    return history_df.select(
        *keys, inline(array(current_record, deletion_record))
    ).where("run_date IS NOT NULL")
