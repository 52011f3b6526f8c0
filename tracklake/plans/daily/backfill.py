"""Backfill of late-arriving records into partitions that are already published."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from tracklake.functions.dates import days_late, has_landed_since
from tracklake.plans.daily.formatting import format_both_feeds
from tracklake.plans.daily.search_export import export_documents
from tracklake.plans.daily.usage import UsageCounts, publish_usage_tables
from tracklake.sources.feeds import Feed
from tracklake.sources.inputs import read_all_feeds
from tracklake.sources.lake import Lake
from tracklake.sources.small_tables import create_local_df


def count_late_rows_per_day(records: dict[Feed, DataFrame]) -> dict[date, int]:
    """Count the rows per run date that landed on a later UTC day."""
    arrivals = reduce(
        DataFrame.union, [df.select("run_date", "landed_at") for df in records.values()]
    )
    return dict(
        sorted(arrivals.groupBy("run_date").agg(count_if(days_late() > 0)).collect())
    )


def rebuild_days(
    lake: Lake, mirror: Lake, records: dict[Feed, DataFrame], days: Sequence[date]
) -> UsageCounts:
    """Fully rebuild the given date partitions of the formatted tables, usage tables, mirror and search export.

    Overwriting rather than appending makes reprocessing the same late records idempotent.
    """
    if not days:
        return UsageCounts({}, {})
    counts = publish_usage_tables(lake, format_both_feeds(lake, records, days), mirror)
    export_documents(lake, days)
    return counts


def take_in_late_records(
    lake: Lake,
    mirror: Lake,
    records: dict[Feed, DataFrame],
    landed_since: date | None = None,
) -> UsageCounts:
    """Rebuild only the date partitions that received late records on or after ``landed_since``."""
    late_counts = count_late_rows_per_day(
        {feed: df.where(has_landed_since(landed_since)) for feed, df in records.items()}
    )
    return rebuild_days(
        lake, mirror, records, [day for day, count in late_counts.items() if count]
    )


def rebuild_late_days(
    spark: SparkSession,
    source: str,
    lake_root: str,
    landed_since: date,
    mirror_root: str | None = None,
) -> DataFrame:
    """Backfill a published lake with the late records that landed on or after ``landed_since``.

    Returns one row per rebuilt day, with the new row counts of both usage tables.
    """
    lake = Lake.at(spark, lake_root)
    rebuilt = take_in_late_records(
        lake, lake.mirror(mirror_root), read_all_feeds(spark, source), landed_since
    )
    counts = [
        (day, hot_count, rebuilt.artists[day])
        for day, hot_count in rebuilt.hot_tracks.items()
    ]
    return create_local_df(
        spark, counts, "run_date date, hot_rows bigint, artist_rows bigint"
    )


def backfill_late_records(
    spark: SparkSession,
    source: str,
    lake_root: str | None = None,
    mirror_root: str | None = None,
) -> DataFrame:
    """Replay an initial load and its backfill to measure how late records affect the usage tables.

    On-time records are published first, then only the days with late records are rebuilt. Returns one
    row per day, with the row counts of both usage tables before and after the backfill.
    """
    lake = Lake.at(spark, lake_root)
    records = read_all_feeds(spark, source)
    mirror = lake.mirror(mirror_root)
    late_counts = count_late_rows_per_day(records)
    on_time_records = {feed: df.where(days_late() <= 0) for feed, df in records.items()}
    before = rebuild_days(lake, mirror, on_time_records, list(late_counts))
    rebuilt = take_in_late_records(lake, mirror, records)
    hot_counts = before.hot_tracks | rebuilt.hot_tracks
    artist_counts = before.artists | rebuilt.artists
    return create_local_df(
        spark,
        [
            (
                day,
                count,
                day in rebuilt.artists,
                before.hot_tracks[day],
                hot_counts[day],
                before.artists[day],
                artist_counts[day],
            )
            for day, count in late_counts.items()
        ],
        """run_date date, late_rows bigint, rebuilt boolean, hot_rows_before bigint, hot_rows_after bigint,
        artist_rows_before bigint, artist_rows_after bigint""",
    )
