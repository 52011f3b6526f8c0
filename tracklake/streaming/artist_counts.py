"""Exact distinct track counts per artist and day, updated incrementally.

An artist's full set of tracks is never collected in one place. The state store identifies the new
(artist, track) pairs in each micro-batch, and their count is added to the stored totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracklake.plans.daily.usage import ARTIST_KEYS
from tracklake.plans.views import flatten_catalog_records
from tracklake.sources.feeds import CATALOG
from tracklake.sources.lake import Lake
from tracklake.sources.merged import MergedTable
from tracklake.streaming.runtime import (
    merge_stateful_batch,
    record_stream,
    running_groups,
    start_batches,
)

_GROUP_KEYS = ("run_date", *ARTIST_KEYS)


def get_artist_counts_table(lake: Lake) -> MergedTable:
    """Return the table of track counts per artist and day."""
    schema = "run_date date, artist_id string, artist_name string, track_count bigint, last_landed_at timestamp"
    return MergedTable(lake, "usage/live/artist_track_counts", schema, _sum_counts)


def _sum_counts(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*_GROUP_KEYS).agg(
        F.sum("track_count").alias("track_count"),
        F.max("last_landed_at").alias("last_landed_at"),
    )


def start_artist_counts(
    lake: Lake, records_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Update the counts from a stream of catalog records. Late records update their own run date."""

    def merge_counts(batch_df: DataFrame, batch_id: int) -> None:
        increment_expr = "bigint(is_new AND track_id IS NOT NULL) AS track_count"
        merge_stateful_batch(
            get_artist_counts_table(lake),
            batch_df.selectExpr(*_GROUP_KEYS, increment_expr, "last_landed_at"),
            batch_id,
        )

    tracks_df = running_groups(
        flatten_catalog_records(records_df),
        [*_GROUP_KEYS, "track_id"],
        F.max("landed_at").alias("last_landed_at"),
    )
    return start_batches(
        tracks_df, lake, "artist_track_counts", merge_counts, trigger_interval
    )


def stream_artist_track_counts(
    spark: SparkSession, source: str, lake_root: str | None = None
) -> DataFrame:
    """Update each artist's daily track count with every micro-batch of catalog records.

    Processes the records added since the last call. Returns one row per day, artist ID and artist name variant.
    """
    lake = Lake.at(spark, lake_root)
    start_artist_counts(
        lake, record_stream(lake, source, CATALOG, "id", "artists")
    ).awaitTermination()
    return get_artist_counts_table(lake).read()
