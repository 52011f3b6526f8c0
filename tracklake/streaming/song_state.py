"""Streaming job that maintains running chart statistics for each song."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, size
from pyspark.sql.streaming import StreamingQuery

from tracklake.plans.views import SONG_KEYS, flatten_chart, filter_valid_songs
from tracklake.sources.feeds import CHART
from tracklake.sources.lake import Lake
from tracklake.streaming.runtime import UpsertTable, record_stream, start_batches


def aggregate_song_state(chart_df: DataFrame) -> DataFrame:
    """Compute each song's first and last chart dates, days on the chart, and peak and latest play counts.

    The aggregates are independent of arrival order and use map-side partial aggregation.
    State per song is a few scalars and its set of run dates, regardless of its row count.
    """
    return (
        filter_valid_songs(chart_df)
        .groupBy(*SONG_KEYS)
        .agg(
            F.min("run_date").alias("first_seen"),
            F.max("run_date").alias("last_seen"),
            size(collect_set("run_date")).cast("bigint").alias("chart_days"),
            expr("max(if(playcount >= 0, playcount, NULL))").alias("peak_playcount"),
            expr(
                "max(if(playcount >= 0, struct(run_date, playcount), NULL)).playcount"
            ).alias("latest_playcount"),
        )
    )


def get_song_state_table(lake: Lake) -> UpsertTable:
    """Return the table that holds each song's current state."""
    schema = """track_key string, artist_key string, first_seen date, last_seen date, chart_days bigint,
        peak_playcount bigint, latest_playcount bigint"""
    return UpsertTable(lake, "usage/live/songs", schema, SONG_KEYS)


def start_song_state(
    lake: Lake, records_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the songs updated by each micro-batch of chart records."""
    return start_batches(
        aggregate_song_state(flatten_chart(records_df)),
        lake,
        "song_state",
        get_song_state_table(lake).upsert,
        trigger_interval,
    )


def stream_song_state(
    spark: SparkSession, source: str, lake_root: str | None = None
) -> DataFrame:
    """Update each song's chart statistics with every micro-batch of chart records.

    Processes the records added since the last call. Returns one row per song; a late record never
    overwrites the play count from a more recent date.
    """
    lake = Lake.at(spark, lake_root)
    start_song_state(
        lake, record_stream(lake, source, CHART, "name", "artist", "playcount")
    ).awaitTermination()
    return get_song_state_table(lake).read()
