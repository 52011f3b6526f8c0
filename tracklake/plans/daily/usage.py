"""Usage layer: track counts per artist and chart entries scored against the catalog."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count_distinct, desc, lit

from tracklake.functions.measures import dual_score, minutes
from tracklake.operators.concurrent import run_concurrently
from tracklake.operators.joins import fan_out_join
from tracklake.operators.ranking import partition_by_range
from tracklake.plans.daily.formatting import format_both_feeds, format_records
from tracklake.plans.tables import ARTIST_TRACK_COUNTS, FORMATTED_TABLES, HOT_TRACKS
from tracklake.plans.views import (
    SONG_KEYS,
    SONG_DAY_KEYS,
    load_catalog,
    load_chart,
    filter_valid_songs,
)
from tracklake.sources.copying import copy_date_partitions
from tracklake.sources.feeds import CATALOG, CHART
from tracklake.sources.inputs import read_all_feeds, read_records
from tracklake.sources.lake import Lake, TableSpec

ARTIST_KEYS = ("artist_id", "artist_name")


class UsageCounts(NamedTuple):
    """Number of rows written to each usage table per day."""

    artists: dict[date, int]
    hot_tracks: dict[date, int]


def count_artist_tracks(catalog: DataFrame) -> DataFrame:
    """Count distinct tracks per day and primary artist.

    Different spellings of the same artist ID are counted separately, and nulls form their own group.
    """
    return catalog.groupBy("run_date", *ARTIST_KEYS).agg(
        count_distinct("track_id").alias("track_count")
    )


def match_feeds(chart: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join the chart to the catalog on day and song keys, and add ``dual_score``.

    Duplicate keys on either side fan out. The inputs must not share column names other than the join keys.
    """
    return fan_out_join(
        filter_valid_songs(chart), filter_valid_songs(catalog), SONG_DAY_KEYS
    ).withColumn("dual_score", dual_score())


def score_hot_tracks(chart: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per match with the chart's track and artist names, the score and the market count."""
    matches = match_feeds(
        chart.select(
            *SONG_DAY_KEYS, "track_name", "artist_name", "playcount", "listeners"
        ),
        catalog.select(
            *SONG_DAY_KEYS,
            "popularity",
            array_size("available_markets").alias("country_cnt"),
        ),
    )
    return matches.drop(*SONG_KEYS, "popularity")


def build_match_details(chart: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per match with both record IDs, the album and the duration in minutes."""
    detail_cols = (
        "duration_ms",
        "duration_min",
        "album_id",
        "album_name",
        "country_cnt",
    )
    releases = catalog.withColumn("duration_min", minutes(col("duration_ms")))
    matches = match_feeds(
        chart.selectExpr(*SONG_DAY_KEYS, "record_id AS chart_record_id", "playcount"),
        releases.selectExpr(
            *SONG_DAY_KEYS, "record_id AS catalog_record_id", "popularity", *detail_cols
        ),
    )
    return matches.select(
        "run_date",
        "chart_record_id",
        "catalog_record_id",
        *SONG_KEYS,
        "playcount",
        "popularity",
        "dual_score",
        *detail_cols,
    )


def publish_artist_track_counts(
    lake: Lake, days: Sequence[date], mirror: Lake
) -> dict[date, int]:
    """Rebuild artist track counts for ``days`` from the formatted catalog and return row counts per day.

    Rows are sorted by descending track count.
    """
    counts = count_artist_tracks(lake.table(FORMATTED_TABLES[CATALOG]).read(days))
    timestamped = counts.withColumn("processed_at_utc", lit(datetime.now(UTC)))
    return _publish(
        lake,
        mirror,
        ARTIST_TRACK_COUNTS,
        timestamped,
        days,
        [desc("track_count"), *ARTIST_KEYS],
    )


def publish_hot_tracks(
    lake: Lake, days: Sequence[date], mirror: Lake
) -> dict[date, int]:
    """Rebuild hot tracks for ``days`` from both formatted tables and return row counts per day.

    Rows are sorted by descending score.
    """
    scored = score_hot_tracks(
        lake.table(FORMATTED_TABLES[CHART]).read(days),
        lake.table(FORMATTED_TABLES[CATALOG]).read(days),
    )
    return _publish(
        lake,
        mirror,
        HOT_TRACKS,
        scored,
        days,
        [desc("dual_score"), "track_name", "artist_name"],
    )


def publish_usage_tables(lake: Lake, days: Sequence[date], mirror: Lake) -> UsageCounts:
    """Rebuild the given date partitions of both usage tables."""
    jobs = [
        partial(publish, lake, days, mirror)
        for publish in (publish_artist_track_counts, publish_hot_tracks)
    ]
    return UsageCounts(*run_concurrently(lake.spark, *jobs))


def _publish(
    lake: Lake,
    mirror: Lake,
    spec: TableSpec,
    df: DataFrame,
    days: Sequence[date],
    order: list[Column | str],
) -> dict[date, int]:
    """Overwrite the given date partitions and copy their files to the mirror.

    Reading a partition's files in filename order yields rows sorted by ``order``.
    """
    row_counts = lake.table(spec).replace_days(
        partition_by_range(df, "run_date", *order), days, order
    )
    copy_date_partitions(lake.table(spec), mirror.table(spec), days)
    return row_counts


def artist_track_counts(
    spark: SparkSession,
    source: str,
    lake_root: str | None = None,
    days: Sequence[date] | None = None,
    mirror_root: str | None = None,
) -> DataFrame:
    """Publish the daily number of distinct catalog tracks per primary artist.

    Formats the catalog for ``days``, then writes the counts in descending order to the lake and its
    mirror. Returns one row per day, artist ID and artist name.
    """
    lake = Lake.at(spark, lake_root)
    days = list(
        format_records(lake, CATALOG, read_records(spark, source, CATALOG), days)
    )
    publish_artist_track_counts(lake, days, lake.mirror(mirror_root))
    return lake.table(ARTIST_TRACK_COUNTS).read(days)


def hot_tracks(
    spark: SparkSession,
    source: str,
    lake_root: str | None = None,
    days: Sequence[date] | None = None,
    mirror_root: str | None = None,
) -> DataFrame:
    """Publish chart entries that match the same day's catalog, scored by play count times popularity.

    Formats both feeds for ``days``, then writes the matches in descending score order to the lake and
    its mirror. Returns one row per matched record pair, so a song with multiple releases appears
    multiple times; use ``hot_songs`` to list each song once.
    """
    lake = Lake.at(spark, lake_root)
    days = format_both_feeds(lake, read_all_feeds(spark, source), days)
    publish_hot_tracks(lake, days, lake.mirror(mirror_root))
    return lake.table(HOT_TRACKS).read(days)


def joined_tracks(spark: SparkSession, source: str) -> DataFrame:
    """Trace hot tracks back to their source records.

    Returns one row per matched pair with both record IDs, the play count and popularity used in the
    score, the album and the duration in minutes.
    """
    return build_match_details(load_chart(spark, source), load_catalog(spark, source))
