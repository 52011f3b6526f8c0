"""Fallback matching for records missed by the exact join on title and primary artist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, struct

from tracklake.functions.names import loose_name, loose_title, name_key
from tracklake.operators.edit_distance import edit_distance_join
from tracklake.operators.joins import fan_out_join
from tracklake.operators.lineage import materialize
from tracklake.plans.views import (
    SONG_KEYS,
    SONG_DAY_KEYS,
    load_catalog,
    load_chart,
    explode_artist_credits,
    filter_valid_songs,
)
from tracklake.sources.lake import Lake

LOOSE_SONG_KEYS = ("loose_title", "loose_artist")


def with_loose_song_keys(df: DataFrame) -> DataFrame:
    """Normalize ``track_name`` and ``artist_name`` into loose join keys, keeping rows where both are non-empty."""
    normalized = df.withColumns(
        {
            "loose_title": loose_title("track_name"),
            "loose_artist": loose_name("artist_name"),
        }
    )
    return normalized.where("loose_title != '' AND loose_artist != ''")


def match_on_loose_keys(chart: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join each distinct chart title and artist name to catalog tracks from any day on the loose keys.

    Names are deduplicated first, so each is normalized once rather than once per day.
    """
    chart_names = with_loose_song_keys(
        chart.select("track_name", "artist_name").distinct()
    )
    tracks = (
        catalog.where("track_id IS NOT NULL")
        .select("track_id", "track_name", "artist_name")
        .distinct()
    )
    catalog_keys = (
        with_loose_song_keys(tracks).select("track_id", *LOOSE_SONG_KEYS).distinct()
    )
    matches = fan_out_join(
        materialize(chart_names), materialize(catalog_keys), LOOSE_SONG_KEYS
    )
    return matches.select("track_name", "artist_name", "track_id", *LOOSE_SONG_KEYS)


def match_on_credits(chart: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join chart songs to catalog tracks on day, title and any credited artist, keeping the lowest ``artist_pos``."""
    songs = materialize(filter_valid_songs(chart).select(*SONG_DAY_KEYS).distinct())
    credits = (
        explode_artist_credits(
            catalog.where("track_id IS NOT NULL"), "run_date", "track_key", "track_id"
        )
        .withColumn("artist_key", name_key("artist_name"))
        .drop("artist_name")
    )
    matches = fan_out_join(songs, filter_valid_songs(credits), SONG_DAY_KEYS)
    return matches.groupBy(*SONG_DAY_KEYS, "track_id").agg(
        F.min("artist_pos").alias("artist_pos")
    )


def find_nearest_titles(chart: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each chart song never seen in the catalog, find the artist's closest title within edit distance 2."""
    combined = chart.selectExpr(*SONG_KEYS, "false AS listed").union(
        catalog.selectExpr(*SONG_KEYS, "true")
    )
    songs = materialize(
        filter_valid_songs(combined)
        .groupBy(col("artist_key").alias("group"), col("track_key").alias("text"))
        .agg(bool_or("listed").alias("listed"))
    )
    return (
        edit_distance_join(songs.where("NOT listed"), songs.where("listed"))
        .groupBy(col("wanted").alias("track_key"), col("group").alias("artist_key"))
        .agg(
            F.min(struct("distance", "known")).alias("nearest"),
            count("*").alias("candidates"),
        )
        .selectExpr(
            *SONG_KEYS,
            "nearest.known AS catalog_track_key",
            "nearest.distance",
            "candidates",
        )
    )


def map_artist_ids(chart: DataFrame, catalog: DataFrame) -> DataFrame:
    """Map each chart artist ID to the catalog artist ID with the most songs in common."""
    chart_songs = (
        filter_valid_songs(chart)
        .where("artist_mbid != ''")
        .select(*SONG_KEYS, "artist_mbid")
        .distinct()
    )
    catalog_songs = (
        filter_valid_songs(catalog)
        .where("artist_id IS NOT NULL")
        .select(*SONG_KEYS, "artist_id")
        .distinct()
    )
    return (
        fan_out_join(materialize(chart_songs), materialize(catalog_songs), SONG_KEYS)
        .groupBy("artist_mbid", "artist_id")
        .count()
        .groupBy("artist_mbid")
        .agg(
            expr("min(struct(-count, artist_id)).artist_id").alias("artist_id"),
            F.max("count").alias("shared_songs"),
            count("*").alias("candidates"),
        )
    )


def match_loose_names(spark: SparkSession, source: str) -> DataFrame:
    """Match the feeds on alphanumeric characters only, ignoring accents and suffixes such as "(Live)".

    Returns one row per chart spelling and catalog track across all days. Names that are empty after
    normalization never match.
    """
    return match_on_loose_keys(load_chart(spark, source), load_catalog(spark, source))


def match_any_artist(spark: SparkSession, source: str) -> DataFrame:
    """Match on any credited artist, since the chart often lists a song under its featured artist.

    Returns one row per day, chart song and track. An ``artist_pos`` above 0 indicates a match that is
    missing from the hot tracks.
    """
    return match_on_credits(load_chart(spark, source), load_catalog(spark, source))


def match_misspelt_titles(spark: SparkSession, source: str) -> DataFrame:
    """Suggest spelling corrections for chart titles that never appear in the catalog.

    Returns one row per such song whose artist has a catalog title within edit distance 2, with the
    closest title and the number of ``candidates``.
    """
    return find_nearest_titles(load_chart(spark, source), load_catalog(spark, source))


def artist_id_crosswalk(
    spark: SparkSession, source: str, lake_root: str | None = None
) -> DataFrame:
    """Publish a mapping from chart artist IDs to catalog artist IDs.

    The feeds have no common identifier, so each chart artist maps to the catalog artist with the most
    shared songs. Returns one row per chart artist ID with at least one shared song.
    """
    crosswalk = map_artist_ids(load_chart(spark, source), load_catalog(spark, source))
    return Lake.at(spark, lake_root).publish(
        "usage/combined/artist_id_crosswalk", crosswalk
    )
