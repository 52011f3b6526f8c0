"""Exact match diagnostics: chart coverage, reasons for unmatched songs, and artist name collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit

from tracklake.operators.joins import lookup_join, with_group_stats
from tracklake.operators.lineage import materialize
from tracklake.plans.views import (
    SONG_KEYS,
    SONG_DAY_KEYS,
    load_catalog,
    load_chart,
    filter_valid_songs,
)


def count_rows_per_song(chart: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count ``chart_rows`` and ``catalog_rows`` per day and song, including null song keys."""
    combined = chart.selectExpr(*SONG_DAY_KEYS, "true AS charted").union(
        catalog.selectExpr(*SONG_DAY_KEYS, "false")
    )
    return combined.groupBy(*SONG_DAY_KEYS).agg(
        count_if("charted").alias("chart_rows"),
        expr("count_if(NOT charted)").alias("catalog_rows"),
    )


def compute_daily_coverage(chart: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute daily song counts per feed, matched song counts and join cardinality without running the join."""
    has_song_keys = "track_key IS NOT NULL AND artist_key IS NOT NULL"
    return (
        count_rows_per_song(chart, catalog)
        .selectExpr(
            "*",
            f"{has_song_keys} AS is_song",
            f"if({has_song_keys}, chart_rows * catalog_rows, 0) AS fanout",
        )
        .groupBy("run_date")
        .agg(
            expr("count_if(is_song AND chart_rows > 0)").alias("chart_songs"),
            expr("count_if(is_song AND catalog_rows > 0)").alias("catalog_songs"),
            expr("count_if(fanout > 0)").alias("matched_songs"),
            expr(
                "try_divide(count_if(fanout > 0), count_if(is_song AND chart_rows > 0))"
            ).alias("match_rate"),
            F.sum("fanout").alias("joined_rows"),
            F.max("fanout").alias("max_fanout"),
        )
    )


def find_unmatched_songs(chart: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return chart songs with no catalog row on the same day, along with the reason each is unmatched."""
    ever_in_catalog = F.max("catalog_rows").over(Window.partitionBy(*SONG_KEYS)) > 0
    unmatched = (
        count_rows_per_song(filter_valid_songs(chart), filter_valid_songs(catalog))
        .withColumn("ever_listed", ever_in_catalog)
        .where("catalog_rows = 0")
    )
    known_artists = (
        filter_valid_songs(catalog)
        .select("artist_key")
        .distinct()
        .withColumn("artist_known", lit(True))
    )
    reason_expr = "CASE WHEN ever_listed THEN 'other_day' WHEN artist_known THEN 'title_unknown' ELSE 'artist_unknown' END"
    enriched = lookup_join(unmatched, known_artists, ["artist_key"], "left")
    return enriched.selectExpr(*SONG_DAY_KEYS, f"{reason_expr} AS reason", "chart_rows")


def find_artist_name_collisions(chart: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return primary artists that share a name key, with their total and charted song counts under that key."""
    catalog_songs = (
        filter_valid_songs(catalog)
        .where("artist_id IS NOT NULL")
        .select(*SONG_KEYS, "artist_id")
        .distinct()
    )
    chart_songs = (
        filter_valid_songs(chart).selectExpr(*SONG_KEYS, "true AS charted").distinct()
    )
    artist_counts = materialize(
        lookup_join(catalog_songs, chart_songs, SONG_KEYS, "left")
        .groupBy("artist_key", "artist_id")
        .agg(count("*").alias("song_count"), count("charted").alias("charted_songs"))
    )
    return with_group_stats(
        artist_counts, ["artist_key"], artists_with_name=count("*")
    ).where("artists_with_name > 1")


def match_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Report each day's match coverage and output row count without running the join.

    Returns one row per day. ``max_fanout`` is the largest number of hot track rows produced by a
    single song.
    """
    return compute_daily_coverage(
        load_chart(spark, source), load_catalog(spark, source)
    )


def unmatched_chart_songs(spark: SparkSession, source: str) -> DataFrame:
    """Report why chart songs are missing from the hot tracks.

    Returns one row per day and unmatched song. ``reason`` is ``other_day`` if the catalog has the song on
    another day, ``title_unknown`` if it has only the artist, or ``artist_unknown`` if it has neither.
    """
    return find_unmatched_songs(load_chart(spark, source), load_catalog(spark, source))


def artist_namesakes(spark: SparkSession, source: str) -> DataFrame:
    """List catalog artists that share a name and are therefore ambiguous in name-based matching.

    Returns one row per shared name and artist ID. If several have ``charted_songs``, rankings by name
    aggregate them as a single artist.
    """
    return find_artist_name_collisions(
        load_chart(spark, source), load_catalog(spark, source)
    )
