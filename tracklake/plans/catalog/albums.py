"""Album dimension, release totals by year and type, and near-duplicate album detection."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    max_by,
    struct,
    unhex,
)

from tracklake.functions.dates import leading_year, partial_date
from tracklake.functions.measures import MS_PER_MINUTE
from tracklake.functions.names import stable_id
from tracklake.operators.set_similarity import find_similar_sets
from tracklake.plans.views import (
    RECENCY_ORDER,
    SONG_KEYS,
    get_latest_tracks,
    load_catalog,
    filter_valid_songs,
)
from tracklake.sources.lake import Lake

# Minimum song count per album and minimum Jaccard similarity for two albums to be considered similar.
MIN_ALBUM_SONGS = 3
MIN_ALBUM_OVERLAP = Fraction(3, 5)


def build_album_profiles(catalog: DataFrame) -> DataFrame:
    """Return one row per album with its latest attributes and the number of distinct tracks ever ingested."""
    album_attributes = struct(
        "album_name",
        "album_type",
        "release_date",
        col("album_total_tracks").alias("total_tracks"),
    )
    return (
        catalog.where("album_id IS NOT NULL")
        .groupBy("album_id")
        .agg(
            max_by(album_attributes, struct(*RECENCY_ORDER)).alias("latest"),
            count_distinct("track_id").alias("tracks_seen"),
        )
        .select(
            "album_id",
            "latest.album_name",
            "latest.album_type",
            partial_date(col("latest.release_date")).alias("release_day"),
            "latest.total_tracks",
            "tracks_seen",
            expr("tracks_seen >= latest.total_tracks").alias("is_complete"),
        )
    )


def compute_release_totals(catalog: DataFrame) -> DataFrame:
    """Aggregate current tracks over a cube of release year and album type. ``grain`` gives the aggregation level."""
    tracks = get_latest_tracks(
        catalog,
        "release_date",
        "album_type",
        "album_id",
        "popularity",
        "duration_ms",
        "explicit",
    )
    totals = (
        tracks.withColumn("release_year", leading_year("release_date"))
        .cube("release_year", "album_type")
        .agg(
            expr(
                "elt(int(grouping_id()) + 1, 'year_type', 'year', 'type', 'all')"
            ).alias("grain"),
            count("*").alias("track_count"),
            count_distinct("album_id").alias("album_count"),
            avg("popularity").alias("avg_popularity"),
            (avg("duration_ms") / MS_PER_MINUTE).alias("avg_duration_min"),
            expr("avg(int(explicit))").alias("explicit_share"),
        )
    )
    return totals.selectExpr("grain", "* EXCEPT (grain)")


def find_overlapping_albums(catalog: DataFrame) -> DataFrame:
    """Return every pair of albums whose current songs meet the similarity threshold, with no false negatives."""
    tracks = filter_valid_songs(
        get_latest_tracks(catalog, "album_id", *SONG_KEYS)
    ).where("album_id IS NOT NULL")
    members = tracks.select(
        col("album_id").alias("set_id"), unhex(stable_id(*SONG_KEYS)).alias("item")
    )
    pairs = find_similar_sets(members, MIN_ALBUM_OVERLAP, MIN_ALBUM_SONGS)
    return pairs.toDF("album_a", "album_b", "shared_songs", "jaccard")


def album_dimension(
    spark: SparkSession, source: str, lake_root: str | None = None
) -> DataFrame:
    """Publish the album dimension table, which shows how completely the searches cover each album.

    Returns one row per album, with attributes from its latest record. A year-only or year-month release
    date defaults to the first day of that period.
    """
    return Lake.at(spark, lake_root).publish(
        "usage/catalog/albums", build_album_profiles(load_catalog(spark, source))
    )


def release_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate the current tracks by release year and album type.

    Returns each combination, subtotals for both dimensions and the grand total. ``grain`` distinguishes
    a subtotal from a group whose year or type is null.
    """
    return compute_release_totals(load_catalog(spark, source))


def similar_albums(spark: SparkSession, source: str) -> DataFrame:
    """Find near-duplicate albums, such as a reissue and its original.

    Returns one row per pair of albums with at least three songs each and a Jaccard similarity of at
    least 60%. The result is exact.
    """
    return find_overlapping_albums(load_catalog(spark, source))
