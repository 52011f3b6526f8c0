"""Duplicate detection and clustering for tracks that are releases of the same recording."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, unhex, when

from tracklake.functions.names import clean_isrc, stable_id
from tracklake.operators.components import connected_components
from tracklake.operators.joins import salted_lookup_join, with_group_stats
from tracklake.operators.lineage import materialize
from tracklake.plans.views import SONG_KEYS, get_latest_tracks, load_catalog


def find_tracks_sharing_isrc(catalog: DataFrame) -> DataFrame:
    """Return the tracks with a duplicate ISRC, each mapped to the most popular track with that ISRC."""
    tracks = get_latest_tracks(catalog, "isrc", "popularity").withColumn(
        "isrc", clean_isrc("isrc")
    )
    # Use bitwise NOT to reverse the popularity order, since negation could overflow.
    most_popular_id = expr(
        "min(struct(popularity IS NULL, ~popularity, track_id)).track_id"
    )
    tracks_with_isrc = materialize(tracks.where("isrc IS NOT NULL"))
    grouped = with_group_stats(
        tracks_with_isrc,
        ["isrc"],
        group_size=count("*"),
        canonical_track_id=most_popular_id,
    )
    return grouped.where("group_size > 1").select(
        "track_id", "isrc", "group_size", "canonical_track_id"
    )


def cluster_releases(catalog: DataFrame) -> DataFrame:
    """Cluster tracks into connected components linked by shared ISRCs or song keys.

    All releases of one song start as a single node, so only ISRCs that span several songs create
    edges, and a song with millions of releases does not enlarge the graph.
    """
    has_song_keys = expr("track_key != '' AND artist_key != ''")
    tracks = materialize(
        get_latest_tracks(catalog, "isrc", *SONG_KEYS).select(
            "track_id",
            clean_isrc("isrc").alias("isrc"),
            unhex(
                when(has_song_keys, stable_id(*SONG_KEYS)).otherwise(
                    stable_id("track_id")
                )
            ).alias("node"),
        )
    )
    isrc_edges = with_group_stats(
        tracks.where("isrc IS NOT NULL"), ["isrc"], other=F.min("node")
    )
    components = connected_components(isrc_edges.select("node", "other"))
    track_roots = salted_lookup_join(tracks, components, ["node"], "left").selectExpr(
        "track_id", "nvl(root, node) AS root"
    )
    clusters = with_group_stats(
        materialize(track_roots),
        ["root"],
        cluster_id=F.min("track_id"),
        cluster_size=count("*"),
    )
    return clusters.drop("root")


def duplicate_recordings(spark: SparkSession, source: str) -> DataFrame:
    """Map tracks that share a recording code (ISRC) to a canonical track, the most popular in the group.

    Case, hyphens and spaces in the ISRC are ignored. Returns one row per current track that shares its
    ISRC with another track.
    """
    return find_tracks_sharing_isrc(load_catalog(spark, source))


def recording_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster the releases of each song by transitively matching ISRCs and song keys.

    Returns one row per current track. Each cluster is identified by its minimum track id.
    """
    return cluster_releases(load_catalog(spark, source))
