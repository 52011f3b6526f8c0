"""Artist profiles and top tracks, built from lead and guest credits in the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc, explode, expr, struct

from tracklake.functions.lists import distinct_entries
from tracklake.operators.ranking import top_k
from tracklake.plans.views import (
    RECENCY_ORDER,
    get_latest_tracks,
    load_catalog,
    explode_artist_credits,
)
from tracklake.sources.lake import Lake

TOP_TRACKS = 10

_LATEST_NAME = "max_by(artist_name, nvl2(artist_name, struct(latest, -artist_pos), NULL)) AS artist_name"


def get_latest_artist_names(catalog: DataFrame) -> DataFrame:
    """Return the most recently credited ``artist_name`` for each ``artist_id``."""
    credits = explode_artist_credits(catalog, *RECENCY_ORDER).where(
        "artist_id IS NOT NULL"
    )
    return (
        credits.withColumn("latest", struct(*RECENCY_ORDER))
        .groupBy("artist_id")
        .agg(expr(_LATEST_NAME))
    )


def build_artist_profiles(catalog: DataFrame) -> DataFrame:
    """Return each artist's latest name, first and last seen dates, and counts of names, lead and guest tracks, and albums."""
    # Deduplicate credits across days first, since each distinct count below replicates its input rows.
    credits = (
        explode_artist_credits(catalog, "track_id", "album_id", *RECENCY_ORDER)
        .where("artist_id IS NOT NULL")
        .groupBy("artist_id", "artist_name", "artist_pos", "track_id", "album_id")
        .agg(
            F.min("run_date").alias("first_seen"),
            F.max(struct(*RECENCY_ORDER)).alias("latest"),
        )
    )
    lead_track_count = expr("count(DISTINCT if(artist_pos = 0, track_id, NULL))")
    return credits.groupBy("artist_id").agg(
        expr(_LATEST_NAME),
        count_distinct("artist_name").alias("name_count"),
        lead_track_count.alias("lead_tracks"),
        (count_distinct("track_id") - lead_track_count).alias("guest_tracks"),
        count_distinct("album_id").alias("album_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("latest.run_date").alias("last_seen"),
    )


def get_top_tracks_per_artist(catalog: DataFrame, limit: int = TOP_TRACKS) -> DataFrame:
    """Return the most popular current tracks for each credited artist."""
    credits = get_latest_tracks(
        catalog, "track_name", "popularity", "credit_ids"
    ).withColumn("artist_id", explode(distinct_entries("credit_ids")))
    track_cols = ("track_id", "track_name", "popularity")
    tracks = credits.selectExpr(
        "artist_id", *track_cols, "get(credit_ids, 0) <=> artist_id AS is_primary"
    )
    ranked = top_k(
        tracks, ["artist_id"], [desc("popularity"), "track_id"], limit, "track_rank"
    )
    return ranked.select("artist_id", "track_rank", *track_cols, "is_primary")


def artist_dimension(
    spark: SparkSession, source: str, lake_root: str | None = None
) -> DataFrame:
    """Publish the artist dimension table from the catalog's full credit history.

    Returns one row per artist id, with the latest name, the number of name variants, and the lead and
    guest track counts.
    """
    return Lake.at(spark, lake_root).publish(
        "usage/catalog/artists", build_artist_profiles(load_catalog(spark, source))
    )


def artist_top_tracks(spark: SparkSession, source: str) -> DataFrame:
    """Select the top ten tracks for each artist's page, including both lead and guest credits.

    Returns one row per artist and rank, ranked by current popularity with ties broken by track id.
    """
    return get_top_tracks_per_artist(load_catalog(spark, source))
