"""Artist collaboration graph: two artists share an edge if a current track credits both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, sort_array

from tracklake.functions.lists import distinct_entries
from tracklake.functions.names import name_key
from tracklake.operators.communities import detect_communities
from tracklake.operators.days import filter_run_dates, collect_run_dates
from tracklake.operators.graphs import symmetrize_edges, find_nearest_sources, pagerank
from tracklake.operators.joins import lookup_join, with_group_stats
from tracklake.operators.lineage import materialize
from tracklake.plans.views import (
    get_latest_tracks,
    load_catalog,
    load_chart,
    explode_artist_credits,
)


def count_tracks_by_lineup(tracks: DataFrame, *group_cols: str) -> DataFrame:
    """Count tracks grouped by ``lineup`` (the sorted, distinct credited artist ids) and ``group_cols``."""
    lineup = sort_array(distinct_entries("credit_ids")).alias("lineup")
    return tracks.groupBy(lineup, *group_cols).agg(count("*").alias("tracks"))


def explode_artist_pairs(lineups: DataFrame) -> DataFrame:
    """Explode each row into one row per pair ``artist_a < artist_b`` in its lineup.

    Pairs are generated within each track's credits without a self-join, so prolific artists cause no join fan-out.
    """
    return lineups.selectExpr(
        "*", "posexplode(lineup) AS (place, artist_a)"
    ).selectExpr(
        "* EXCEPT (lineup, place)",
        "explode(slice(lineup, place + 2, size(lineup))) AS artist_b",
    )


def build_collaboration_arcs(tracks: DataFrame) -> DataFrame:
    """Build and materialize the collaboration edges ``(node, other, weight)`` in both directions."""
    pairs = explode_artist_pairs(
        count_tracks_by_lineup(tracks.where("size(credit_ids) > 1"))
    )
    edges = (
        pairs.groupBy("artist_a", "artist_b")
        .sum("tracks")
        .toDF("node", "other", "weight")
    )
    return materialize(symmetrize_edges(edges))


def summarise_collaborations(catalog: DataFrame) -> DataFrame:
    """Return each collaborating pair's shared track and album counts and the Jaccard similarity of their tracks."""
    lineup_counts = materialize(
        count_tracks_by_lineup(
            get_latest_tracks(catalog, "credit_ids", "album_id"), "album_id"
        )
    )
    artist_totals = (
        lineup_counts.select(explode("lineup").alias("artist_id"), "tracks")
        .groupBy("artist_id")
        .sum("tracks")
    )
    pairs = (
        explode_artist_pairs(lineup_counts)
        .groupBy("artist_a", "artist_b")
        .agg(
            F.sum("tracks").alias("shared_tracks"),
            count_distinct("album_id").alias("shared_albums"),
        )
    )
    pairs_with_totals = lookup_join(
        pairs, artist_totals.toDF("artist_a", "tracks_a"), ["artist_a"]
    )
    pairs_with_totals = lookup_join(
        pairs_with_totals, artist_totals.toDF("artist_b", "tracks_b"), ["artist_b"]
    )
    return pairs_with_totals.selectExpr(
        *pairs.columns,
        "shared_tracks / (tracks_a + tracks_b - shared_tracks) AS jaccard",
    )


def _with_partner_count(arcs: DataFrame, node_attributes: DataFrame) -> DataFrame:
    partner_counts = arcs.groupBy("node").agg(count("*").alias("partner_count"))
    return partner_counts.join(node_attributes, "node").withColumnRenamed(
        "node", "artist_id"
    )


def compute_artist_pagerank(catalog: DataFrame) -> DataFrame:
    """Compute weighted PageRank for each artist with a collaborator. The scores sum to 1."""
    arcs = build_collaboration_arcs(get_latest_tracks(catalog, "credit_ids"))
    return _with_partner_count(arcs, pagerank(arcs))


def detect_artist_communities(catalog: DataFrame) -> DataFrame:
    """Assign each artist with a collaborator to a community, identified by its minimum artist id."""
    arcs = build_collaboration_arcs(get_latest_tracks(catalog, "credit_ids"))
    members = materialize(detect_communities(arcs))
    labelled_members = with_group_stats(
        members, ["community"], community_id=F.min("node"), community_size=count("*")
    )
    return _with_partner_count(arcs, labelled_members.drop("community"))


def compute_distances_to_chart(chart: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each credited artist's hop count to the nearest artist on the latest chart, or null if unreachable."""
    tracks = materialize(get_latest_tracks(catalog, "credit_ids", "credit_names"))
    credits = explode_artist_credits(tracks).where("artist_id IS NOT NULL")
    artist_keys = credits.select(
        col("artist_id").alias("node"), name_key("artist_name").alias("artist_key")
    ).distinct()
    charting_keys = (
        filter_run_dates(chart, collect_run_dates(chart)[-1:])
        .select("artist_key")
        .distinct()
    )
    distances = find_nearest_sources(
        build_collaboration_arcs(tracks),
        lookup_join(artist_keys, charting_keys, ["artist_key"]),
    )
    artists = credits.selectExpr("artist_id AS node").distinct()
    return artists.join(distances, "node", "left").toDF(
        "artist_id", "hops", "nearest_artist_id"
    )


def artist_collaborations(spark: SparkSession, source: str) -> DataFrame:
    """List collaborating artist pairs and how much their tracks overlap.

    Returns one row per pair of artists who share a current track. ``jaccard`` is the number of tracks
    crediting both divided by the number crediting either.
    """
    return summarise_collaborations(load_catalog(spark, source))


def artist_influence(spark: SparkSession, source: str) -> DataFrame:
    """Score each artist's centrality in the collaboration graph using weighted PageRank.

    Returns one row per artist with a collaborator. Each score is within 0.05% of the exact value.
    """
    return compute_artist_pagerank(load_catalog(spark, source))


def artist_communities(spark: SparkSession, source: str) -> DataFrame:
    """Detect communities of artists who collaborate with each other far more than with other artists.

    Returns one row per artist with a collaborator. Each community is connected, and the result is deterministic.
    """
    return detect_artist_communities(load_catalog(spark, source))


def artist_distance_to_chart(spark: SparkSession, source: str) -> DataFrame:
    """Compute each artist's shortest collaboration path length to an artist on the latest chart.

    Returns one row per credited artist, with the hop count and nearest charting artist. Both are null
    if no path exists.
    """
    return compute_distances_to_chart(
        load_chart(spark, source), load_catalog(spark, source)
    )
