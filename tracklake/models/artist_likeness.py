"""Artist embeddings and nearest neighbours for "more like this" in search."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, explode, expr

from tracklake.functions.dates import week_start
from tracklake.functions.names import name_key
from tracklake.operators.concurrent import run_concurrently
from tracklake.operators.joins import lookup_join, with_group_stats
from tracklake.operators.lineage import materialize
from tracklake.operators.neighbours import nearest_neighbours
from tracklake.operators.vectors import embed, l2_normalise
from tracklake.plans.artists.network import build_collaboration_arcs
from tracklake.plans.artists.profiles import get_latest_artist_names
from tracklake.plans.views import (
    get_latest_tracks,
    load_catalog,
    load_chart,
    explode_artist_credits,
)
from tracklake.sources.lake import Lake

VECTORS_PATH = "models/artist_vectors"
NUM_NEIGHBOURS = 10
# The components of an artist embedding, as (number of dimensions, weight in the similarity score).
EMBEDDING_COMPONENTS = {
    "company": (64, 0.8),
    "markets": (16, 0.15),
    "chart": (16, 0.05),
}
# Enough steps to cluster a community whose members have not all collaborated directly.
COLLABORATION_SMOOTHING_STEPS = 2


def build_collaboration_links(tracks: DataFrame, credits: DataFrame) -> DataFrame:
    """Link artists to their collaborators, themselves and their albums. Large compilations are down-weighted."""
    artist_links = build_collaboration_arcs(tracks).selectExpr(
        "node", "'artist ' || other AS context", "weight"
    )
    self_links = credits.groupBy("node", expr("'artist ' || node")).count()
    album_links = (
        credits.where("album_id IS NOT NULL")
        .groupBy("node", expr("'album ' || album_id"))
        .count()
    )
    links = with_group_stats(
        materialize(artist_links.union(self_links).union(album_links)),
        ["context"],
        artists=count("*"),
    )
    return links.selectExpr(
        "node", "context", "(1 + ln(weight)) / sqrt(artists) AS weight"
    )


def build_market_links(credits: DataFrame) -> DataFrame:
    """Count each artist's available tracks in each market."""
    markets = credits.select("node", explode("available_markets").alias("context"))
    return (
        markets.where("context IS NOT NULL")
        .groupBy("node", "context")
        .agg(count("*").alias("weight"))
    )


def build_chart_links(chart: DataFrame, credits: DataFrame) -> DataFrame:
    """Link artists to the weeks they charted and to the order of magnitude of their top play count in each week."""
    weeks = chart.groupBy("artist_key", week_start("run_date").alias("week")).agg(
        F.max("playcount").alias("plays")
    )
    artist_keys = credits.select(
        "node", name_key("artist_name").alias("artist_key")
    ).distinct()
    contexts = "array('week ' || week, 'plays ' || floor(log10(greatest(plays, 1))))"
    return lookup_join(artist_keys, weeks, ["artist_key"]).selectExpr(
        "node", f"explode({contexts}) AS context", "1 AS weight"
    )


def _concat_embeddings(
    artists: DataFrame, components: dict[str, DataFrame]
) -> DataFrame:
    """Build one unit vector per artist. Missing components, such as chart history, get a shared default vector."""
    for name, vectors in components.items():
        n_dims, weight = EMBEDDING_COMPONENTS[name]
        weighted_vector = l2_normalise(
            f"nvl(vector, array_repeat(1D, {n_dims}))", math.sqrt(weight)
        )
        artists = (
            artists.join(vectors, "node", "left")
            .withColumn(name, weighted_vector)
            .drop("vector")
        )
    return artists.select(
        "node", concat(*components).cast("array<float>").alias("vector")
    )


def find_similar_artists(
    lake: Lake, chart: DataFrame, catalog: DataFrame, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Compute and publish artist embeddings, then publish and return each artist's ``k`` nearest neighbours."""
    tracks = materialize(
        get_latest_tracks(
            catalog, "credit_ids", "credit_names", "album_id", "available_markets"
        )
    )
    credits = explode_artist_credits(
        tracks, "album_id", "available_markets"
    ).withColumnRenamed("artist_id", "node")
    credits = credits.where("node IS NOT NULL")
    artist_names = get_latest_artist_names(catalog).toDF("node", "artist_name")
    artists, collaboration_links = run_concurrently(
        lake.spark,
        lambda: materialize(
            artist_names.join(credits.select("node").distinct(), "node")
        ),
        lambda: materialize(build_collaboration_links(tracks, credits)),
    )
    components = {
        "company": embed(
            collaboration_links,
            EMBEDDING_COMPONENTS["company"][0],
            COLLABORATION_SMOOTHING_STEPS,
        ),
        "markets": embed(
            build_market_links(credits), EMBEDDING_COMPONENTS["markets"][0]
        ),
        "chart": embed(
            build_chart_links(chart, credits), EMBEDDING_COMPONENTS["chart"][0]
        ),
    }
    embeddings = lake.publish(
        VECTORS_PATH,
        _concat_embeddings(artists, components).toDF("artist_id", "vector"),
    )

    neighbours = nearest_neighbours(embeddings.toDF("node", "vector"), k)
    named_neighbours = lookup_join(
        neighbours.join(artists, "node"),
        artists.toDF("other", "neighbour_name"),
        ["other"],
    )
    columns = (
        "artist_name",
        "rank AS neighbour_rank",
        "other AS neighbour_id",
        "neighbour_name",
        "similarity",
    )
    return lake.publish(
        "usage/catalog/similar_artists",
        named_neighbours.selectExpr("node AS artist_id", *columns),
    )


def similar_artists(
    spark: SparkSession, source: str, lake_root: str | None = None
) -> DataFrame:
    """Publish each artist's ten most similar artists, based on credits, compilations, markets and chart weeks.

    Artist embeddings are also stored for use in a vector index. Returns one row per artist and neighbour,
    with their cosine ``similarity``.
    """
    return find_similar_artists(
        Lake.at(spark, lake_root),
        load_chart(spark, source),
        load_catalog(spark, source),
    )
