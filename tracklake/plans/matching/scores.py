"""Song-level scoring, as opposed to scoring every matched pair of records.

Each feed is aggregated to one row per song and day before the join, so songs with many
releases do not cause join fan-out or skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from tracklake.functions.measures import dual_score, exact_sum
from tracklake.operators.ranking import with_rank, with_rank_stats
from tracklake.plans.views import (
    SONG_KEYS,
    SONG_DAY_KEYS,
    get_daily_plays,
    get_daily_popularity,
    load_catalog,
    load_chart,
    filter_valid_songs,
)


def select_most_popular_releases(catalog: DataFrame) -> DataFrame:
    """Return each song's daily max ``popularity``, its ``track_id`` (lowest on ties) and rated ``releases`` count."""
    rated = filter_valid_songs(catalog).where("popularity IS NOT NULL")
    releases = rated.groupBy(*SONG_DAY_KEYS, "track_id").agg(
        F.max("popularity").alias("popularity")
    )
    # Bitwise NOT reverses the popularity sort order; negation could overflow.
    return releases.groupBy(*SONG_DAY_KEYS).agg(
        F.max("popularity").alias("popularity"),
        expr("min(struct(~popularity, track_id IS NULL, track_id)).track_id").alias(
            "track_id"
        ),
        count("track_id").alias("releases"),
    )


def score_songs(chart: DataFrame, daily_popularity: DataFrame) -> DataFrame:
    """Inner join daily plays to ``daily_popularity`` (one row per day and song) and add ``dual_score``."""
    return (
        get_daily_plays(chart)
        .join(daily_popularity, list(SONG_DAY_KEYS))
        .withColumn("dual_score", dual_score())
    )


def rank_songs(chart: DataFrame, catalog: DataFrame) -> DataFrame:
    """Score songs by their most popular release and rank them per day. Overflowed scores are not ranked."""
    return with_rank(
        score_songs(chart, select_most_popular_releases(catalog)),
        "run_date",
        "dual_score",
        "day_rank",
    )


def score_songs_as_of(chart: DataFrame, catalog: DataFrame) -> DataFrame:
    """Score each day's chart songs using the latest popularity as of that day, with no lookback limit.

    The as-of join is implemented as a union and a per-song window to avoid an inequality join.
    """
    ratings = get_daily_popularity(catalog).selectExpr(
        *SONG_DAY_KEYS, "struct(run_date AS catalog_date, popularity) AS rating"
    )
    as_of_window = Window.partitionBy(*SONG_KEYS).orderBy("run_date")
    return (
        get_daily_plays(chart)
        .unionByName(ratings, allowMissingColumns=True)
        .withColumn("rating", F.max("rating").over(as_of_window))
        .where("playcount IS NOT NULL")
        .selectExpr(
            *SONG_DAY_KEYS,
            "playcount",
            "rating.*",
            "datediff(run_date, rating.catalog_date) AS age_days",
        )
        .withColumn("dual_score", dual_score())
    )


def rank_artists(chart: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rank artists per day by total song score, and include their catalog track count."""
    artist_day_keys = ["run_date", "artist_key"]
    totals = (
        score_songs(chart, get_daily_popularity(catalog))
        .where("dual_score IS NOT NULL")
        .groupBy(*artist_day_keys)
        .agg(
            count("*").alias("hot_song_count"),
            exact_sum(col("dual_score")).alias("total_score"),
            expr("min(struct(~dual_score, track_key)).track_key").alias(
                "best_track_key"
            ),
        )
    )
    track_counts = catalog.groupBy(*artist_day_keys).agg(
        count_distinct("track_id").alias("track_count")
    )
    ranked = with_rank(
        totals.join(track_counts, artist_day_keys),
        "run_date",
        "total_score",
        "artist_rank",
    )
    return ranked.select(*totals.columns, "artist_rank", "track_count")


def compute_correlations(chart: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute daily correlations between plays and popularity: Pearson (on log plays) and Spearman."""
    songs = score_songs(chart, get_daily_popularity(catalog)).select(
        "run_date", "playcount", "popularity"
    )
    for metric in ("playcount", "popularity"):
        mean_rank = f"above + (tied + 1) / 2 AS {metric}_rank"
        songs = with_rank_stats(songs, "run_date", metric).selectExpr(
            *songs.columns, mean_rank
        )
    return songs.groupBy("run_date").agg(
        count("*").alias("song_count"),
        _safe_corr("log1p(playcount)", "popularity").alias("pearson"),
        _safe_corr("playcount_rank", "popularity_rank").alias("spearman"),
    )


def _safe_corr(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null for a constant series, where the built-in ``corr`` divides by zero."""
    both_vary = f"min({x}) < max({x}) AND min({y}) < max({y})"
    return expr(
        f"if({both_vary}, try_divide(covar_pop({x}, {y}), sqrt(var_pop({x}) * var_pop({y}))), NULL)"
    )


def hot_songs(spark: SparkSession, source: str) -> DataFrame:
    """Rank each day's hot tracks, deduplicating releases of the same song.

    Returns one row per day and song present in both feeds, scored by its maximum plays and popularity. Tied
    scores share a rank.
    """
    return rank_songs(load_chart(spark, source), load_catalog(spark, source))


def hot_songs_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Score all chart songs using the latest known popularity, even on days with no catalog data.

    Returns one row per day and chart song. ``age_days`` is the age of the popularity value; catalog data
    from later days is never used.
    """
    return score_songs_as_of(load_chart(spark, source), load_catalog(spark, source))


def artist_leaderboard(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate song scores into a daily artist ranking.

    Returns one row per day and artist name with a scored song, including their top song and their
    track count in that day's catalog.
    """
    return rank_artists(load_chart(spark, source), load_catalog(spark, source))


def feed_agreement(spark: SparkSession, source: str) -> DataFrame:
    """Measure the correlation between plays and popularity, the two factors of the score.

    Returns one row per day with matched songs. A correlation is null if either metric is constant.
    """
    return compute_correlations(load_chart(spark, source), load_catalog(spark, source))
