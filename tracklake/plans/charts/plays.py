"""Daily, weekly and per-artist play metrics derived from the chart's cumulative play counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    first,
    lag,
    sort_array,
    try_divide,
    unix_date,
)

from tracklake.functions.dates import week_start
from tracklake.functions.measures import exact_sum
from tracklake.operators.ranking import with_rank, with_rank_stats
from tracklake.plans.views import SONG_KEYS, get_daily_plays, load_chart

# A spike is a daily delta above SPIKE_FACTOR times the median of at least MIN_BASELINE_DAYS recent deltas.
SPIKE_FACTOR = 3
BASELINE_DAYS = 7
MIN_BASELINE_DAYS = 3
TOP_ARTISTS = 10


def with_play_deltas(plays: DataFrame) -> DataFrame:
    """Add each song's play count delta since its previous observation. Negative deltas are flagged as recounts."""
    song_window = Window.partitionBy(*SONG_KEYS).orderBy("run_date")
    return plays.select(
        *SONG_KEYS,
        "run_date",
        "playcount",
        lag("run_date").over(song_window).alias("previous_date"),
        (col("playcount") - lag("playcount").over(song_window)).alias("gain"),
    ).selectExpr(
        "*",
        "gain < 0 AS is_recount",
        "if(gain >= 0, gain / datediff(run_date, previous_date), NULL) AS plays_per_day",
    )


def compute_daily_deltas(plays: DataFrame) -> DataFrame:
    """Return day-over-day play count deltas, excluding recounts and deltas that span a date gap."""
    daily_deltas = with_play_deltas(plays).where(
        "datediff(run_date, previous_date) = 1 AND NOT is_recount"
    )
    return daily_deltas.select(*SONG_KEYS, "run_date", "gain")


def aggregate_weekly_plays(plays: DataFrame) -> DataFrame:
    """Compute each song's weekly plays, weekly rank and week-over-week ratio of average daily plays."""
    previous_week_window = (
        Window.partitionBy(*SONG_KEYS)
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    daily_rate = expr("double(plays) / days_counted")
    weekly_plays = (
        compute_daily_deltas(plays)
        .groupBy(week_start("run_date").alias("week_start"), *SONG_KEYS)
        .agg(
            exact_sum(col("gain")).alias("plays"),
            count("*").cast("int").alias("days_counted"),
        )
        .withColumn(
            "growth",
            try_divide(daily_rate, first(daily_rate).over(previous_week_window)),
        )
    )
    ranked = with_rank(weekly_plays, "week_start", "plays", "week_rank")
    return ranked.select(
        "week_start", *SONG_KEYS, "plays", "days_counted", "week_rank", "growth"
    )


def detect_spikes(plays: DataFrame) -> DataFrame:
    """Return the days on which a song's daily delta exceeds ``SPIKE_FACTOR`` times its trailing median."""
    baseline_window = (
        Window.partitionBy(*SONG_KEYS)
        .orderBy(unix_date("run_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    twice_median_sql = "CAST(get(recent, (size(recent) - 1) DIV 2) AS decimal(20,0)) + get(recent, size(recent) DIV 2)"
    return (
        compute_daily_deltas(plays)
        .withColumn("recent", sort_array(collect_list("gain").over(baseline_window)))
        .withColumn("twice_median", expr(twice_median_sql))
        .where(f"size(recent) >= {MIN_BASELINE_DAYS} AND twice_median > 0")
        .where(f"2 * CAST(gain AS decimal(20,0)) > {SPIKE_FACTOR} * twice_median")
        .selectExpr(
            *SONG_KEYS,
            "run_date",
            "gain",
            "double(twice_median) / 2 AS baseline",
            "size(recent) AS baseline_days",
        )
        .selectExpr("*", "gain / baseline AS ratio")
    )


def compute_play_concentration(plays: DataFrame) -> DataFrame:
    """Compute the top artists' share of plays and the Gini coefficient across all artists, per day.

    In the sum of pairwise differences, an artist's plays are added once per lower-ranked artist and
    subtracted once per higher-ranked artist, so the coefficient is derived from ranks without a self-join.
    """
    artist_plays = plays.groupBy("run_date", "artist_key").agg(
        exact_sum(col("playcount")).alias("plays")
    )
    play_histogram = artist_plays.groupBy("run_date", "plays").agg(
        count("*").alias("artists")
    )
    return (
        with_rank_stats(play_histogram, "run_date", "plays", weight="artists")
        .groupBy("run_date")
        .agg(
            F.sum("artists").alias("artist_count"),
            expr("sum(plays * artists)").alias("total_plays"),
            expr(
                f"sum(plays * greatest(least({TOP_ARTISTS} - above, artists), 0))"
            ).alias("top_plays"),
            expr("sum(plays * artists * (total - artists - 2 * above))").alias(
                "differences"
            ),
        )
        .selectExpr(
            "run_date",
            "artist_count",
            "total_plays",
            "try_divide(double(top_plays), double(total_plays)) AS top10_share",
            "try_divide(double(differences), double(total_plays) * artist_count) AS gini",
        )
    )


def daily_play_gains(spark: SparkSession, source: str) -> DataFrame:
    """Derive daily plays from the chart's cumulative play counts.

    Returns one row per song and day with a valid count. A delta that spans a date gap is averaged over
    the elapsed days, and a negative delta is flagged as a recount.
    """
    return with_play_deltas(get_daily_plays(load_chart(spark, source)))


def weekly_trending(spark: SparkSession, source: str) -> DataFrame:
    """Rank songs by weekly rather than cumulative plays, so that old hits don't crowd out new ones.

    Returns one row per week and song. Weeks start on Monday. Recounts and deltas that span a date gap
    are excluded.
    """
    return aggregate_weekly_plays(get_daily_plays(load_chart(spark, source)))


def play_spikes(spark: SparkSession, source: str) -> DataFrame:
    """Detect spikes in each song's daily plays.

    Returns one row per song and day whose delta exceeds three times the median of the preceding seven
    days. At least three baseline days are required.
    """
    return detect_spikes(get_daily_plays(load_chart(spark, source)))


def play_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Measure how concentrated each day's play counts are among artists.

    Returns one row per day, with the top ten artists' share of plays and the Gini coefficient.
    """
    return compute_play_concentration(get_daily_plays(load_chart(spark, source)))
