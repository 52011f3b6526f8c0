"""Chart rankings, rank changes, streaks and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    count,
    datediff,
    desc,
    explode,
    expr,
    floor,
    isnull,
    lit,
    sequence,
)

from tracklake.functions.dates import week_start
from tracklake.operators.days import (
    compare_consecutive_snapshots,
    collect_run_dates,
    with_calendar,
)
from tracklake.operators.ranking import top_k, with_rank
from tracklake.plans.views import (
    SONG_KEYS,
    SONG_DAY_KEYS,
    get_daily_plays,
    load_chart,
    filter_valid_songs,
)

CHART_LENGTH = 500


def get_most_played(chart: DataFrame, limit: int = CHART_LENGTH) -> DataFrame:
    """Return the top ``limit`` rows per day by play count. Duplicates rank separately and null counts sort last."""
    sort_order = [
        desc("playcount"),
        asc_nulls_last("track_name"),
        asc_nulls_last("artist_name"),
        "record_id",
    ]
    entry_columns = ("record_id", "track_name", "artist_name", "playcount", "listeners")
    ranked = top_k(
        chart.select("run_date", *entry_columns),
        ["run_date"],
        sort_order,
        limit,
        "chart_rank",
    )
    return ranked.select("run_date", "chart_rank", *entry_columns)


def compute_rank_changes(chart: DataFrame) -> DataFrame:
    """Compare each song's play count rank with its rank on the previous chart and classify the movement."""
    ranks = with_rank(get_daily_plays(chart), "run_date", "playcount", "rank").drop(
        "playcount"
    )
    movement_sql = """CASE WHEN new IS NULL THEN 'exit' WHEN old IS NULL THEN if(seen_before, 'reentry', 'new')
        WHEN new.rank < old.rank THEN 'up' WHEN new.rank > old.rank THEN 'down' ELSE 'same' END"""
    return compare_consecutive_snapshots(
        ranks, SONG_KEYS, collect_run_dates(ranks)
    ).selectExpr(
        *SONG_DAY_KEYS,
        "new.rank AS chart_rank",
        "old.rank AS previous_rank",
        f"{movement_sql} AS movement",
    )


def find_longest_streaks(chart: DataFrame) -> DataFrame:
    """Find every maximal streak of consecutive chart days per song. Days with no feed data don't break a streak."""
    partition_clause = f"PARTITION BY {', '.join(SONG_KEYS)}"
    return (
        with_calendar(
            filter_valid_songs(chart).select(*SONG_DAY_KEYS).distinct(),
            collect_run_dates(chart),
        )
        .withColumn(
            "days_away",
            expr(f"day_no - row_number() OVER ({partition_clause} ORDER BY day_no)"),
        )
        .withColumn(
            "run_no", expr(f"dense_rank() OVER ({partition_clause} ORDER BY days_away)")
        )
        .groupBy(*SONG_KEYS, "run_no")
        .agg(
            F.min("run_date").alias("start_date"),
            F.max("run_date").alias("end_date"),
            count("*").cast("int").alias("chart_days"),
            bool_or(isnull("day_after")).alias("is_open"),
        )
    )


def compute_cohort_retention(chart: DataFrame) -> DataFrame:
    """Group songs into cohorts by their first chart week and compute each cohort's weekly retention."""
    last_day = lit(max(collect_run_dates(chart), default=None)).cast("date")
    song_weeks = (
        filter_valid_songs(chart)
        .select(*SONG_KEYS, week_start("run_date").alias("week"))
        .distinct()
        .withColumn(
            "cohort_week", expr(f"min(week) OVER (PARTITION BY {', '.join(SONG_KEYS)})")
        )
    )
    cohorts = (
        song_weeks.groupBy(
            "cohort_week",
            expr("int(datediff(week, cohort_week) DIV 7)").alias("week_offset"),
        )
        .count()
        .groupBy("cohort_week")
        .agg(
            expr("map_from_entries(collect_list(struct(week_offset, count)))").alias(
                "active"
            )
        )
    )
    offsets = sequence(lit(0), floor(datediff(last_day, "cohort_week") / 7).cast("int"))
    return (
        cohorts.withColumn("week_offset", explode(offsets))
        .selectExpr(
            "cohort_week",
            "week_offset",
            "active[0] AS cohort_songs",
            "zeroifnull(active[week_offset]) AS active_songs",
        )
        .selectExpr("*", "active_songs / cohort_songs AS retention")
    )


def top_chart(spark: SparkSession, source: str) -> DataFrame:
    """Select the top 500 entries per day by play count.

    Returns one row per day and rank. Ties are broken by track name, artist name and record ID.
    """
    return get_most_played(load_chart(spark, source))


def chart_movers(spark: SparkSession, source: str) -> DataFrame:
    """Report each song's rank change since the previous chart.

    Returns one row per day and song on either chart. The ``movement`` is up, down, same, new, reentry
    or exit.
    """
    return compute_rank_changes(load_chart(spark, source))


def chart_runs(spark: SparkSession, source: str) -> DataFrame:
    """Measure each song's streaks of consecutive chart days.

    Returns one row per song and streak. ``is_open`` marks streaks that include the latest chart.
    """
    return find_longest_streaks(load_chart(spark, source))


def chart_retention(spark: SparkSession, source: str) -> DataFrame:
    """Measure chart retention for each weekly cohort of new songs.

    Returns one row per cohort week and week offset, up to the latest chart.
    """
    return compute_cohort_retention(load_chart(spark, source))
