"""The distribution of hot track scores, and the heavy-hitter songs that skew it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, explode, expr, lit, pmod, xxhash64

from tracklake.operators.lineage import materialize
from tracklake.operators.ranking import with_rank_stats
from tracklake.plans.daily.usage import match_feeds
from tracklake.plans.views import (
    SONG_KEYS,
    SONG_DAY_KEYS,
    load_catalog,
    load_chart,
    filter_valid_songs,
)

PERCENTILES = (25, 50, 75, 90, 99)
# A song is a heavy hitter if it accounts for at least 1 / HEAVY_HITTER_DIVISOR of the rows.
HEAVY_HITTER_DIVISOR = 200
SONG_BUCKETS = 8192


def compute_score_percentiles(chart: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute daily percentiles of the hot track scores without building the hot tracks table.

    Each song's rows are pre-aggregated by play count and by popularity before the join, and each score is
    weighted by the number of record pairs it represents. A song with a million rows in each feed then
    produces about a hundred rows instead of a trillion, and the percentiles remain exact.
    """

    def count_by_value(df: DataFrame, value_col: str, count_col: str) -> DataFrame:
        return materialize(
            filter_valid_songs(df)
            .dropna(subset=value_col)
            .groupBy(*SONG_DAY_KEYS, value_col)
            .agg(count("*").alias(count_col))
        )

    scores = (
        match_feeds(
            count_by_value(chart, "playcount", "chart_rows"),
            count_by_value(catalog, "popularity", "catalog_rows"),
        )
        .where("dual_score IS NOT NULL")
        .groupBy("run_date", col("dual_score").alias("score"))
        .agg(expr("sum(chart_rows * catalog_rows)").alias("pairs"))
    )
    return (
        with_rank_stats(scores, "run_date", "score", weight="pairs")
        .withColumn("pct", explode(lit(list(PERCENTILES))))
        .withColumn(
            "place", expr("total DIV 100 * pct + (total % 100 * pct + 99) DIV 100")
        )
        .where("place > total - above - pairs AND place <= total - above")
        .selectExpr("run_date", "pct", "total AS score_count", "score")
    )


def find_heavy_hitter_songs(catalog: DataFrame) -> DataFrame:
    """Return the songs that account for at least 0.5% of valid catalog rows, with their row counts.

    Grouping by song would shuffle every title. Instead, the first pass counts rows per hash bucket. At most
    ``HEAVY_HITTER_DIVISOR`` buckets can reach the threshold, and the second pass counts only their songs.
    """
    songs = filter_valid_songs(catalog).select(
        *SONG_KEYS, pmod(xxhash64(*SONG_KEYS), lit(SONG_BUCKETS)).alias("bucket")
    )
    top_bucket_counts = dict(
        songs.rollup("bucket")
        .count()
        .orderBy(desc("count"))
        .take(HEAVY_HITTER_DIVISOR + 1)
    )
    total_rows = top_bucket_counts.pop(None, 0)
    return (
        songs.where(
            col("bucket").isin(
                [
                    bucket
                    for bucket, row_count in top_bucket_counts.items()
                    if row_count * HEAVY_HITTER_DIVISOR >= total_rows
                ]
            )
        )
        .groupBy(*SONG_KEYS)
        .agg(
            count("*").alias("row_estimate"),
            lit(total_rows).cast("bigint").alias("total_rows"),
        )
        .where(f"row_estimate * {HEAVY_HITTER_DIVISOR} >= total_rows")
    )


def approx_score_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each day's hot track scores as five percentiles.

    Returns one row per day and percentile. Each ``score`` is an observed value, with no interpolation.
    """
    return compute_score_percentiles(
        load_chart(spark, source), load_catalog(spark, source)
    )


def approx_flooding_songs(spark: SparkSession, source: str) -> DataFrame:
    """Find the heavy-hitter songs whose catalog records cause join fan-out.

    Returns one row per song that accounts for at least 0.5% of the rows with non-null song keys.
    """
    return find_heavy_hitter_songs(load_catalog(spark, source))
