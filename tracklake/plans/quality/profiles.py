"""Daily metrics on both feeds for detecting failed loads and gradual data quality drift."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, explode, expr, length, lit

from tracklake.functions.dates import days_late
from tracklake.operators.lineage import materialize
from tracklake.sources.feeds import CATALOG, CHART, Feed
from tracklake.sources.inputs import read_all_feeds

# The raw fields that matching and scoring depend on.
PROFILED_FIELDS = {
    CHART: ("name", "artist.name", "playcount", "listeners", "mbid"),
    CATALOG: (
        "id",
        "name",
        "artists[0].id",
        "artists[0].name",
        "album.id",
        "external_ids.isrc",
        "popularity",
    ),
}


def compute_load_metrics(records_by_feed: dict[Feed, DataFrame]) -> DataFrame:
    """Compute row, duplicate and late-arrival metrics per feed and calendar day, including days with no rows."""
    arrivals = [
        df.select(
            lit(feed.name).alias("feed"),
            "run_date",
            "record_id",
            days_late().alias("delay"),
        )
        for feed, df in records_by_feed.items()
    ]
    daily_metrics = materialize(
        reduce(DataFrame.union, arrivals)
        .groupBy("feed", "run_date")
        .agg(
            count("*").alias("row_count"),
            expr("count(*) - count(DISTINCT record_id)").alias("copies"),
            expr("count_if(delay > 0)").alias("late_rows"),
            F.max("delay").alias("max_delay_days"),
        )
    )
    date_spine = daily_metrics.selectExpr(
        "explode(sequence(min(run_date), max(run_date))) AS run_date"
    )
    expected_loads = date_spine.withColumn(
        "feed", explode(lit([feed.name for feed in records_by_feed]))
    )
    return (
        expected_loads.join(daily_metrics, ["feed", "run_date"], "left")
        .fillna(0, ["row_count", "copies", "late_rows"])
        .selectExpr(
            "*",
            "row_count = 0 AS is_missing",
            "row_count - lag(row_count) OVER (PARTITION BY feed ORDER BY run_date) AS row_change",
        )
    )


def profile_fields(records_by_feed: dict[Feed, DataFrame]) -> DataFrame:
    """Compute null, empty-string and distinct counts and the maximum length per feed, day and profiled field."""
    group_keys = ("feed", "run_date", "field_name")
    unpivoted = reduce(
        DataFrame.union,
        [_unpivot_fields(df, feed) for feed, df in records_by_feed.items()],
    )
    return unpivoted.groupBy(*group_keys).agg(
        count("*").alias("row_count"),
        expr("count_if(value IS NULL)").alias("null_count"),
        expr("count_if(value = '')").alias("empty_count"),
        count_distinct("value").alias("distinct_count"),
        F.max(length("value")).alias("max_length"),
    )


def _unpivot_fields(records: DataFrame, feed: Feed) -> DataFrame:
    stack_pairs = [
        f"'{name}', string({name.replace('artists[0]', 'get(artists, 0)')})"
        for name in PROFILED_FIELDS[feed]
    ]
    return records.selectExpr(
        f"'{feed.name}' AS feed",
        "run_date",
        f"stack({len(stack_pairs)}, {', '.join(stack_pairs)}) AS (field_name, value)",
    )


def daily_load_report(spark: SparkSession, source: str) -> DataFrame:
    """Report completeness, duplicates and timeliness for each feed.

    Returns one row per feed and calendar day in the lake's date range, including days on which no data
    arrived.
    """
    return compute_load_metrics(read_all_feeds(spark, source))


def field_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the key fields to detect rising null and empty counts or falling cardinality.

    Returns one row per feed, day and field, computed on the raw values.
    """
    return profile_fields(read_all_feeds(spark, source))
