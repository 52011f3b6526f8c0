"""Hourly counts of failed, throttled and retried requests for both feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lit, window
from pyspark.sql.streaming import StreamingQuery

from tracklake.plans.ingest.responses import is_valid_response
from tracklake.sources.feeds import FEEDS, Feed
from tracklake.sources.lake import Lake
from tracklake.sources.merged import MergedTable
from tracklake.streaming.runtime import (
    first_arrivals,
    merge_stateful_batch,
    response_stream,
    start_batches,
)

# Maps each metric to the SQL predicate for the responses it counts.
COUNT_CONDITIONS = {
    "response_count": "true",
    "failed_count": "NOT is_good",
    "throttled_count": "http_status = 429",
    "retry_count": "attempt > 1",
}


def deduplicate_responses(responses_by_feed: dict[Feed, DataFrame]) -> DataFrame:
    """Union both feeds' responses into one deduplicated stream with a validity flag.

    State holds one small row per response, without the body. It never expires, as a duplicate can arrive at any time.
    """
    log_columns = ("response_id", "fetched_at", "http_status", "attempt")
    validated_dfs = [
        responses_df.select(
            lit(feed.name).alias("feed"),
            *log_columns,
            is_valid_response().alias("is_good"),
        )
        for feed, responses_df in responses_by_feed.items()
    ]
    return first_arrivals(reduce(DataFrame.union, validated_dfs))


def count_responses_by_hour(responses_df: DataFrame) -> DataFrame:
    """Count a batch of responses by feed and UTC hour."""
    grouped = responses_df.groupBy(
        "feed", window("fetched_at", "1 hour")["start"].alias("window_start")
    )
    return grouped.agg(
        *[
            count_if(expr(condition)).alias(name)
            for name, condition in COUNT_CONDITIONS.items()
        ]
    )


def get_fetch_health_table(lake: Lake) -> MergedTable:
    """Return the table of response counts per feed and hour."""
    schema = ", ".join(
        [
            "feed string",
            "window_start timestamp",
            *[f"{name} bigint" for name in COUNT_CONDITIONS],
        ]
    )
    return MergedTable(lake, "usage/live/fetch_health", schema, _sum_counts)


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("feed", "window_start").agg(
        *[F.sum(name).alias(name) for name in COUNT_CONDITIONS]
    )


def start_fetch_health(
    lake: Lake,
    responses_by_feed: dict[Feed, DataFrame],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Add each micro-batch's new responses to the stored hourly counts."""

    def merge_counts(batch_df: DataFrame, batch_id: int) -> None:
        merge_stateful_batch(
            get_fetch_health_table(lake), count_responses_by_hour(batch_df), batch_id
        )

    return start_batches(
        deduplicate_responses(responses_by_feed),
        lake,
        "fetch_health",
        merge_counts,
        trigger_interval,
    )


def stream_fetch_health(
    spark: SparkSession, source: str, lake_root: str | None = None
) -> DataFrame:
    """Count failed, throttled and retried requests per hour as their responses are logged.

    Processes the responses added to both logs since the last call. Returns one row per feed and UTC hour;
    duplicate responses are counted once.
    """
    lake = Lake.at(spark, lake_root)
    start_fetch_health(
        lake, {feed: response_stream(lake, source, feed) for feed in FEEDS}
    ).awaitTermination()
    return get_fetch_health_table(lake).read()
