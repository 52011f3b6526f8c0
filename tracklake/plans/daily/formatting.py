"""The formatted layer: one flat, typed Parquet row per raw record.

Each Spark task flattens and writes its own input split, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tracklake.operators.concurrent import run_concurrently
from tracklake.operators.days import filter_run_dates, collect_run_dates
from tracklake.operators.documents import parse_record
from tracklake.plans.tables import FORMATTED_TABLES, RAW_TABLES
from tracklake.plans.views import SONG_KEYS, flatten
from tracklake.sources.feeds import CATALOG, CHART, Feed
from tracklake.sources.inputs import read_delivery
from tracklake.sources.lake import Lake


def formatted_rows(records: DataFrame, feed: Feed) -> DataFrame:
    """Flatten records and add a single ingestion timestamp that stays constant across task retries."""
    return flatten(records, feed).withColumn(
        "ingestion_time_utc", lit(datetime.now(UTC))
    )


def format_records(
    lake: Lake, feed: Feed, records: DataFrame, days: Sequence[date] | None = None
) -> dict[date, int]:
    """Overwrite a feed's formatted partitions for ``days`` (default: all in ``records``); return row counts per day."""
    formatted = formatted_rows(filter_run_dates(records, days), feed)
    return lake.table(FORMATTED_TABLES[feed]).replace_days(formatted, days or ())


def format_landed(lake: Lake, feed: Feed, days: Sequence[date]) -> dict[date, int]:
    """Format the raw layer's JSON files for the given days. A day with no landed data yields an empty partition."""
    landed = lake.table(RAW_TABLES[feed]).read_written(days)
    return format_records(lake, feed, parse_record(landed, feed.record_type), days)


def format_both_feeds(
    lake: Lake, records: dict[Feed, DataFrame], days: Sequence[date] | None = None
) -> list[date]:
    """Format both feeds for the same ``days`` (default: all run dates in either feed) and return those days."""
    days = list(days or collect_run_dates(*records.values()))
    run_concurrently(
        lake.spark,
        *[
            partial(format_records, lake, feed, df, days)
            for feed, df in records.items()
        ],
    )
    return days


def format_chart(
    spark: SparkSession,
    source: str,
    lake_root: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Write the formatted chart table from source records in dated JSON files or Parquet.

    Each record yields one row, including duplicates. Text is unchanged, counts are cast to integers or null,
    and the cover is the first extra-large image. Returns the written rows; malformed JSON is quarantined
    under ``reports/``.
    """
    return _format_source(Lake.at(spark, lake_root), source, CHART, days)


def format_catalog(
    spark: SparkSession,
    source: str,
    lake_root: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Write the formatted catalog table from source records in dated JSON files or Parquet.

    Each record yields one row, including duplicates, and values are not cleaned. The artist is the first one
    credited, and the cover is the first image at least 300 pixels high. Returns the written rows; malformed
    JSON is quarantined under ``reports/``.
    """
    return _format_source(Lake.at(spark, lake_root), source, CATALOG, days)


def _format_source(
    lake: Lake, source: str, feed: Feed, days: Sequence[date] | None
) -> DataFrame:
    records, malformed = read_delivery(lake.spark, source, feed)
    counts_by_day = format_records(lake, feed, records, days)
    if malformed is not None:
        lake.report(
            f"unreadable_{feed.name}_records",
            filter_run_dates(malformed, days),
            counts_by_day,
        )
    return lake.table(FORMATTED_TABLES[feed]).read(counts_by_day).drop(*SONG_KEYS)
