"""Audit, replay and compaction of archived raw files, each a pretty-printed JSON array of feed records."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    lit,
    max_by,
    regexp_replace,
    struct,
    when,
    zeroifnull,
)

from tracklake.functions.dates import partial_date, utc_date
from tracklake.functions.json_values import to_json_line
from tracklake.operators.concurrent import run_concurrently
from tracklake.operators.days import filter_run_dates
from tracklake.operators.documents import (
    NOT_AN_ARRAY,
    parse_record,
    explode_json_entries,
    with_entry_count,
)
from tracklake.operators.latest import latest_per_key
from tracklake.operators.lineage import materialize
from tracklake.plans.daily.formatting import formatted_rows
from tracklake.plans.tables import FORMATTED_TABLES
from tracklake.sources.feeds import FEEDS, Feed
from tracklake.sources.inputs import UPLOAD_COLUMNS, read_uploads
from tracklake.sources.lake import Lake, TableSpec
from tracklake.sources.small_tables import create_local_df

# <feed folder>/<yyyyMMdd>/<name>.json
FILE_PATH_PATTERN = rf"\A(?:{'|'.join(re.escape(feed.folder) for feed in FEEDS)})/(\d{{4}})(\d\d)(\d\d)/[^/]+\.json\z"
UPLOAD_ORDER = ("uploaded_at", "upload_id")
IS_USABLE = "status IN ('ok', 'empty')"

REPLAYED_TABLES = {
    feed: FORMATTED_TABLES[feed].with_columns("file_path string, item_no int")
    for feed in FEEDS
}
COMPACTED_TABLES = {
    feed: TableSpec(f"raw/compacted/{feed.name}_tracks.json", "line string", "text")
    for feed in FEEDS
}
QUARANTINED_FILES = TableSpec(
    "quarantine/raw_files", f"{UPLOAD_COLUMNS}, reason string"
)


class CompactionError(RuntimeError):
    """Raised when record counts differ between the compacted files and their sources."""


def with_feed_and_run_date(uploads: DataFrame) -> DataFrame:
    """Add ``feed`` and ``run_date`` parsed from the file path; both are null if the path is invalid."""
    path = col("file_path")
    run_date = partial_date(
        when(
            path.rlike(FILE_PATH_PATTERN),
            regexp_replace(path, FILE_PATH_PATTERN, "$1-$2-$3"),
        )
    )
    dated_uploads = uploads.withColumn("run_date", run_date)
    return dated_uploads.withColumn(
        "feed", expr("nvl2(run_date, substring_index(file_path, '/', 1), NULL)")
    )


def with_status(files: DataFrame) -> DataFrame:
    """Add a validation ``status`` and, for usable files, a ``record_count``. Requires a parsed ``run_date``."""
    status_expr = f"""CASE WHEN run_date IS NULL THEN 'bad_path' WHEN entries IS NULL THEN 'broken'
        WHEN entries = {NOT_AN_ARRAY} THEN 'not_array' WHEN entries = 0 THEN 'empty' ELSE 'ok' END"""
    validated = with_entry_count(files, "file_text").withColumn(
        "status", expr(status_expr)
    )
    return validated.selectExpr(
        *files.columns, "status", f"if({IS_USABLE}, entries, NULL) AS record_count"
    )


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each file path."""
    return latest_per_key(uploads, ["file_path"], UPLOAD_ORDER)


def extract_file_records(files: DataFrame, feed: Feed) -> DataFrame:
    """Explode a feed's usable files into JSON ``record`` rows with ``run_date``, ``file_path`` and ``item_no``."""
    usable = files.where(IS_USABLE).where(col("feed") == feed.name)
    return explode_json_entries(usable, "file_text", ["run_date", "file_path"])


def audit_files(uploads: DataFrame) -> DataFrame:
    """Return one row per file path describing its latest upload.

    File contents are validated before the aggregation, so they are never shuffled.
    """
    audit_expr = "struct(feed, run_date, status, record_count, bigint(octet_length(file_text)) AS size_bytes)"
    return (
        with_status(with_feed_and_run_date(uploads))
        .groupBy("file_path")
        .agg(
            F.count("*").alias("uploads"),
            max_by(expr(audit_expr), struct(*UPLOAD_ORDER)).alias("latest"),
        )
        .select("file_path", "uploads", "latest.*")
    )


def replay_files(
    lake: Lake, uploads: DataFrame, days: Sequence[date] | None = None
) -> dict[Feed, list[date]]:
    """Format usable files, quarantine the rest in full, and return the overwritten days per feed.

    A file with no valid date in its path is quarantined under its upload date.
    """
    dated_uploads = with_feed_and_run_date(uploads)
    if days is not None:
        dated_uploads = dated_uploads.where(
            col("run_date").isin(list(days)) | isnull("run_date")
        )
    validated = with_status(get_latest_uploads(dated_uploads)).withColumn(
        "run_date", coalesce("run_date", utc_date("uploaded_at"))
    )
    files = materialize(filter_run_dates(validated, days))
    partitions = files.select("feed", "run_date").distinct().collect()
    days_by_feed = {
        feed: [day for name, day in partitions if name == feed.name] for feed in FEEDS
    }

    def replay_feed(feed: Feed) -> None:
        lines = extract_file_records(files, feed).withColumn(
            "line", to_json_line("record", "item_no")
        )
        formatted = formatted_rows(parse_record(lines, feed.record_type), feed)
        lake.table(REPLAYED_TABLES[feed]).replace_days(formatted, days_by_feed[feed])

    def quarantine_files() -> None:
        unusable = files.where(f"NOT {IS_USABLE}").withColumnRenamed("status", "reason")
        lake.table(QUARANTINED_FILES).replace_days(
            unusable, [day for _, day in partitions]
        )

    run_concurrently(
        lake.spark, quarantine_files, *[partial(replay_feed, feed) for feed in FEEDS]
    )
    return days_by_feed


def compact_files(
    lake: Lake, uploads: DataFrame, days: Sequence[date] | None = None
) -> DataFrame:
    """Compact usable files into a few splittable files per feed and day, and verify the record counts.

    ``<lake>/raw/compacted`` can then be used as the source directory for the format jobs.
    """
    dated_uploads = filter_run_dates(
        with_feed_and_run_date(uploads).where("run_date IS NOT NULL"), days
    )
    files = materialize(with_status(get_latest_uploads(dated_uploads)))
    partition_stats = files.groupBy("feed", "run_date").agg(
        F.count("record_count"),
        count_if(isnull("record_count")),
        zeroifnull(F.sum("record_count")),
    )
    stats_rows = partition_stats.collect()

    def compact_feed(feed: Feed) -> None:
        expected_counts = {
            day: count for name, day, _, _, count in stats_rows if name == feed.name
        }
        lines = (
            extract_file_records(files, feed)
            .selectExpr("run_date", "record AS line")
            .hint("rebalance", "run_date")
        )
        table = lake.table(COMPACTED_TABLES[feed])
        table.replace_days(lines, expected_counts)
        actual_counts = dict.fromkeys(expected_counts, 0) | dict(
            table.read(expected_counts).groupBy("run_date").count().collect()
        )
        if actual_counts != expected_counts:
            raise CompactionError(
                f"{table.path} holds {actual_counts} records, its sources {expected_counts}"
            )

    run_concurrently(lake.spark, *[partial(compact_feed, feed) for feed in FEEDS])
    schema = "feed string, run_date date, files_compacted bigint, files_skipped bigint, record_count bigint"
    return create_local_df(lake.spark, stats_rows, schema)


def raw_file_audit(spark: SparkSession, source: str) -> DataFrame:
    """Audit the raw files to preview what a replay would produce.

    Returns one row per path. Its ``status`` is the first of ``bad_path``, ``broken``, ``not_array``,
    ``empty`` and ``ok`` that applies to the latest upload.
    """
    return audit_files(read_uploads(spark, source))


def format_raw_files(
    spark: SparkSession,
    source: str,
    lake_root: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Replay the archived raw files into both formatted tables.

    Only the latest upload per path is used. Files that are not a single well-formed JSON array at a
    valid path are quarantined with a reason. Returns one row per record, with its source file and
    position in that file.
    """
    lake = Lake.at(spark, lake_root)
    days_by_feed = replay_files(lake, read_uploads(spark, source), days)
    feed_dfs = [
        lake.table(REPLAYED_TABLES[feed])
        .read(days_by_feed[feed])
        .withColumn("feed", lit(feed.name))
        for feed in FEEDS
    ]
    lineage_cols = ("file_path", "item_no", "feed", "run_date")
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), feed_dfs
    ).select(
        *lineage_cols,
        "track_name",
        "artist_name",
        "cover_image",
        "playcount",
        "track_id",
        "popularity",
    )


def compact_raw_files(
    spark: SparkSession,
    source: str,
    lake_root: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Compact the small, pretty-printed raw files into splittable JSON Lines files.

    Unknown fields and JSON types are preserved. Returns one row per feed and day with counts of files
    compacted, files skipped and records written. Raises ``CompactionError`` on a record count mismatch.
    """
    return compact_files(Lake.at(spark, lake_root), read_uploads(spark, source), days)
