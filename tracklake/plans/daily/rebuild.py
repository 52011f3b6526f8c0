"""Rebuild all downstream layers from the raw layer's archived JSON array files and landed records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    regexp_replace,
    sha2,
    substring_index,
    zeroifnull,
)

from tracklake.functions.json_values import to_json_line
from tracklake.operators.concurrent import run_concurrently
from tracklake.operators.days import filter_run_dates, collect_run_dates
from tracklake.operators.documents import parse_record, explode_json_entries
from tracklake.operators.lineage import materialize
from tracklake.plans.daily.formatting import format_records
from tracklake.plans.daily.search_export import export_documents
from tracklake.plans.daily.usage import publish_usage_tables
from tracklake.plans.ingest.catalog_landing import land_catalog_days
from tracklake.plans.ingest.chart_landing import land_chart_days
from tracklake.plans.ingest.raw_files import (
    IS_USABLE,
    get_latest_uploads,
    with_feed_and_run_date,
    with_status,
)
from tracklake.plans.tables import (
    ARTIST_TRACK_COUNTS,
    FORMATTED_TABLES,
    HOT_TRACKS,
    RAW_TABLES,
    SEARCH_DOCUMENTS,
    SEARCH_INDEXES,
)
from tracklake.sources.archive import read_archive, write_archive
from tracklake.sources.feeds import CATALOG, CHART, FEEDS, Feed
from tracklake.sources.inputs import read_responses, read_uploads
from tracklake.sources.lake import Lake, TableSpec
from tracklake.sources.small_tables import create_local_df

ARCHIVE = "raw/archive"
UNUSABLE_FILES = {
    feed: TableSpec(
        f"reports/unusable_{feed.name}_files", "file string, status string", "json"
    )
    for feed in FEEDS
}


def archive_uploads(lake: Lake, located: DataFrame) -> None:
    """Archive the latest upload for each valid path as a separate file under its feed and day, even if unusable."""
    sanitized_name = regexp_replace(
        substring_index("file_path", "/", -1), r"[^\w.-]", "_"
    ).substr(1, 100)
    file_name = concat_ws("-", sanitized_name, sha2("file_path", 256).substr(1, 32))
    files = get_latest_uploads(located).select(
        "feed", "run_date", file_name.alias("file"), "file_text"
    )
    write_archive(files, lake.path(ARCHIVE))


def read_archived_files(lake: Lake, feed: Feed, days: Sequence[date]) -> DataFrame:
    """Read a feed's archived files as ``run_date``, ``file`` and ``file_text`` columns."""
    return read_archive(lake.spark, lake.path(ARCHIVE), feed.name, days)


def format_raw_days(lake: Lake, feed: Feed, days: Sequence[date]) -> dict[date, int]:
    """Format all of a feed's raw data for the given days, report unusable files and return row counts per day."""
    files = read_archived_files(lake, feed, days)
    # Materialize first, or Spark pushes the filter down into the scan and restarts Python every few files.
    file_statuses = materialize(with_status(files).drop("file_text"))
    lake.table(UNUSABLE_FILES[feed]).replace_days(
        file_statuses.where(f"NOT {IS_USABLE}").hint("rebalance", "run_date"), days
    )
    archived = explode_json_entries(files, "file_text", ["run_date"]).select(
        "run_date", to_json_line("record", "item_no")
    )
    json_lines = lake.table(RAW_TABLES[feed]).read_written(days).union(archived)
    return format_records(lake, feed, parse_record(json_lines, feed.record_type), days)


def compute_layer_totals(lake: Lake, mirror: Lake, days: Sequence[date]) -> DataFrame:
    """Compute each layer's row counts and control totals per day from its stored files."""

    def read_metrics(
        location: Lake, spec: TableSpec, count_alias: str, **sum_columns: str
    ) -> DataFrame:
        measures = [
            col(column).cast("decimal(38,0)").alias(name)
            for name, column in sum_columns.items()
        ]
        return (
            location.table(spec)
            .read(days)
            .select("run_date", lit(1).alias(count_alias), *measures)
        )

    metric_dfs = [
        create_local_df(lake.spark, zip(days), "run_date date"),
        *[
            read_metrics(lake, spec, "skipped_files")
            for spec in UNUSABLE_FILES.values()
        ],
        read_metrics(
            lake, FORMATTED_TABLES[CHART], "chart_rows", total_playcount="playcount"
        ),
        read_metrics(
            lake,
            FORMATTED_TABLES[CATALOG],
            "catalog_rows",
            total_popularity="popularity",
        ),
        read_metrics(
            lake, ARTIST_TRACK_COUNTS, "artist_rows", total_tracks="track_count"
        ),
        read_metrics(lake, HOT_TRACKS, "hot_rows", total_score="dual_score"),
        *[
            read_metrics(mirror, spec, "mirror_rows")
            for spec in SEARCH_INDEXES.values()
        ],
        *[
            read_metrics(lake, spec, "document_count")
            for spec in SEARCH_DOCUMENTS.values()
        ],
    ]
    metric_names = """skipped_files chart_rows catalog_rows total_playcount total_popularity artist_rows total_tracks
        hot_rows total_score mirror_rows document_count""".split()
    by_day = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    ).groupBy("run_date")
    totals = by_day.agg(*[zeroifnull(F.sum(name)).alias(name) for name in metric_names])
    return totals.withColumn("total_tracks", col("total_tracks").cast("bigint"))


def format_raw_layer(
    spark: SparkSession, lake_root: str, days: Sequence[date], feed: str | None = None
) -> DataFrame:
    """Format one or both feeds using only the lake's archived files and landed records.

    No metadata from the ingestion jobs is required. Returns the number of rows written per feed and day.
    """
    lake = Lake.at(spark, lake_root)
    feeds = [candidate for candidate in FEEDS if feed in (None, candidate.name)]
    counts = [
        (selected.name, *day_count)
        for selected in feeds
        for day_count in format_raw_days(lake, selected, days).items()
    ]
    return create_local_df(
        spark, counts, "feed string, run_date date, row_count bigint"
    )


def rebuild_from_raw(
    spark: SparkSession,
    source: str,
    lake_root: str | None = None,
    days: Sequence[date] | None = None,
    mirror_root: str | None = None,
) -> DataFrame:
    """Load uploaded files and logged API responses into the raw layer, then rebuild all downstream layers from it.

    Entries from usable files are unioned with landed records, even when both cover the same day. Returns one
    row per day with totals for the formatted tables, usage tables, mirror and search export.
    """
    lake = Lake.at(spark, lake_root)
    mirror = lake.mirror(mirror_root)
    uploads = with_feed_and_run_date(read_uploads(spark, source))
    chart_responses, catalog_responses = (
        read_responses(spark, source, feed) for feed in (CHART, CATALOG)
    )
    days = days or collect_run_dates(uploads, chart_responses, catalog_responses)
    run_concurrently(
        spark,
        partial(archive_uploads, lake, filter_run_dates(uploads, days)),
        partial(land_chart_days, lake, chart_responses, days),
        partial(land_catalog_days, lake, catalog_responses, days),
    )
    run_concurrently(
        spark, *[partial(format_raw_days, lake, feed, days) for feed in FEEDS]
    )
    publish_usage_tables(lake, days, mirror)
    export_documents(lake, days)
    return compute_layer_totals(lake, mirror, days)
