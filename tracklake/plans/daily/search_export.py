"""JSON Lines export for bulk loading into a search index, built and written on the executors."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, lit, struct, to_json

from tracklake.functions.names import stable_id
from tracklake.operators.concurrent import run_concurrently
from tracklake.operators.days import (
    compare_consecutive_snapshots,
    filter_run_dates,
    collect_run_dates,
)
from tracklake.plans.daily.formatting import format_both_feeds
from tracklake.plans.daily.usage import (
    ARTIST_KEYS,
    count_artist_tracks,
    publish_usage_tables,
)
from tracklake.plans.tables import ARTIST_INDEX, SEARCH_DOCUMENTS, SEARCH_INDEXES
from tracklake.plans.views import load_catalog
from tracklake.sources.inputs import read_all_feeds
from tracklake.sources.lake import Lake, TableSpec

log = logging.getLogger(__name__)

INDEX_ACTIONS = TableSpec(f"export/{ARTIST_INDEX}_actions", "doc string", "text")

_ARTIST_FIELDS = "artist_id string, artist_name string, track_count bigint"
_TRACK_FIELDS = "track_name string, dual_score bigint, playcount bigint, listeners bigint, country_cnt int"
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class ExportError(RuntimeError):
    """Raised when a usage table cannot be exported."""


def _to_json_line(**fields: Column) -> Column:
    return to_json(
        struct(*[value.alias(name) for name, value in fields.items()]), _JSON_OPTIONS
    ).alias("doc")


def build_search_documents(df: DataFrame, index: str) -> DataFrame:
    """Build one JSON ``doc`` per usage table row, adding an import timestamp and preserving null fields."""
    fields = struct(
        *df.drop("run_date").columns, lit(datetime.now(UTC)).alias("import_timestamp")
    )
    return df.select("run_date", _to_json_line(_index=lit(index), _source=fields))


def export_documents(lake: Lake, days: Sequence[date]) -> dict[date, int]:
    """Export every usage table for the given days and return document counts per day.

    An unreadable table does not block the other exports; its error is raised after they finish.
    """
    index_counts = run_concurrently(
        lake.spark,
        *[partial(export_index, lake, index, days) for index in SEARCH_INDEXES],
    )
    return {day: sum(counts[day] for counts in index_counts) for day in days}


def export_index(lake: Lake, index: str, days: Sequence[date]) -> dict[date, int]:
    """Export one index's usage table for the given days and return document counts per day."""
    try:
        documents = build_search_documents(
            lake.table(SEARCH_INDEXES[index]).read(days), index
        )
        counts = lake.table(SEARCH_DOCUMENTS[index]).replace_days(documents, days)
    except Exception as error:
        log.error("could not export %s: %s", index, error)
        raise ExportError(f"could not export {index}") from error
    log.info("exported %d documents for %s", sum(counts.values()), index)
    return counts


def read_documents(lake: Lake, days: Sequence[date]) -> DataFrame:
    """Read the exported documents of both indexes as parsed fields and raw JSON."""
    json_lines = reduce(
        DataFrame.union,
        [lake.table(spec).read(days) for spec in SEARCH_DOCUMENTS.values()],
    )
    schema = f"_index string, _source struct<{_ARTIST_FIELDS}, {_TRACK_FIELDS}, import_timestamp string>"
    return json_lines.withColumn("parsed", from_json("doc", schema)).selectExpr(
        "run_date", "parsed._index AS index_name", "parsed._source.*", "doc"
    )


def compute_index_changes(artist_counts: DataFrame, days: Sequence[date]) -> DataFrame:
    """Compute the artist index upserts and deletes between consecutive snapshots in ``days``."""
    changed = compare_consecutive_snapshots(artist_counts, ARTIST_KEYS, days).where(
        "old IS DISTINCT FROM new"
    )
    return changed.select(
        "run_date",
        *ARTIST_KEYS,
        expr("if(new IS NULL, 'delete', 'upsert')").alias("action"),
        "new.track_count",
        stable_id(*ARTIST_KEYS).alias("doc_id"),
    )


def export_search_docs(
    spark: SparkSession,
    source: str,
    lake_root: str | None = None,
    days: Sequence[date] | None = None,
    mirror_root: str | None = None,
) -> DataFrame:
    """Publish both usage tables and export each row as a search document.

    Documents are written as JSON Lines to one directory per index and day, which a rerun overwrites.
    Returns one row per stored document, with its parsed fields and raw JSON.
    """
    lake = Lake.at(spark, lake_root)
    days = format_both_feeds(lake, read_all_feeds(spark, source), days)
    publish_usage_tables(lake, days, lake.mirror(mirror_root))
    export_documents(lake, days)
    return read_documents(lake, days)


def search_index_sync(
    spark: SparkSession,
    source: str,
    lake_root: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Export incremental daily changes to the artist index instead of full snapshots.

    Document IDs are a hash of the artist's ID and name, so loading a day is idempotent. Returns one row
    per upsert or delete; applying them in date order reproduces the last day's snapshot.
    """
    catalog = load_catalog(spark, source)
    catalog_days = collect_run_dates(catalog)
    days = days or catalog_days
    diff_days = sorted(
        {
            day
            for pair in zip([None, *catalog_days], catalog_days)
            if pair[1] in days
            for day in pair
            if day
        }
    )
    changes = filter_run_dates(
        compute_index_changes(
            count_artist_tracks(filter_run_dates(catalog, diff_days)), diff_days
        ),
        days,
    )

    table = Lake.at(spark, lake_root).table(INDEX_ACTIONS)
    action_json = _to_json_line(
        _op_type=expr("if(action = 'delete', 'delete', 'index')"),
        _index=lit(ARTIST_INDEX),
        _id=col("doc_id"),
        _source=struct(*ARTIST_KEYS, "track_count"),
    )
    table.replace_days(changes.select("run_date", action_json), days)

    parsed_action = from_json(
        "doc", f"_op_type string, _id string, _source struct<{_ARTIST_FIELDS}>"
    )
    stored_actions = table.read(days).withColumn("line", parsed_action)
    return stored_actions.selectExpr(
        "run_date",
        "line._source.artist_id",
        "line._source.artist_name",
        "if(line._op_type = 'delete', 'delete', 'upsert') AS action",
        "line._source.track_count",
        "line._id AS doc_id",
    )
