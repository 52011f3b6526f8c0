"""Track version history, daily snapshot diffs and popularity trends."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    first,
    lag,
    lead,
    lit,
    row_number,
    struct,
    try_subtract,
    unix_date,
)

from tracklake.functions.dates import days_late, has_landed_since
from tracklake.operators.days import compare_consecutive_snapshots, collect_run_dates
from tracklake.operators.latest import latest_per_key
from tracklake.plans.views import RECENCY_ORDER, get_daily_tracks, load_catalog
from tracklake.sources.lake import Lake
from tracklake.sources.merged import MergedTable

TRACKED_COLUMNS = (
    "track_name",
    "artist_name",
    "album_id",
    "is_playable",
    "country_cnt",
)
TREND_DAYS = 7

_TRACKED_SCHEMA = "track_name string, artist_name string, album_id string, is_playable boolean, country_cnt int"


def build_track_versions(sightings: DataFrame) -> DataFrame:
    """Convert one row per track and day into SCD Type 2 versions, each valid until a tracked column changes."""
    track_window = Window.partitionBy("track_id").orderBy("run_date")
    tracked_values = struct(*TRACKED_COLUMNS)
    version_starts = sightings.withColumn(
        "unchanged", tracked_values.eqNullSafe(lag(tracked_values).over(track_window))
    ).where("NOT unchanged")
    return version_starts.select(
        "track_id",
        row_number().over(track_window).alias("version_no"),
        col("run_date").alias("valid_from"),
        lead("run_date").over(track_window).alias("valid_to"),
        *TRACKED_COLUMNS,
    )


class TrackHistory:
    """Persisted SCD Type 2 track history that accepts new and late-arriving data in any order.

    Late-arriving data can split a version in two, and the start of the second part cannot be derived
    from the versions alone. The daily records are therefore stored too, and each merge uses them to
    rebuild the versions of only the affected tracks.
    """

    def __init__(self, lake: Lake):
        self._sightings = MergedTable(
            lake,
            "usage/catalog/track_sightings",
            f"track_id string, run_date date, landed_at timestamp, record_id bigint, {_TRACKED_SCHEMA}",
            _get_latest_per_day,
        )
        self._versions = MergedTable(
            lake,
            "usage/catalog/track_history",
            f"track_id string, version_no int, valid_from date, valid_to date, {_TRACKED_SCHEMA}, revision int",
            _filter_latest_revision,
        )

    def merge(self, catalog: DataFrame) -> None:
        """Merge catalog records into the history. This is idempotent, so an interrupted run can be retried."""
        incoming = catalog.where("track_id IS NOT NULL").select(
            "track_id", *RECENCY_ORDER, *TRACKED_COLUMNS
        )
        self._sightings.append(incoming)
        affected_records = self._sightings.read(incoming.select("track_id").distinct())
        revision = len(self._versions.merged_batches())
        self._versions.merge(
            revision,
            build_track_versions(affected_records).withColumn(
                "revision", lit(revision)
            ),
        )

    def read(self) -> DataFrame:
        """Return all versions. ``valid_to`` is exclusive, and null for a track's current version."""
        return self._versions.read().drop("revision")


def _get_latest_per_day(sightings: DataFrame) -> DataFrame:
    return latest_per_key(sightings, ("track_id", "run_date"), RECENCY_ORDER)


def _filter_latest_revision(rows: DataFrame) -> DataFrame:
    latest_revision = F.max("revision").over(Window.partitionBy("track_id"))
    return (
        rows.withColumn("newest", latest_revision)
        .where("revision = newest")
        .drop("newest")
    )


def detect_snapshot_changes(catalog: DataFrame) -> DataFrame:
    """Return the tracks added, removed, or changed in title or popularity between consecutive run dates."""
    compared = compare_consecutive_snapshots(
        get_daily_tracks(catalog, "track_name", "popularity"),
        ["track_id"],
        collect_run_dates(catalog),
    )
    return compared.where(
        "previous_date IS NOT NULL AND old IS DISTINCT FROM new"
    ).selectExpr(
        "run_date",
        "track_id",
        "previous_date",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
        "old.track_name AS old_name",
        "new.track_name AS new_name",
        "old.popularity AS old_popularity",
        "new.popularity AS new_popularity",
    )


def compute_rolling_popularity(catalog: DataFrame) -> DataFrame:
    """Return each track's daily popularity with its 7-day rolling average and week-over-week change."""
    track_window = Window.partitionBy("track_id").orderBy("day_number")
    rolling_window = track_window.rangeBetween(1 - TREND_DAYS, 0)
    week_ago_window = track_window.rangeBetween(-TREND_DAYS, -TREND_DAYS)
    daily_popularity = get_daily_tracks(
        catalog.where("popularity IS NOT NULL"), "popularity"
    )
    return daily_popularity.withColumn("day_number", unix_date("run_date")).select(
        *daily_popularity.columns,
        avg("popularity").over(rolling_window).alias("avg_7d"),
        count("*").over(rolling_window).cast("int").alias("days_7d"),
        try_subtract("popularity", first("popularity").over(week_ago_window)).alias(
            "change_7d"
        ),
    )


def catalog_history(
    spark: SparkSession,
    source: str,
    lake_root: str | None = None,
    landed_since: date | None = None,
) -> DataFrame:
    """Maintain the SCD Type 2 history of each track for point-in-time lookups.

    A version ends when title, artist, album, playability or market count changes, but not when the track
    is missing on a day. Records that landed on or after the UTC date ``landed_since`` are merged, on-time
    records first and then late arrivals. Returns one row per track and version.
    """
    history = TrackHistory(Lake.at(spark, lake_root))
    catalog = load_catalog(spark, source).where(has_landed_since(landed_since))
    history.merge(catalog.where(days_late() <= 0))
    history.merge(catalog.where(days_late() > 0))
    return history.read()


def catalog_daily_diff(spark: SparkSession, source: str) -> DataFrame:
    """Compare each daily catalog snapshot with the previous one.

    Returns one row per day and track that was added, removed, or changed in title or popularity, with
    the old and new values.
    """
    return detect_snapshot_changes(load_catalog(spark, source))


def popularity_trend(spark: SparkSession, source: str) -> DataFrame:
    """Smooth each track's daily popularity to show its trend.

    Returns one row per track and day with non-null popularity, with the rolling average over seven
    calendar days and the week-over-week change. Missing days are not filled in.
    """
    return compute_rolling_popularity(load_catalog(spark, source))
