"""Current-state table with one row per track, maintained by upserting daily batches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, max_by, struct, xxhash64

from tracklake.functions.dates import utc_date
from tracklake.plans.views import load_catalog
from tracklake.sources.lake import Lake, TableSpec
from tracklake.sources.merged import MergedTable
from tracklake.sources.small_tables import create_local_df

_VALUE_COLUMNS = (
    "record_id",
    "track_name",
    "artist_id",
    "artist_name",
    "album_id",
    "popularity",
)
_COLUMNS = """track_id string, record_id bigint, track_name string, artist_id string, artist_name string,
    album_id string, popularity bigint, landed_at timestamp, first_seen date, last_seen date"""

# Partitioned by arrival date, not by the date of the run that fetched the record.
QUARANTINED_TRACKS = TableSpec(
    "quarantine/tracks_without_id", _COLUMNS, split_by="label string"
)


def combine_sightings(sightings: DataFrame, *within: str) -> DataFrame:
    """Return the latest values and the first and last seen dates, grouped by track and the ``within`` columns.

    Records are ordered by run date first, so a late-arriving record for an older date never overwrites a newer one.
    """
    latest = max_by(
        struct(*_VALUE_COLUMNS, "landed_at"),
        struct("last_seen", "landed_at", "record_id"),
    )
    return (
        sightings.groupBy("track_id", *within)
        .agg(
            latest.alias("latest"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .select("track_id", "latest.*", "first_seen", "last_seen", *within)
    )


def get_track_table(lake: Lake) -> MergedTable:
    """Return the current tracks table."""
    return MergedTable(
        lake, "usage/catalog/current_tracks", _COLUMNS, combine_sightings
    )


def merge_new_batches(lake: Lake, catalog: DataFrame) -> list[date]:
    """Merge the pending batches, one per UTC arrival date and oldest first, and return their dates.

    A batch is identified by its date and an order-independent digest of its record ids, so a date is merged again
    whenever those ids change. Each batch writes invalid records to its own quarantine partition, skipping any
    that another batch already quarantined.
    """
    table = get_track_table(lake)
    sightings = catalog.selectExpr(
        "track_id",
        *_VALUE_COLUMNS,
        "landed_at",
        "run_date AS first_seen",
        "run_date AS last_seen",
    )
    sightings = sightings.withColumn("run_date", utc_date("landed_at"))
    digests = sightings.groupBy("run_date").agg(
        F.sum(xxhash64("record_id").cast("decimal(38,0)"))
    )
    batch_labels = {
        day: f"{day}_{int(hash_sum) % 2**64:016x}"
        for day, hash_sum in sorted(digests.collect())
    }
    merged_labels = set(table.merged_batches())
    pending = {
        day: label for day, label in batch_labels.items() if label not in merged_labels
    }

    pending_df = create_local_df(
        lake.spark, pending.items(), "run_date date, label string"
    )
    incoming = sightings.join(broadcast(pending_df), "run_date")
    quarantine = lake.table(QUARANTINED_TRACKS)
    quarantined_ids = (
        quarantine.read_written(pending)
        .where(~col("label").isin(list(pending.values())))
        .select("record_id")
    )
    quarantine.replace_parts(
        incoming.where("track_id IS NULL").join(
            quarantined_ids, "record_id", "left_anti"
        )
    )
    table.merge_backlog(
        list(pending.values()),
        combine_sightings(incoming.where("track_id IS NOT NULL"), "label"),
    )
    return list(pending)


def catalog_upsert(
    spark: SparkSession, source: str, lake_root: str | None = None
) -> DataFrame:
    """Upsert daily batches into the current tracks table in arrival date order.

    Previously merged batches are skipped, tracks are never deleted, and records without a track id
    are quarantined. Returns the stored table, with one row per track.
    """
    lake = Lake.at(spark, lake_root)
    merge_new_batches(lake, load_catalog(spark, source))
    return get_track_table(lake).read().drop("landed_at")
