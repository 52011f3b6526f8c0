"""Flattened views of the two feeds, and common aggregations shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tracklake.functions.lists import first_where
from tracklake.functions.measures import whole_number
from tracklake.functions.names import name_key
from tracklake.operators.latest import latest_per_key
from tracklake.sources.feeds import CATALOG, CHART, EXTERNAL_URL_KEY, Feed
from tracklake.sources.inputs import read_records

# Title and artist name are the only join keys the feeds share.
SONG_KEYS = ("track_key", "artist_key")
SONG_DAY_KEYS = ("run_date", *SONG_KEYS)
# Sort columns for selecting a track's latest record; higher values are more recent.
RECENCY_ORDER = ("run_date", "landed_at", "record_id")

# Mappings from flattened column name to source field.
CHART_FIELDS = {
    "track_name": "name",
    "artist_name": "artist.name",
    "track_mbid": "mbid",
    "artist_mbid": "artist.mbid",
    "track_url": "url",
    "artist_url": "artist.url",
}
CHART_COUNT_FIELDS = {
    "playcount": "playcount",
    "listeners": "listeners",
    "duration_ms": "duration",
}
CATALOG_FIELDS = {
    "track_name": "name",
    "track_id": "id",
    "duration_ms": "duration_ms",
    "explicit": "explicit",
    "popularity": "popularity",
    "preview_url": "preview_url",
    "track_number": "track_number",
    "disc_number": "disc_number",
    "isrc": "external_ids.isrc",
    "track_url": f"external_urls.{EXTERNAL_URL_KEY}",
    "track_uri": "uri",
    "is_playable": "is_playable",
    "is_local": "is_local",
    "available_markets": "available_markets",
    "artist_name": "get(artists, 0).name",
    "artist_id": "get(artists, 0).id",
    "artist_url": f"get(artists, 0).external_urls.{EXTERNAL_URL_KEY}",
    "artist_uri": "get(artists, 0).uri",
    "album_name": "album.name",
    "album_id": "album.id",
    "album_type": "album.album_type",
    "release_date": "album.release_date",
    "release_date_precision": "album.release_date_precision",
    "album_total_tracks": "album.total_tracks",
    "album_url": f"album.external_urls.{EXTERNAL_URL_KEY}",
    "album_uri": "album.uri",
    "credit_ids": "artists.id",
    "credit_names": "artists.name",
    "country_cnt": "array_size(available_markets)",
}

# The cover is the first image with this size (chart) or at least this height (catalog).
CHART_COVER_SIZE = "extralarge"
CATALOG_COVER_HEIGHT = 300


def flatten_chart(records: DataFrame) -> DataFrame:
    """Flatten chart records into typed columns. Counts that are not integers become null."""
    cover = first_where("image", lambda image: image["size"] == CHART_COVER_SIZE)[
        "#text"
    ]
    counts = {
        column: whole_number(col(field)) for column, field in CHART_COUNT_FIELDS.items()
    }
    return _flatten_records(
        records, CHART, CHART_FIELDS, {**counts, "cover_image": cover}
    )


def flatten_catalog_records(records: DataFrame) -> DataFrame:
    """Flatten catalog records. The artist columns come from the first credited artist."""
    cover = first_where(
        "album.images", lambda image: image["height"] >= CATALOG_COVER_HEIGHT
    )["url"]
    return _flatten_records(records, CATALOG, CATALOG_FIELDS, {"cover_image": cover})


def flatten(records: DataFrame, feed: Feed) -> DataFrame:
    """Flatten the records of either feed, returning one row per record."""
    return flatten_chart(records) if feed is CHART else flatten_catalog_records(records)


def _flatten_records(
    records: DataFrame,
    feed: Feed,
    field_mapping: dict[str, str],
    derived_columns: dict[str, Column],
) -> DataFrame:
    """Select mapped and derived columns and add the song keys. Non-feed columns such as ``run_date`` pass through."""
    feed_fields = StructType.fromDDL(feed.record_type).names
    passthrough_columns = [name for name in records.columns if name not in feed_fields]
    return (
        records.withColumns(derived_columns)
        .selectExpr(
            *passthrough_columns,
            *[f"{field} AS {column}" for column, field in field_mapping.items()],
            *derived_columns,
        )
        .withColumns(
            {"track_key": name_key("track_name"), "artist_key": name_key("artist_name")}
        )
    )


def load_chart(spark: SparkSession, source: str) -> DataFrame:
    """Read and flatten the chart records. Fields not used downstream are pruned from the scan."""
    return flatten_chart(read_records(spark, source, CHART))


def load_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Read and flatten the catalog records. Fields not used downstream are pruned from the scan."""
    return flatten_catalog_records(read_records(spark, source, CATALOG))


def filter_valid_songs(df: DataFrame) -> DataFrame:
    """Keep rows with non-null track and artist keys. Empty strings are considered valid."""
    return df.where("track_key IS NOT NULL AND artist_key IS NOT NULL")


def get_daily_plays(chart: DataFrame) -> DataFrame:
    """Return the maximum ``playcount`` per song and day, ignoring null and negative values."""
    return (
        filter_valid_songs(chart)
        .where("playcount >= 0")
        .groupBy(*SONG_DAY_KEYS)
        .agg(F.max("playcount").alias("playcount"))
    )


def get_daily_popularity(catalog: DataFrame) -> DataFrame:
    """Return the maximum ``popularity`` per song and day, across all releases."""
    rated = filter_valid_songs(catalog).where("popularity IS NOT NULL")
    return rated.groupBy(*SONG_DAY_KEYS).agg(F.max("popularity").alias("popularity"))


def get_latest_tracks(catalog: DataFrame, *columns: str) -> DataFrame:
    """Return ``track_id`` and the given columns from the latest record per track."""
    return _get_latest_records(catalog, ("track_id",), columns)


def get_daily_tracks(catalog: DataFrame, *columns: str) -> DataFrame:
    """Return ``track_id``, ``run_date`` and the given columns from the latest record per track and day."""
    return _get_latest_records(catalog, ("track_id", "run_date"), columns)


def _get_latest_records(
    catalog: DataFrame, keys: tuple[str, ...], columns: tuple[str, ...]
) -> DataFrame:
    track_records = catalog.where("track_id IS NOT NULL").select(
        *dict.fromkeys([*keys, *RECENCY_ORDER, *columns])
    )
    return latest_per_key(track_records, keys, RECENCY_ORDER).select(*keys, *columns)


def explode_artist_credits(catalog: DataFrame, *columns: str) -> DataFrame:
    """Return one row per credit with the given columns, zero-based ``artist_pos``, ``artist_id`` and ``artist_name``."""
    return catalog.selectExpr(
        *columns, "posexplode(arrays_zip(credit_ids, credit_names)) AS (pos, credit)"
    ).selectExpr(
        *columns,
        "pos AS artist_pos",
        "credit.credit_ids AS artist_id",
        "credit.credit_names AS artist_name",
    )
