"""Extract artist credits and cover images from the nested arrays in catalog records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklake.functions.lists import tallest_image
from tracklake.plans.views import load_catalog, explode_artist_credits
from tracklake.sources.feeds import CATALOG
from tracklake.sources.inputs import read_records


def explode_credits(catalog: DataFrame) -> DataFrame:
    """Explode each record into one row per artist credit, in feed order. Null credits keep their position."""
    record_cols = ("record_id", "run_date", "track_id")
    return explode_artist_credits(catalog, *record_cols).selectExpr(
        *record_cols,
        "artist_pos",
        "artist_pos = 0 AS is_primary",
        "artist_id",
        "artist_name",
    )


def get_tallest_covers(records: DataFrame) -> DataFrame:
    """Return the tallest album image for each raw record."""
    return records.withColumn(
        "cover", tallest_image(records["album.images"])
    ).selectExpr(
        "record_id",
        "id AS track_id",
        "album.id AS album_id",
        "cover.url AS cover_url",
        "cover.height AS cover_height",
    )


def track_artists(spark: SparkSession, source: str) -> DataFrame:
    """Explode all artist credits of each catalog record. The formatted table keeps only the first.

    Returns one row per record and credit. ``artist_pos`` is zero-based.
    """
    return explode_credits(load_catalog(spark, source))


def largest_cover(spark: SparkSession, source: str) -> DataFrame:
    """Select the highest-resolution album image for each catalog record.

    Unlike the formatted table, which takes the first image that is large enough, this does not depend
    on feed order. Returns one row per record.
    """
    return get_tallest_covers(read_records(spark, source, CATALOG))
