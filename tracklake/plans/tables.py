"""Date-partitioned table definitions for the raw, formatted and usage layers."""

from __future__ import annotations

from tracklake.sources.feeds import CATALOG, CHART, FEEDS
from tracklake.sources.lake import TableSpec

# One JSON line per response entry, with the request metadata and the full entry under "record".
RAW_TABLES = {
    feed: TableSpec(f"raw/{feed.folder}", "line string", "text") for feed in FEEDS
}

# Song keys are stored so that downstream joins avoid recomputing them and can skip rows with null keys.
FORMATTED_TABLES = {
    CHART: TableSpec(
        f"formatted/{CHART.folder}",
        """track_name string, artist_name string, playcount bigint, listeners bigint, duration_ms bigint,
        track_mbid string, artist_mbid string, track_url string, artist_url string, cover_image string,
        ingestion_time_utc timestamp, track_key string, artist_key string""",
    ),
    CATALOG: TableSpec(
        f"formatted/{CATALOG.folder}",
        """track_name string, track_id string, duration_ms bigint, explicit boolean, popularity bigint,
        preview_url string, track_number bigint, disc_number bigint, isrc string, track_url string,
        track_uri string, is_playable boolean, is_local boolean, available_markets array<string>,
        artist_name string, artist_id string, artist_url string, artist_uri string, album_name string,
        album_id string, album_type string, release_date string, release_date_precision string,
        album_total_tracks bigint, album_url string, album_uri string, cover_image string,
        ingestion_time_utc timestamp, track_key string, artist_key string""",
    ),
}

ARTIST_INDEX = "artist_track_count_metrics"
HOT_TRACKS_INDEX = "hot_tracks"

ARTIST_TRACK_COUNTS = TableSpec(
    f"usage/combined/{ARTIST_INDEX}",
    "artist_id string, artist_name string, track_count bigint, processed_at_utc timestamp",
)
HOT_TRACKS = TableSpec(
    f"usage/combined/{HOT_TRACKS_INDEX}",
    "track_name string, artist_name string, dual_score bigint, playcount bigint, listeners bigint, country_cnt int",
)

# Maps each search index to the usage table that populates it.
SEARCH_INDEXES = {ARTIST_INDEX: ARTIST_TRACK_COUNTS, HOT_TRACKS_INDEX: HOT_TRACKS}
SEARCH_DOCUMENTS = {
    index: TableSpec(f"export/{index}", "doc string", "text")
    for index in SEARCH_INDEXES
}
