"""Definitions of the two feeds and explicit schemas for all ingested data.

Jobs never infer schemas, so a field missing for a whole day reads as null, a day with no data is an
empty table, and no input is scanned twice.
"""

from __future__ import annotations

from dataclasses import dataclass

# Field names and types match the feed payloads. EXTERNAL_URL_KEY is the catalog's key for a web URL.
EXTERNAL_URL_KEY = "spotify"
_EXTERNAL_URLS_FIELD = f"external_urls: struct<{EXTERNAL_URL_KEY}: string>"
_ARTISTS_FIELD = f"artists: array<struct<{_EXTERNAL_URLS_FIELD}, href: string, id: string, name: string, type: string, uri: string>>"

CHART_RECORD_TYPE = """struct<
    name: string, duration: string, playcount: string, listeners: string, mbid: string, url: string,
    streamable: struct<`#text`: string, fulltrack: string>,
    artist: struct<name: string, mbid: string, url: string>,
    image: array<struct<`#text`: string, size: string>>
>"""

CATALOG_RECORD_TYPE = f"""struct<
    album: struct<
        album_type: string, {_ARTISTS_FIELD}, available_markets: array<string>, {_EXTERNAL_URLS_FIELD}, href: string, id: string,
        images: array<struct<height: bigint, width: bigint, url: string>>, is_playable: boolean, name: string,
        release_date: string, release_date_precision: string, total_tracks: bigint, type: string, uri: string
    >,
    {_ARTISTS_FIELD}, available_markets: array<string>, disc_number: bigint, duration_ms: bigint, explicit: boolean,
    external_ids: struct<isrc: string>, {_EXTERNAL_URLS_FIELD}, href: string, id: string, is_local: boolean, is_playable: boolean,
    name: string, popularity: bigint, preview_url: string, track_number: bigint, type: string, uri: string
>"""

# Metadata columns the loader adds to each record, and the columns it logs for each API response.
DELIVERY_COLUMNS = "record_id bigint, run_date date, landed_at timestamp"
_RESPONSE_COLUMNS = "response_id bigint, run_date date, attempt int, fetched_at timestamp, http_status int, body string"


@dataclass(frozen=True)
class Feed:
    """A source of track records, with its schemas and its relative path within each layer of the lake."""

    name: str
    folder: str
    record_type: str
    response_columns: str


CHART = Feed(
    name="chart",
    folder="chart/top_tracks",
    record_type=CHART_RECORD_TYPE,
    response_columns=f"{_RESPONSE_COLUMNS}, chart_name string",
)
CATALOG = Feed(
    name="catalog",
    folder="catalog/track_lists",
    record_type=CATALOG_RECORD_TYPE,
    response_columns=f"{_RESPONSE_COLUMNS}, search_term string, page_offset int, page_limit int",
)
FEEDS = (CHART, CATALOG)
