"""Row builders for the source tables. All names, IDs and API responses in the tests are synthetic."""

from __future__ import annotations

import json
import uuid
from datetime import UTC, date, datetime, time, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracklake.sources.feeds import CATALOG, CHART
from tracklake.sources.inputs import LABEL_COLUMNS, UPLOAD_COLUMNS, get_record_schema

BASE_DATE = date(2025, 2, 17)
_id_counter = count(1)


def date_at(day_offset: int) -> date:
    """Return the run date ``day_offset`` days after ``BASE_DATE``, which is a Monday."""
    return BASE_DATE + timedelta(days=day_offset)


def timestamp_at(on: int, hours: float = 2) -> datetime:
    return datetime.combine(date_at(on), time(tzinfo=UTC)) + timedelta(hours=hours)


def ingestion_metadata(on: int, late: int = 0) -> dict:
    return {
        "record_id": next(_id_counter),
        "run_date": date_at(on),
        "landed_at": timestamp_at(on + late),
    }


def chart_entry(name, artist, playcount="100", **fields) -> dict:
    counts = {"playcount": playcount, "listeners": "5", "duration": "200"}
    return {"name": name, "artist": {"name": artist}} | counts | fields


def catalog_item(track_id, name, *artists, **fields) -> dict:
    """Build a catalog track credited to the given artists, using each uppercased name as the artist ID."""
    credits = [{"id": artist.upper(), "name": artist} for artist in artists]
    return {
        "id": track_id,
        "name": name,
        "artists": credits,
        "popularity": 50,
        "available_markets": ["US"],
    } | fields


def chart_row(name, artist, playcount="100", on=0, late=0, **fields) -> dict:
    return ingestion_metadata(on, late) | chart_entry(name, artist, playcount, **fields)


def catalog_row(track_id, name, *artists, on=0, late=0, **fields) -> dict:
    return ingestion_metadata(on, late) | catalog_item(
        track_id, name, *artists, **fields
    )


def _api_response(on: int, attempt: int, tracks: dict, fields: dict) -> dict:
    metadata = {
        "response_id": next(_id_counter),
        "run_date": date_at(on),
        "attempt": attempt,
        "fetched_at": timestamp_at(on),
    }
    return (
        metadata | {"http_status": 200, "body": json.dumps({"tracks": tracks})} | fields
    )


def chart_response(entries, chart="world", on=0, attempt=1, **fields) -> dict:
    return _api_response(
        on, attempt, {"track": entries}, {"chart_name": chart} | fields
    )


def catalog_probe_response(total, term="rain", on=0, attempt=1, **fields) -> dict:
    return _api_response(
        on,
        attempt,
        {"total": total},
        {"search_term": term, "page_offset": 0, "page_limit": 1} | fields,
    )


def catalog_page_response(
    offset, items, term="rain", on=0, attempt=1, **fields
) -> dict:
    request_params = {"search_term": term, "page_offset": offset, "page_limit": 50}
    return _api_response(on, attempt, {"items": items}, request_params | fields)


def upload_row(path: str, text: str | None, hours: float = 2) -> dict:
    return {
        "upload_id": next(_id_counter),
        "file_path": path,
        "uploaded_at": timestamp_at(0, hours),
        "file_text": text,
    }


def write_source(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each given source table, and create any other missing tables as empty."""
    schemas = {
        "chart_tracks": get_record_schema(CHART),
        "catalog_tracks": get_record_schema(CATALOG),
        "chart_responses": StructType.fromDDL(CHART.response_columns),
        "catalog_responses": StructType.fromDDL(CATALOG.response_columns),
        "raw_files": StructType.fromDDL(UPLOAD_COLUMNS),
        "match_labels": StructType.fromDDL(LABEL_COLUMNS),
    }
    assert set(tables) <= set(schemas)
    for name, schema in schemas.items():
        table_path = folder / f"{name}.parquet"
        if name in tables or not table_path.exists():
            table_path.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(
                tables.get(name, []), to_arrow_schema(schema)
            )
            pq.write_table(arrow_table, table_path / f"{uuid.uuid4().hex}.parquet")
    return str(folder)
