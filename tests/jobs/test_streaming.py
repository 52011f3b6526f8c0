"""Test that streaming output matches batch output regardless of arrival order, restarts and replayed micro-batches."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import plain
from tests.support.ahead import submit_selected_jobs
from tests.support.compare import connect
from tests.support.files import read_json_lines
from tests.support.rows import (
    catalog_item,
    catalog_row,
    catalog_page_response,
    catalog_probe_response,
    write_source,
)
from tracklake.jobs import JOBS
from tracklake.streaming.formatting import stream_format_catalog
from tracklake.streaming.landing import LIVE_RAW, stream_land_catalog

TABLES = ("chart_tracks", "catalog_tracks", "chart_responses", "catalog_responses")


def remove_last_commit(lake_root: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash after a micro-batch is written but before it commits."""
    (commits_dir,) = lake_root.glob("streams/*/progress/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def restarted(request, spark, odd_source, tmp_path_factory):
    tables = {name: plain.read_table(odd_source, name) for name in TABLES}
    folder = tmp_path_factory.mktemp("restarts")

    def run_with_restart(job: str):
        source = folder / job / "source"
        lake_root = folder / job / "lake"
        JOBS[job](
            spark,
            write_source(source, **{name: rows[1::2] for name, rows in tables.items()}),
            str(lake_root),
        )
        remove_last_commit(lake_root)
        write_source(source, **{name: rows[::2] for name, rows in tables.items()})
        return JOBS[job](spark, str(source), str(lake_root)).toArrow()

    yield from submit_selected_jobs(request, run_with_restart)


def test_search_lands_when_complete_and_is_replaced_by_later_attempt(
    spark, deliver, lake
):
    def land_and_read_ids(*responses) -> list[str]:
        stream_land_catalog(
            spark, deliver(catalog_responses=list(responses)), lake.root
        )
        return sorted(
            line["record"]["id"] for line in read_json_lines(lake.path(LIVE_RAW.folder))
        )

    def build_items(track_id: str) -> list[dict]:
        return [catalog_item(track_id, "Rain", "Ana")]

    assert (
        land_and_read_ids(
            catalog_page_response(0, build_items("first")),
            catalog_page_response(0, build_items("other"), "sun"),
        )
        == []
    )
    assert land_and_read_ids(
        catalog_probe_response(100),
        catalog_probe_response(100, "sun"),
        catalog_probe_response(100, attempt=2),
    ) == ["first", "other"]
    assert land_and_read_ids(
        catalog_page_response(0, build_items("second"), attempt=2)
    ) == ["other", "second"]


def test_overwritten_single_file_source_appends_only_new_rows(
    spark, deliver, lake, tmp_path
):
    def ingest_and_read_ids(*records) -> list[str]:
        source_table = pq.read_table(
            f"{deliver(catalog_tracks=list(records))}/catalog_tracks.parquet"
        )
        pq.write_table(source_table, tmp_path / "catalog_tracks.parquet")
        return sorted(
            row.track_id
            for row in stream_format_catalog(spark, str(tmp_path), lake.root).collect()
        )

    assert ingest_and_read_ids(catalog_row("t1", "Rain")) == ["t1"]
    assert ingest_and_read_ids(catalog_row("t2", "Sun")) == ["t1", "t2"]
