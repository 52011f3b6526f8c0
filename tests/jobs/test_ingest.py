"""Tests for landing and the raw file archive. All responses and files are synthetic, some deliberately corrupted."""

import json

from tests.support.files import list_data_files, read_json_lines
from tests.support.rows import (
    catalog_item,
    chart_entry,
    chart_response,
    date_at,
    catalog_page_response,
    catalog_probe_response,
    upload_row,
)
from tracklake.plans.daily.formatting import format_catalog
from tracklake.plans.ingest.catalog_landing import resolve_searches, land_catalog
from tracklake.plans.ingest.chart_landing import land_chart
from tracklake.plans.ingest.raw_files import (
    COMPACTED_TABLES,
    QUARANTINED_FILES,
    compact_raw_files,
    format_raw_files,
)
from tracklake.plans.ingest.search_reports import (
    catalog_page_gaps,
    catalog_paging_drift,
)
from tracklake.plans.tables import FORMATTED_TABLES, RAW_TABLES
from tracklake.sources.feeds import CATALOG, CHART
from tracklake.sources.inputs import read_responses


def test_chart_entries_land_unchanged_and_failed_requests_are_reported(
    spark, deliver, lake
):
    entry = chart_entry('Möon 🌙 "x"\n', "Ana", extra={"rank": [1, 2.5]})
    responses = [
        chart_response([entry, None]),
        chart_response([entry], "local", http_status=500),
        chart_response(entry, on=1),
    ]
    source = deliver(chart_responses=responses)
    land_chart(spark, source, lake.root)
    raw_path = lake.path(RAW_TABLES[CHART].folder)
    first_day_files = list_data_files(f"{raw_path}/run_date={date_at(0)}")
    land_chart(spark, source, lake.root, [date_at(1)])

    assert [line["record"] for line in read_json_lines(raw_path)] == [
        entry,
        None,
        entry,
    ]
    assert list_data_files(f"{raw_path}/run_date={date_at(0)}") == first_day_files
    assert read_json_lines(lake.path("reports/unanswered_chart_requests")) == [
        {"chart_name": "local", "attempts": 1}
    ]


def test_page_count_covers_half_of_reported_total(spark, deliver):
    page_counts = {-8: 0, 1: 0, 50: 1, 99: 1, 101: 1, 102: 2, 1000: 10}
    source = deliver(
        catalog_responses=[
            catalog_probe_response(total, term=str(total)) for total in page_counts
        ]
    )
    _, fetches_df = resolve_searches(read_responses(spark, source, CATALOG))
    assert (
        dict(fetches_df.select("reported_total", "page_count").collect()) == page_counts
    )


def test_incomplete_fetch_lands_no_records(spark, deliver, lake):
    first_item = catalog_item("t1", "Rain", "Ana")
    second_item = catalog_item("t2", "Sun", "Bo")
    complete = [
        catalog_probe_response(100),
        catalog_page_response(0, [first_item]),
        catalog_page_response(50, [second_item]),
    ]
    incomplete = [
        catalog_probe_response(200, attempt=2),
        catalog_page_response(0, [second_item], attempt=2),
        catalog_probe_response(200, "sun"),
        catalog_page_response(50, [second_item], "sun"),
    ]
    land_catalog(spark, deliver(catalog_responses=complete + incomplete), lake.root)

    assert [
        line["record"]
        for line in read_json_lines(lake.path(RAW_TABLES[CATALOG].folder))
    ] == [first_item]
    assert [
        line["search_term"]
        for line in read_json_lines(lake.path("reports/incomplete_catalog_searches"))
    ] == ["sun"]


def test_all_missing_pages_are_reported_for_large_search(spark, deliver):
    gaps_df = catalog_page_gaps(
        spark,
        deliver(
            catalog_responses=[
                catalog_probe_response(2_500_000),
                catalog_page_response(50, []),
            ]
        ),
    )
    assert sorted(gaps_df.toArrow()["page_offset"].to_pylist()) == [
        0,
        *range(100, 1_250_000, 50),
    ]


def test_duplicate_track_across_pages_indicates_pagination_drift(spark, deliver):
    item = catalog_item("t1", "Rain", "Ana")
    drifted_body = json.dumps({"tracks": {"total": 201, "items": [item]}})
    source = deliver(
        catalog_responses=[
            catalog_probe_response(200),
            catalog_page_response(0, [item]),
            catalog_page_response(50, [], body=drifted_body),
        ]
    )
    assert catalog_paging_drift(spark, source).collect() == [
        (date_at(0), "rain", 200, 2, 200, 201, 1, True)
    ]


def test_multiline_json_files_are_formatted_and_invalid_files_are_quarantined_intact(
    spark, tmp_path, lake
):
    mistyped_item = catalog_item(
        "t1",
        1999,
        "Ana",
        popularity="high",
        album={"images": [3, {"height": 300, "url": "u"}]},
    )
    files = {
        "catalog/track_lists/20250217/ü n.json": json.dumps(
            [mistyped_item, None], indent=2
        ),
        "chart/top_tracks/20250217/a.json": json.dumps(
            [chart_entry("Räin", "Ana", 7)], indent=2, ensure_ascii=False
        ),
        "chart/top_tracks/20250217/b.json": '[{"name": "Cut',
        "chart/top_tracks/20250230/a.json": "[]",
    }
    for path, text in files.items():
        (tmp_path / "raw_files" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "raw_files" / path).write_text(text, encoding="utf-8")

    formatted_df = format_raw_files(spark, str(tmp_path), lake.root).orderBy(
        "file_path", "item_no"
    )
    assert formatted_df.select(
        "track_name", "playcount", "popularity", "cover_image"
    ).collect() == [
        ("1999", None, None, "u"),
        (None, None, None, None),
        ("Räin", 7, None, None),
    ]
    assert lake.table(FORMATTED_TABLES[CHART]).read([date_at(0)]).first().listeners == 5
    quarantined_df = lake.table(QUARANTINED_FILES).read().select("reason", "file_text")
    assert dict(quarantined_df.collect()) == {
        "broken": '[{"name": "Cut',
        "bad_path": "[]",
    }


def test_compaction_is_lossless_and_output_can_be_formatted(spark, deliver, lake):
    entries = [
        catalog_item("t1", "Rain", "Ana", unknown={"deep": [1.5, "1.5", None]}),
        None,
        {"id": "t2"},
    ]
    path = "catalog/track_lists/20250217/a.json"
    source = deliver(
        raw_files=[
            upload_row(path, "[1]", hours=1),
            upload_row(path, json.dumps(entries, indent=2)),
        ]
    )
    compact_raw_files(spark, source, lake.root)
    assert compact_raw_files(spark, source, lake.root).collect() == [
        ("catalog", date_at(0), 1, 0, 3)
    ]
    assert read_json_lines(lake.path(COMPACTED_TABLES[CATALOG].folder)) == entries

    formatted_df = format_catalog(
        spark, lake.path("raw/compacted"), lake.root, [date_at(0), date_at(1)]
    )
    assert set(formatted_df.select("track_id", "artist_name").collect()) == {
        ("t1", "Ana"),
        (None, None),
        ("t2", None),
    }
