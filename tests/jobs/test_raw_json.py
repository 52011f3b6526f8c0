"""Test that raw JSON values are preserved regardless of size, structure or sibling entries. Data is synthetic, some deliberately malformed."""

import json
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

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
from tracklake.functions.json_spans import find_entry_spans, minify_json
from tracklake.plans.daily.formatting import format_catalog, format_chart
from tracklake.plans.daily.rebuild import (
    UNUSABLE_FILES,
    format_raw_layer,
    rebuild_from_raw,
)
from tracklake.plans.daily.run import daily_run
from tracklake.plans.ingest import search_reports
from tracklake.plans.ingest.catalog_landing import land_catalog
from tracklake.plans.ingest.chart_landing import land_chart
from tracklake.plans.ingest.raw_files import (
    COMPACTED_TABLES,
    compact_raw_files,
    format_raw_files,
    raw_file_audit,
)
from tracklake.plans.ingest.schema_drift import raw_schema_drift
from tracklake.plans.tables import RAW_TABLES
from tracklake.sources.feeds import CATALOG, CHART

NUMBERS = [
    "50.0",
    "1e400",
    "12345678.0",
    "12345678901234567.5",
    "-0.12345678901234567890123",
    "9" * 45,
    "7",
]
CHART_FILE = "chart/top_tracks/20250217/a.json"
JSON_FRAGMENTS = [
    *'[]{},:1 \n"',
    '"a"',
    '"a":',
    "null",
    "NaN",
    "-",
    "1.5",
    "[]",
    "{}",
    '{"a":[',
]


def write_files(folder: Path, files: dict[str, str]) -> None:
    for path, text in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(text, encoding="utf-8")


def read_data_files_text(folder: str) -> str:
    return "".join(file.read_text(encoding="utf-8") for file in list_data_files(folder))


@given(
    st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=6).map("".join),
    st.sampled_from(["%s", "[%s]", "{%s}"]),
)
@settings(deadline=None, derandomize=True, max_examples=2000)
def test_find_entry_spans_matches_json_parser_and_rejects_invalid_json(
    content, template
):
    for text, keys in (
        (template % content, ()),
        (template % content, ("a",)),
        (f'{{"b": 1, "a": {template % content}}}', ("a",)),
    ):
        try:
            value = json.loads(text, parse_constant=int)
        except ValueError:
            with pytest.raises(ValueError):
                find_entry_spans(text, keys)
            continue
        if keys:
            value = value.get("a") if isinstance(value, dict) else None
        spans = find_entry_spans(text, keys)
        entries = spans and [
            json.loads(minify_json(text[start:end])) for start, end in spans
        ]
        assert entries == (value if isinstance(value, list) else None)


@pytest.mark.parametrize("stray", ["", ", 7"])
def test_landing_and_compaction_preserve_numeric_literals(spark, deliver, lake, stray):
    entries = [f'{{"playcount":{number}}}' for number in NUMBERS]
    array = f"[{', '.join(entries)}{stray}]"
    source = deliver(
        raw_files=[upload_row(CHART_FILE, array)],
        chart_responses=[
            chart_response([], body=f'{{"tracks": {{"track": {array}}}}}')
        ],
        catalog_responses=[
            catalog_probe_response(9),
            catalog_page_response(0, [], body=f'{{"tracks": {{"items": {array}}}}}'),
        ],
    )
    landed_rows = land_chart(spark, source, lake.root).orderBy("item_no").collect()
    assert [row.playcount for row in landed_rows[: len(NUMBERS)]] == NUMBERS
    land_catalog(spark, source, lake.root)
    compact_raw_files(spark, source, lake.root)
    for table in (RAW_TABLES[CATALOG], COMPACTED_TABLES[CHART]):
        assert all(
            entry in read_data_files_text(lake.path(table.folder)) for entry in entries
        )


@pytest.mark.parametrize("sibling", ["", ', "streamable": "0"'])
def test_type_mismatch_does_not_affect_other_fields(spark, deliver, sibling):
    entries = [
        f'{{"url": "\\":1.5", "name": {number}, "playcount": {number}{sibling}}}'
        for number in NUMBERS
    ]
    entries.append(f'{{"name": "at 1:2.5, \\"[1e3\\"", "playcount": 12.0{sibling}}}')
    formatted_df = format_raw_files(
        spark, deliver(raw_files=[upload_row(CHART_FILE, f"[{','.join(entries)}]")])
    )
    expected = [(number, 7 if number == "7" else None) for number in NUMBERS] + [
        ('at 1:2.5, "[1e3"', None)
    ]
    assert (
        formatted_df.orderBy("item_no").select("track_name", "playcount").collect()
        == expected
    )


def test_non_object_entry_does_not_coerce_float_to_integer(spark, deliver):
    source = deliver(
        chart_responses=[chart_response([chart_entry("Rain", "Ana")])],
        catalog_responses=[
            catalog_probe_response(4),
            catalog_page_response(
                0, [catalog_item("t1", "Rain", "Ana", popularity=50.0), 7]
            ),
        ],
    )
    assert daily_run(spark, source).where("index_name = 'hot_tracks'").select(
        "dual_score"
    ).collect() == [(None,)]


def test_file_exceeding_variant_size_limit_is_fully_processed(spark, tmp_path, lake):
    entry = json.dumps(chart_entry("Rain", "Ana", url="u" * 15_000), indent=2)
    count = 10_000
    write_files(tmp_path / "raw_files", {CHART_FILE: f"[{','.join([entry] * count)}]"})
    (audit,) = raw_file_audit(spark, str(tmp_path)).collect()
    assert (audit.status, audit.record_count) == (
        "ok",
        count,
    ) and audit.size_bytes > 150_000_000
    assert (
        compact_raw_files(spark, str(tmp_path), lake.root).first().record_count == count
    )
    assert (
        format_raw_files(spark, str(tmp_path), lake.root)
        .where("playcount = 100")
        .count()
        == count
    )
    assert {
        row.value_count for row in raw_schema_drift(spark, str(tmp_path)).collect()
    } == {count}


def test_audit_includes_files_that_spark_skips(spark, tmp_path):
    files = {"a b%.json": "[1]", "none.json": "", "_x.json": "[1, 2]", ".y.json": "{}"}
    write_files(
        tmp_path / "raw_files",
        {f"chart/top_tracks/20250217/{name}": text for name, text in files.items()},
    )
    write_files(tmp_path / "raw_files", {"_temporary/z.json": "[]"})
    audit_df = raw_file_audit(spark, str(tmp_path)).selectExpr(
        "substring_index(file_path, '/', -1)", "uploads", "status"
    )
    statuses = ["ok", "broken", "ok", "not_array", "bad_path"]
    assert set(audit_df.collect()) == {
        (name, 1, status) for name, status in zip([*files, "z.json"], statuses)
    }


def test_schema_drift_counts_deeply_nested_fields(spark, deliver):
    record = '{"a": ' + "[" * 14 + '1e400, {"": null}' + "]" * 14 + "}"
    counts_df = raw_schema_drift(
        spark, deliver(raw_files=[upload_row(CHART_FILE, f"[{record}, {record}, [1]]")])
    )
    deepest_fields = [
        ("a" + "[]" * 14, "number"),
        ("a" + "[]" * 14, "object"),
        ("a" + "[]" * 14 + ".", "null"),
    ]
    expected = [("a" + "[]" * depth, "array") for depth in range(14)] + deepest_fields
    assert sorted(
        counts_df.select("field_path", "json_type", "value_count").collect()
    ) == [(*row, 2) for row in expected]


def test_json_arrays_json_lines_and_landed_files_format_identically(
    spark, deliver, tmp_path, lake
):
    items = [
        catalog_item("t1", "Räin", "Ana"),
        catalog_item("t2", "Sun", "Bo"),
        None,
        {},
    ]
    items[1]["artists"].append(7)
    lines = "\n".join(map(json.dumps, items))
    files = {
        "arrays/catalog/track_lists/20250217/a.json": "\n "
        + json.dumps(items, indent=2),
        "arrays/catalog/track_lists/20250217/cut.json": json.dumps(items, indent=2)[
            :-2
        ],
        f"lines/catalog_tracks.json/run_date={date_at(0)}/a.json": f'{lines}\n\n{{"id": "cut\n',
    }
    write_files(tmp_path, files)
    land_catalog(
        spark,
        deliver(
            catalog_responses=[
                catalog_probe_response(9),
                catalog_page_response(0, items),
            ]
        ),
        str(tmp_path / "landed"),
    )

    expected = [(date_at(0), None, None)] * 2 + [
        (date_at(0), "Räin", "Ana"),
        (date_at(0), "Sun", "Bo"),
    ]
    for layout, unreadable_count in (("arrays", 1), ("lines", 1), ("landed", 0)):
        formatted_df = format_catalog(spark, str(tmp_path / layout), lake.root).orderBy(
            "track_name"
        )
        assert (
            formatted_df.select("run_date", "track_name", "artist_name").collect()
            == expected
        )
        assert (
            len(read_json_lines(lake.path("reports/unreadable_catalog_records")))
            == unreadable_count
        )


def test_format_chart_accepts_lake_root_as_source(spark, deliver, lake):
    land_chart(
        spark,
        deliver(
            chart_responses=[chart_response([chart_entry("Rain", "Ana")], 'a "b"')]
        ),
        lake.root,
    )
    assert format_chart(spark, lake.root, lake.root).select(
        "track_name", "playcount"
    ).collect() == [("Rain", 100)]


def test_date_partition_can_be_rebuilt_from_raw_layer_alone(spark, deliver, lake):
    entry = chart_entry("Rain", "Ana")
    files = {
        "a": json.dumps([entry, None], indent=2),
        "_" + "é" * 300: "[{}]",
        "error": '{"error": 1}',
        "none": None,
    }
    source = deliver(
        raw_files=[
            upload_row(f"chart/top_tracks/20250217/{name}.json", text)
            for name, text in files.items()
        ],
        chart_responses=[chart_response([entry]), chart_response([entry], on=1)],
        catalog_responses=[
            catalog_probe_response(4),
            catalog_page_response(0, [catalog_item("t1", "Rain", "Ana")]),
        ],
    )
    expected_first_day = (date_at(0), 2, 4, 1, 200, 50, 1, 1, 2, 10_000, 3, 3)
    assert (
        rebuild_from_raw(spark, source, lake.root).orderBy("run_date").first()
        == expected_first_day
    )
    files_before = set(list_data_files(lake.root))
    assert rebuild_from_raw(spark, source, lake.root, [date_at(0)]).collect() == [
        expected_first_day
    ]
    assert format_raw_layer(spark, lake.root, [date_at(0)], "chart").collect() == [
        ("chart", date_at(0), 4)
    ]
    assert all(
        f"run_date={date_at(0)}" in str(file)
        for file in files_before ^ set(list_data_files(lake.root))
    )
    assert {
        line["status"]
        for line in read_json_lines(lake.path(UNUSABLE_FILES[CHART].folder))
    } == {"broken", "not_array"}


def test_search_with_total_exceeding_64_bits_is_reported_incomplete(
    spark, deliver, lake, monkeypatch
):
    monkeypatch.setattr(search_reports, "ADDRESSABLE_PAGES", 3)
    source = deliver(
        catalog_responses=[
            catalog_probe_response(10**30),
            catalog_page_response(0, [{}]),
            catalog_probe_response(str(10**30), "quoted"),
        ]
    )
    assert land_catalog(spark, source, lake.root).count() == 0
    assert search_reports.catalog_page_gaps(spark, source, lake.root).count() == 2
    for report in ("incomplete_catalog_searches", "unaddressable_catalog_fetches"):
        assert [
            line["search_term"]
            for line in read_json_lines(lake.path(f"reports/{report}"))
        ] == ["rain"]
