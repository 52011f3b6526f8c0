"""Tests for the output that validation persists in addition to the verdicts it returns."""

from tests.support import plain
from tests.support.files import read_json_lines, read_parquet_rows
from tests.support.rows import catalog_row, chart_row, date_at
from tracklake.plans.quality.consistency import chart_duration_units
from tracklake.plans.quality.validation import validate_chart
from tracklake.sources.feeds import CHART


def test_validation_partitions_unchanged_records_by_verdict_and_counts_failures(
    spark, deliver, lake
):
    source = deliver(
        chart_tracks=[chart_row("Rain", "Ana", " 12 "), chart_row(" ", "Bo", "1,234")]
    )
    validate_chart(spark, source, lake.root)

    partition_path = lake.path(f"validated/{CHART.folder}/run_date={date_at(0)}")
    (accepted,), (quarantined,) = (
        read_parquet_rows(f"{partition_path}/verdict={verdict}")
        for verdict in ("accepted", "quarantined")
    )
    for stored_row, source_row in zip(
        (accepted, quarantined), plain.read_table(source, "chart_tracks")
    ):
        assert all(
            stored_row[field] == source_row[field]
            for field in source_row.keys() - {"run_date", "landed_at"}
        )
    assert quarantined["problems"] == "no_track_name,bad_playcount"

    (counts,) = read_json_lines(lake.path("reports/chart_checks"))
    assert [name for name in counts if counts[name]] == [
        "accepted",
        "quarantined",
        "no_track_name",
        "bad_playcount",
    ]


def test_detects_change_in_chart_duration_unit(spark, deliver):
    durations = ["200", "200400", "33"]
    source = deliver(
        chart_tracks=[
            chart_row("Rain", "Ana", on=day, duration=duration)
            for day, duration in enumerate(durations)
        ],
        catalog_tracks=[
            catalog_row("t1", "Rain", "Ana", on=day, duration_ms=201_000)
            for day in range(3)
        ],
    )
    units = chart_duration_units(spark, source).orderBy("run_date").collect()
    assert [row.likely_unit for row in units] == ["seconds", "milliseconds", None]
