"""Tests for incremental catalog table updates and market chart edge cases."""

import pytest

from tests.support.compare import assert_matches_sql, connect
from tests.support.rows import catalog_row, chart_row, date_at, write_source
from tracklake.plans.catalog.current import (
    QUARANTINED_TRACKS,
    catalog_upsert,
    merge_new_batches,
    get_track_table,
)
from tracklake.plans.catalog.history import TrackHistory, catalog_history
from tracklake.plans.catalog.markets import market_availability, market_top_songs
from tracklake.plans.charts.positions import top_chart
from tracklake.plans.views import load_catalog
from tracklake.sources import storage
from tracklake.statements import build_statement


def test_interrupted_upsert_resumes_from_first_unmerged_batch(
    spark, deliver, lake, monkeypatch
):
    rows = [
        catalog_row("t1", "First"),
        catalog_row("t1", "Second", on=1),
        catalog_row("t1", "Stale", late=2),
    ]
    source = deliver(catalog_tracks=[*rows, catalog_row(None, "Local")])
    original_write_text = storage.write_text

    def fail_before_second_marker(spark, path, text):
        if str(date_at(1)) in path:
            raise OSError("stopped")
        original_write_text(spark, path, text)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(storage, "write_text", fail_before_second_marker)
        catalog_upsert(spark, source, lake.root)
    assert get_track_table(lake).read().select("track_name").collect() == [("First",)]

    assert merge_new_batches(lake, load_catalog(spark, source)) == [
        date_at(1),
        date_at(2),
    ]
    current_df = (
        get_track_table(lake).read().select("track_name", "first_seen", "last_seen")
    )
    assert current_df.collect() == [("Second", date_at(0), date_at(1))]
    assert lake.table(QUARANTINED_TRACKS).read().select("track_name").collect() == [
        ("Local",)
    ]


def test_daily_batch_is_merged_again_only_if_it_has_new_rows(spark, deliver, lake):
    source = deliver(catalog_tracks=[catalog_row("t1", "Rain")])
    catalog_upsert(spark, source, lake.root)
    assert merge_new_batches(lake, load_catalog(spark, source)) == []
    deliver(catalog_tracks=[catalog_row("t2", "Sun")])
    assert catalog_upsert(spark, source, lake.root).count() == 2


def test_distinct_batches_with_same_date_and_row_count_are_all_merged(
    spark, tmp_path, lake
):
    batches = [
        [catalog_row(f"t{i}", "Rain"), catalog_row(None, f"Local {i}")] for i in (1, 2)
    ]
    batches += [batches[0], batches[0] + batches[1]]
    for i, rows in enumerate(batches):
        tracks_df = catalog_upsert(
            spark, write_source(tmp_path / str(i), catalog_tracks=rows), lake.root
        )
    assert sorted(row.track_id for row in tracks_df.collect()) == ["t1", "t2"]
    assert len(get_track_table(lake).merged_batches()) == 3
    assert sorted(
        row.track_name for row in lake.table(QUARANTINED_TRACKS).read().collect()
    ) == ["Local 1", "Local 2"]


def test_late_arriving_record_splits_existing_scd2_version(spark, deliver, lake):
    rows = [catalog_row("t1", "Rain", on=day) for day in (0, 3, 4)] + [
        catalog_row("t2", "Sun")
    ]
    catalog_df = load_catalog(
        spark,
        deliver(catalog_tracks=[*rows, catalog_row("t1", "Rain II", on=1, late=5)]),
    )
    TrackHistory(lake).merge(catalog_df.where("track_name != 'Rain II'"))
    TrackHistory(lake).merge(catalog_df.where("track_name = 'Rain II'"))
    versions_df = (
        TrackHistory(lake)
        .read()
        .select("track_id", "version_no", "valid_from", "valid_to", "track_name")
    )
    assert sorted(versions_df.collect()) == [
        ("t1", 1, date_at(0), date_at(1), "Rain"),
        ("t1", 2, date_at(1), date_at(3), "Rain II"),
        ("t1", 3, date_at(3), None, "Rain"),
        ("t2", 1, date_at(0), None, "Sun"),
    ]


def test_history_merges_only_records_landed_since_cutoff(spark, deliver, lake):
    source = deliver(
        catalog_tracks=[catalog_row("t1", "Rain"), catalog_row("t2", "Sun", late=2)]
    )
    assert [
        row.track_id
        for row in catalog_history(
            spark, source, lake.root, landed_since=date_at(2)
        ).collect()
    ] == ["t2"]


@pytest.mark.parametrize("job", [top_chart, market_top_songs, market_availability])
def test_job_matches_sql_with_many_markets_and_more_songs_than_rank_limit(
    spark, deliver, job
):
    market_lists = [
        ["US"],
        ["US", "DE"],
        [f"M{i}" for i in range(150)],
        ["DE", None, "DE"],
    ]
    playcounts = [str(2**63 // 50 if i % 7 == 0 else i % 90) for i in range(600)]
    catalog = [
        catalog_row(
            f"t{i}", f"Song {i % 599}", f"Artist {i % 599 % 5}", popularity=i % 101 - 3
        )
        | {"available_markets": market_lists[i % 4]}
        for i in range(1500)
    ]
    source = deliver(
        chart_tracks=[
            chart_row(f"Song {i}", f"Artist {i % 5}", count)
            for i, count in enumerate(playcounts)
        ],
        catalog_tracks=catalog,
    )
    assert_matches_sql(
        job(spark, source).toArrow(), connect(source), build_statement(job.__name__)
    )
