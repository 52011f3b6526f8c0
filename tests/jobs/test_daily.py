"""Tests for the usage tables, the search export, and failure handling in the daily run."""

import json
from datetime import UTC, datetime
from unittest.mock import Mock

import pytest

from tests.support.files import list_data_files, read_json_lines, read_parquet_rows
from tests.support.rows import (
    catalog_item,
    catalog_row,
    chart_entry,
    chart_response,
    chart_row,
    date_at,
    catalog_page_response,
    catalog_probe_response,
)
from tracklake.plans.daily import run
from tracklake.plans.daily.backfill import rebuild_late_days
from tracklake.plans.daily.formatting import format_chart
from tracklake.plans.daily.mirror import repair_mirror
from tracklake.plans.daily.run import (
    TASKS,
    CompletionLog,
    TaskFailed,
    daily_run,
    run_day,
)
from tracklake.plans.daily.search_export import (
    INDEX_ACTIONS,
    ExportError,
    export_documents,
    export_search_docs,
    search_index_sync,
)
from tracklake.plans.daily.usage import artist_track_counts, hot_tracks
from tracklake.plans.tables import ARTIST_TRACK_COUNTS, FORMATTED_TABLES, HOT_TRACKS
from tracklake.sources.feeds import CATALOG
from tracklake.sources.task_files import TaskFileSystem


@pytest.fixture
def one_day_of_replies(deliver) -> str:
    return deliver(
        chart_responses=[chart_response([chart_entry("Rain", "Ana")])],
        catalog_responses=[
            catalog_probe_response(4),
            catalog_page_response(0, [catalog_item("t1", " RAIN", "Ana"), None]),
        ],
    )


def test_all_rows_in_run_share_current_ingestion_timestamp(spark, odd_source):
    start_time = datetime.now(UTC)
    (timestamp,) = set(
        format_chart(spark, odd_source).toArrow()["ingestion_time_utc"].to_pylist()
    )
    assert start_time <= timestamp <= datetime.now(UTC)


@pytest.mark.parametrize(
    ("publish", "table", "measure"),
    [
        (hot_tracks, HOT_TRACKS, "dual_score"),
        (artist_track_counts, ARTIST_TRACK_COUNTS, "track_count"),
    ],
)
def test_usage_files_are_sorted_and_mirrored(
    spark, configure, deliver, lake, tmp_path, publish, table, measure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    songs = [(f"Song {i}", f"Artist {i**2 % 23}") for i in range(200)]
    source = deliver(
        chart_tracks=[
            chart_row(*song, "n/a" if i % 9 == 0 else str(i * 37 % 101))
            for i, song in enumerate(songs)
        ],
        catalog_tracks=[catalog_row(f"t{i}", *song) for i, song in enumerate(songs)],
    )
    publish(spark, source, lake.root, mirror_root=str(tmp_path / "mirror"))

    stored_rows = read_parquet_rows(lake.path(table.folder))
    values = [-1 if row[measure] is None else row[measure] for row in stored_rows]
    assert len(list_data_files(lake.path(table.folder))) > 1
    assert values == sorted(values, reverse=True)
    assert read_parquet_rows(tmp_path / "mirror" / table.folder) == stored_rows


def test_export_preserves_integers_nulls_and_text_without_duplicating_documents(
    spark, deliver, lake
):
    title = 'A "b"\\\n🌙'
    source = deliver(
        chart_tracks=[chart_row(title, "Ana", str(2**63 - 1))],
        catalog_tracks=[catalog_row("t1", title, "Ana")],
    )
    exported_rows = (
        export_search_docs(spark, source, lake.root).orderBy("index_name").collect()
    )
    assert [json.loads(row.doc) for row in exported_rows] == read_json_lines(
        lake.path("export")
    )
    assert export_documents(lake, [date_at(0)]) == {date_at(0): 2}

    artist_doc, track_doc = read_json_lines(lake.path("export"))
    for timestamp in (
        artist_doc["_source"]["processed_at_utc"],
        track_doc["_source"].pop("import_timestamp"),
    ):
        assert (
            timestamp.endswith("Z")
            and 0
            <= (datetime.now(UTC) - datetime.fromisoformat(timestamp)).total_seconds()
            < 600
        )
    metrics = {
        "dual_score": None,
        "playcount": 2**63 - 1,
        "listeners": 5,
        "country_cnt": 1,
    }
    assert track_doc == {
        "_index": "hot_tracks",
        "_source": {"track_name": title, "artist_name": "Ana", **metrics},
    }


def test_export_raises_for_unreadable_table_after_exporting_other_table(
    spark, deliver, lake
):
    source = deliver(
        chart_tracks=[chart_row("Rain", "Ana")],
        catalog_tracks=[catalog_row("t1", "Rain", "Ana")],
    )
    hot_tracks(spark, source, lake.root)
    with pytest.raises(ExportError, match="artist_track_count_metrics"):
        export_documents(lake, [date_at(0)])
    assert [line["_index"] for line in read_json_lines(lake.path("export"))] == [
        "hot_tracks"
    ]


def test_replaying_index_actions_produces_latest_snapshot(spark, deliver, lake):
    rows = [
        catalog_row("t1", "Rain", "Ana"),
        catalog_row("t2", "Sun", "Bo"),
        catalog_row("t3", "Sky"),
    ]
    rows += [
        catalog_row("t1", "Rain", "Ana", on=2),
        catalog_row("t4", "Sea", "Ana", on=2),
    ]
    source = deliver(catalog_tracks=[*rows, catalog_row("t3", "Sky", "", on=2)])
    search_index_sync(spark, source, lake.root)
    search_index_sync(spark, source, lake.root, [date_at(2)])

    index = {}
    for action in read_json_lines(lake.path(INDEX_ACTIONS.folder)):
        if action["_op_type"] == "delete":
            del index[action["_id"]]
        else:
            index[action["_id"]] = action["_source"]
    assert {
        document["artist_name"]: document["track_count"] for document in index.values()
    } == {"Ana": 2, "": 1}


def test_backfill_rebuilds_only_partitions_with_late_records(spark, deliver, lake):
    source = deliver(
        chart_tracks=[chart_row("Rain", "Ana", on=day) for day in (0, 1)],
        catalog_tracks=[
            catalog_row("t1", "Rain", "Ana", late=1),
            catalog_row("t1", "Rain", "Ana", on=1),
        ],
    )
    hot_tracks(spark, source, lake.root)
    original_files = set(list_data_files(lake.root))
    deliver(catalog_tracks=[catalog_row("t2", "Rain", "Ana", on=1, late=4)])

    assert rebuild_late_days(
        spark, source, lake.root, landed_since=date_at(5)
    ).collect() == [(date_at(1), 2, 1)]
    assert {
        file.parent.name for file in original_files ^ set(list_data_files(lake.root))
    } == {f"run_date={date_at(1)}"}


@pytest.mark.parametrize("tasks_can_copy", [True, False])
def test_backfill_keeps_mirror_and_export_in_sync(
    spark, deliver, lake, tmp_path, monkeypatch, tasks_can_copy
):
    monkeypatch.setattr(TaskFileSystem, "reach", lambda path: tasks_can_copy)
    source = deliver(
        chart_tracks=[chart_row("Rain", "Ana")],
        catalog_tracks=[catalog_row("t1", "Rain", "Ana")],
    )
    export_search_docs(spark, source, lake.root, mirror_root=str(tmp_path / "mirror"))
    rebuild_late_days(
        spark,
        deliver(catalog_tracks=[catalog_row("t2", "Rain", "Ana", late=2)]),
        lake.root,
        date_at(1),
    )
    for table in (HOT_TRACKS, ARTIST_TRACK_COUNTS):
        assert read_parquet_rows(
            tmp_path / "mirror" / table.folder
        ) == read_parquet_rows(lake.path(table.folder))
    assert (
        len(read_parquet_rows(lake.path(HOT_TRACKS.folder)))
        == len(read_json_lines(lake.path("export/hot_tracks")))
        == 2
    )


def test_daily_run_populates_mirror(spark, one_day_of_replies, lake, tmp_path):
    daily_run(
        spark, one_day_of_replies, lake.root, mirror_root=str(tmp_path / "mirror")
    )
    assert (
        read_parquet_rows(tmp_path / "mirror" / HOT_TRACKS.folder)
        == read_parquet_rows(lake.path(HOT_TRACKS.folder))
        != []
    )


def test_repair_rewrites_mirror_and_export_only_for_mismatched_partition(
    spark, deliver, lake
):
    source = deliver(
        chart_tracks=[
            chart_row(title, "Ana", "n/a", on=day)
            for day in (0, 1)
            for title in ("Rain", "RAIN")
        ],
        catalog_tracks=[catalog_row("t1", "Rain", "Ana", on=day) for day in (0, 1)],
    )
    export_search_docs(spark, source, lake.root)
    single_row_df = (
        lake.table(HOT_TRACKS).read([date_at(1)]).where("track_name = 'Rain'")
    )
    lake.mirror(None).table(HOT_TRACKS).replace_days(
        single_row_df.union(single_row_df).union(single_row_df)
    )
    original_files = set(list_data_files(lake.root))

    assert repair_mirror(spark, lake.root).where("repaired").collect() == [
        ("hot_tracks", date_at(1), 2, 1, 2, True, 2)
    ]
    repaired_paths = (
        lake.mirror(None).path(HOT_TRACKS.folder),
        lake.path("export/hot_tracks"),
    )
    changed_partitions = {
        str(file.parent) for file in original_files ^ set(list_data_files(lake.root))
    }
    assert changed_partitions == {
        f"{table_path}/run_date={date_at(1)}" for table_path in repaired_paths
    }
    assert repair_mirror(spark, lake.root).where("repaired").count() == 0


def test_task_is_retried_after_first_failure(
    spark, one_day_of_replies, lake, monkeypatch
):
    attempts = [run.publish_hot_tracks, Mock(side_effect=OSError("store unreachable"))]
    monkeypatch.setattr(
        run,
        "publish_hot_tracks",
        lambda *args, **kwargs: attempts.pop()(*args, **kwargs),
    )
    outcomes_df = run_day(spark, one_day_of_replies, lake.root, date_at(0))
    assert dict(outcomes_df.select("task", "row_count").collect()) == dict(
        zip(TASKS, [1, 2, 1, 2, 2, 1, 3])
    )
    assert not attempts


def test_failed_task_blocks_downstream_tasks_and_resume_reuses_completed_tasks(
    spark, one_day_of_replies, lake, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        TaskFailed, match="land_catalog failed twice"
    ):
        patch.setattr(
            run,
            "land_catalog_days",
            failing_task := Mock(side_effect=OSError("store unreachable")),
        )
        run_day(spark, one_day_of_replies, lake.root, date_at(0))
    assert failing_task.call_count == 2
    assert lake.table(FORMATTED_TABLES[CATALOG]).days() == []
    with pytest.raises(TaskFailed, match="needs land_catalog"):
        run_day(spark, one_day_of_replies, lake.root, date_at(0), task="format_catalog")

    original_files = list_data_files(lake.root)
    outcomes = run_day(
        spark, one_day_of_replies, lake.root, date_at(0), resume=True
    ).collect()
    assert [outcome.task for outcome in outcomes if outcome.reused] == ["land_chart"]
    assert set(original_files) < set(list_data_files(lake.root))

    run_day(spark, one_day_of_replies, lake.root, date_at(0), task="format_chart")
    invalidated_tasks = [
        task
        for task in TASKS
        if CompletionLog(lake).finished_rows(date_at(0), task) is None
    ]
    assert invalidated_tasks == ["hot_tracks", "export_search_docs"]
