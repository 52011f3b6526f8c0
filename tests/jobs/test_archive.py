"""Test that small raw files do not each need a directory or task. Data is synthetic, some deliberately corrupted."""

import json
from pathlib import Path

import pytest

from tests.support.rows import chart_entry, date_at, upload_row
from tracklake.plans.daily.rebuild import ARCHIVE, archive_uploads, read_archived_files
from tracklake.plans.ingest.raw_files import with_feed_and_run_date
from tracklake.sources.feeds import CHART
from tracklake.sources.inputs import read_uploads
from tracklake.sources.task_files import TaskFileSystem


@pytest.fixture
def archive(spark, deliver, lake):
    def archive_and_read(texts, hours=2):
        uploads = [
            upload_row(f"chart/top_tracks/20250217/_{n}.json", text, hours)
            for n, text in enumerate(texts)
        ]
        archive_uploads(
            lake,
            with_feed_and_run_date(read_uploads(spark, deliver(raw_files=uploads))),
        )
        return read_archived_files(lake, CHART, [date_at(0)])

    return archive_and_read


def test_small_files_are_archived_unchanged_by_date_and_packed_into_read_partitions(
    spark, archive, lake, configure
):
    configure("spark.sql.files.openCostInBytes", "64m")
    texts = [
        json.dumps([chart_entry(f"Räin {n}", "Ana")], indent=2) for n in range(60)
    ] + ["", None, '[{"cut']
    files_df = archive(texts)
    expected = sorted(f"{text or ''}\n" for text in texts)
    archived_paths = list(
        Path(lake.path(ARCHIVE), "feed=chart", f"run_date={date_at(0)}").iterdir()
    )
    assert all(path.is_file() for path in archived_paths)
    assert (
        sorted(path.read_text(encoding="utf-8") for path in archived_paths) == expected
    )
    assert sorted(files_df.select("run_date", "file_text").collect()) == [
        (date_at(0), text) for text in expected
    ]
    assert files_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("reached_at_first", [True, False])
def test_later_upload_overwrites_archived_file_in_either_layout(
    archive, monkeypatch, reached_at_first
):
    with monkeypatch.context() as patch:
        patch.setattr(TaskFileSystem, "reach", lambda path: reached_at_first)
        first_file, second_file = (
            row.file for row in archive(["[1]", "[2]"]).orderBy("file").collect()
        )
    files_df = archive(["[3]"], hours=3).select("file", "file_text")
    assert sorted(files_df.collect()) == [(first_file, "[3]\n"), (second_file, "[2]\n")]
