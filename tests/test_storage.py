"""Tests for date-partitioned tables, merged tables and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, raise_error

from tests.support.files import list_data_files
from tests.support.rows import date_at
from tracklake.operators.lineage import materialize, release, self_cleaning
from tracklake.sources.lake import Lake, TableSpec
from tracklake.sources.merged import MergedTable
from tracklake.sources.scratch import (
    CHECKPOINT_SETTING,
    new_scratch_path,
    short_lived_folders,
)
from tracklake.sources.small_tables import create_local_df


@pytest.fixture(params=["parquet", "json", "text"])
def table(request, lake):
    return lake.table(TableSpec("raw/notes", "note string", request.param))


def create_notes_df(spark, *rows):
    return create_local_df(
        spark,
        [(date_at(day_offset), note) for day_offset, note in rows],
        "run_date date, note string",
    )


def totals(lake: Lake) -> MergedTable:
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    return MergedTable(lake, "usage/totals", "key bigint, total bigint", sum_by_key)


def test_rerun_overwrites_only_its_own_partition(spark, table):
    assert table.replace_days(create_notes_df(spark, (0, "a"), (1, "b"), (1, "c"))) == {
        date_at(0): 1,
        date_at(1): 2,
    }
    original_files = list_data_files(f"{table.path}/run_date={date_at(0)}")
    table.replace_days(create_notes_df(spark, (1, "d")))
    assert sorted(table.read().collect()) == [(date_at(0), "a"), (date_at(1), "d")]
    assert list_data_files(f"{table.path}/run_date={date_at(0)}") == original_files


def test_rerun_with_empty_input_clears_partition(spark, table):
    table.replace_days(create_notes_df(spark, (0, "a")))
    assert table.replace_days(create_notes_df(spark), [date_at(0), date_at(1)]) == {
        date_at(0): 0,
        date_at(1): 0,
    }
    for days in ([date_at(0)], [date_at(1)], None):
        assert table.read(days).collect() == []
        assert table.read(days).dtypes == [("run_date", "date"), ("note", "string")]


def test_reading_missing_partition_raises(table):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        table.read([date_at(0)])
    assert table.read_written([date_at(0)]).collect() == []


def test_failed_write_preserves_existing_partition(spark, table):
    table.replace_days(create_notes_df(spark, (0, "a")))
    failing_df = spark.range(2).select(
        lit(date_at(0)).alias("run_date"),
        raise_error("lost").cast("string").alias("note"),
    )
    with pytest.raises(Exception, match="lost"):
        table.replace_days(failing_df)
    assert table.read().collect() == [(date_at(0), "a")]


def test_lake_supports_separate_bucket_per_layer(spark):
    assert (
        Lake.at(spark, "s3a://{layer}-music/").path("usage/combined/x")
        == "s3a://usage-music/combined/x"
    )


def test_merge_is_idempotent_across_compactions(spark, lake):
    batch_df = spark.range(3).selectExpr("id AS key", "1L AS total")
    for batch_id in range(1, 7):
        assert totals(lake).merge(batch_id, batch_df)
        assert not totals(lake).merge(batch_id, batch_df)
        assert dict(totals(lake).read().collect()) == dict.fromkeys(range(3), batch_id)
    assert [Path(folder).name for folder in totals(lake).superseded_folders()] == [
        f"label={i}" for i in range(1, 5)
    ]


def test_failed_merge_preserves_previous_version_and_can_be_retried(spark, lake):
    batch_df = spark.range(8).selectExpr("id AS key", "1L AS total")
    totals(lake).merge("first", batch_df)
    with pytest.raises(Exception, match="lost"):
        totals(lake).merge(
            "second",
            batch_df.withColumn(
                "total", expr("if(key = 7, raise_error('lost'), total)")
            ),
        )
    assert dict(totals(lake).read().collect()) == dict.fromkeys(range(8), 1)
    totals(lake).merge("second", batch_df)
    assert dict(totals(lake).read().collect()) == dict.fromkeys(range(8), 2)


def test_materialize_writes_to_shared_checkpoint_directory(spark):
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_cleanup_removes_only_directories_created_in_context(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_folders():
        scratch_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.exists()
    assert not scratch_file.exists()
    assert outer_df.count() == 3


def files_exist(df) -> bool:
    return all(Path(file.removeprefix("file://")).exists() for file in df.inputFiles())


def test_release_removes_only_materialized_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    materialized_df = materialize(spark.range(3))
    release(source_df, materialized_df)
    assert files_exist(source_df) and not files_exist(materialized_df)


def test_partition_filter_on_materialized_table_returns_matching_rows(spark):
    materialized_df = materialize(
        spark.range(6).withColumn("part", expr("nullif(id % 3, 0)")), "part"
    )
    assert sorted(materialized_df.where("part IS NULL OR part = 1").collect()) == [
        (0, None),
        (1, 1),
        (3, None),
        (4, 1),
    ]


def test_self_cleaning_operator_removes_intermediates_and_restores_config(spark):
    intermediates = []
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    @self_cleaning
    def double_ids(df):
        intermediates.append(materialize(df.repartition(2)))
        return intermediates[0].selectExpr("id * 2 AS id")

    assert sorted(double_ids(spark.range(2)).collect()) == [(0,), (2,)]
    assert not files_exist(intermediates[0]) and spark.conf.get(config_key) == "false"


def test_scratch_path_requires_checkpoint_directory_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(cluster_session, "step")
