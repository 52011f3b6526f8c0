"""Recovery drill: show on real storage that a crashed daily run resumes without repeating or losing work."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit, zeroifnull

from tracklake.plans.daily.run import TASKS, DailyRun, results_to_dataframe
from tracklake.plans.tables import HOT_TRACKS
from tracklake.sources import storage
from tracklake.sources.lake import DatePartitionedTable, Lake, TableSpec


class SimulatedCrash(BaseException):
    """Simulates a killed process. Extends ``BaseException`` to bypass task retries."""


class _PartialWriteTable(DatePartitionedTable):
    """A table that writes a truncated Parquet file to each date partition and then crashes."""

    def replace_days(
        self, df: DataFrame, days: Iterable[date] = (), order: Sequence[Column] = ()
    ) -> dict[date, int]:
        for day in days:
            storage.write_text(
                self.spark,
                f"{self.path}/run_date={day}/part-00000-torn.parquet",
                "PAR1",
            )
        raise SimulatedCrash


class _CrashingLake(Lake):
    """A lake that injects a crash while the hot tracks table is being written."""

    def table(self, spec: TableSpec) -> DatePartitionedTable:
        return (
            _PartialWriteTable(self.spark, self.path(spec.folder), spec)
            if spec == HOT_TRACKS
            else super().table(spec)
        )


def count_stored_rows(lake: Lake, days: Sequence[date]) -> DataFrame:
    """Count each task's output rows per day by reading the stored files."""
    outputs = [
        lake.table(spec).read(days).select("run_date", lit(task).alias("task"))
        for task in TASKS
        for spec in TASKS[task].outputs
    ]
    return (
        reduce(DataFrame.union, outputs)
        .groupBy("run_date", "task")
        .agg(count("*").alias("row_count"))
    )


def daily_run_resume(
    spark: SparkSession, source: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Simulate a crash during the hot tracks write, then resume the daily run from persisted state only.

    The drill deliberately writes a truncated file, so it always runs in a new, isolated lake. Returns
    one row per day and task, with the stored row count and whether the task's output was reused.
    """
    lake = Lake.at(spark, None)
    crashing_run = DailyRun.of_source(_CrashingLake(spark, lake.root), source, days)
    try:
        crashing_run.start()
    except SimulatedCrash:
        pass

    results = results_to_dataframe(
        spark, DailyRun.of_source(lake, source, crashing_run.days).resume()
    ).drop("row_count")
    return results.join(
        count_stored_rows(lake, crashing_run.days), ["run_date", "task"], "left"
    ).select("run_date", "task", zeroifnull("row_count").alias("row_count"), "reused")
