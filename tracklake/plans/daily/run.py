"""Orchestration of the daily run, from logged API responses to search documents, with persisted task state."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tracklake.operators.concurrent import run_concurrently
from tracklake.operators.days import collect_run_dates
from tracklake.plans.daily.formatting import format_landed
from tracklake.plans.daily.search_export import export_documents, read_documents
from tracklake.plans.daily.usage import publish_artist_track_counts, publish_hot_tracks
from tracklake.plans.ingest.catalog_landing import land_catalog_days
from tracklake.plans.ingest.chart_landing import land_chart_days
from tracklake.plans.tables import (
    ARTIST_TRACK_COUNTS,
    FORMATTED_TABLES,
    HOT_TRACKS,
    RAW_TABLES,
    SEARCH_DOCUMENTS,
)
from tracklake.sources.feeds import CATALOG, CHART, FEEDS, Feed
from tracklake.sources.inputs import read_responses
from tracklake.sources.lake import Lake, TableSpec
from tracklake.sources.small_tables import create_local_df

log = logging.getLogger(__name__)

TaskFunction = Callable[[Sequence[date]], dict[date, int]]


class Task(NamedTuple):
    """A task's upstream dependencies and output tables."""

    inputs: tuple[str, ...]
    outputs: tuple[TableSpec, ...]


TASKS = {
    "land_chart": Task((), (RAW_TABLES[CHART],)),
    "land_catalog": Task((), (RAW_TABLES[CATALOG],)),
    "format_chart": Task(("land_chart",), (FORMATTED_TABLES[CHART],)),
    "format_catalog": Task(("land_catalog",), (FORMATTED_TABLES[CATALOG],)),
    "artist_track_counts": Task(("format_catalog",), (ARTIST_TRACK_COUNTS,)),
    "hot_tracks": Task(("format_chart", "format_catalog"), (HOT_TRACKS,)),
    "export_search_docs": Task(
        ("artist_track_counts", "hot_tracks"), tuple(SEARCH_DOCUMENTS.values())
    ),
}


class TaskFailed(RuntimeError):
    """Raised when a task fails its retry or cannot start because an upstream task is incomplete."""


class TaskResult(NamedTuple):
    """A task's row count for one day, and whether its output was reused from an earlier run."""

    run_date: date
    task: str
    row_count: int
    reused: bool


@dataclass(frozen=True)
class CompletionLog:
    """Stores one marker file per day and task, marked complete only after the task's output is fully written."""

    lake: Lake

    def finished_rows(self, day: date, task: str) -> int | None:
        """Return a completed task's row count, or ``None`` if its marker is missing, reset or truncated."""
        try:
            return self.lake.read_json(self._entry(day, task))["rows"]
        except (FileNotFoundError, json.JSONDecodeError):
            return None

    def record(self, day: date, task: str, rows: int | None) -> None:
        """Mark a task as complete with the given row count, or as pending if ``rows`` is ``None``."""
        self.lake.write_json(self._entry(day, task), {"rows": rows})

    def reopen(self, day: date, task: str) -> None:
        """Reset a task to pending, downstream tasks first, so a completed task never has a pending dependency."""
        if self.finished_rows(day, task) is None:
            return
        for downstream_task in TASKS:
            if task in TASKS[downstream_task].inputs:
                self.reopen(day, downstream_task)
        self.record(day, task, None)

    @staticmethod
    def _entry(day: date, task: str) -> str:
        return f"reports/daily_run/run_date={day}/{task}.json"


@dataclass(frozen=True)
class DailyRun:
    """A pipeline run over one or more independent days. Tasks exchange data only through the lake."""

    lake: Lake
    responses: dict[Feed, DataFrame]
    days: Sequence[date]
    mirror: Lake

    @classmethod
    def of_source(
        cls,
        lake: Lake,
        source: str,
        days: Sequence[date] | None = None,
        mirror_root: str | None = None,
    ) -> DailyRun:
        """Create a run for the given days, defaulting to all days in the source's response logs."""
        responses = {feed: read_responses(lake.spark, source, feed) for feed in FEEDS}
        return cls(
            lake,
            responses,
            days or collect_run_dates(*responses.values()),
            lake.mirror(mirror_root),
        )

    def start(self) -> list[TaskResult]:
        """Run every task, overwriting the output of earlier runs for these days."""
        for day, task in product(self.days, TASKS):
            CompletionLog(self.lake).reopen(day, task)
        return self.resume()

    def resume(self) -> list[TaskResult]:
        """Run the tasks that are not marked complete in the completion log."""
        results = []
        for stage in self._stages():
            tasks = [
                partial(self._finish, task, task_fn) for task, task_fn in stage.items()
            ]
            for task_results in run_concurrently(self.lake.spark, *tasks):
                results += task_results
        return results

    def redo(self, task: str) -> list[TaskResult]:
        """Run a single task, so an external scheduler can control ordering. Its upstream tasks must be complete."""
        completion_log = CompletionLog(self.lake)
        for day, upstream_task in product(self.days, TASKS[task].inputs):
            if completion_log.finished_rows(day, upstream_task) is None:
                raise TaskFailed(
                    f"{task} needs {upstream_task}, which is not finished for {day}"
                )
        for day in self.days:
            completion_log.reopen(day, task)
        return self._finish(
            task, next(stage[task] for stage in self._stages() if task in stage)
        )

    def _stages(self) -> list[dict[str, TaskFunction]]:
        """Return the stages in execution order. Tasks within a stage are independent of each other."""
        lake = self.lake
        return [
            {
                "land_chart": partial(land_chart_days, lake, self.responses[CHART]),
                "land_catalog": partial(
                    land_catalog_days, lake, self.responses[CATALOG]
                ),
            },
            {
                "format_chart": partial(format_landed, lake, CHART),
                "format_catalog": partial(format_landed, lake, CATALOG),
            },
            {
                "artist_track_counts": partial(
                    publish_artist_track_counts, lake, mirror=self.mirror
                ),
                "hot_tracks": partial(publish_hot_tracks, lake, mirror=self.mirror),
            },
            {"export_search_docs": partial(export_documents, lake)},
        ]

    def _finish(self, task: str, task_fn: TaskFunction) -> list[TaskResult]:
        completion_log = CompletionLog(self.lake)
        row_counts = {day: completion_log.finished_rows(day, task) for day in self.days}
        pending_days = [day for day, count in row_counts.items() if count is None]
        if pending_days:
            row_counts |= _run_with_retry(task, task_fn, pending_days)
        for day in pending_days:
            completion_log.record(day, task, row_counts[day])
            log.info("%s wrote %d rows for %s", task, row_counts[day], day)
        return [
            TaskResult(day, task, row_counts[day], reused=day not in pending_days)
            for day in self.days
        ]


def _run_with_retry(
    task: str, task_fn: TaskFunction, days: Sequence[date]
) -> dict[date, int]:
    try:
        return task_fn(days)
    except Exception as error:
        log.warning(
            "task %s failed with %s and is tried once more", task, type(error).__name__
        )
        log.debug("first failure of task %s", task, exc_info=True)
    try:
        return task_fn(days)
    except Exception as error:
        raise TaskFailed(f"{task} failed twice") from error


def run_day(
    spark: SparkSession,
    source: str,
    lake_root: str,
    run_date: date,
    mirror_root: str | None = None,
    resume: bool = False,
    task: str | None = None,
) -> DataFrame:
    """Run all tasks, only pending tasks or a single task for one day. Intended as a scheduler entry point.

    Returns one row per task, with its row count and whether its output was reused from an earlier
    run.
    """
    run = DailyRun.of_source(Lake.at(spark, lake_root), source, [run_date], mirror_root)
    if task:
        return results_to_dataframe(spark, run.redo(task))
    return results_to_dataframe(spark, run.resume() if resume else run.start())


def results_to_dataframe(
    spark: SparkSession, outcomes: Sequence[TaskResult]
) -> DataFrame:
    """Convert task results to a DataFrame."""
    return create_local_df(
        spark, outcomes, "run_date date, task string, row_count bigint, reused boolean"
    )


def daily_run(
    spark: SparkSession,
    source: str,
    lake_root: str | None = None,
    days: Sequence[date] | None = None,
    mirror_root: str | None = None,
) -> DataFrame:
    """Run the full pipeline (land, format, match and export) for the given days, defaulting to all.

    Each task reads its upstream tasks' stored output, is retried once on failure, and records its row count.
    Returns one row per exported document.
    """
    run = DailyRun.of_source(Lake.at(spark, lake_root), source, days, mirror_root)
    run.start()
    return read_documents(run.lake, run.days).drop("import_timestamp", "doc")
