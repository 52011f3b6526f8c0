"""Materialize intermediate results so they are computed once and survive executor loss."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tracklake.sources.scratch import TemporaryFolder, short_lived_folders

# Delete shuffle files when their action completes, and keep Arrow batches small to limit Python memory use.
_MATERIALIZE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_checkpoint_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
# Per-session stack of the settings saved by each active caller. The first entry holds the user's original values.
_saved_settings: dict[SparkSession, list[dict[str, str]]] = defaultdict(list)
_settings_lock = threading.Lock()


def materialize(rows: DataFrame, *partitioned_by: str) -> DataFrame:
    """Write ``rows`` to the shared checkpoint folder and read them back, truncating the lineage.

    Unlike an RDD checkpoint, a Parquet table supports column pruning and has accurate size statistics,
    so later joins are planned on actual sizes and estimates do not compound across iterations.
    Filters on the ``partitioned_by`` columns benefit from partition pruning.
    """
    return _store(rows, TemporaryFolder(rows.sparkSession), *partitioned_by)


def materialize_measured(
    rows: DataFrame, /, **measures: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and collect aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *[measure.alias(name) for name, measure in measures.items()]
        )
    )
    return materialized_df, observation.get


def release(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _checkpoint_folders.pop(df, None):
            folder.remove()


def self_cleaning(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to eagerly materialize its result and delete its shuffle files and intermediate tables.

    Peak disk usage for a chain of such operators is that of the largest step rather than the sum of all steps.
    """

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        folder = TemporaryFolder(rows.sparkSession)
        with short_lived_folders(), _apply_materialize_settings(rows.sparkSession):
            return _store(operator(rows, *args, **kwargs), folder)

    return wrapper


def _store(rows: DataFrame, folder: TemporaryFolder, *partitioned_by: str) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.parquet(path, partitionBy=list(partitioned_by) or None)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _checkpoint_folders[materialized_df] = folder
    return materialized_df


@contextmanager
def _apply_materialize_settings(spark: SparkSession) -> Iterator[None]:
    """Apply the materialization settings, restoring the originals when the last concurrent caller exits."""

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            spark.conf.set(key, value)

    with _settings_lock:
        _saved_settings[spark].append(
            {key: spark.conf.get(key) for key in _MATERIALIZE_SETTINGS}
        )
        apply_settings(_MATERIALIZE_SETTINGS)
    try:
        yield
    finally:
        with _settings_lock:
            apply_settings(_saved_settings[spark].pop())
