"""Utilities for running Python code inside Spark tasks."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracklake.sources import storage
from tracklake.sources.scratch import new_scratch_path

SLICE_SIZE = 1 << 21

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[dict]]

_shipped_to: set[str] = set()
_shipping_lock = threading.Lock()
# Python worker state: the stage id of its most recent task, and the values cached for that stage.
_stage: int | None = None
_stage_cache: dict[tuple, object] = {}


def map_batches(
    df: DataFrame,
    func: BatchFunction,
    schema_ddl: str,
    sized_by: str | None = None,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield dicts of arrays matching ``schema_ddl``.

    With ``sized_by``, batches are sliced to about ``slice_size`` bytes or list elements of that column, so
    that a task's memory usage depends on its largest row rather than on its partition size.
    """
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _enter_stage(TaskContext.get().stageId())
        for result in func(
            _slice_batches(batches, sized_by, slice_size) if sized_by else batches
        ):
            arrays = [
                _to_arrow_array(result[field.name], field.type)
                for field in arrow_schema
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def per_stage(build: Callable) -> Callable:
    """Cache a function's results across the tasks that a worker runs for one stage of :func:`map_batches`.

    Workers live as long as the application, so an unscoped cache would hold memory through all later stages.
    """

    @wraps(build)
    def wrapper(*args):
        if (build, args) not in _stage_cache:
            _stage_cache[build, args] = build(*args)
        return _stage_cache[build, args]

    return wrapper


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors, whether or not it is installed there."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _shipping_lock:
        if sc.applicationId in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        path = f"{new_scratch_path(spark, 'library')}.zip"
        storage.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(storage.qualify_path(spark, path))
        _shipped_to.add(sc.applicationId)


def _enter_stage(stage_id: int) -> None:
    global _stage
    if stage_id != _stage:
        _stage = stage_id
        _stage_cache.clear()
        pa.default_memory_pool().release_unused()


def _slice_batches(
    batches: Iterator[pa.RecordBatch], column: str, slice_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_nested(batch[column].type)
            else pc.binary_length
        )
        sizes = length_func(batch[column]).fill_null(0).to_numpy().astype(np.int64) + 1
        _, offsets, counts = np.unique(
            (sizes.cumsum() - sizes) // slice_size,
            return_index=True,
            return_counts=True,
        )
        yield from map(batch.slice, offsets, counts)


def _to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
