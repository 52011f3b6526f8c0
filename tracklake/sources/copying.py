"""Byte-for-byte copying of a table's date partitions on the executors."""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Iterator, Sequence
from datetime import date

import pyarrow as pa
from pyarrow import fs

from tracklake.operators.workers import map_batches
from tracklake.sources import storage
from tracklake.sources.lake import DatePartitionedTable
from tracklake.sources.small_tables import create_local_df
from tracklake.sources.task_files import TaskFileSystem

_BUFFER_BYTES = 8 << 20


def copy_date_partitions(
    source: DatePartitionedTable, target: DatePartitionedTable, days: Sequence[date]
) -> None:
    """Overwrite date partitions of ``target`` with the files of ``source``, preserving file names and thus row order.

    Falls back to copying rows if either file system is accessible only through Spark.
    """
    spark = source.spark
    source_uri, target_uri = (
        storage.qualify_path(spark, table.path) for table in (source, target)
    )
    if source_uri == target_uri:
        raise ValueError(f"{source_uri} cannot be its own second location")
    if not (TaskFileSystem.reach(source_uri) and TaskFileSystem.reach(target_uri)):
        target.replace_days(source.read(days), days)
        return
    (source_fs, source_path), (target_fs, target_path) = map(
        TaskFileSystem.of(spark).locate, (source_uri, target_uri)
    )

    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for partition, file_name in zip(
                batch["folder"].to_pylist(), batch["name"].to_pylist()
            ):
                # Readers ignore dot-prefixed files, so a partial copy is never visible.
                temp_path = f"{target_path}/{partition}/.{uuid.uuid4().hex}"
                with source_fs.open_input_file(
                    f"{source_path}/{partition}/{file_name}"
                ) as source_file:
                    with target_fs.open_output_stream(temp_path) as out:
                        shutil.copyfileobj(source_file, out, _BUFFER_BYTES)
                target_fs.move(temp_path, f"{target_path}/{partition}/{file_name}")
            yield {"files": [len(batch)]}

    target.clear_days(set(days) & set(target.days()))
    files_to_copy = []
    for partition in (f"run_date={day}" for day in days):
        target_fs.create_dir(f"{target_path}/{partition}")
        file_infos = source_fs.get_file_info(
            fs.FileSelector(f"{source_path}/{partition}")
        )
        files_to_copy += [
            (partition, file.base_name)
            for file in file_infos
            if file.base_name[0] not in "._"
        ]
    copy_counts = map_batches(
        create_local_df(spark, files_to_copy, "folder string, name string"),
        copy_files,
        "files bigint",
    )
    copy_counts.write.format("noop").mode("append").save()
