"""Raw file archive: one file per payload, partitioned by feed and day.

Spark's writer only controls directory names, so it needs a directory per file, and the job blocks while these are
renamed and listed sequentially. To avoid that, tasks write the files directly to their date partition.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterator, Sequence
from datetime import date
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from tracklake.operators.workers import map_batches
from tracklake.session import limit_arrow_batch_size
from tracklake.sources import storage
from tracklake.sources.small_tables import create_empty_df
from tracklake.sources.task_files import TaskFileSystem

BYTES_PER_TASK = 64 << 20

# Captures the run date, the file name, and the suffix: an extension or the directory's single part file.
_ARCHIVE_PATH_PATTERN = r"/run_date=([^/]+)/file=([^/]+)(\.json|/part-[^/]+)$"


def write_archive(files: DataFrame, root: str) -> None:
    """Write each ``(feed, run_date, file, file_text)`` row as a file, overwriting any file with the same name.

    A newline is appended because Spark's readers skip empty files. The directory-per-file layout is used only if
    the file system is accessible to Spark alone, or if the archive already has that layout.
    """
    spark = files.sparkSession
    root = storage.qualify_path(spark, root)
    if not TaskFileSystem.reach(root) or _has_folder_per_file(spark, root):
        writer = files.write.partitionBy("feed", "run_date", "file").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").text(root)
        return
    filesystem, base_path = TaskFileSystem.of(spark).locate(root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        ensure_dir = cache(filesystem.create_dir)
        for batch in batches:
            for row in batch.to_pylist():
                partition_path = (
                    f"{base_path}/feed={row['feed']}/run_date={row['run_date']}"
                )
                ensure_dir(partition_path)
                # Readers ignore dot-prefixed files, so a partial write is never visible.
                temp_path = f"{partition_path}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as out:
                    out.write((row["file_text"] or b"") + b"\n")
                filesystem.move(temp_path, f"{partition_path}/file={row['file']}.json")
            yield {"files": [len(batch)]}

    limit_arrow_batch_size(spark)
    binary_files = files.withColumn("file_text", col("file_text").cast("binary"))
    map_batches(binary_files, write_files, "files bigint").write.format("noop").mode(
        "append"
    ).save()


def read_archive(
    spark: SparkSession, root: str, feed: str, days: Sequence[date]
) -> DataFrame:
    """Read a feed's files as ``run_date``, ``file`` and ``file_text``, scaling the task count to their total size."""
    base_path = f"{root}/feed={feed}"
    existing_partitions = set(storage.list_names(spark, base_path)) & {
        f"run_date={day}" for day in days
    }
    if not existing_partitions:
        return create_empty_df(spark, "file_text string, run_date date, file string")
    partition_paths = [
        f"{base_path}/{partition}" for partition in sorted(existing_partitions)
    ]
    # Spark's file open cost is several megabytes, so it would otherwise launch a task for every few small files.
    total_bytes = sum(storage.get_folder_size(spark, path) for path in partition_paths)
    num_tasks = max(
        math.ceil(total_bytes / BYTES_PER_TASK), spark.sparkContext.defaultParallelism
    )
    files = spark.read.load(
        partition_paths, "binaryFile", recursiveFileLookup=True
    ).coalesce(num_tasks)
    run_date, file_name = (
        regexp_extract("path", _ARCHIVE_PATH_PATTERN, group) for group in (1, 2)
    )
    text = col("content").cast("string")
    return files.select(
        text.alias("file_text"),
        run_date.cast("date").alias("run_date"),
        file_name.alias("file"),
    )


def _has_folder_per_file(spark: SparkSession, root: str) -> bool:
    """Check for the directory-per-file layout. An archive has a single layout, so only its first file is inspected."""
    if not storage.exists(spark, root):
        return False
    matches = (
        re.search(_ARCHIVE_PATH_PATTERN, path)
        for path, _, _ in storage.list_files(spark, root)
    )
    return next((match[3] != ".json" for match in matches if match), False)
