"""Readers for the source directory that holds the loader's output."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    substr,
    timestamp_millis,
    unix_millis,
    xxhash64,
)
from pyspark.sql.types import StructType

from tracklake.operators.documents import parse_record
from tracklake.operators.workers import map_batches
from tracklake.sources import storage
from tracklake.sources.feeds import DELIVERY_COLUMNS, FEEDS, Feed
from tracklake.sources.json_files import read_dated_json
from tracklake.sources.small_tables import create_local_df
from tracklake.sources.task_files import TaskFileSystem

UPLOAD_COLUMNS = (
    "upload_id bigint, file_path string, uploaded_at timestamp, file_text string"
)
LABEL_COLUMNS = "label_id bigint, chart_record_id bigint, catalog_record_id bigint, same_song boolean, labeled_at timestamp"


def get_record_schema(feed: Feed) -> StructType:
    """Return the source record schema: the loader's metadata columns followed by the feed's columns."""
    return StructType(
        [*StructType.fromDDL(DELIVERY_COLUMNS), *StructType.fromDDL(feed.record_type)]
    )


def read_delivery(
    spark: SparkSession, source: str, feed: Feed
) -> tuple[DataFrame, DataFrame | None]:
    """Return a feed's source records and, for JSON sources, any malformed input.

    Reads the first path that exists: ``<feed>_tracks.json``, ``<feed>_tracks.parquet``, then the feed's directory
    under ``raw`` or at the top level, so a lake can also be a source. JSON input has one directory per day.
    """
    base_path = f"{source}/{feed.name}_tracks"
    candidates = (
        f"{base_path}.json",
        f"{base_path}.parquet",
        f"{source}/raw/{feed.folder}",
        f"{source}/{feed.folder}",
    )
    input_path = next(
        (path for path in candidates if storage.exists(spark, path)), candidates[1]
    )
    if input_path == candidates[1]:
        return spark.read.schema(get_record_schema(feed)).parquet(input_path), None
    lines_df, malformed_df = read_dated_json(spark, input_path)
    source_type = feed.record_type.replace(
        "struct<", "struct<record_id: bigint, landed_at: string,", 1
    )
    records_df = parse_record(lines_df, source_type).withColumn(
        "landed_at", col("landed_at").try_cast("timestamp")
    )
    return records_df.select(*get_record_schema(feed).names), malformed_df


def read_records(spark: SparkSession, source: str, feed: Feed) -> DataFrame:
    """Return only the parsed records from :func:`read_delivery`."""
    return read_delivery(spark, source, feed)[0]


def read_all_feeds(spark: SparkSession, source: str) -> dict[Feed, DataFrame]:
    """Read the source records for every feed."""
    return {feed: read_records(spark, source, feed) for feed in FEEDS}


def read_responses(spark: SparkSession, source: str, feed: Feed) -> DataFrame:
    """Read a feed's API response log."""
    return spark.read.schema(feed.response_columns).parquet(
        f"{source}/{feed.name}_responses.parquet"
    )


def read_uploads(spark: SparkSession, source: str) -> DataFrame:
    """Read all raw file uploads with their full text from ``raw_files/``, falling back to ``raw_files.parquet``."""
    store_path = f"{source}/raw_files"
    if storage.is_folder(spark, store_path):
        return read_file_store(spark, store_path)
    return spark.read.schema(UPLOAD_COLUMNS).parquet(f"{store_path}.parquet")


def read_file_store(spark: SparkSession, root: str) -> DataFrame:
    """Read each file under a directory or bucket as one upload, with its path relative to ``root``.

    Spark's readers skip empty files and names that start with a dot or an underscore. These files are found by a
    separate listing and opened directly on the executors.
    """
    visible_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    )
    visible_paths = {unquote(urlsplit(uri).path) for uri in visible_df.inputFiles()}
    skipped_files = [
        (path, modified_ms)
        for path, size, modified_ms in storage.list_files(spark, root)
        if not size or re.sub(r"\A\w+:(//[^/]*)?", "", path) not in visible_paths
    ]
    task_fs = TaskFileSystem.of(spark)

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, path = task_fs.locate(file["path"])
            with fs.open_input_file(path) as stream:
                yield {
                    "path": [file["path"]],
                    "changed": [file["changed"]],
                    "content": [stream.read()],
                }

    schema = "path string, changed bigint"
    skipped_df = map_batches(
        create_local_df(spark, skipped_files, schema),
        read_contents,
        f"{schema}, content binary",
    )
    files_df = skipped_df.union(
        visible_df.where("length > 0").select(
            "path", unix_millis("modificationTime"), "content"
        )
    )
    prefix = storage.qualify_path(spark, root).rstrip("/") + "/"
    return files_df.select(
        xxhash64("path", "changed").alias("upload_id"),
        substr("path", lit(len(prefix) + 1)).alias("file_path"),
        timestamp_millis("changed").alias("uploaded_at"),
        col("content").cast("string").alias("file_text"),
    )


def read_labels(spark: SparkSession, source: str) -> DataFrame:
    """Read the manual labels that mark whether a chart record and a catalog record are the same song."""
    return spark.read.schema(LABEL_COLUMNS).parquet(f"{source}/match_labels.parquet")
