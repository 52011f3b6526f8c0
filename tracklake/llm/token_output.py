"""Read and write tokenized documents as shards of binary records, ordered by document id.

Each task attempt writes its shard under a unique name and records it in a Parquet manifest that Spark
commits. Readers rely only on the manifest, so files from failed or duplicate attempts are ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from tracklake.llm.arrays import RaggedArray
from tracklake.llm.corpus import sanitize_text
from tracklake.llm.record_files import Record, ShardReader, ShardWriter
from tracklake.llm.subwords import (
    BYTE_BPE,
    text_encoder,
    resolve_vocabulary_path,
    vocabulary_size,
)
from tracklake.operators.workers import map_batches
from tracklake.sources import storage
from tracklake.sources.task_files import TaskFileSystem

MANIFEST_COLUMNS = "shard int, name string, n_records bigint, n_tokens bigint"

_ENCODING_CHUNK_SIZE = 1 << 22
_TOKENS_PER_BATCH = 1 << 20


def write_token_records(
    docs: DataFrame,
    folder: str,
    tokenizer: str = BYTE_BPE,
    eos_id: int = 0,
    shards: int | None = None,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, write one record per row to a new folder and return the manifest.

    Shards are range-partitioned by ``doc_id``, with null ids last. By default Spark's shuffle determines the
    shard count. Rows with duplicate ids are all written, ordered by text hash. A null or empty text produces
    a record with only the EOS token, and long texts are never split. Empty input produces an empty manifest.
    The write fails if the folder already has a manifest. Executors write through Arrow file systems.
    """
    spark = docs.sparkSession
    vocab_path = resolve_vocabulary_path(tokenizer)
    token_dtype = np.dtype(
        "<u2" if max(vocabulary_size(vocab_path) - 1, eos_id) < 1 << 16 else "<u4"
    )
    storage.make_folder(spark, folder)
    root = storage.qualify_path(spark, folder)
    task_fs = TaskFileSystem.of(spark)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        if (first_batch := next(batches, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        encode = text_encoder(vocab_path)
        name = f"shard-{shard_id:06d}-{uuid.uuid4().hex[:12]}"
        n_records = 0
        n_tokens = 0
        with ShardWriter(f"{root}/{name}", task_fs) as writer:
            for batch in chain([first_batch], batches):
                encoded = encode(batch["text"])
                ids_with_eos = np.insert(
                    encoded.values.astype(token_dtype), encoded.bounds[1:], eos_id
                )
                ids = RaggedArray.of_lengths(ids_with_eos, encoded.lengths + 1)
                for row_index, doc_id in enumerate(batch["doc_id"].to_pylist()):
                    writer.append(Record(doc_id, ids[row_index]))
                n_records, n_tokens = n_records + len(ids), n_tokens + len(ids_with_eos)
        yield {
            "shard": [shard_id],
            "name": [name],
            "n_records": [n_records],
            "n_tokens": [n_tokens],
        }

    rows = docs.select(col("doc_id").cast("bigint").alias("doc_id"), sanitize_text())
    # The last two sort keys spread a skewed doc_id across several ranges, even if its rows are identical.
    rows = rows.withColumns(
        {"digest": xxhash64("text"), "origin": spark_partition_id()}
    )
    sort_keys = [asc_nulls_last("doc_id"), "digest", "origin"]
    sharded = (
        rows.repartitionByRange(shards, *sort_keys)
        if shards
        else rows.repartitionByRange(*sort_keys)
    )
    manifest = map_batches(
        sharded.sortWithinPartitions(*sort_keys),
        write_shard,
        MANIFEST_COLUMNS,
        "text",
        _ENCODING_CHUNK_SIZE,
    )
    manifest.write.parquet(f"{root}/manifest")
    return read_manifest(spark, root)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard, with a ``start`` offset equal to the token count of all preceding shards."""
    shards = spark.read.schema(MANIFEST_COLUMNS).parquet(f"{folder}/manifest")
    return shards.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    )


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read and verify all records, returning ``doc_id``, ``shard``, ``record`` (index), ``start`` and ``n_tokens``.

    ``ids`` holds the tokens as little-endian unsigned 32-bit integers. A corrupt file fails the job.
    """
    root = storage.qualify_path(spark, folder)
    task_fs = TaskFileSystem.of(spark)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            token_offset, record_offset = entry["start"], 0
            with ShardReader(f"{root}/{entry['name']}", task_fs) as reader:
                for records in _batch_records(iter(reader)):
                    lengths = np.array([len(record.ids) for record in records])
                    ids = RaggedArray.of_lengths(
                        np.concatenate([record.ids for record in records], dtype="<u4"),
                        lengths,
                    )
                    yield {
                        "doc_id": [record.doc_id for record in records],
                        "shard": np.full(len(ids), entry["shard"]),
                        "record": record_offset + np.arange(len(ids)),
                        "start": token_offset + ids.bounds[:-1],
                        "n_tokens": lengths,
                        "ids": ids.to_binaries(),
                    }
                    token_offset, record_offset = token_offset + len(
                        ids.values
                    ), record_offset + len(ids)

    manifest = read_manifest(spark, root)
    schema = "doc_id bigint, shard int, record bigint, start bigint, n_tokens bigint, ids binary"
    return map_batches(
        manifest.repartition(max(manifest.count(), 1)), read_shards, schema
    )


def _batch_records(records: Iterator[Record]) -> Iterator[list[Record]]:
    batch, n_tokens = [], 0
    for record in records:
        batch.append(record)
        n_tokens += len(record.ids)
        if n_tokens >= _TOKENS_PER_BATCH:
            yield batch
            batch, n_tokens = [], 0
    if batch:
        yield batch
