"""Corpus table reader and row-level helpers shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_TYPE = "struct<doc_id: bigint, digest: bigint>"


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def row_key(*content_columns: str) -> Column:
    """Build a non-null join key from ``doc_id`` and a hash of ``content_columns``.

    IDs may be null or duplicated, and generated row numbers are not stable across task retries. Rows share
    this key only if they match on every column the operator reads, in which case they also share its result.
    """
    doc_id = col("doc_id").cast("bigint")
    digest = xxhash64(
        doc_id, *content_columns, *[isnull(column) for column in content_columns]
    )
    return struct(doc_id.alias("doc_id"), digest.alias("digest"))


def is_held_out(fold_count: int, id_column: str = "doc_id") -> Column:
    """Check whether the CRC-32 of a document's ID assigns it to the holdout fold (fold 0). Null IDs return null."""
    return crc32(col(id_column).cast("string")) % fold_count == 0


def sanitize_text(column: str = "text") -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8 byte sequences."""
    return make_valid_utf8(coalesce(column, lit(""))).alias(column)


def wrap_rows(df: DataFrame, join_key: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct alongside ``key`` to avoid column name collisions in joins."""
    return df.select(join_key.alias("key"), struct("*").alias("row"))
