"""Explode JSON arrays into raw entries and parse each entry with consistent casting rules."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    from_json,
    make_valid_utf8,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
)
from pyspark.sql.types import StructType

from tracklake.functions.json_spans import find_entry_spans, minify_json
from tracklake.functions.json_values import (
    strict_cast,
    quote_inexact_numbers,
    to_variant_schema,
)
from tracklake.operators.workers import map_batches, ship_library
from tracklake.session import allow_duplicate_json_keys, limit_arrow_batch_size

NOT_AN_ARRAY = -1
_ENTRIES_PER_BATCH = 4096


def with_entry_count(rows: DataFrame, text: str) -> DataFrame:
    """Add ``entries``: the array length of ``text``, ``NOT_AN_ARRAY`` for other JSON, or null for invalid JSON."""
    ship_library(rows.sparkSession)
    limit_arrow_batch_size(rows.sparkSession)
    return rows.withColumn(
        "entries", arrow_udf(_count_entries, "bigint")(try_validate_utf8(text))
    )


def explode_json_entries(
    rows: DataFrame,
    text: str,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    lone_object: bool = False,
) -> DataFrame:
    """Explode the JSON array at path ``keys`` into one row per entry, with ``columns`` and a 1-based ``item_no``.

    ``record`` is the entry's original JSON, minified to one line. Documents without such an array produce no rows.
    """

    def iter_entries(texts: pa.Array) -> Iterator[tuple[int, int, str]]:
        for row_index, value in enumerate(texts):
            document = value.as_py()
            for item_no, (start, end) in enumerate(
                _try_entry_spans(document, keys, lone_object) or (), 1
            ):
                yield row_index, item_no, minify_json(document[start:end])

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            entries = iter_entries(batch["_text"])
            while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
                row_indices, item_numbers, records = zip(*chunk)
                passthrough = batch.select(list(columns)).take(pa.array(row_indices))
                yield dict(zip(columns, passthrough.columns)) | {
                    "item_no": item_numbers,
                    "record": records,
                }

    limit_arrow_batch_size(rows.sparkSession)
    output_schema = f"{rows.select(*columns).schema.toNullable().toDDL()}, item_no int, record string"
    return map_batches(
        rows.select(*columns, make_valid_utf8(text).alias("_text")),
        explode_batches,
        output_schema,
    )


def parse_record(rows: DataFrame, record_type: str) -> DataFrame:
    """Replace the JSON column ``line`` with the fields of its ``record`` member, parsed as ``record_type``.

    Unknown fields are ignored. Numbers in string fields keep their original text. A type mismatch nulls
    only the affected value. Spark's parser would drop a whole array for one mismatched element, so lines
    that it flags as corrupt are reparsed value by value. The two parsers differ only on fractional
    numbers and very large integers, so those are passed to both as strings.
    """
    allow_duplicate_json_keys(rows.sparkSession)
    schema = StructType.fromDDL(record_type)
    line = quote_inexact_numbers("line")
    parsed = from_json(
        line,
        f"record {record_type}, misfit string",
        {"columnNameOfCorruptRecord": "misfit"},
    )
    fallback = try_variant_get(
        try_parse_json("_direct.misfit"), "$.record", "variant"
    ).try_cast(to_variant_schema(schema))
    record = coalesce(strict_cast(col("_shaped"), schema), "_direct.record")
    parsed_df = (
        rows.withColumn("_direct", parsed)
        .withColumn("_shaped", fallback)
        .withColumn("_record", record)
    )
    return parsed_df.select(*rows.drop("line").columns, "_record.*")


def _count_entries(texts: pa.Array) -> pa.Array:
    def get_entry_count(text: str | None) -> int | None:
        try:
            spans = find_entry_spans(text or "")
        except ValueError:
            return None
        return NOT_AN_ARRAY if spans is None else len(spans)

    return pa.array([get_entry_count(text.as_py()) for text in texts], pa.int64())


def _try_entry_spans(
    text: str | None, keys: Sequence[str], lone_object: bool
) -> list | None:
    try:
        return find_entry_spans(text or "", keys, lone_object)
    except ValueError:
        return None
