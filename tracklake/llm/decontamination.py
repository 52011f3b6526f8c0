"""Benchmark decontamination: find documents that contain an exact or approximate match of a test item.

The benchmark is indexed in size-limited blocks, and the corpus is scanned once per block without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tracklake.llm.arrays import RaggedArray, concat_ranges
from tracklake.llm.corpus import KEY_TYPE, row_key, sanitize_text, wrap_rows
from tracklake.llm.qgram_filter import PassageIndex, normalize_texts
from tracklake.operators.joins import lookup_join
from tracklake.operators.lineage import materialize, materialize_measured, self_cleaning
from tracklake.operators.workers import map_batches
from tracklake.sources.small_tables import create_empty_df

# Limits the broadcast size: an index takes about 16 bytes per character, and at most 80 MB for its lookup table.
# Items are never split across blocks.
BLOCK_CHARACTERS = 4_000_000

_SCAN_CHUNK_SIZE = 1 << 20


@self_cleaning
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    q: int = 8,
    passage_length: int = 80,
    min_length: int = 20,
    block_characters: int = BLOCK_CHARACTERS,
    passage_words: int = 13,
) -> DataFrame:
    """Find benchmark passages in ``text``, returning the minimum ``edits`` per document ``key`` and ``item_id``.

    Case, punctuation and whitespace are ignored. A passage is a whole item, or any substring of one with at least
    ``passage_words`` words or ``passage_length`` characters; the latter also covers scripts without spaces. The edit
    distance may be up to ``error_rate`` of the passage length, and for short passages as high as still leaves one
    q-gram intact. Null items are skipped, as are items under ``min_length`` characters, which would match by chance.
    """
    if not 1 <= q <= min_length <= passage_length or not 0 <= error_rate < 1 / q:
        raise ValueError(
            "the filter needs q <= min_length <= passage_length and an error rate below 1 / q"
        )
    if passage_words < 1:
        raise ValueError("a passage needs at least one word")
    items_df = _normalize_benchmark_items(benchmark, min_length).withColumn(
        "content", xxhash64("letters")
    )
    items_df, metrics = materialize_measured(
        items_df, characters=F.sum(size("letters"))
    )
    block_count = math.ceil((metrics["characters"] or 1) / block_characters)
    deduped_df = items_df.select("content", "letters").distinct()
    texts_df = docs.select(row_key("text").alias("key"), sanitize_text())
    options = {
        "error_rate": error_rate,
        "q": q,
        "passage_length": passage_length,
        "passage_words": passage_words,
    }
    match_dfs = [
        _find_block_matches(
            texts_df,
            deduped_df.where(pmod("content", lit(block_count)) == block).toArrow(),
            **options,
        )
        for block in range(block_count)
    ]
    leaks_df = lookup_join(
        reduce(DataFrame.union, match_dfs),
        items_df.select("content", "item_id").distinct(),
        ["content"],
    )
    return leaks_df.groupBy("key", "item_id").agg(F.min("edits").alias("edits"))


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, and the ``n_items``, ``item_ids`` and ``edits`` of each row's matches.

    See :func:`find_leaks`. Null or empty text is never flagged, and an empty benchmark flags nothing. Duplicate rows
    get the same result, and duplicate items count once. ``edits`` is the minimum edit distance, or null if no match.
    """
    leaks_by_key = find_leaks(docs, benchmark, **options).groupBy("key")
    item_ids = sort_array(collect_list(struct("item_id")))["item_id"]
    summary_df = leaks_by_key.agg(
        item_ids.alias("item_ids"), F.min("edits").alias("edits")
    )
    return lookup_join(
        docs.select(row_key("text").alias("key")), summary_df, ["key"], "left"
    ).selectExpr(
        "key.doc_id",
        "edits IS NOT NULL AS contaminated",
        "coalesce(array_size(item_ids), 0) AS n_items",
        "coalesce(item_ids, array()) AS item_ids",
        "edits",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`find_leaks` matches to a benchmark item."""
    contaminated_keys_df = find_leaks(docs, benchmark, **options).select("key")
    return (
        wrap_rows(docs, row_key("text"))
        .join(contaminated_keys_df, "key", "left_anti")
        .select("row.*")
    )


def _normalize_benchmark_items(benchmark: DataFrame, min_length: int) -> DataFrame:
    def normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            items = normalize_texts(batch["text"])
            trimmed_lengths = items.lengths - (
                np.append(0, items.values)[items.bounds[1:]] == ord(" ")
            )
            indices = np.flatnonzero(trimmed_lengths >= min_length)
            lengths = trimmed_lengths[indices]
            chars = items.values[concat_ranges(items.bounds[indices], lengths)].view(
                np.int32
            )
            yield {
                "item_id": batch["item_id"].take(indices),
                "letters": RaggedArray.of_lengths(chars, lengths).to_lists(),
            }

    items_df = benchmark.select("item_id", sanitize_text())
    return map_batches(
        items_df,
        normalize,
        f"item_id {dict(items_df.dtypes)['item_id']}, letters array<int>",
        sized_by="text",
    )


def _find_block_matches(texts: DataFrame, block: pa.Table, **options) -> DataFrame:
    schema = f"key {KEY_TYPE}, content bigint, edits int"
    if not len(block):
        return create_empty_df(texts.sparkSession, schema)
    items = RaggedArray.of_lists(block["letters"].combine_chunks())
    passage_index = PassageIndex(
        RaggedArray(items.values.view(np.uint32), items.bounds), **options
    )
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        (passage_index, block["content"].to_numpy())
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        index, content_hashes = broadcast_index.value
        for batch in batches:
            for row_indices, item_indices, edits in index.matches(
                normalize_texts(batch["text"])
            ):
                yield {
                    "key": batch["key"].take(row_indices),
                    "content": content_hashes[item_indices],
                    "edits": edits,
                }

    matches_df = materialize(map_batches(texts, scan, schema, "text", _SCAN_CHUNK_SIZE))
    broadcast_index.destroy()
    return matches_df
