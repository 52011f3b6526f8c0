"""A smoothed word-unigram model, used as the baseline for other models' scores."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, log10, log2

from tracklake.llm.arrays import RaggedArray
from tracklake.llm.feature_sums import MAX_LOCAL_FEATURES, sum_weights
from tracklake.llm.words import END, add_boundary_markers, word_hashes
from tracklake.operators.lineage import materialize_measured, self_cleaning
from tracklake.operators.workers import map_batches

_TOKENS_PER_FLUSH = 1 << 22


@self_cleaning
def unigram_scores(
    docs: DataFrame,
    training: DataFrame,
    smoothing: float = 0.1,
    max_local: int = MAX_LOCAL_FEATURES,
) -> DataFrame:
    """Score each ``(key, text)`` with a unigram model fitted on all ``training`` texts.

    Tokens are the ASCII-lowercased words plus one end marker. A token seen ``c`` times in ``N`` training tokens
    with vocabulary size ``V`` has probability ``(c + smoothing) / (N + smoothing * (V + 1))``.
    Returns ``key``, ``n_tokens``, ``n_known`` (tokens with ``c > 0``), ``train_tokens`` (``N``) and
    ``base_score``, the log10 probability of the text. The score is 0 if ``training`` is empty.
    """
    partial_counts = map_batches(
        training.select("text"),
        _count_tokens,
        "feature bigint, seen bigint",
        sized_by="text",
    )
    counts, totals = materialize_measured(
        partial_counts.groupBy("feature").agg(F.sum("seen").alias("seen")),
        tokens=F.sum("seen"),
        distinct=count("seen"),
    )
    train_tokens = totals["tokens"] or 0
    oov_log_prob = math.log10(
        smoothing / (train_tokens + smoothing * (totals["distinct"] + 1))
    )
    weights = counts.select(
        "feature",
        log10(1 + col("seen") / smoothing).alias("weight"),
        floor(log2("seen")).alias("tier"),
    )
    return sum_weights(
        docs.select("key", "text"), _tokenize_with_lengths, weights, max_local
    ).select(
        "key",
        "n_tokens",
        col("n_found").alias("n_known"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        (col("weight") + col("n_tokens") * oov_log_prob).alias("base_score"),
    )


def _tokenize_with_lengths(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    tokens = add_boundary_markers(word_hashes(texts), [], [END])
    return tokens, tokens.lengths


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    def flush_counts() -> dict:
        counts = pc.value_counts(pa.chunked_array(buffer, pa.int64()))
        buffer.clear()
        return {"feature": counts.field("values"), "seen": counts.field("counts")}

    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer.append(_tokenize_with_lengths(batch["text"])[0].values.view(np.int64))
        if sum(map(len, buffer)) >= _TOKENS_PER_FLUSH:
            yield flush_counts()
    yield flush_counts()
