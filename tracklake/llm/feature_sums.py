"""Per-document sums over a table of word or n-gram weights that is too large for a single machine.

Features follow a power law, so a plain join would shuffle one row per token and send a tenth of them to
a single task. To avoid this skew, the most frequent features, up to a fixed limit, are broadcast and looked
up map-side, which removes every hot key from the join. A Bloom filter then drops most of the features that
are not in the table, and the rest are shuffle-joined with the remaining weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from tracklake.llm.arrays import RaggedArray
from tracklake.llm.bloom import BloomFilter
from tracklake.operators.lineage import materialize
from tracklake.operators.workers import map_batches

# Limits the broadcast size, at 16 bytes per feature.
MAX_LOCAL_FEATURES = 2_000_000

_LOOKUP_CHUNK_SIZE = 1 << 19


def sum_weights(
    docs: DataFrame,
    extract_features: Callable[[pa.Array], tuple[RaggedArray, np.ndarray]],
    weights: DataFrame,
    max_local: int = MAX_LOCAL_FEATURES,
) -> DataFrame:
    """Sum the feature weights of each document.

    Returns ``docs`` without ``text``, plus ``n_tokens``, ``n_found`` (the number of features found in
    ``weights``) and their total ``weight``.

    ``docs`` must have a ``key`` that identifies its text. ``extract_features`` returns the feature hashes and
    token count of each text. ``weights`` must be materialized, with one row per ``feature`` holding its ``weight``
    and ``tier``: one of a few integers, higher for more frequent features. The lowest tier is always joined.
    """
    tier_sizes = dict(weights.groupBy("tier").count().collect())
    local_tiers = _select_top_tiers(tier_sizes, max_local)
    local_table = (
        weights.where(col("tier").isin(local_tiers))
        .select("feature", "weight")
        .toArrow()
    )
    sharded_weights = weights.where(~col("tier").isin(local_tiers)).select(
        "feature", "weight"
    )
    sharded_bloom = BloomFilter.of(
        sharded_weights, "feature", sum(tier_sizes.values()) - len(local_table)
    )
    broadcast_lookups = docs.sparkSession.sparkContext.broadcast(
        (
            local_table["feature"].to_numpy(),
            np.append(local_table["weight"].to_numpy(), 0.0),
            sharded_bloom,
        )
    )
    passthrough_columns = [
        (name, dtype) for name, dtype in docs.dtypes if name != "text"
    ]

    def sum_local_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        local_features, local_weights, bloom = broadcast_lookups.value
        index = pd.Index(local_features)
        for batch in batches:
            features, n_tokens = extract_features(batch["text"])
            features = RaggedArray(features.values.view(np.int64), features.bounds)
            local_indices = index.get_indexer(features.values)
            unmatched = features.where(local_indices < 0)
            yield {name: batch[name] for name, _ in passthrough_columns} | {
                "n_tokens": n_tokens,
                "n_local": features.lengths - unmatched.lengths,
                "local_weight": features.sums(local_weights[local_indices]),
                "pending": unmatched.where(bloom.may_hold(unmatched.values)).to_lists(),
            }

    schema = ", ".join(f"{name} {dtype}" for name, dtype in passthrough_columns)
    schema += (
        ", n_tokens bigint, n_local bigint, local_weight double, pending array<bigint>"
    )
    partial_sums = materialize(
        map_batches(docs, sum_local_weights, schema, "text", _LOOKUP_CHUNK_SIZE)
    )
    broadcast_lookups.destroy()

    joined = partial_sums.select("key", explode("pending").alias("feature")).join(
        sharded_weights, "feature"
    )
    # Duplicate rows share a key and each contributes its features, so divide the sums by the number of copies.
    contributions = joined.selectExpr("key", "weight").union(
        partial_sums.selectExpr("key", "double(NULL)")
    )
    copy_count_sql = "count_if(weight IS NULL)"
    joined_sums = contributions.groupBy("key").agg(
        expr(f"count(weight) div {copy_count_sql}").alias("n_joined"),
        expr(f"coalesce(sum(weight), 0) / {copy_count_sql}").alias("joined_weight"),
    )
    return partial_sums.join(joined_sums, "key").selectExpr(
        *dict(passthrough_columns),
        "n_tokens",
        "n_local + n_joined AS n_found",
        "local_weight + joined_weight AS weight",
    )


def _select_top_tiers(sizes: dict[int, int], limit: int) -> list[int]:
    tiers = sorted(sizes, reverse=True)[:-1]
    return [
        tier
        for tier, total in zip(tiers, np.cumsum([sizes[tier] for tier in tiers]))
        if total <= limit
    ]
