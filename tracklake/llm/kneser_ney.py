"""An interpolated modified Kneser-Ney n-gram model, trained and applied by joining count tables.

Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling", 1998. Tokens are
case-sensitive words and runs of punctuation.

The model is stored as one weight per n-gram: the log probability gain of its last token over the backoff
estimate, plus its log backoff weight as the context of the next token. The log probability of a text is then
``n_tokens * log_unknown`` plus the weights of all its n-grams found in the model. Because this is a plain sum, it
can be aggregated across any number of shards, and unseen n-grams need no row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, log, log2, when

from tracklake.llm.arrays import RaggedArray, concat_ranges
from tracklake.llm.feature_sums import MAX_LOCAL_FEATURES, sum_weights
from tracklake.llm.words import (
    BEGIN,
    END,
    ngram_hash,
    ngram_hashes,
    token_hashes,
    add_boundary_markers,
)
from tracklake.operators.joins import lookup_join
from tracklake.operators.lineage import materialize, materialize_measured, release
from tracklake.operators.workers import map_batches

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Arbitrary sentinel hash for an out-of-vocabulary token.
_UNKNOWN_TOKEN = 0x452821E638D01377


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. ``weights`` has one row per n-gram, in the schema that :func:`sum_weights` expects."""

    order: int
    log_unknown: float
    weights: DataFrame

    def log_probabilities(
        self, docs: DataFrame, max_loop: int = 0, max_local: int = MAX_LOCAL_FEATURES
    ) -> DataFrame:
        """Score ``(key, text, ...)`` rows with ``n_tokens`` (end marker included) and ``log_probability`` (base e).

        A token is scored as unknown if its full-order n-gram also ended up to ``max_loop`` tokens earlier.
        """
        sums = sum_weights(
            docs,
            partial(_extract_all_ngrams, order=self.order, max_loop=max_loop),
            self.weights,
            max_local,
        )
        log_probability = col("weight") + col("n_tokens") * self.log_unknown
        return sums.withColumn("log_probability", log_probability).drop(
            "weight", "n_found"
        )


def train_kneser_ney(texts: DataFrame, order: int = 3) -> KneserNeyModel:
    """Train a model on the ``text`` column. With empty input, the model assigns every text probability 1."""
    token_cols = [f"token{position}" for position in range(order)]
    counts, discounts = {}, {}
    occurrences = _extract_ngram_occurrences(texts, token_cols)
    for n in range(order, 0, -1):
        # Lower orders use continuation counts: the number of distinct tokens preceding the n-gram.
        metrics = {
            f"n{count}": count_if(col("count") == count) for count in range(1, 5)
        }
        counts[n], counts_of_counts = materialize_measured(
            occurrences.groupBy(*token_cols[-n:]).count(), **metrics
        )
        discounts[n] = _discount(
            estimate_discounts(*[counts_of_counts[name] or 0 for name in metrics])
        )
        occurrences = counts[n]

    total, total_discount, vocab_size = (
        counts[1].select(F.sum("count"), F.sum(discounts[1]), F.count("*")).first()
    )
    unknown_prob = total_discount / total / (vocab_size + 1) if total else 1.0
    discounted_prob = (col("count") - discounts[1]) / (total or 1)
    levels = {
        1: counts[1].withColumns(
            {
                "probability": discounted_prob + unknown_prob,
                "backed_off": lit(unknown_prob),
            }
        )
    }
    contexts = {}
    for n in range(2, order + 1):
        context_cols = token_cols[-n:-1]
        suffix_cols = token_cols[-n + 1 :]
        backoff = (F.sum(discounts[n]) / F.sum("count")).alias("backoff")
        contexts[n] = materialize(
            counts[n].groupBy(*context_cols).agg(F.sum("count").alias("total"), backoff)
        )
        lower_order = levels[n - 1].select(
            *suffix_cols, col("probability").alias("shorter")
        )
        levels[n] = materialize(
            lookup_join(
                lookup_join(counts[n], contexts[n], context_cols),
                lower_order,
                suffix_cols,
            )
            .withColumn("backed_off", col("backoff") * col("shorter"))
            .withColumn(
                "probability",
                (col("count") - discounts[n]) / col("total") + col("backed_off"),
            )
            .select(*token_cols[-n:], "count", "probability", "backed_off")
        )

    def select_weights(
        ngrams: DataFrame, ngram_cols: list[str], weight: Column, count: Column
    ) -> DataFrame:
        # Among n-grams with similar counts, shorter ones are more likely to recur.
        tier = floor(log2(count)) * order - len(ngram_cols)
        return ngrams.select(
            ngram_hash(ngram_cols).alias("feature"),
            weight.alias("weight"),
            tier.alias("tier"),
        )

    gain = log(col("probability") / col("backed_off"))
    parts = [
        select_weights(df, token_cols[-n:], gain, col("count"))
        for n, df in levels.items()
    ]
    parts += [
        select_weights(df, token_cols[-n:-1], log("backoff"), lit(1))
        for n, df in contexts.items()
    ]
    by_ngram = reduce(DataFrame.union, parts).groupBy("feature")
    weights = materialize(
        by_ngram.agg(F.sum("weight").alias("weight"), F.max("tier").alias("tier"))
    )
    release(*counts.values(), *contexts.values(), *levels.values())
    return KneserNeyModel(order, math.log(unknown_prob), weights)


def estimate_discounts(*counts_of_counts: int) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the numbers of n-grams seen one to four times."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = tuple(
        c - (c + 1) * scale * counts_of_counts[c] / counts_of_counts[c - 1]
        for c in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _discount(discounts: tuple[float, ...]) -> Column:
    d1, d2, d3_plus = discounts
    return when(col("count") == 1, d1).when(col("count") == 2, d2).otherwise(d3_plus)


def _pad_tokens(texts: pa.Array, order: int) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's tokens padded with ``order`` BEGIN markers and one END, and the number to predict."""
    tokens = token_hashes(texts)
    return add_boundary_markers(tokens, [BEGIN] * order, [END]), tokens.lengths + 1


def _extract_ngram_occurrences(texts: DataFrame, columns: list[str]) -> DataFrame:
    def extract_ngrams(batches):
        for batch in batches:
            padded, n_tokens = _pad_tokens(batch["text"], len(columns))
            ends = concat_ranges(padded.bounds[1:] - n_tokens, n_tokens)
            yield {
                name: padded.values[ends - offset].view(np.int64)
                for offset, name in enumerate(reversed(columns))
            }

    return map_batches(
        texts.select("text"),
        extract_ngrams,
        ", ".join(f"{name} bigint" for name in columns),
        "text",
    )


def _extract_all_ngrams(
    texts: pa.Array, order: int, max_loop: int
) -> tuple[RaggedArray, np.ndarray]:
    """Extract the n-grams of every order that end at a token or at the last BEGIN marker (the initial context)."""
    padded, n_tokens = _pad_tokens(texts, order)
    full_ngrams = ngram_hashes(padded.values, order)
    is_repeat = np.zeros(len(padded.values), bool)
    positions = (padded.places - order).astype(np.int32)
    for period in range(1, max_loop + 1):
        is_repeat[period:] |= (full_ngrams[period:] == full_ngrams[:-period]) & (
            positions[period:] >= period
        )
    padded.values[is_repeat] = _UNKNOWN_TOKEN
    ends = concat_ranges(padded.bounds[1:] - n_tokens - 1, n_tokens + 1)
    ngrams = np.stack(
        [ngram_hashes(padded.values, n)[ends] for n in range(1, order + 1)], axis=1
    )
    return RaggedArray.of_lengths(ngrams.ravel(), (n_tokens + 1) * order), n_tokens
