"""Quality filter that keeps documents whose perplexity is comparable to trusted text in the same language.

An n-gram model is trained on a subset of the trusted documents. The rest form a held-out calibration set whose
perplexity quantiles determine the threshold. Since the threshold depends only on trusted text, a clean corpus loses
almost nothing. Only upper quantiles are used, because duplicates of training texts have misleadingly low perplexity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    exp,
    lit,
    log,
    median,
    percentile,
    struct,
    xxhash64,
)

from tracklake.llm.corpus import WORD_PATTERN, row_key, wrap_rows
from tracklake.llm.kneser_ney import train_kneser_ney
from tracklake.operators.joins import lookup_join
from tracklake.operators.lineage import materialize, materialize_measured, self_cleaning
from tracklake.operators.ranking import top_k

TRAINING_DOCUMENTS = 1000
# In log perplexity, the threshold is the upper quantile plus MARGIN times the gap between the two quantiles.
QUANTILES, MARGIN = (0.5, 0.9), 2.5
# Repeating a common word would score better than prose, so loops of up to this many tokens count as unknown.
MAX_LOOP = 6
MIN_CALIBRATION_DOCUMENTS = 10
# Token count at which sampling noise equals the variance due to content. Shorter texts get a higher threshold.
NOISY_LENGTH = 200
# Maximum number of training keys to broadcast, at about 50 bytes each. Larger sets use a shuffle join.
_ROUNDING_DECIMALS = 1_000_000
_DECIMALS = 3


def get_trusted_ids(labels_df: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of documents with at least one good label and no bad or toxic labels."""
    doc_labels_df = labels_df.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    return doc_labels_df.where(
        "doc_id IS NOT NULL AND quality = 1 AND toxic IS DISTINCT FROM 1"
    ).select("doc_id")


@self_cleaning
def classify_quality(
    docs: DataFrame,
    trusted: DataFrame,
    order: int = 3,
    training_documents: int = TRAINING_DOCUMENTS,
    margin: float = MARGIN,
) -> DataFrame:
    """Score each row's full ``text`` against rows with the same ``lang`` whose ``doc_id`` is in ``trusted``.

    Trusted texts are deduplicated per language, regardless of id. The model is trained on half of the trusted
    texts, up to ``training_documents`` per language, sampled by text hash. Returns ``doc_id``, ``lang``,
    ``n_tokens``, ``perplexity``, the threshold ``max_perplexity``, ``keep`` and the row's ``key``.
    The threshold is inclusive.

    Null or blank texts are rejected. Trusted rows whose text was used for training are kept. A null language, or one
    with few trusted texts, falls back to the threshold pooled over all languages. A language with none has a null
    threshold and is kept, as is everything when too few texts are trusted. Duplicate rows get the same result.
    """
    texts_df = docs.select(
        row_key("lang", "text").alias("key"), struct("lang").alias("language"), "text"
    )
    trusted_ids_df = trusted.select(col("doc_id").cast("bigint").alias("doc_id"))
    has_words = col("text").rlike(WORD_PATTERN)
    hashes_df = texts_df.where(has_words).select(
        "key.doc_id", "key", "language", xxhash64("text").alias("content")
    )
    trusted_hashes_df = materialize(
        hashes_df.join(trusted_ids_df, "doc_id", "left_semi")
    )
    unique_trusted_df = materialize(
        trusted_hashes_df.groupBy("language", "content").agg(F.min("key").alias("key"))
    )
    candidates_df = unique_trusted_df.where("content % 2 = 0")
    sample_df = top_k(
        candidates_df, ["language"], ["content"], training_documents, "turn"
    ).select("key", "content")
    sample_df, metrics = materialize_measured(sample_df, rows=count("*"))
    if metrics["rows"] <= _ROUNDING_DECIMALS:
        sample_df = broadcast(sample_df)
    training_df = texts_df.join(sample_df.select("key"), "key")
    model = train_kneser_ney(training_df.select("text").distinct(), order)

    training_keys_df = (
        trusted_hashes_df.join(sample_df.select("content"), "content", "left_semi")
        .select("key")
        .distinct()
    )
    scored_df = materialize(
        model.log_probabilities(texts_df, MAX_LOOP)
        .withColumn("surprise", -col("log_probability") / col("n_tokens"))
        .join(training_keys_df.withColumn("trained", lit(True)), "key", "left")
    )
    calibration_df = (
        scored_df.where("trained IS NULL")
        .join(unique_trusted_df.select("key"), "key", "left_semi")
        .distinct()
    )
    length_factor = f"sqrt(greatest((1 + {NOISY_LENGTH} / n_tokens) / (1 + {NOISY_LENGTH} / usual_length), 1))"
    tolerance = f"(quantiles[1] - quantiles[0]) * {1 + margin} * {length_factor}"
    return lookup_join(
        scored_df,
        _compute_language_quantiles(calibration_df, unique_trusted_df),
        ["language"],
        "left",
    ).selectExpr(
        "key.doc_id",
        "language.lang",
        "n_tokens",
        "exp(surprise) AS perplexity",
        f"exp(quantiles[0] + {tolerance} + 1e-{_DECIMALS}) AS max_perplexity",
        "n_tokens > 1 AND coalesce(trained, perplexity <= max_perplexity, true) AS keep",
        "key",
    )


def drop_low_quality(docs: DataFrame, trusted: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs`` that :func:`classify_quality` keeps."""
    rejected_df = (
        classify_quality(docs, trusted, **options)
        .where("NOT keep")
        .select("key")
        .distinct()
    )
    return lookup_join(
        wrap_rows(docs, row_key("lang", "text")), rejected_df, ["key"], "left_anti"
    ).select("row.*")


def _compute_language_quantiles(
    calibration_df: DataFrame, unique_trusted_df: DataFrame
) -> DataFrame:
    """Return the log perplexity quantiles and median length for each language that can be calibrated.

    Exact percentiles are computed on rounded values, so each task emits a small histogram for any row count.
    """
    aggregations = [
        percentile(F.round("surprise", _DECIMALS), list(QUANTILES)).alias("quantiles"),
        exp(median(F.round(log("n_tokens"), 2))).alias("usual_length"),
        count("*").alias("documents"),
    ]
    has_enough_docs = col("documents") >= MIN_CALIBRATION_DOCUMENTS
    language_stats_df = (
        calibration_df.groupBy("language").agg(*aggregations).where(has_enough_docs)
    )
    pooled_stats = calibration_df.agg(*aggregations).where(has_enough_docs).first()
    if pooled_stats is None:
        return language_stats_df
    null_language_df = unique_trusted_df.sparkSession.range(1).selectExpr(
        "struct(string(NULL) AS lang) AS language"
    )
    fallback_df = (
        unique_trusted_df.select("language")
        .union(null_language_df)
        .distinct()
        .join(language_stats_df, "language", "left_anti")
    )
    return language_stats_df.union(
        fallback_df.select("language", *[lit(value) for value in pooled_stats])
    )
