"""Language-model scoring with a self-attention model trained on the corpus itself.

Training runs one epoch over all windows of the training texts, split into a few stages. In each stage, every task
starts from the shared weights and takes gradient steps on its partition, and Spark averages the resulting weights
(McDonald, Hall and Mann, "Distributed Training Strategies for the Structured Perceptron", 2010).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, when

from tracklake.llm.arrays import (
    SPARSE_COLUMNS,
    RaggedArray,
    to_sparse,
    sum_sparse_vectors,
)
from tracklake.llm.attention import Adam, Architecture, AttentionModel, Windows
from tracklake.llm.corpus import KEY_TYPE, row_key, sanitize_text
from tracklake.llm.subwords import (
    MULTILINGUAL_RANKS,
    read_pieces,
    resolve_vocabulary_path,
    word_encoder,
)
from tracklake.llm.word_unigram import unigram_scores
from tracklake.llm.words import mix64, add_boundary_markers
from tracklake.operators.lineage import materialize, self_cleaning
from tracklake.operators.workers import map_batches

LEARNING_RATES = (0.03, 0.02, 0.01, 0.004)
WINDOWS_PER_STEP = 512

_ID_TYPE = np.dtype("<u2")
_CONTEXT_BUCKETS = 64
_CLUSTERING_PASSES = 20
_ENCODING_CHUNK_SIZE = 1 << 22


@self_cleaning
def score_documents(
    docs: DataFrame,
    trains: Column,
    vocabulary: str = MULTILINGUAL_RANKS,
    sizes: Architecture = Architecture(),
    learning_rates: Sequence[float] = LEARNING_RATES,
    seed: int = 0,
) -> DataFrame:
    """Train on the rows where ``trains`` is true, and score the full ``text`` of every row.

    Returns ``doc_id``, ``score`` (the log10 probability of the text's subwords and end token), ``n_subwords``
    (including the end token), ``perplexity`` per subword, and the columns of :func:`unigram_scores`.

    ASCII case and whitespace type are ignored. A null or empty text is scored as just the end token, and long
    texts are split into as many windows as needed. Duplicate rows are kept in both training and output.
    Without training rows the model is close to uniform. The weights depend slightly on how the texts are
    partitioned; identical texts always get identical scores.
    """
    path = resolve_vocabulary_path(vocabulary)
    end_id = len(read_pieces(path))
    if end_id > np.iinfo(_ID_TYPE).max:
        raise ValueError(f"{vocabulary} has more pieces than 16-bit ids can number")

    texts = docs.select(
        row_key("text").alias("key"), trains.alias("trains"), sanitize_text()
    )
    baseline_scores = unigram_scores(texts, texts.where("trains"))
    stage = when(col("trains"), pmod("key.digest", lit(len(learning_rates))))
    encoded = materialize(_encode(texts, path).withColumn("stage", stage), "stage")
    model = train_model(
        encoded.where("stage IS NOT NULL"), end_id, sizes, learning_rates, seed
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            ids = _unpack_token_ids(batch)
            yield {
                "key": batch["key"],
                "n_subwords": ids.lengths + 1,
                "score": model.log_probabilities(ids),
            }

    scores = (
        map_batches(
            encoded,
            score,
            f"key {KEY_TYPE}, n_subwords bigint, score double",
            sized_by="ids",
        )
        .groupBy("key")
        .agg(
            (F.max("score") / math.log(10)).alias("score"),
            F.max("n_subwords").alias("n_subwords"),
        )
        .withColumn("perplexity", expr("pow(10, -score / n_subwords)"))
    )
    return baseline_scores.join(scores, "key").select("key.doc_id", "*").drop("key")


def train_model(
    encoded: DataFrame,
    end_id: int,
    sizes: Architecture,
    learning_rates: Sequence[float],
    seed: int,
) -> AttentionModel:
    """Fit a model to the encoded texts. Each row's ``stage`` is an index into ``learning_rates``."""
    counts = _count_contexts(encoded, end_id)
    model = AttentionModel.untrained(
        sizes, counts.sum(axis=1), _cluster_subwords(counts, sizes.classes), seed
    )
    for stage, learning_rate in enumerate(learning_rates):
        model = _train_stage(
            encoded.where(col("stage") == stage), model, learning_rate, seed + stage
        )
    return model


def _encode(texts: DataFrame, path: str) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoder = word_encoder(path)
        for batch in batches:
            ids = encoder(batch["text"])
            packed = RaggedArray(ids.values.astype(_ID_TYPE), ids.bounds).to_binaries()
            yield {"key": batch["key"], "trains": batch["trains"], "ids": packed}

    return map_batches(
        texts,
        encode,
        f"key {KEY_TYPE}, trains boolean, ids binary",
        "text",
        _ENCODING_CHUNK_SIZE,
    )


def _unpack_token_ids(batch: pa.RecordBatch) -> RaggedArray:
    packed = RaggedArray.of_texts(batch["ids"])
    return RaggedArray(packed.values.view(_ID_TYPE), packed.bounds // _ID_TYPE.itemsize)


def _count_contexts(encoded: DataFrame, end_id: int) -> np.ndarray:
    """Count the occurrences of each subword by the hash bucket of the preceding subword."""
    size = (end_id + 1) * _CONTEXT_BUCKETS

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        buckets = (
            mix64(np.arange(end_id + 1, dtype=np.uint64)) % _CONTEXT_BUCKETS
        ).astype(np.int64)
        counts = np.zeros(size, np.int64)
        for batch in batches:
            ids = add_boundary_markers(
                _unpack_token_ids(batch), [], [end_id]
            ).values.astype(np.int64)
            np.add.at(counts, ids * _CONTEXT_BUCKETS + buckets[np.roll(ids, 1)], 1)
        yield to_sparse(counts)

    partial_counts = map_batches(
        encoded.select("ids"), count_bigrams, SPARSE_COLUMNS, sized_by="ids"
    )
    return sum_sparse_vectors(partial_counts, size).reshape(-1, _CONTEXT_BUCKETS)


def _cluster_subwords(context_counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Cluster subwords by their preceding-context distribution, starting from bins of equal total frequency."""
    counts = context_counts.sum(axis=1)
    by_frequency = np.argsort(-counts, kind="stable")
    classes = np.empty(len(counts), np.int64)
    classes[by_frequency] = (
        counts[by_frequency].cumsum() * n_classes // (counts.sum() + 1)
    )
    seen = counts > 0
    for _ in range(_CLUSTERING_PASSES):
        profiles = np.eye(n_classes)[classes[seen]].T @ context_counts[seen] + 0.5
        classes[seen] = (
            context_counts[seen]
            @ np.log(profiles / profiles.sum(axis=1, keepdims=True)).T
        ).argmax(axis=1)
    return classes


def _train_stage(
    encoded: DataFrame, initial_model: AttentionModel, learning_rate: float, seed: int
) -> AttentionModel:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        model = initial_model.with_weights(initial_model.weights)
        rng = np.random.default_rng(seed)
        n_windows = 0
        optimizer = Adam(model.weights, learning_rate)
        for batch in batches:
            windows = Windows.over(_unpack_token_ids(batch), model.end_id, model.sizes)
            for minibatch in windows.batches(WINDOWS_PER_STEP, rng):
                optimizer.step(model.gradient(minibatch))
            n_windows += len(windows)
        yield to_sparse(np.append(model.weights, 1.0) * n_windows)

    partial_sums = map_batches(
        encoded.select("ids"), train_partition, SPARSE_COLUMNS, sized_by="ids"
    )
    totals = sum_sparse_vectors(partial_sums, len(initial_model.weights) + 1)
    return (
        initial_model.with_weights(totals[:-1] / totals[-1])
        if totals[-1]
        else initial_model
    )
