"""Language identification using unigram models over a shared, published subword vocabulary.

Each language has its own probabilities for the same pieces, and the likelihood of a text is the sum over all of
its segmentations (Kudo, "Subword Regularization", 2018). Pieces never cross word boundaries, so that sum
factorises over words, and each distinct word is scored once. Training uses expectation maximisation over the
word counts of all labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from tracklake.llm.arrays import (
    SPARSE_COLUMNS,
    RaggedArray,
    to_sparse,
    sum_sparse_vectors,
)
from tracklake.llm.corpus import sanitize_text
from tracklake.llm.lattice import Lattice, PieceTrie
from tracklake.llm.subwords import (
    MULTILINGUAL_RANKS,
    read_pieces,
    resolve_vocabulary_path,
)
from tracklake.llm.words import WordCache, split_words, add_boundary_markers
from tracklake.operators.lineage import materialize, release
from tracklake.operators.workers import SLICE_SIZE, map_batches, per_stage

UNDETERMINED = "und"
# Limits the size of the broadcast model: 400 kB per language with a 50,000-piece vocabulary.
MAX_LANGUAGES = 512

# Per-task limits on the number of values in a lattice and in the word cache, across all languages.
_LATTICE_CELLS = 1 << 19
_MAX_CACHED_CELLS = 1 << 21
_WORDS_PER_FLUSH = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """The log probability of each piece (row) in each language (column), and the log prior of each language."""

    vocabulary: str
    languages: tuple[str, ...]
    log_pieces: np.ndarray
    log_priors: np.ndarray


def train_language_model(
    labelled_docs: DataFrame,
    vocabulary: str = MULTILINGUAL_RANKS,
    iterations: int = 3,
    smoothing: float = 0.01,
) -> LanguageModel:
    """Train on the full ``text`` of every row that has a ``lang`` and contains a letter, including duplicate rows.

    Each language's distribution is interpolated with a uniform one of weight ``smoothing``, so that low-resource
    languages are not favoured for words unseen in every language.
    """
    path = resolve_vocabulary_path(vocabulary)
    df = labelled_docs.select(col("lang").cast("string").alias("lang"), sanitize_text())
    df = df.where(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    partial_counts = map_batches(
        df, _count_words, "lang string, word string, count bigint", sized_by="text"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    )

    doc_counts = dict(
        counts.where("word IS NULL")
        .select("lang", "count")
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    log_priors = np.log(
        [count / sum(doc_counts.values()) for count in doc_counts.values()]
    )
    n_pieces = _load_trie(path).size
    model = LanguageModel(
        path,
        tuple(doc_counts),
        np.full((n_pieces, len(doc_counts)), -np.log(n_pieces)),
        log_priors,
    )
    for _ in range(iterations if doc_counts else 0):
        expected = _expected_counts(counts.where("word IS NOT NULL"), model)
        piece_probs = (1 - smoothing) * expected / expected.sum(
            axis=0
        ) + smoothing / n_pieces
        model = LanguageModel(path, model.languages, np.log(piece_probs), log_priors)
    release(counts)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, most likely language (``lang_pred``) and that language's probability (``score``).

    Case and whitespace type in ``text`` are ignored, and ties are broken alphabetically. A text that is null or
    has no letters is labelled ``und`` with score 0, as is every text if the model has no languages.
    """
    df = docs.select(col("doc_id").cast("bigint").alias("doc_id"), sanitize_text())
    n_langs = len(model.languages)
    if not n_langs:
        return df.select(
            "doc_id", lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def score_words(words: pa.Array) -> pa.Array:
        lattices = _build_lattices(
            words, _load_trie(model_bc.value.vocabulary), _LATTICE_CELLS // n_langs
        )
        chunks = [
            lattice.log_likelihoods(model_bc.value.log_pieces).ravel()
            for _, lattice in lattices
        ]
        return pa.FixedSizeListArray.from_arrays(np.concatenate([[], *chunks]), n_langs)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        cache = WordCache(score_words, _MAX_CACHED_CELLS // n_langs)
        labels = [*model_bc.value.languages, UNDETERMINED]
        for batch in batches:
            words, bounds = split_words(pc.utf8_lower(batch["text"]))
            word_scores = cache(words).flatten().to_numpy().reshape(-1, n_langs)
            log_joint = (
                RaggedArray(word_scores, bounds).sums(word_scores)
                + model_bc.value.log_priors
            )
            has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
            yield {
                "doc_id": batch["doc_id"],
                "lang_pred": pa.array(labels).take(
                    np.where(has_letter, log_joint.argmax(axis=1), n_langs)
                ),
                "score": has_letter
                / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1),
            }

    df = df.withColumn("has_letter", col("text").rlike(r"\p{L}"))
    slice_size = min(2 * SLICE_SIZE, 8 * SLICE_SIZE // n_langs)
    return map_batches(
        df, predict, "doc_id bigint, lang_pred string, score double", "text", slice_size
    )


@per_stage
def _load_trie(path: str) -> PieceTrie:
    return PieceTrie(read_pieces(path))


def _build_lattices(
    words: pa.Array, trie: PieceTrie, target_nodes: int
) -> Iterator[tuple[slice, Lattice]]:
    """Yield lattices of about ``target_nodes`` nodes, prefixing each word with a space as the vocabulary expects."""
    prefixed = add_boundary_markers(RaggedArray.of_texts(words), [ord(" ")], [])
    _, starts, counts = np.unique(
        prefixed.bounds[:-1] // target_nodes, return_index=True, return_counts=True
    )
    for start, end in zip(starts, starts + counts):
        bounds = prefixed.bounds[start : end + 1]
        yield slice(start, end), Lattice(
            RaggedArray(prefixed.values[bounds[0] : bounds[-1]], bounds - bounds[0]),
            trie,
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield counts per language and word, pre-aggregated across batches. A null word holds the document count."""

    def flush() -> dict:
        sums = (
            pa.concat_tables(buffer)
            .group_by(["lang", "word"], use_threads=False)
            .aggregate([("count", "sum")])
        )
        buffer.clear()
        return {
            name.removesuffix("_sum"): sums[name].combine_chunks()
            for name in sums.column_names
        }

    buffer: list[pa.Table] = []
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            words, _ = split_words(pc.utf8_lower(texts))
            counts = pc.value_counts(
                pa.chunked_array([words, pa.nulls(len(texts), words.type)])
            )
            buffer.append(
                pa.table(
                    [pa.repeat(language, len(counts)), *counts.flatten()],
                    ["lang", "word", "count"],
                )
            )
        if sum(map(len, buffer)) >= _WORDS_PER_FLUSH:
            yield flush()
    if buffer:
        yield flush()


def _expected_counts(counts: DataFrame, model: LanguageModel) -> np.ndarray:
    model_bc = counts.sparkSession.sparkContext.broadcast(model)

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        current = model_bc.value
        expected = np.zeros_like(current.log_pieces)
        for batch in batches:
            for language in batch["lang"].unique():
                rows = batch.filter(pc.equal(batch["lang"], language))
                lang_index = current.languages.index(language.as_py())
                log_pieces = current.log_pieces[:, lang_index].copy()
                word_counts = rows["count"].to_numpy()
                for chunk, lattice in _build_lattices(
                    rows["word"], _load_trie(current.vocabulary), _LATTICE_CELLS // 4
                ):
                    expected[:, lang_index] += lattice.expected_counts(
                        log_pieces, word_counts[chunk]
                    )
        yield to_sparse(expected)

    totals = sum_sparse_vectors(
        map_batches(counts, run_e_step, SPARSE_COLUMNS), model.log_pieces.size
    )
    model_bc.destroy()
    return totals.reshape(model.log_pieces.shape)
