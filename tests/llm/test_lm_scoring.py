import math
from collections import Counter
from itertools import product
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import edge_case_rows, corpus_database, words_of
from tests.support import plain
from tests.support.compare import assert_matches_sql, assert_same_rows
from tracklake.llm.arrays import RaggedArray
from tracklake.llm.attention import Adam, Architecture, AttentionModel, Windows
from tracklake.llm.jobs import attention_scores
from tracklake.llm.lm_scoring import score_documents
from tracklake.statements import build_statement

ARCHITECTURE = Architecture(width=4, classes=3, overlap=2, stride=3, embedded=4)
END_ID = 6


def to_ragged(sequences) -> RaggedArray:
    return RaggedArray.of_lengths(
        np.array([token for seq in sequences for token in seq], np.int64),
        [*map(len, sequences)],
    )


@pytest.fixture
def model() -> AttentionModel:
    initial = AttentionModel.untrained(
        ARCHITECTURE,
        np.arange(END_ID + 1.0),
        np.arange(END_ID + 1) % ARCHITECTURE.classes,
        seed=1,
    )
    return AttentionModel(
        ARCHITECTURE,
        initial.rows,
        initial.classes,
        initial.log_within_class,
        initial.weights.astype(float) * 8,
    )


def next_token_probability(
    model: AttentionModel, prefix: list[int], token: int
) -> float:
    """Compute one token's probability without batching, using only the context within its window."""
    context = ([END_ID] * (ARCHITECTURE.overlap + 1) + prefix)[
        -(ARCHITECTURE.overlap + 1 + len(prefix) % ARCHITECTURE.stride) :
    ]
    matrices = model.matrices
    embeddings = matrices["embedding"].T[model.rows[context]]
    attention = np.exp(
        embeddings @ (matrices["query"] @ embeddings[-1])
        + matrices["distance_bias"][: len(embeddings)][::-1]
    )
    context_vector = attention / attention.sum() @ embeddings
    exp_logits = np.exp(
        matrices["output"] @ np.concatenate([embeddings[-1], context_vector])
    )
    return (
        exp_logits[model.classes[token]]
        / exp_logits.sum()
        * math.exp(model.log_within_class[token])
    )


def test_batched_windows_score_each_token_once_from_earlier_tokens_only(model):
    sequences = [
        np.random.default_rng(length).integers(END_ID, size=length).tolist()
        for length in range(12)
    ]
    expected = [
        sum(
            math.log(next_token_probability(model, seq[:position], token))
            for position, token in enumerate([*seq, END_ID])
        )
        for seq in sequences
    ]
    assert model.log_probabilities(
        to_ragged(sequences), batch_windows=5
    ) == pytest.approx(expected)


def test_next_token_probabilities_sum_to_one(model):
    for prefix in product(range(END_ID), repeat=2):
        assert sum(
            next_token_probability(model, list(prefix), token)
            for token in range(END_ID + 1)
        ) == pytest.approx(1)


def test_gradient_matches_finite_differences(model):
    ids = to_ragged([[0, 1, 2, 3, 4, 5, 1, 1], [], [3, 2]])

    def loss(weights: np.ndarray) -> float:
        return -model.with_weights(weights).log_probabilities(ids).sum()

    steps = np.eye(len(model.weights)) * 1e-6
    expected = [
        (loss(model.weights + step) - loss(model.weights - step)) / 2e-6
        for step in steps
    ]
    assert model.gradient(Windows.over(ids, END_ID, ARCHITECTURE)) == pytest.approx(
        expected, abs=1e-5
    )


def test_attention_learns_dependencies_beyond_previous_token():
    # Two random tokens alternate, so each is predictable from the token two positions back but not the previous one.
    rng = np.random.default_rng(0)
    architecture = Architecture(classes=9, embedded=9)
    sequences = to_ragged([rng.integers(8, size=2).tolist() * 24 for _ in range(200)])
    model = AttentionModel.untrained(architecture, np.ones(9), np.arange(9), seed=0)
    optimizer = Adam(model.weights, 0.03)
    windows = Windows.over(sequences, 8, architecture)
    for _ in range(150):
        optimizer.step(model.gradient(windows))
    assert (
        math.exp(-model.log_probabilities(sequences).sum() / len(sequences.values)) < 2
    )


def test_trained_model_generalizes_to_held_out_documents(spark, sample_source):
    scores = attention_scores(spark, sample_source).toArrow()
    assert_matches_sql(
        scores, corpus_database(sample_source), build_statement("unigram_scores")
    )

    quality = {
        label["doc_id"]: label["quality"]
        for label in plain.read_table(sample_source, "labels")
    }
    held_out = [
        row
        for row in scores.to_pylist()
        if row["held_out"] and quality.get(row["doc_id"]) == 1
    ]
    # Subword frequencies alone give a perplexity of about 270 on this corpus.
    assert (
        len(held_out) > 20
        and math.exp(mean(math.log(row["perplexity"]) for row in held_out)) < 150
    )


@pytest.mark.parametrize("trains", [True, None])
def test_scores_every_edge_case_row(awkward, trains):
    tokenized_docs = [
        (doc_id, [*words_of(text), None]) for doc_id, text, *_ in edge_case_rows()
    ]
    counts = Counter(
        token for _, tokens in tokenized_docs for token in tokens if trains
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            len(tokens),
            counts.total(),
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),
        )
        for doc_id, tokens in tokenized_docs
    ]
    scores = score_documents(
        awkward, lit(trains).cast("boolean"), learning_rates=[0.02]
    )
    assert_same_rows(
        scores.select("doc_id", "n_tokens", "train_tokens", "base_score").collect(),
        expected,
    )
    assert all(
        -math.inf < row.score < 0 and row.n_subwords >= row.n_tokens
        for row in scores.collect()
    )


def test_empty_input_returns_no_scores(no_documents):
    assert score_documents(no_documents, lit(True), learning_rates=[0.02]).count() == 0
