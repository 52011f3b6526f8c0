import math
from collections import Counter
from random import Random
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import edge_case_rows, create_documents_df, generate_text
from tests.support import plain
from tracklake.llm.arrays import RaggedArray
from tracklake.llm.jobs import document_languages
from tracklake.llm.language_id import identify_languages, train_language_model
from tracklake.llm.lattice import Lattice, PieceTrie

PIECES = [bytes([byte]) for byte in range(256)] + [
    b"ab",
    b"ba",
    b"aba",
    b"bbab",
    "é".encode(),
    b"aa",
]
WORDS = ["a", "abab", "bbababa", "éab", "aaaaaaa", "\x00\xff", "aba-bbab,aaé"]


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    prefix_piece_ids = [
        piece_id for piece_id, piece in enumerate(PIECES) if word.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id in prefix_piece_ids
        for rest in enumerate_segmentations(word[len(PIECES[piece_id]) :])
    ]


def test_lattice_sums_over_all_segmentations():
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), size=2).T
    lattice = Lattice(RaggedArray.of_texts(pa.array(WORDS)), PieceTrie(PIECES))
    segmentations_by_word = [enumerate_segmentations(word.encode()) for word in WORDS]
    likelihoods = np.array(
        [
            sum(probabilities[piece_ids].prod(axis=0) for piece_ids in segmentations)
            for segmentations in segmentations_by_word
        ]
    )
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        np.log(likelihoods)
    )

    word_counts = np.arange(1, len(WORDS) + 1)
    expected = np.zeros(len(PIECES))
    for segmentations, count, likelihood in zip(
        segmentations_by_word, word_counts, likelihoods[:, 0]
    ):
        for piece_ids in segmentations:
            np.add.at(
                expected,
                piece_ids,
                count * probabilities[piece_ids, 0].prod() / likelihood,
            )
    assert lattice.expected_counts(
        np.log(probabilities[:, 0]), word_counts
    ) == pytest.approx(expected)


def test_words_are_split_only_at_boundaries_no_piece_can_span():
    segments = PieceTrie(PIECES).stretches(
        RaggedArray.of_texts(pa.array(["abba-aaéz", "a", "b"]))
    )
    assert segments.to_binaries().to_pylist() == [
        b"abba",
        b"-",
        b"aa",
        "é".encode(),
        b"z",
        b"a",
        b"b",
    ]


def test_long_segment_does_not_underflow():
    lattice = Lattice(RaggedArray.of_texts(pa.array(["b" * 3000])), PieceTrie(PIECES))
    assert lattice.log_likelihoods(np.full(len(PIECES), -10.0)) == pytest.approx(
        [-30_000]
    )


def test_long_word_does_not_underflow():
    lattice = Lattice(RaggedArray.of_texts(pa.array(["z" * 3000])), PieceTrie(PIECES))
    assert lattice.log_likelihoods(np.full(len(PIECES), -10.0)) == pytest.approx(
        [-30_000]
    )


def test_predicts_language_of_held_out_documents(spark, sample_source):
    labels = {
        doc["doc_id"]: doc["lang"]
        for doc in plain.read_table(sample_source, "documents")
    }
    predictions = document_languages(spark, sample_source).collect()
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        mean(row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out)
        >= 0.98
    )


def test_training_and_prediction_handle_edge_case_rows(spark, awkward):
    model = train_language_model(awkward)
    predictions = identify_languages(awkward, model).collect()
    assert model.languages == ("aa", "bb") and all(
        0 <= row.score <= 1 for row in predictions
    )
    for (doc_id, text, lang, _), row in zip(edge_case_rows(), predictions, strict=True):
        assert (row.doc_id, row.lang_pred) == (
            doc_id,
            (lang or row.lang_pred) if (text or "").strip() else "und",
        )

    rng = Random(1)
    mostly_bb_text = f"{generate_text(rng, 300)} {generate_text(rng, 900, 'bb')}"
    unseen_predictions = identify_languages(
        create_documents_df(spark, enumerate(["12 !? 🌙", mostly_bb_text])), model
    ).collect()
    assert [row.lang_pred for row in unseen_predictions] == [
        "und",
        "bb",
    ] and math.isclose(unseen_predictions[1].score, 1)


def test_model_trained_without_labels_predicts_undetermined(awkward, no_documents):
    model = train_language_model(no_documents)
    predictions = (
        identify_languages(awkward, model).select("lang_pred", "score").collect()
    )
    assert Counter(predictions) == {("und", 0.0): len(edge_case_rows())}
    assert identify_languages(no_documents, model).count() == 0
