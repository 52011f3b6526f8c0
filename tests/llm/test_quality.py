import math
from collections import Counter
from random import Random
from statistics import mean

import pytest

from tests.llm.support import (
    edge_case_rows,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import plain
from tests.support.compare import assert_same_rows
from tracklake.llm.corpus import row_key
from tracklake.llm.jobs import quality_report
from tracklake.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    estimate_discounts,
    train_kneser_ney,
)
from tracklake.llm.quality import classify_quality, drop_low_quality, get_trusted_ids
from tracklake.sources.small_tables import create_local_df


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str], order: int):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])

    def ngrams(self, text: str) -> list[tuple]:
        tokens = ["<s>"] * (self.order - 1) + text.split() + ["</s>"]
        return list(zip(*[tokens[offset:] for offset in range(self.order)]))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        counts = self.counts[len(ngram)]
        discounts = (
            0,
            *estimate_discounts(
                *[list(counts.values()).count(frequency) for frequency in (1, 2, 3, 4)]
            ),
        )
        successor_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return self.probability(ngram[1:])
        backoff_mass = sum(discounts[min(count, 3)] for count in successor_counts)
        return (
            counts[ngram]
            - discounts[min(counts[ngram], 3)]
            + backoff_mass * self.probability(ngram[1:])
        ) / sum(successor_counts)


def test_discounts_match_published_formula():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts(3, 0, 0, 0)
        == estimate_discounts(100, 1, 50, 1)
        == FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize(("order", "max_local"), [(3, 10**6), (3, 0), (2, 20), (1, 20)])
def test_log_probabilities_match_reference_model(spark, order, max_local):
    rng = Random(5)
    train_texts = [generate_text(rng, rng.randrange(60)) for _ in range(40)]
    eval_texts = [
        train_texts[0],
        "",
        "never seen",
        *[generate_text(rng, 25) for _ in range(4)],
    ]
    reference = ReferenceKneserNeyModel(train_texts, order)
    context = reference.ngrams(train_texts[0])[1][:-1]
    assert sum(
        reference.probability((*context, *ngram))
        for ngram in [*reference.counts[1], ("new",)]
    ) == pytest.approx(1)

    model = train_kneser_ney(create_documents_df(spark, enumerate(train_texts)), order)
    rows = [*enumerate(eval_texts), (0, eval_texts[0])]
    actual = model.log_probabilities(
        create_documents_df(spark, rows).select(row_key("text").alias("key"), "text"),
        0,
        max_local,
    )
    expected = [
        (
            doc_id,
            sum(
                math.log(reference.probability(ngram))
                for ngram in reference.ngrams(text)
            ),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(actual.select("key.doc_id", "log_probability").collect(), expected)


def test_drops_low_quality_documents_and_keeps_held_out_high_quality_ones(
    spark, sample_source
):
    keep_by_id = dict(
        quality_report(spark, sample_source).select("doc_id", "keep").collect()
    )
    untrusted = [
        label
        for label in plain.read_table(sample_source, "labels")
        if label["toxic"] or not label["quality"]
    ]
    assert (
        mean(keep_by_id[label["doc_id"]] for label in untrusted if label["quality"])
        >= 0.97
    )
    assert (
        mean(keep_by_id[label["doc_id"]] for label in untrusted if not label["quality"])
        <= 0.2
    )


def test_quality_filter_handles_edge_case_rows(spark):
    rng = Random(2)
    clean_rows = [(100 + i, generate_text(rng, 150), "aa") for i in range(150)]
    # Deliberately corrupted text.
    garbled = generate_text(rng, 150).upper()
    repetitive = "ka " * 150
    cases = {
        (300, generate_text(rng, 150), "aa"): True,
        (301, generate_text(rng, 4), "aa"): True,
        (302, clean_rows[0][1], "aa"): True,
        (303, garbled, "aa"): False,
        (304, repetitive, "aa"): False,
        (305, garbled, None): False,
        (306, generate_text(rng, 150), None): True,
        (307, garbled, "unlabelled"): True,
    }
    docs = with_clashing_columns(
        create_documents_df(spark, [*clean_rows, *cases, *edge_case_rows()])
    )
    trusted_ids = create_local_df(
        spark,
        [(row[0],) for row in [*clean_rows, clean_rows[0], (None,), (1,)]],
        "doc_id bigint",
    )
    filtered_docs = drop_low_quality(docs, trusted_ids, training_documents=60)

    expected_edge_cases = [
        row for row in edge_case_rows() if (row[1] or "").strip() and row[2]
    ]
    expected = [*clean_rows, *filter(cases.get, cases), *expected_edge_cases]
    assert filtered_docs.columns == docs.columns
    actual = filtered_docs.where(f"doc_id IS DISTINCT FROM {2**63 - 1}").select(
        "doc_id", "text"
    )
    assert_same_rows(actual.collect(), [row[:2] for row in expected])


def test_duplicate_trusted_texts_do_not_affect_thresholds_or_classification(spark):
    rng = Random(3)
    clean_rows = [(i, generate_text(rng, 150), "aa") for i in range(120)]
    # Deliberately corrupted synthetic text.
    garbled = (-1, generate_text(rng, 150).upper(), "aa")
    duplicates = [(1000 + i, clean_rows[0][1], "aa") for i in range(60)]

    def classify_rows(rows: list[tuple]) -> dict:
        docs = create_documents_df(spark, rows)
        classified = classify_quality(docs, docs.where("doc_id >= 0")).collect()
        return {
            row.doc_id: (
                row.keep,
                round(row.perplexity, 3),
                round(row.max_perplexity, 3),
            )
            for row in classified
        }

    baseline = classify_rows([*clean_rows, garbled])
    with_duplicates = classify_rows([*clean_rows, garbled, *duplicates])
    assert with_duplicates == baseline | {
        doc_id: baseline[0] for doc_id, *_ in duplicates
    }
    assert with_duplicates[0][0] and not with_duplicates[-1][0]


def test_drops_only_blank_texts_without_trusted_rows(awkward, no_documents):
    actual = classify_quality(awkward, no_documents).select("doc_id", "keep").collect()
    assert_same_rows(
        actual,
        [(doc_id, bool((text or "").strip())) for doc_id, text, *_ in edge_case_rows()],
    )


def test_empty_input_returns_no_rows(no_documents):
    assert classify_quality(no_documents, no_documents).count() == 0


def test_trusted_ids_exclude_documents_with_any_low_quality_or_toxic_label(spark):
    rows = [
        (1, 1, 0),
        (1, 1, None),
        (2, 1, 0),
        (2, 0, 0),
        (3, 1, 1),
        (4, None, 0),
        (5, 1, None),
        (None, 1, 0),
    ]
    trusted_ids = get_trusted_ids(
        create_local_df(spark, rows, "doc_id bigint, quality int, toxic int")
    )
    assert sorted(trusted_ids.collect()) == [(1,), (5,)]
