from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    edge_case_rows,
    corpus_database,
    create_documents_df,
    generate_text,
    with_clashing_columns,
    words_of,
)
from tests.support import plain
from tests.support.compare import assert_matches_sql, assert_same_rows
from tracklake.llm.arrays import RaggedArray
from tracklake.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from tracklake.llm.jobs import near_duplicates
from tracklake.llm.prefix_tree import find_similar_sets
from tracklake.statements import build_statement

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def find_similar_pairs(sets: list[set], threshold: Fraction) -> set[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return {
        (i, j)
        for (i, left), (j, right) in pairs
        if left and len(left & right) >= threshold * len(left | right)
    }


def brute_force_groups(rows: list[tuple], width: int, threshold: str) -> list[tuple]:
    tokenized_texts = [words_of(row[1]) for row in rows]
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in tokenized_texts
    ]
    graph = plain.build_cooccurrence_graph(
        find_similar_pairs(shingle_sets, Fraction(threshold))
    )
    roots = [plain.components(graph).get(i, i) for i in range(len(rows))]
    doc_ids_by_root = {
        root: [
            row[0]
            for row, row_root in zip(rows, roots)
            if row_root == root and row[0] is not None
        ]
        for root in roots
    }
    return [
        (
            row[0],
            len(shingle_sets[i]),
            min(doc_ids_by_root[roots[i]], default=None),
            len(graph.get(i, ())),
        )
        for i, row in enumerate(rows)
    ]


def generate_near_duplicate_rows() -> list[tuple]:
    """Generate chains of cumulatively edited texts, many variants of one text, and short texts from a tiny vocabulary."""
    rng, texts = Random(3), []
    for num_words, num_variants, is_cumulative in [
        (30, 12, True),
        (200, 15, True),
        (8, 10, True),
        (90, 150, False),
    ]:
        words = generate_text(rng, num_words).split()
        for _ in range(num_variants):
            edited_words = list(words)
            pos = rng.randrange(len(edited_words))
            edited_words[pos : pos + rng.randrange(2)] = generate_text(
                rng, rng.randrange(3)
            ).split()
            texts.append(" ".join(edited_words))
            words = edited_words if is_cumulative else words
    texts += [
        " ".join(rng.choices(["a", "B", "b"], k=rng.randrange(9))) for _ in range(80)
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=25),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
    st.sets(st.integers(0, 9)),
    st.sampled_from([1, 30]),
)
@settings(deadline=None, derandomize=True, max_examples=300)
def test_prefix_tree_finds_similar_pairs_whose_first_shared_element_is_a_prefix_token(
    sets, threshold, prefix_tokens, scale
):
    sets = [
        {element * scale + offset for element in elements for offset in range(scale)}
        for elements in sets
    ]
    prefix_tokens = [token * scale for token in prefix_tokens]
    packed_sets = RaggedArray.of_lengths(
        np.concatenate([sorted(elements) for elements in sets]), [*map(len, sets)]
    )
    all_indices = np.arange(len(sets))
    matches = find_similar_sets(
        packed_sets, all_indices, all_indices, threshold, np.array(prefix_tokens)
    )
    expected = [
        (i, j)
        for i, j in find_similar_pairs(sets, threshold)
        if min(sets[i] & sets[j]) in prefix_tokens
    ]
    assert sorted(
        (i, j) for i, matched_indices in matches for j in matched_indices
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("width", "threshold", "block"),
    [(5, "0.8", 10**6), (3, "0.9", 9000), (1, "0.5", 20_000)],
)
def test_groups_and_link_counts_match_brute_force(spark, width, threshold, block):
    groups_df = near_duplicate_groups(
        create_documents_df(spark, generate_near_duplicate_rows()),
        width,
        float(threshold),
        block,
    )
    assert_same_rows(
        groups_df.select(*RESULT_COLUMNS).collect(),
        brute_force_groups(generate_near_duplicate_rows(), width, threshold),
    )


def test_near_duplicates_job_matches_reference_sql(spark, sample_source):
    groups = near_duplicates(spark, sample_source).toArrow()
    assert_matches_sql(
        groups, corpus_database(sample_source), build_statement("near_duplicates")
    )


def test_edge_case_rows_are_grouped_by_text_regardless_of_id(spark):
    rows = [*edge_case_rows(), (None, "Twin  text"), (70, "twin\ttext"), (71, "twin")]
    groups_df = near_duplicate_groups(
        with_clashing_columns(create_documents_df(spark, rows))
    )
    assert_same_rows(
        groups_df.select(*RESULT_COLUMNS).collect(), brute_force_groups(rows, 5, "0.8")
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(Random(1), 100)
    docs_df = with_clashing_columns(
        create_documents_df(
            spark, [*edge_case_rows(), (80, f"{text} more"), (81, text), (None, text)]
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = {row[:2] for row in edge_case_rows()} | {(80, f"{text} more")}
    assert_same_rows(deduplicated_df.select("doc_id", "text").collect(), expected)


def test_empty_input_returns_no_groups(no_documents):
    assert near_duplicate_groups(no_documents).count() == 0
