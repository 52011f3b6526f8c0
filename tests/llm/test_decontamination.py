from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    edge_case_rows,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import plain
from tests.support.compare import assert_same_rows
from tracklake.llm import qgram_filter
from tracklake.llm.decontamination import drop_contaminated, flag_contaminated
from tracklake.llm.jobs import contamination_report
from tracklake.llm.qgram_filter import PassageIndex, normalize_texts
from tracklake.sources.small_tables import create_local_df

ITEM_COLUMNS = "item_id bigint, text string"


def min_substring_edit_distance(passage: str, text: str) -> int:
    code_points = np.array([*map(ord, text)])
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        next_costs = costs + 1
        next_costs[1:] = np.minimum(
            next_costs[1:], costs[:-1] + (code_points != ord(char))
        )
        costs = np.minimum.accumulate(next_costs - offsets) + offsets
    return costs.min()


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", f"x{text[pos]}"]) + text[pos + 1 :]
    return text


def test_normalization_ignores_case_punctuation_and_whitespace():
    normalized = normalize_texts(pa.array([" Éa,\n B2!", None, "…", "Ω_x"]))
    assert ["".join(map(chr, normalized[row])) for row in range(4)] == [
        "éa b2 ",
        "",
        "",
        "ω x",
    ]


@pytest.mark.parametrize(
    ("q", "error_rate", "hits_at_once"), [(8, 0.1, 10**6), (4, 0.2, 500), (3, 0.0, 50)]
)
def test_qgram_filter_matches_brute_force_alignment(
    monkeypatch, q, error_rate, hits_at_once
):
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", hits_at_once)
    rng = Random(q)

    def generate_noise(length: int) -> str:
        return "".join(rng.choices("abcd", k=length))

    passages = [generate_noise(rng.randrange(q, 100)) for _ in range(12)] + ["ab" * 20]
    variants = [
        apply_random_edits(rng, passage, rng.randrange(len(passage) // 4 + 1))
        for passage in passages * 6
    ]
    texts = [
        generate_noise(rng.choice([0, 40]))
        + variant
        + generate_noise(rng.choice([0, 40]))
        for variant in variants
    ]
    texts += ["", passages[0][:30], passages[0][30:], "ab" * 100]
    index = PassageIndex(normalize_texts(pa.array(passages)), error_rate, q)

    matches = sorted(
        (
            match
            for batch in index.matches(normalize_texts(pa.array(texts)))
            for match in zip(*batch)
        ),
        reverse=True,
    )
    expected = {
        (row, passage_id): edits
        for row, text in enumerate(texts)
        for passage_id, passage in enumerate(passages)
        if (edits := min_substring_edit_distance(passage, text))
        <= index.budgets[passage_id]
    }
    assert (
        {(row, passage_id): edits for row, passage_id, edits in matches}
        == expected
        != {}
    )


def min_passage_edit_distance(
    item: str, text: str, min_length: int, min_words: int
) -> int | None:
    """Return the minimum edit distance over qualifying substrings of ``item``, or None (brute force, error rate 0.1, q=8)."""
    code_points = np.array([*map(ord, text)])
    offsets = np.arange(len(text) + 1)
    distances = []
    for start in range(len(item)):
        costs = np.zeros(len(text) + 1, int)
        for length, char in enumerate(item[start:], 1):
            next_costs = costs + 1
            next_costs[1:] = np.minimum(
                next_costs[1:], costs[:-1] + (code_points != ord(char))
            )
            costs = np.minimum.accumulate(next_costs - offsets) + offsets
            if (edits := costs.min()) > len(item) // 10:
                break
            whole_word_count = f" {item} "[start : start + length + 2].count(" ") - 1
            if (
                length >= min(min_length, len(item)) or whole_word_count >= min_words
            ) and edits <= min(length // 10, length // 8 - 1):
                distances.append(edits)
    return min(distances, default=None)


@pytest.mark.parametrize(
    ("length", "words", "hits_at_once"), [(80, 13, 10**6), (50, 7, 40)]
)
def test_edited_excerpt_distances_match_brute_force_alignment(
    monkeypatch, length, words, hits_at_once
):
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", hits_at_once)
    rng = Random(length)
    item = generate_text(rng, 32)
    excerpts = [
        item[start : start + rng.randrange(35, 190)]
        for start in range(0, len(item) - 40, 2)
    ]
    texts = [
        f"{generate_text(rng, rng.choice([0, 5]))} {apply_random_edits(rng, excerpt, len(excerpt) // 7)}"
        for excerpt in excerpts
    ]
    texts = [" ".join(text.split()) for text in texts]
    index = PassageIndex(normalize_texts(pa.array([item])), 0.1, 8, length, words)

    matches = sorted(
        (
            match
            for batch in index.matches(normalize_texts(pa.array(texts)))
            for match in zip(*batch)
        ),
        reverse=True,
    )
    min_edits_by_row = {row: edits for row, _, edits in matches}
    expected = [min_passage_edit_distance(item, text, length, words) for text in texts]
    assert [min_edits_by_row.get(row) for row in range(len(texts))] == expected
    assert 10 < len(min_edits_by_row) < len(texts)


def test_excerpts_are_found_at_every_offset(spark):
    rng = Random(6)
    words = generate_text(rng, 60).split()
    short_words = [*map(str, range(40))]
    unspaced_text = generate_text(rng, 60).replace(" ", "")
    excerpts = [
        (1, " ".join(words[start : start + 13])) for start in range(len(words) - 12)
    ]
    excerpts += [
        (2, " ".join(short_words[start : start + 13]))
        for start in range(len(short_words) - 12)
    ]
    excerpts += [
        (3, unspaced_text[start : start + 80])
        for start in range(len(unspaced_text) - 79)
    ]
    short_excerpts = [
        (1, " ".join(words[start : start + 6])) for start in range(len(words) - 5)
    ]
    texts = [
        f"{generate_text(rng, 20, 'bb')} {excerpt} {generate_text(rng, 20, 'bb')}"
        for _, excerpt in excerpts + short_excerpts
    ]
    benchmark_df = create_local_df(
        spark,
        [(1, " ".join(words)), (2, " ".join(short_words)), (3, unspaced_text)],
        ITEM_COLUMNS,
    )
    flags_df = flag_contaminated(
        create_documents_df(spark, enumerate(texts)), benchmark_df
    ).where("contaminated")
    expected = [(doc_id, [item_id], 0) for doc_id, (item_id, _) in enumerate(excerpts)]
    assert_same_rows(flags_df.select("doc_id", "item_ids", "edits").collect(), expected)


def test_flags_exactly_the_documents_containing_benchmark_items(spark, sample_source):
    items = plain.read_table(sample_source, "benchmark")
    expected_item_ids = {
        doc["doc_id"]: sorted(
            item["item_id"] for item in items if item["text"] in doc["text"]
        )
        for doc in plain.read_table(sample_source, "documents")
    }
    assert (
        dict(
            contamination_report(spark, sample_source)
            .select("doc_id", "item_ids")
            .collect()
        )
        == expected_item_ids
    )


@pytest.mark.parametrize("block_characters", [10**6, 700])
def test_detects_edited_reformatted_and_partial_leaks_among_edge_case_rows(
    spark, block_characters
):
    rng = Random(4)
    short_text = generate_text(rng, 18)
    long_text = generate_text(rng, 120)
    items = [
        (1, short_text),
        (1, short_text),
        (2, long_text),
        (None, "an item that has no id of its own"),
        (3, None),
        (4, "ka lo"),
    ]
    leak_cases = {
        (
            20,
            f"{generate_text(rng, 30_000)} {short_text.upper().replace(' ', ' -- ')}",
        ): [1],
        (21, apply_random_edits(rng, short_text, 5)): [1],
        (None, f"{long_text[200:400]} {short_text}"): [1, 2],
        (22, "An item that has no id of its own!"): [None],
        (23, short_text[:50]): [],
    }
    docs_df = with_clashing_columns(
        create_documents_df(spark, [*edge_case_rows(), *leak_cases, *leak_cases])
    )
    benchmark_df = with_clashing_columns(create_local_df(spark, items, ITEM_COLUMNS))
    flags_df = flag_contaminated(
        docs_df, benchmark_df, block_characters=block_characters
    )
    expected = [(row[0], False, []) for row in edge_case_rows()] + [
        (k[0], bool(v), v) for k, v in leak_cases.items()
    ] * 2
    assert_same_rows(
        flags_df.select("doc_id", "contaminated", "item_ids").collect(), expected
    )


def test_empty_tables(spark, awkward, no_documents):
    assert_same_rows(
        drop_contaminated(awkward, create_local_df(spark, [], ITEM_COLUMNS)).collect(),
        awkward.collect(),
    )
    assert (
        flag_contaminated(
            no_documents, create_local_df(spark, [(1, "x" * 50)], ITEM_COLUMNS)
        ).count()
        == 0
    )
