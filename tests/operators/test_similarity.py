"""Check the similarity joins against brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations, product
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest

from tests.support import plain
from tests.support.compare import assert_same_rows
from tracklake.operators import lineage, neighbours
from tracklake.operators.edit_distance import edit_distance_join
from tracklake.operators.set_similarity import find_similar_sets
from tracklake.sources.small_tables import create_local_df
from tracklake.sources.task_files import TaskFileSystem


def short_texts(random: Random) -> set[tuple[str, str]]:
    return {
        (random.choice("gh"), "".join(random.choices("ab 🌙", k=random.randrange(10))))
        for _ in range(200)
    }


def numbered_titles(random: Random) -> set[tuple[str, str]]:
    """Generate titles with a common prefix for a single artist."""
    return {("g", f"no. {random.randrange(30_000)}") for _ in range(250)}


@pytest.mark.parametrize("make_texts", [short_texts, numbered_titles])
def test_edit_distance_join_finds_all_pairs_within_two_edits(spark, make_texts):
    queries = make_texts(Random(1))
    candidates = make_texts(Random(2))
    expected = [
        (group, query, candidate, distance)
        for (group, query), (candidate_group, candidate) in product(queries, candidates)
        if group == candidate_group
        and (distance := plain.edit_distance(query, candidate)) <= 2
    ]
    dfs = [
        create_local_df(spark, texts, "group string, text string")
        for texts in (queries, candidates)
    ]
    assert_same_rows(edit_distance_join(*dfs).collect(), expected)


def test_edit_distance_join_counts_edits_at_both_ends_of_long_text(spark):
    text = "".join(Random(1).choices("abcdef", k=1500))
    queries_df = create_local_df(
        spark, [("g", f"x{text}x"), ("g", f"{text}xxx")], "group string, text string"
    )
    result_df = edit_distance_join(
        queries_df, create_local_df(spark, [("g", text)], "group string, text string")
    )
    assert result_df.collect() == [("g", f"x{text}x", text, 2)]


def test_find_similar_sets_returns_all_pairs_meeting_jaccard_threshold(spark):
    random = Random(1)
    sets = {
        f"s{i:03}": {"everywhere", *random.sample("abcdefghij", random.randrange(8))}
        for i in range(150)
    }
    sets |= {f"copy{i}": set("xyz") for i in range(4)}
    expected = [
        (
            left,
            right,
            len(sets[left] & sets[right]),
            len(sets[left] & sets[right]) / len(sets[left] | sets[right]),
        )
        for left, right in combinations(
            sorted(set_id for set_id in sets if len(sets[set_id]) >= 3), 2
        )
    ]
    members = [(set_id, item) for set_id in sets for item in sets[set_id]]
    result_df = find_similar_sets(
        create_local_df(spark, members * 2, "set_id string, item string"),
        Fraction(3, 5),
        min_size=3,
    )
    assert_same_rows(result_df.collect(), [pair for pair in expected if pair[3] >= 0.6])


@pytest.mark.parametrize(
    ("nodes", "scenes", "tile_side"),
    [(10_000, 300, 2000), (10_000, 0, 2000), (600, 2, 15)],
)
def test_nearest_neighbours_meet_recall_target_with_or_without_clusters(
    spark, monkeypatch, nodes, scenes, tile_side
):
    monkeypatch.setattr(neighbours, "TILE_SIDE", tile_side)
    random = np.random.default_rng(1)
    points = random.normal(size=(nodes, 96))
    if scenes:
        points += random.normal(size=(scenes, 96))[random.integers(scenes, size=nodes)]
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)
    exact_neighbours = {
        node: np.argsort(points @ -points[node])[1:11] for node in range(0, nodes, 7)
    }
    expected = {
        (str(node), str(other))
        for node, others in exact_neighbours.items()
        for other in others
    }

    rows = [(str(node), point) for node, point in enumerate(points)]
    result_df = neighbours.nearest_neighbours(
        create_local_df(spark, rows, "node string, vector array<float>"), 10
    )
    pairs = set(result_df.select("node", "other").collect())
    assert len(pairs) == 10 * nodes and len(expected & pairs) >= 0.95 * len(expected)


def test_cell_search_avoids_shuffle_and_breaks_ties_by_lowest_node_id(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(neighbours, "TILE_SIDE", 100)
    points = np.random.default_rng(2).normal(size=(1500, 8))
    points[:300] = points[0]
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)
    rows = [(f"{node:04}", point) for node, point in enumerate(points)]
    vectors_df = create_local_df(spark, rows, "node string, vector array<float>")

    monkeypatch.setattr(lineage, "_store", store_spy := Mock(wraps=lineage._store))
    result = (
        neighbours.nearest_neighbours(vectors_df, 3).orderBy("node", "rank").collect()
    )
    store_spy.call_args.args[0].explain()
    assert "Exchange" not in capsys.readouterr().out
    assert [row.other for row in result if row.node == "0001"] == [
        "0000",
        "0002",
        "0003",
    ]
    assert [row.other for row in result if row.node == "0299"] == [
        "0000",
        "0001",
        "0002",
    ]

    monkeypatch.setattr(TaskFileSystem, "reach", lambda path: False)
    assert (
        neighbours.nearest_neighbours(vectors_df, 3).orderBy("node", "rank").collect()
        == result
    )
