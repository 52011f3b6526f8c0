import math

import numpy as np
import pytest

from tests.llm.support import corpus_database, with_clashing_columns
from tests.support.compare import assert_matches_sql, assert_same_rows
from tracklake.llm.jobs import nearest_vectors
from tracklake.llm.vector_files import VectorFile, write_vector_file
from tracklake.llm.vector_search import (
    TopNeighbors,
    exact_top_k,
    to_fixed_point,
    search_file,
)
from tracklake.sources.small_tables import create_local_df
from tracklake.sources.task_files import TaskFileSystem
from tracklake.statements import build_statement

COLUMNS = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(
    vectors: list[tuple], queries: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return results


def test_nearest_vectors_job_matches_brute_force_sql(spark, sample_source):
    actual = nearest_vectors(spark, sample_source).toArrow()
    assert_matches_sql(
        actual, corpus_database(sample_source), build_statement("nearest_vectors")
    )


@pytest.mark.parametrize(("spread", "cell_bits"), [(2, 1), (50, 4), (2**28, 8)])
def test_ranking_with_ties_is_exact_across_files_and_query_blocks(
    spark, spread, cell_bits
):
    vectors = list(
        enumerate(
            np.random.default_rng(spread).integers(-spread, spread, (300, 6)).tolist()
        )
    )
    vectors += [(300 + i, vectors[0][1]) for i in range(150)]
    dfs = [create_local_df(spark, rows, COLUMNS) for rows in (vectors, vectors[::15])]
    actual = exact_top_k(
        *dfs, k=7, cell_bits=cell_bits, file_components=600, query_components=60
    )
    assert_same_rows(actual.collect(), brute_force_top_k(vectors, vectors[::15], 7))


@pytest.mark.parametrize("greatest", [0, 127, 128, 2**15, 2**31 - 1])
@pytest.mark.parametrize("cell_bits", [1, 3, 8])
def test_vector_file_round_trips_vectors_and_bounds_scores(
    tmp_path, greatest, cell_bits
):
    exact_vectors = np.random.default_rng(cell_bits).integers(
        -greatest, greatest + 1, (37, 5)
    )
    exact_vectors[0, :2], queries = (greatest, -greatest), np.arange(-7, 8).reshape(
        3, 5
    )
    write_vector_file(
        f"{tmp_path}/block", TaskFileSystem(), np.arange(37), exact_vectors, cell_bits
    )
    with VectorFile(f"{tmp_path}/block", TaskFileSystem(), page_bytes=50) as file:
        lower, upper = file.score_bounds(queries)
        assert (lower <= queries @ exact_vectors.T).all() and (
            queries @ exact_vectors.T <= upper
        ).all()
        assert np.array_equal(file.read(np.arange(37)[::-1]), exact_vectors[::-1])


def test_search_reads_only_vectors_not_pruned_by_cell_bounds(tmp_path):
    exact_vectors = np.random.default_rng(3).integers(-1000, 1000, (4000, 8))
    write_vector_file(
        f"{tmp_path}/long",
        TaskFileSystem(),
        np.arange(4000),
        exact_vectors,
        cell_bits=6,
    )
    write_vector_file(
        f"{tmp_path}/short",
        TaskFileSystem(),
        np.arange(4000, 8000),
        exact_vectors // 4,
        cell_bits=6,
    )
    top_neighbors, page_counts = [TopNeighbors()], []
    for name in ("long", "short"):
        with VectorFile(f"{tmp_path}/{name}", TaskFileSystem(), page_bytes=1) as file:
            top_neighbors = list(
                search_file(file, np.array([0]), exact_vectors[:1], top_neighbors, k=5)
            )
            page_counts.append(file.fetched_pages.sum())
    vectors = list(enumerate(exact_vectors.tolist()))
    assert top_neighbors[0].ids.tolist() == [
        vec_id for _, _, vec_id, _ in brute_force_top_k(vectors, vectors[:1], 5)
    ]
    assert page_counts[0] <= 40 and page_counts[1] == 0


def test_handles_edge_case_vectors(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (2, [3]), (3, []), (4, [-1, 5, 9])]
    invalid_rows = [(None, [9, 9]), (5, None), (6, [1, None]), (7, [2**40, 0])]
    df = with_clashing_columns(
        create_local_df(spark, valid_rows + invalid_rows, COLUMNS)
    )
    assert_same_rows(
        exact_top_k(df, df, k=20).collect(),
        brute_force_top_k(valid_rows, list(dict(valid_rows).items()), 20),
    )
    assert exact_top_k(df, df.where("vec_id > 9"), 3).count() == 0
    assert exact_top_k(df.where("vec_id > 9"), df, 3).count() == 0


def test_to_fixed_point_rounds_down_and_maps_non_finite_values_to_null(spark):
    values = [0.5, -0.001, math.nan, math.inf, -math.inf, None, 1e38]
    row = (
        create_local_df(spark, [(values,)], "embedding array<float>")
        .select(to_fixed_point("embedding", 64))
        .first()
    )
    assert row[0] == [32, -1, None, None, None, None, None]
