"""Approximate nearest neighbour search over unit vectors, using an inverted file (IVF) index with calibrated recall.

Each node is assigned to the nearest of about ``sqrt(n)`` centroids and probes the cells of its nearest centroids.
The probe count is calibrated by running a brute-force search for a sample of nodes and choosing enough cells to
reach the target recall on that sample. Well-clustered vectors need few probes; poorly clustered vectors reach the
same recall at a higher cost. The same algorithm is used for all input sizes.

The probe count grows with ``n``, so query nodes are not shuffled to their cells. The index is written once to the
shared folder, and each task streams the cells that its block of queries needs, keeping only a running top k.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    desc,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from tracklake.operators.lineage import materialize, self_cleaning
from tracklake.operators.ranking import top_k
from tracklake.operators.workers import map_batches
from tracklake.sources.task_files import TaskFileSystem

log = logging.getLogger(__name__)

TARGET_RECALL = 0.97
SIMILARITY_DECIMALS = 6
# Limits on collected and broadcast data: centroids, k-means training sample and recall calibration sample.
MAX_CELLS = 8192
FITTED_NODES = 100_000
MEASURED_NODES = 500
MIN_PROBES = 16
# A task compares about this many queries with this many cell members at a time, regardless of cell size.
TILE_SIDE = 2000

_KMEANS_ITERATIONS = 8
_PAIR_COLUMNS = "node string, other string, similarity double"
_SLICE_COMPONENTS = 1 << 17
_BLOCK_COMPONENTS = 1 << 20
_NODES_PER_FILE = 8000


@self_cleaning
def nearest_neighbours(
    vectors: DataFrame, k: int, recall: float = TARGET_RECALL
) -> DataFrame:
    """Return ``(node, other, similarity, rank)`` for the ``k`` nearest to each materialized ``(node, vector)`` row."""
    node_count = vectors.count()
    if node_count < 2:
        return vectors.selectExpr(
            "node", "node AS other", "0D AS similarity", "0 AS rank"
        ).limit(0)
    is_sampled = pmod(xxhash64("node"), lit(math.ceil(node_count / FITTED_NODES))) == 0
    sample = (
        vectors.where(is_sampled)
        .withColumn("lot", F.hash("node"))
        .toArrow()
        .sort_by([("lot", "ascending")])
    )
    cell_count = min(math.ceil(math.sqrt(node_count)), MAX_CELLS)
    centres = vectors.sparkSession.sparkContext.broadcast(
        _fit_centroids(_to_matrix(sample), cell_count)
    )

    file_count = max(
        math.ceil(node_count / _NODES_PER_FILE),
        vectors.sparkSession.sparkContext.defaultParallelism,
    )
    assigned_df = materialize(_with_nearest_cells(vectors, centres, 1))
    index_df = materialize(
        assigned_df.repartitionByRange(
            file_count, "cells", "node"
        ).sortWithinPartitions("cells", "node")
    )
    probe_count = _estimate_probe_count(
        index_df,
        sample.take(np.arange(len(sample))[-MEASURED_NODES:]),
        centres.value,
        k,
        recall,
    )
    log.info(
        "searching %d of %d cells for a recall of %.2f", probe_count, cell_count, recall
    )
    if all(map(TaskFileSystem.reach, index_df.inputFiles())):
        return _search_stored_cells(index_df, centres, probe_count, k)
    pairs_df = _search_shuffled_cells(
        materialize(_with_nearest_cells(vectors, centres, probe_count)), index_df, k
    )
    return top_k(pairs_df, ["node"], [desc("similarity"), "other"], k, "rank")


def _fit_centroids(points: np.ndarray, count: int) -> np.ndarray:
    centres = points[:count]
    for _ in range(_KMEANS_ITERATIONS):
        cluster_sums = centres * 1e-6
        for chunk in np.array_split(points, math.ceil(len(points) / TILE_SIDE)):
            np.add.at(cluster_sums, (chunk @ centres.T).argmax(axis=1), chunk)
        centres = cluster_sums / np.maximum(
            np.linalg.norm(cluster_sums, axis=1, keepdims=True), 1e-12
        )
    return centres


def _rank_cells_by_similarity(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argsort(
        -np.around(points @ centres.T, SIMILARITY_DECIMALS), axis=1, kind="stable"
    ).astype(np.int32)


def _with_nearest_cells(
    vectors: DataFrame, centres: Broadcast, count: int
) -> DataFrame:
    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            cells = _rank_cells_by_similarity(_to_matrix(batch), centres.value)[
                :, :count
            ]
            yield {
                "node": batch["node"],
                "vector": batch["vector"],
                "cells": list(cells),
            }

    output_schema = (
        f"node string, vector {dict(vectors.dtypes)['vector']}, cells array<int>"
    )
    return map_batches(
        vectors, assign_cells, output_schema, "vector", _SLICE_COMPONENTS
    )


def _estimate_probe_count(
    index_df: DataFrame, sample: pa.Table, centres: np.ndarray, k: int, recall: float
) -> int:
    """Estimate how many cells to probe to reach ``recall`` on the sample's exact nearest neighbours."""

    def search_brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            query_indices, candidate_indices, pairs = _find_nearest_pairs(
                sample, batch, k
            )
            yield pairs | {
                "row": query_indices,
                "cell": batch["cells"].flatten().take(candidate_indices),
            }

    pairs_df = map_batches(
        index_df,
        search_brute_force,
        f"{_PAIR_COLUMNS}, row bigint, cell int",
        "vector",
        _SLICE_COMPONENTS,
    )
    ground_truth = (
        top_k(pairs_df, ["row"], [desc("similarity"), "other"], k, "rank")
        .select("row", "cell")
        .toArrow()
    )
    cell_ranks = np.argsort(
        _rank_cells_by_similarity(_to_matrix(sample), centres), axis=1
    )[ground_truth["row"], ground_truth["cell"]]
    return min(
        max(int(np.quantile(cell_ranks, recall, method="higher")) + 1, MIN_PROBES),
        len(centres),
    )


def _search_stored_cells(
    index_df: DataFrame, centres: Broadcast, probe_count: int, k: int
) -> DataFrame:
    """Rank each node's ``k`` nearest neighbours within its ``probe_count`` nearest cells, without a shuffle."""
    paths = sorted(map(unquote, index_df.inputFiles()))
    files = TaskFileSystem.of(index_df.sparkSession)
    tile_side = TILE_SIDE

    def search_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for block in blocks:
            queries = _to_matrix(block)
            probe_mask = np.zeros((len(centres.value), len(block)), bool)
            for query_indices in _pieces(np.arange(len(block)), tile_side):
                probe_mask[
                    _rank_cells_by_similarity(queries[query_indices], centres.value)[
                        :, :probe_count
                    ],
                    query_indices[:, None],
                ] = True
            tiles = (
                (_pieces(np.flatnonzero(probe_mask[cell]), tile_side), members)
                for cell, members in _read_cells(
                    paths, files, probe_mask.any(axis=1), tile_side
                )
            )
            neighbours = _nearest_in_tiles(queries, tiles, k + 1)
            neighbours = neighbours.append_column(
                "node", block["node"].take(neighbours["row"].to_numpy())
            )
            neighbours, ranks = _top_k_per_row(
                neighbours.filter(pc.field("node") != pc.field("other")), k
            )
            yield {
                name: neighbours[name].combine_chunks()
                for name in ("node", "other", "similarity")
            } | {"rank": ranks}

    return map_batches(
        index_df.drop("cells"),
        search_blocks,
        f"{_PAIR_COLUMNS}, rank int",
        "vector",
        _BLOCK_COMPONENTS,
    )


def _read_cells(
    paths: list[str], files: TaskFileSystem, cell_mask: np.ndarray, side: int
) -> Iterator[tuple]:
    """Yield each selected cell's ID and members, at most ``side`` rows at a time. Files must be sorted by cell."""
    for filesystem, path in map(files.locate, paths):
        with filesystem.open_input_file(path) as input_file:
            parquet_file = pq.ParquetFile(input_file)
            if not cell_mask[
                pc.list_flatten(
                    parquet_file.read(["cells"], use_threads=False)["cells"]
                ).to_numpy()
            ].any():
                continue
            for batch in parquet_file.iter_batches(side, use_threads=False):
                cell_ranges = np.unique(
                    batch["cells"].flatten().to_numpy(),
                    return_index=True,
                    return_counts=True,
                )
                yield from (
                    (cell, batch.slice(start, size))
                    for cell, start, size in zip(*cell_ranges)
                    if cell_mask[cell]
                )


def _nearest_in_tiles(
    queries: np.ndarray, tiles: Iterable[tuple], count: int
) -> pa.Table:
    """Return each query's ``count`` nearest neighbours as ``(row, other, similarity)``.

    Each tile pairs chunks of query indices with the cell members to compare them against.
    """
    top_scores = np.full((len(queries), count), -np.inf)
    buffer, buffered_count = [], 0
    for query_chunks, members in tiles:
        candidates = _to_matrix(members)
        tie_penalty = _tie_break_penalty(members["node"].to_numpy(zero_copy_only=False))
        for chunk in query_chunks:
            dot_products = queries[chunk] @ candidates.T
            # Most queries can be skipped: no candidate reaches their lowest top score, even after rounding up.
            can_improve = (
                dot_products.max(axis=1)
                >= top_scores[chunk, 0] - 0.1**SIMILARITY_DECIMALS
            )
            query_indices = chunk[can_improve]
            similarities = np.around(dot_products[can_improve], SIMILARITY_DECIMALS)
            candidate_indices = np.argpartition(
                tie_penalty - similarities, min(count, len(candidates)) - 1
            )[:, :count]
            tile_scores = np.take_along_axis(similarities, candidate_indices, axis=1)
            top_scores[query_indices] = np.sort(
                np.hstack([top_scores[query_indices], tile_scores])
            )[:, -count:]
            in_top_k = tile_scores >= top_scores[query_indices, :1]
            pairs = {
                "row": query_indices[in_top_k.nonzero()[0]],
                "other": members["node"].take(candidate_indices[in_top_k]),
            }
            buffer.append(pa.table(pairs | {"similarity": tile_scores[in_top_k]}))
            buffered_count += len(buffer[-1])
            if buffered_count > 2 * top_scores.size:
                buffer = [_top_k_per_row(pa.concat_tables(buffer), count)[0]]
                buffered_count = 0
    return _top_k_per_row(pa.concat_tables(buffer), count)[0]


def _top_k_per_row(pairs: pa.Table, count: int) -> tuple[pa.Table, np.ndarray]:
    """Return the ``count`` most similar pairs per ``row`` and their ranks, breaking ties by smallest node ID."""
    sort_keys = [
        ("row", "ascending"),
        ("similarity", "descending"),
        ("other", "ascending"),
    ]
    sorted_pairs = pairs.combine_chunks().sort_by(sort_keys)
    query_indices = sorted_pairs["row"].to_numpy()
    ranks = (
        np.arange(len(query_indices))
        - np.searchsorted(query_indices, query_indices)
        + 1
    )
    return sorted_pairs.filter(ranks <= count), ranks[ranks <= count]


def _pieces(rows: np.ndarray, size: int) -> list[np.ndarray]:
    return np.array_split(rows, math.ceil(len(rows) / size))


def _search_shuffled_cells(
    query_df: DataFrame, index_df: DataFrame, k: int
) -> DataFrame:
    """Find each node's nearest neighbours per tile, as a fallback when only Spark can access the shared folder.

    Each cell is tiled as a grid of queries by members. Each node is shuffled once for every cell that it probes.
    """
    exploded_dfs = [
        df.select("node", "vector", explode("cells").alias("cell"))
        for df in (query_df, index_df)
    ]
    grid_rows_df, grid_columns_df = (
        df.groupBy("cell").agg(ceil(F.count("*") / TILE_SIDE).alias(name))
        for df, name in zip(exploded_dfs, ("lines", "columns"))
    )
    grids_df = broadcast(materialize(grid_rows_df.join(grid_columns_df, "cell")))

    def group_by_tile(rows: DataFrame, salted_axis: str, replicated_axis: str):
        salted_df = rows.join(grids_df, "cell").withColumn(
            salted_axis, pmod(xxhash64("node"), f"{salted_axis}s")
        )
        replicated_df = salted_df.withColumn(
            replicated_axis, expr(f"explode(sequence(0L, {replicated_axis}s - 1))")
        )
        return replicated_df.select("cell", "line", "column", "node", "vector").groupBy(
            "cell", "line", "column"
        )

    def search_tile(nodes: pa.Table, candidates: pa.Table) -> pa.Table:
        return pa.table(_find_nearest_pairs(nodes, candidates, k)[2])

    tiles = group_by_tile(exploded_dfs[0], "line", "column").cogroup(
        group_by_tile(exploded_dfs[1], "column", "line")
    )
    return tiles.applyInArrow(search_tile, _PAIR_COLUMNS)


def _find_nearest_pairs(
    nodes, candidates, k: int
) -> tuple[np.ndarray, np.ndarray, dict]:
    """Return the row indices and pairs for up to ``k + 1`` nearest candidates per node, excluding self-matches."""
    node_ids, candidate_ids = (
        table["node"].to_numpy(zero_copy_only=False) for table in (nodes, candidates)
    )
    similarities = np.zeros((len(nodes), len(candidates)))
    if similarities.size:
        similarities = np.around(
            _to_matrix(nodes) @ _to_matrix(candidates).T, SIMILARITY_DECIMALS
        )
    top_indices = np.argpartition(
        _tie_break_penalty(candidate_ids) - similarities, min(k, len(candidates) - 1)
    )[:, : k + 1]
    query_indices = np.arange(len(nodes)).repeat(top_indices.shape[1])
    candidate_indices = top_indices.ravel()
    is_not_self = node_ids[query_indices] != candidate_ids[candidate_indices]
    query_indices = query_indices[is_not_self]
    candidate_indices = candidate_indices[is_not_self]
    pairs = {
        "node": pa.array(node_ids[query_indices], pa.string()),
        "other": pa.array(candidate_ids[candidate_indices], pa.string()),
    }
    return (
        query_indices,
        candidate_indices,
        pairs | {"similarity": similarities[query_indices, candidate_indices]},
    )


def _tie_break_penalty(node_ids: np.ndarray) -> np.ndarray:
    """Return penalties below the similarity precision, so they only break ties in favour of the smallest node ID."""
    return (
        np.argsort(np.argsort(node_ids))
        * 0.1 ** (SIMILARITY_DECIMALS + 1)
        / max(len(node_ids), 1)
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.stack(rows["vector"].to_numpy(zero_copy_only=False)).astype(float)
