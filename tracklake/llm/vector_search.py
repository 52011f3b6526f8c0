"""Exact top-k search by inner product over vector-approximation files.

Weber, Schek and Blott, "A Quantitative Analysis and Performance Study for Similarity-Search Methods in
High-Dimensional Spaces", 1998. Each dimension is quantised into equal-frequency cells. Scanning the cell
indices gives a lower and an upper bound for every score. Because scores are similarities, exact vectors are
then read in descending order of upper bound, until no unread vector can reach the k-th score.

Vectors and queries are partitioned into fixed-size blocks, so neither side is collected or broadcast. The files
are written once to the shared folder and never shuffled. Each task searches a stripe of files for one block of
queries, using the scores found in one file to prune most vectors in the next.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
)

from tracklake.llm.arrays import RaggedArray
from tracklake.llm.vector_files import VectorFile, write_vector_file
from tracklake.operators.joins import deterministic_salt
from tracklake.operators.lineage import materialize, materialize_measured, self_cleaning
from tracklake.operators.ranking import top_k
from tracklake.operators.workers import map_batches
from tracklake.sources import storage
from tracklake.sources.scratch import TemporaryFolder
from tracklake.sources.task_files import TaskFileSystem

# Vector components per file and per query block, and the number of score bounds a task computes at once.
FILE_COMPONENTS = 1 << 19
QUERY_COMPONENTS = 1 << 17
_BOUNDS_BATCH_SIZE = 1 << 20
MAX_STRIPE_FILES = 64


class TopNeighbors(NamedTuple):
    """The running top-k results for a query, in descending order of score."""

    ids: np.ndarray = np.empty(0, np.int64)
    scores: np.ndarray = np.empty(0, np.int64)


def to_fixed_point(vector_col: str, scale: int) -> Column:
    """Convert each component ``x`` to the integer ``floor(scale * x)``, or null if that is non-finite or too large."""
    scaled = transform(vector_col, lambda component: component.cast("double") * scale)
    return transform(
        scaled, lambda component: when(F.abs(component) < 2.0**62, floor(component))
    )


@self_cleaning
def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    cell_bits: int = 4,
    file_components: int = FILE_COMPONENTS,
    query_components: int = QUERY_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. Ties are broken by the smaller id, and a query never
    matches its own id. Shorter vectors are zero-padded. A row is dropped if its id, its vector or any component
    is null, or if its L2 norm is 2**31 or more, which could overflow a score. Duplicate vectors are ranked
    separately. Identical queries are deduplicated, and different queries with the same id share one ranking. If
    either input is empty, so is the result. Executors access the shared folder through Arrow file systems.
    """
    if k < 1 or not 1 <= cell_bits <= 8:
        raise ValueError(
            "k must be at least 1, and a cell number takes from 1 to 8 bits"
        )
    metrics = {"rows": count("*"), "width": F.max(size("vector"))}
    valid_vectors, vector_stats = materialize_measured(
        _filter_valid_vectors(vectors), **metrics
    )
    valid_queries, query_stats = materialize_measured(
        _filter_valid_vectors(queries).distinct(), **metrics
    )
    n_dims = max(vector_stats["width"] or 1, query_stats["width"] or 1)
    n_files = max(math.ceil(vector_stats["rows"] * n_dims / file_components), 1)
    n_blocks = max(math.ceil(query_stats["rows"] * n_dims / query_components), 1)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_stripes = min(
        math.ceil(max(n_files / MAX_STRIPE_FILES, parallelism / n_blocks)), n_files
    )

    files = _write_block_files(_pack_blocks(valid_vectors, n_files), n_dims, cell_bits)
    stripes = files.groupBy((col("file") % n_stripes).alias("stripe")).agg(
        collect_list("path").alias("paths")
    )
    n_partitions = min(2 * n_stripes * n_blocks, 100_000)
    tiles = _replicate_blocks(stripes, "block", n_blocks, n_partitions).join(
        _replicate_blocks(
            _pack_blocks(valid_queries, n_blocks), "stripe", n_stripes, n_partitions
        ).hint("merge"),
        ["stripe", "block"],
    )
    ranked = top_k(
        _search_tiles(tiles, n_dims, k),
        ["query_id"],
        [desc("score"), "vec_id"],
        k,
        "rank",
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def search_file(
    file: VectorFile,
    query_ids: np.ndarray,
    queries: np.ndarray,
    top_results: list[TopNeighbors],
    k: int,
) -> Iterator[TopNeighbors]:
    """Yield each query's top ``k`` after merging its current ``top_results`` with the vectors in ``file``."""
    batch_size = max(_BOUNDS_BATCH_SIZE // len(file.ids), 1)
    kth = max(len(file.ids) - k, 0)
    for start in range(0, len(queries), batch_size):
        batch = slice(start, start + batch_size)
        lower_bounds, upper_bounds = file.score_bounds(queries[batch])
        is_self_match = query_ids[batch, None] == file.ids
        lower_bounds[is_self_match] = -np.inf
        lower_bounds.partition(kth, axis=1)
        is_candidate = (upper_bounds >= lower_bounds[:, [kth]]) & ~is_self_match
        for query, bounds, candidate_mask, best in zip(
            queries[batch], upper_bounds, is_candidate, top_results[batch]
        ):
            yield _refine_top_k(
                file, query, bounds, np.flatnonzero(candidate_mask), best, k
            )


def _refine_top_k(
    file: VectorFile,
    query: np.ndarray,
    upper_bounds: np.ndarray,
    candidates: np.ndarray,
    best: TopNeighbors,
    k: int,
) -> TopNeighbors:
    """Score ``candidates`` by descending upper bound, doubling the batch size, until none can enter the top ``k``."""

    def prune(row_indices: np.ndarray) -> np.ndarray:
        return (
            row_indices
            if len(best.ids) < k
            else row_indices[upper_bounds[row_indices] >= best.scores[-1]]
        )

    candidates, batch_size = prune(candidates), 2 * k
    candidates = candidates[np.argsort(-upper_bounds[candidates])]
    while len(candidates):
        ids = np.concatenate([best.ids, file.ids[candidates[:batch_size]]])
        scores = np.concatenate(
            [best.scores, file.read(candidates[:batch_size]) @ query]
        )
        top_indices = np.lexsort((ids, -scores))[:k]
        best = TopNeighbors(ids[top_indices], scores[top_indices])
        candidates = prune(candidates[batch_size:])
        batch_size = 2 * batch_size
    return best


def _write_block_files(blocks: DataFrame, n_dims: int, cell_bits: int) -> DataFrame:
    """Write each block and return its number (``file``) and ``path``. Unique paths make task retries safe."""
    spark = blocks.sparkSession
    root = storage.qualify_path(spark, TemporaryFolder(spark).path)
    task_fs = TaskFileSystem.of(spark)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in _iter_rows(batches):
            path = f"{root}/{uuid.uuid4().hex}"
            vectors = _to_matrix(row["vectors"].values, n_dims)
            write_vector_file(
                path, task_fs, row["block_ids"].values.to_numpy(), vectors, cell_bits
            )
            yield {"file": [row["block"].as_py()], "path": [path]}

    return materialize(map_batches(blocks, write_partition, "file int, path string"))


def _search_tiles(tiles: DataFrame, n_dims: int, k: int) -> DataFrame:
    """Return each query's top ``k`` within each stripe of files."""
    task_fs = TaskFileSystem.of(tiles.sparkSession)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in _iter_rows(batches):
            query_ids = row["block_ids"].values.to_numpy()
            queries = _to_matrix(row["vectors"].values, n_dims)
            top_results = [TopNeighbors()] * len(queries)
            for path in row["paths"].as_py():
                with VectorFile(path, task_fs) as file:
                    top_results = list(
                        search_file(file, query_ids, queries, top_results, k)
                    )
            ids, scores = zip(*top_results)
            yield {
                "query_id": np.repeat(
                    query_ids, [len(result_ids) for result_ids in ids]
                ),
                "vec_id": np.concatenate(ids),
                "score": np.concatenate(scores),
            }

    return map_batches(
        tiles, search_partition, "query_id bigint, vec_id bigint, score bigint"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, component: acc + F.pow(component, 2)
    )
    return typed.where(isnotnull("vec_id") & (squared_norm < 2.0**62))


def _pack_blocks(vectors: DataFrame, n_blocks: int) -> DataFrame:
    bucketed = vectors.withColumn(
        "block", pmod(deterministic_salt(vectors), lit(n_blocks)).cast("int")
    )
    packed = (
        bucketed.repartition("block")
        .groupBy("block")
        .agg(collect_list(struct("vec_id", "vector")).alias("rows"))
    )
    return packed.selectExpr(
        "block", "rows.vec_id AS block_ids", "rows.vector AS vectors"
    )


def _replicate_blocks(
    blocks: DataFrame, replica_col: str, n_replicas: int, n_partitions: int
) -> DataFrame:
    replicated = blocks.withColumn(
        replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
    )
    return replicated.repartition(n_partitions, "stripe", "block")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield {name: batch[name][row_index] for name in batch.schema.names}


def _to_matrix(list_array: pa.Array, n_dims: int) -> np.ndarray:
    vectors = RaggedArray.of_lists(list_array)
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[vectors.owners, vectors.places] = vectors.values
    return matrix
