"""Centrality and shortest paths on undirected graphs, represented as ``arcs``: one row per edge and direction."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    expr,
    lit,
    pmod,
    try_divide,
    zeroifnull,
)

from tracklake.operators.joins import lookup_join, with_group_stats
from tracklake.operators.lineage import materialize, materialize_measured, release

STEPS_PER_JOB = 7
LAYERS_PER_UNION = 32
ARC_BUCKETS = 4096


def symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    """Expand each ``(node, other, weight)`` edge into an arc in each direction."""
    return edges_df.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)", "weight"
    )


def pagerank(
    arcs: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``, with relative error at most ``tolerance``.

    Scores are scaled to a mean of 1 while iterating. Once a power iteration would change no score by more
    than ``tolerance * (1 - damping)``, each is provably within the tolerance. An undirected graph has a
    real spectrum, so Chebyshev acceleration converges in under a third of the plain power iterations.
    """
    normalized_arcs_df = with_group_stats(
        arcs, ["node"], volume=F.sum("weight")
    ).selectExpr("node", "other", "weight / volume")
    nodes_df = arcs.select("node").distinct()
    # Zero-weight self-loops carry each node's previous scores forward, avoiding a second join per iteration.
    transitions_df = materialize(
        nodes_df.selectExpr("node", "node AS other", "0D AS share").union(
            normalized_arcs_df
        )
    )
    scores_df = nodes_df.selectExpr("node", "1D AS score", "1D AS previous")
    factors = _chebyshev_factors(damping)
    while True:
        previous_scores_df = scores_df
        for factor in islice(factors, STEPS_PER_JOB):
            scores_df = _pagerank_step(transitions_df, scores_df, damping, factor)
        scores_df, metrics = materialize_measured(
            scores_df, nodes=count("*"), move=expr("max(abs(plain - previous))")
        )
        release(previous_scores_df)
        if not metrics["nodes"] or metrics["move"] <= tolerance * (1 - damping):
            return scores_df.select(
                "node", try_divide("plain", lit(metrics["nodes"])).alias("score")
            )


def _pagerank_step(
    transitions_df: DataFrame, scores_df: DataFrame, damping: float, factor: float
) -> DataFrame:
    return (
        lookup_join(transitions_df, scores_df, ["node"])
        .groupBy("other")
        .agg(
            (1 - damping + damping * expr("sum(share * score)")).alias("plain"),
            expr("max(if(node = other, score, NULL)) AS previous"),
            expr("max(if(node = other, previous, NULL)) AS earlier"),
        )
        .selectExpr(
            "other AS node",
            f"earlier + double({factor}) * (plain - earlier) AS score",
            "previous",
            "plain",
        )
    )


def _chebyshev_factors(damping: float) -> Iterator[float]:
    """Yield the weights of the Chebyshev semi-iterative method (Golub and Varga, 1961)."""
    yield 1.0
    factor = 2.0
    while True:
        factor = 1 / (1 - damping**2 * factor / 4)
        yield factor


def find_nearest_sources(arcs: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` (the smallest on ties) and distance in ``hops``.

    Runs a multi-source breadth-first search. A node's neighbours are in the same or an adjacent layer,
    so each iteration checks only the last two layers instead of the full visited set.

    Arcs are stored sorted by node hash bucket, so a small frontier reads only the pages for its buckets.
    Whenever half of the stored arcs start at visited nodes, the table is rewritten without those arcs.
    """
    bucket = pmod(F.hash("node"), lit(ARC_BUCKETS))
    degrees_df = materialize(arcs.groupBy("node").agg(count("*").alias("degree")))
    adjacency_df = lookup_join(
        arcs.select("node", "other"),
        degrees_df.toDF("other", "other_degree"),
        ["other"],
    )
    active_arcs_df, arc_count = _stored_by_bucket(
        adjacency_df.withColumn("bucket", bucket)
    )

    def materialize_layer(nodes_df: DataFrame) -> tuple[DataFrame, dict]:
        return materialize_measured(
            nodes_df, buckets=collect_set(bucket), arcs=zeroifnull(F.sum("degree"))
        )

    seeds_df = sources_df.select("node").distinct().join(degrees_df, "node", "left")
    frontier_df, metrics = materialize_layer(
        seeds_df.selectExpr("node", "0 AS hops", "node AS source", "degree")
    )
    previous_frontier_df = frontier_df
    layers = [frontier_df]
    visited_arc_count = 0
    while metrics["buckets"]:
        neighbours_df = (
            lookup_join(
                active_arcs_df.where(
                    f"bucket IN ({', '.join(map(str, metrics['buckets']))})"
                ),
                frontier_df,
                ["node"],
            )
            .groupBy("other")
            .agg(F.min("hops") + 1, F.min("source"), F.min("other_degree"))
            .toDF(*frontier_df.columns)
        )
        visited_arc_count += metrics["arcs"]
        unvisited_df = neighbours_df.join(
            frontier_df.union(previous_frontier_df), "node", "left_anti"
        )
        previous_frontier_df, (frontier_df, metrics) = frontier_df, materialize_layer(
            unvisited_df
        )
        if metrics["buckets"] and 2 * visited_arc_count >= arc_count:
            pruned_arcs_df = lookup_join(
                active_arcs_df, reduce(DataFrame.union, layers), ["node"], "left_anti"
            )
            previous_arcs_df = active_arcs_df
            (active_arcs_df, arc_count), visited_arc_count = (
                _stored_by_bucket(pruned_arcs_df),
                0,
            )
            release(previous_arcs_df)
        layers.append(frontier_df)
        if len(layers) == LAYERS_PER_UNION:
            layers = [materialize(reduce(DataFrame.union, layers))]
    release(active_arcs_df, degrees_df)
    return reduce(DataFrame.union, layers).drop("degree")


def _stored_by_bucket(arcs: DataFrame) -> tuple[DataFrame, int]:
    materialized_df, metrics = materialize_measured(
        arcs.sortWithinPartitions("bucket"), arcs=count("*")
    )
    return materialized_df, metrics["arcs"]
