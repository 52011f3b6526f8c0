"""Dense node embeddings computed from sparse weighted edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, xxhash64

from tracklake.operators.joins import lookup_join


def l2_normalise(vector_col: str, target_norm: float = 1.0) -> Column:
    """Scale a vector to the given L2 norm. Zero vectors remain zero."""
    scale_expr = f"squares -> transform({vector_col}, x -> if(squares > 0, x * {target_norm!r}D / sqrt(squares), 0D))"
    return expr(
        f"aggregate({vector_col}, 0D, (squares, x) -> squares + x * x, {scale_expr})"
    )


def embed(
    edges: DataFrame, dimensions: int, smoothing_iterations: int = 0
) -> DataFrame:
    """Compute a unit ``vector`` for each ``node`` from the weighted edges ``(node, context, weight)``.

    Each context gets a random projection vector from its hash bits, and each node is the weighted
    sum of its context vectors, so nodes with similar contexts have similar embeddings. Each smoothing
    iteration recomputes the context vectors from their nodes and propagates them back, which also
    captures indirect connections (Chen et al., "Fast and Accurate Network Embeddings via Very
    Sparse Random Projection", 2019). Only sums are shuffled, however many nodes a context has.
    """

    def aggregate_vectors(
        df: DataFrame, key: str, coordinate_template: str
    ) -> DataFrame:
        sum_exprs = ", ".join(
            f"sum(weight * {coordinate_template.format(axis)})"
            for axis in range(dimensions)
        )
        return (
            df.groupBy(key)
            .agg(expr(f"array({sum_exprs}) AS total"))
            .select(key, l2_normalise("total").alias("vector"))
        )

    if dimensions > 64:
        raise ValueError("a context's hash has bits for at most 64 dimensions")
    node_vectors = aggregate_vectors(
        edges.withColumn("bits", xxhash64("context")),
        "node",
        "(2 * getbit(bits, {}) - 1)",
    )
    for _ in range(smoothing_iterations):
        context_vectors = aggregate_vectors(
            lookup_join(edges, node_vectors, ["node"]), "context", "vector[{}]"
        )
        node_vectors = aggregate_vectors(
            lookup_join(edges, context_vectors, ["context"]), "node", "vector[{}]"
        )
    return node_vectors
