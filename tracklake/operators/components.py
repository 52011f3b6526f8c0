"""Connected components using the alternating large-star/small-star algorithm.

Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond", 2014. The number of iterations is logarithmic rather than linear in the length of the
longest chain, and the number of edges never grows.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count_if, lit

from tracklake.operators.joins import with_group_stats
from tracklake.operators.lineage import materialize_measured, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root`` (minimum node), given edges ``(node, other)``.

    Roots and isolated nodes are omitted from the result.
    """
    oriented_edges = edges.where("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS root"
    )
    links, link_count = _materialize_links(
        oriented_edges.withColumn("moved", lit(True))
    )
    steps = cycle([_large_star, _small_star])
    unchanged_steps = 0
    while link_count and unchanged_steps < 2:
        (links, changed_count), previous_links = (
            _materialize_links(next(steps)(links.drop("moved"))),
            links,
        )
        release(previous_links)
        unchanged_steps = 0 if changed_count else unchanged_steps + 1
    return links.drop("moved")


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    symmetric_edges = links.selectExpr(
        "stack(2, node, root, root, node) AS (centre, neighbour)"
    )
    return (
        with_group_stats(symmetric_edges, ["centre"], lowest=F.min("neighbour"))
        .where("neighbour > centre")
        .selectExpr(
            "neighbour AS node",
            "least(lowest, centre) AS root",
            "lowest < centre AS moved",
        )
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return with_group_stats(links, ["node"], lowest=F.min("root")).selectExpr(
        "if(root = lowest, node, root) AS node",
        "lowest AS root",
        "root != lowest AS moved",
    )


def _materialize_links(links: DataFrame) -> tuple[DataFrame, int]:
    """Deduplicate and materialize the links, and count those that changed."""
    distinct_links = links.groupBy("node", "root").agg(bool_or("moved").alias("moved"))
    materialized_links, stats = materialize_measured(
        distinct_links, moved=count_if("moved")
    )
    return materialized_links, stats["moved"]
