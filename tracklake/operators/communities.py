"""Modularity-based community detection by parallel greedy merging.

Every node starts as its own community. In each iteration, every community proposes a merge with the
neighbour that gives the highest modularity gain; non-conflicting merges are applied, and the graph is
contracted. The algorithm stops when no merge increases modularity, and it guarantees that

* each community is connected, because only neighbours merge;
* modularity increases in every iteration, and ends no lower than that of the connected components;
* the result is deterministic, because gains are exact and ties are broken by hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, zeroifnull

from tracklake.operators.joins import lookup_join
from tracklake.operators.lineage import materialize, materialize_measured, release

# Merge proposals are hashed into buckets (waves), each 1% larger than the last. A 32-bit hash gives at most 2,000 per target.
WAVES_PER_DOUBLING = 64


def detect_communities(arcs: DataFrame) -> DataFrame:
    """Assign a ``community`` label to each ``node``, given arcs ``(node, other, weight)`` with integer weights."""
    total_weight = arcs.agg(zeroifnull(F.sum("weight"))).first()[0]
    merge_history = []
    graph = arcs.select("node", "other", "weight")
    while True:
        proposals, stats = materialize_measured(
            _find_merge_targets(graph, total_weight), picks=count("*")
        )
        if not stats["picks"]:
            break
        merge_history.append(
            materialize(
                _admitted(
                    _select_non_conflicting_merges(proposals, len(merge_history)),
                    total_weight,
                )
            )
        )
        graph, previous_graph = (
            materialize(_contract_graph(graph, proposals, merge_history[-1])),
            graph,
        )
        release(previous_graph, proposals)
    release(graph, proposals)

    # Later iterations have progressively fewer merges, so composing them in reverse order is cheap.
    while len(merge_history) > 1:
        later_merges = merge_history.pop()
        earlier_merges = merge_history.pop()
        merge_history.append(
            materialize(
                _relabel_communities(earlier_merges, "host", later_merges).union(
                    later_merges
                )
            )
        )
        release(later_merges, earlier_merges)
    nodes = arcs.selectExpr("node", "node AS host").distinct()
    return (
        _relabel_communities(nodes, "host", merge_history[0])
        if merge_history
        else nodes
    ).toDF("node", "community")


def _modularity_gain_expr(total_weight: int, target_volume_expr: str) -> str:
    """Build SQL for the modularity gain, scaled by a constant, of merging into a target of the given volume."""
    return f"CAST(weight AS decimal(18,0)) * {total_weight} - CAST(volume AS decimal(18,0)) * ({target_volume_expr})"


def _find_merge_targets(arcs: DataFrame, total_weight: int) -> DataFrame:
    """Find each community's best merge target (``host``). In a ``mutual`` pair, keep only the smaller one's proposal."""
    volumes = arcs.groupBy("node").agg(F.sum("weight").alias("volume"))
    edges = arcs.where("node != other").withColumnRenamed("other", "host")
    pair_key = "least(node, host), greatest(node, host)"
    score_expr = f"struct({_modularity_gain_expr(total_weight, 'host_volume')} AS gain, xxhash64({pair_key}) AS lot)"
    return (
        lookup_join(
            lookup_join(edges, volumes, ["node"]),
            volumes.toDF("host", "host_volume"),
            ["host"],
        )
        .selectExpr("*", f"{score_expr} AS merit")
        .where("merit.gain > 0")
        .groupBy("node")
        .agg(expr("max(struct(merit, host, weight, volume, host_volume)) AS pick"))
        .selectExpr("node", "pick.*")
        .selectExpr("*", f"count(*) OVER (PARTITION BY {pair_key}) = 2 AS mutual")
        .where(
            "NOT mutual OR volume < host_volume OR (volume = host_volume AND node < host)"
        )
    )


def _select_non_conflicting_merges(picks: DataFrame, iteration: int) -> DataFrame:
    """Keep the merge proposals whose source is active in this iteration and whose target is not.

    A source is active if its proposal is mutual or no other community targets it. The rest are sampled by
    hash with probability 1/2, so a constant fraction merges even when the proposals form one long chain.
    """
    targets = picks.selectExpr("host AS node", "true AS wanted").distinct()
    active_proposals = picks.join(targets, "node", "left").where(
        f"mutual OR wanted IS NULL OR hash(node, {iteration}) < 0"
    )
    return lookup_join(
        active_proposals,
        active_proposals.selectExpr("node AS host"),
        ["host"],
        "left_anti",
    )


def _contract_graph(arcs: DataFrame, picks: DataFrame, merges: DataFrame) -> DataFrame:
    """Apply the merges to the graph and prune communities that have no positive-gain merge.

    Gains are additive when neighbours merge, so pruning is safe. Arcs to pruned nodes become self-loops to preserve volumes.
    """
    active_nodes = picks.selectExpr("explode(array(node, host)) AS node").distinct()
    node_mapping = active_nodes.join(merges, "node", "left").selectExpr(
        "node", "nvl(host, node) AS place"
    )
    joined_df = lookup_join(
        lookup_join(arcs, node_mapping, ["node"]),
        node_mapping.toDF("other", "other_place"),
        ["other"],
        "left",
    )
    relabelled_arcs = joined_df.selectExpr(
        "place AS node", "nvl(other_place, place) AS other", "weight"
    )
    return relabelled_arcs.groupBy("node", "other").agg(F.sum("weight").alias("weight"))


def _admitted(picks: DataFrame, total_weight: int) -> DataFrame:
    """Accept proposals whose gain stays positive even if the target absorbs all sources in the same or earlier buckets.

    A target can absorb only so much volume before further merges stop increasing modularity. Proposals
    are hashed into buckets (``wave``) of geometrically increasing size, and rehashed whenever the target
    grows. One iteration therefore fills nearly all remaining capacity, however small it is relative to demand.
    The first proposal for each target is always accepted; a mutual proposal, if any, comes first.
    """
    bucket_expr = (
        f"floor({WAVES_PER_DOUBLING} * log2(1 + abs(double(hash(node, host_volume)))))"
    )
    bucketed_df = picks.withColumn("wave", expr(f"if(mutual, -1, {bucket_expr})"))
    bucket_stats = (
        bucketed_df.groupBy("host", "wave")
        .agg(F.sum("volume").alias("wave_volume"), F.min("node").alias("first_in_wave"))
        .selectExpr(
            "*", "sum(wave_volume) OVER (PARTITION BY host ORDER BY wave) AS crowd"
        )
    )
    is_first = "crowd = wave_volume AND node = first_in_wave"
    has_positive_gain = (
        f"{_modularity_gain_expr(total_weight, 'host_volume + crowd - volume')} > 0"
    )
    return (
        bucketed_df.join(bucket_stats, ["host", "wave"])
        .where(f"({is_first}) OR {has_positive_gain}")
        .select("node", "host")
    )


def _relabel_communities(rows: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace each community in ``column`` with its merge target, if it has one."""
    joined_df = lookup_join(rows, merges.toDF(column, "_joined"), [column], "left")
    return joined_df.withColumn(column, coalesce("_joined", column)).select(
        *rows.columns
    )
