"""Test graph operators on worst-case topologies: long chains, stars and rings of cliques."""

from itertools import pairwise
from random import Random
from unittest.mock import Mock

import pytest

from tests.support import plain
from tracklake.operators import communities, graphs
from tracklake.operators.communities import detect_communities
from tracklake.operators.components import connected_components
from tracklake.sources.small_tables import create_local_df

STAR_EDGES = [("hub", f"leaf{i}") for i in range(200)]


def make_chain_edges(length: int) -> list[tuple[str, str]]:
    return list(pairwise(f"link{i}" for i in Random(1).sample(range(length), length)))


def create_edges_df(spark, graph: plain.Graph):
    rows = [
        (node, neighbor, weight)
        for node, neighbors in graph.items()
        for neighbor, weight in neighbors.items()
    ]
    return create_local_df(spark, rows, "node string, other string, weight bigint")


def test_connected_components_converges_on_long_chain(spark):
    graph = plain.build_cooccurrence_graph([*make_chain_edges(300), *STAR_EDGES])
    roots = dict(connected_components(create_edges_df(spark, graph)).collect())
    assert {node: roots.get(node, node) for node in graph} == plain.components(graph)


def test_pagerank_converges_on_bipartite_graphs(spark):
    graph = plain.build_cooccurrence_graph(
        [*make_chain_edges(30), *STAR_EDGES, *STAR_EDGES[:5]]
    )
    assert dict(
        graphs.pagerank(create_edges_df(spark, graph)).collect()
    ) == pytest.approx(plain.pagerank(graph), rel=1e-3)


def test_bfs_has_no_depth_limit_and_breaks_ties_by_smallest_source(spark, monkeypatch):
    monkeypatch.setattr(graphs, "LAYERS_PER_UNION", 3)
    graph = plain.build_cooccurrence_graph([*pairwise("zmabcdefgh"), ("x", "y")])
    reached = graphs.find_nearest_sources(
        create_edges_df(spark, graph),
        create_local_df(spark, [("z",), ("a",)], "node string"),
    )
    expected_chain_rows = [(node, hops, "a") for hops, node in enumerate("abcdefgh")]
    assert sorted(reached.collect()) == [
        *expected_chain_rows,
        ("m", 1, "a"),
        ("z", 0, "z"),
    ]


def test_community_detection_does_not_split_cliques_or_stars(spark):
    cliques = [[f"{clique}-{member}" for member in range(6)] for clique in range(6)]
    bridges = [(left[0], right[1]) for left, right in pairwise([*cliques, cliques[0]])]
    graph = plain.build_cooccurrence_graph([*cliques, *bridges, *STAR_EDGES])
    community_by_node = dict(
        detect_communities(create_edges_df(spark, graph)).collect()
    )
    assert len({community_by_node[node] for edge in STAR_EDGES for node in edge}) == 1
    assert [
        len({community_by_node[node] for node in clique}) for clique in cliques
    ] == [1] * 6
    assert len(set(community_by_node.values())) == 7


def test_community_detection_converges_quickly_when_hub_candidates_exceed_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(
        communities, "_admitted", admitted_spy := Mock(wraps=communities._admitted)
    )
    graph = plain.build_cooccurrence_graph(
        [
            ["hub", *(f"{clique}-{member}" for member in range(2 + clique % 3))]
            for clique in range(2000)
        ]
    )
    community_by_node = dict(
        detect_communities(create_edges_df(spark, graph)).collect()
    )
    assert admitted_spy.call_count <= 12
    assert (
        plain.modularity(graph, community_by_node)
        >= plain.modularity(graph, plain.louvain(graph)) - 0.08
    )


def test_community_detection_converges_quickly_on_chain_with_increasing_weights(
    spark, monkeypatch
):
    monkeypatch.setattr(
        communities, "_admitted", admitted_spy := Mock(wraps=communities._admitted)
    )
    graph = plain.build_cooccurrence_graph(edges := make_chain_edges(2000))
    for weight, (node, neighbor) in enumerate(edges, 1):
        graph[node][neighbor] = graph[neighbor][node] = weight
    community_by_node = dict(
        detect_communities(create_edges_df(spark, graph)).collect()
    )
    assert admitted_spy.call_count <= 30
    assert (
        plain.modularity(graph, community_by_node)
        >= plain.modularity(graph, plain.louvain(graph)) - 0.05
    )


def test_bfs_does_not_rescan_visited_edges_on_long_path(spark, monkeypatch):
    stored_edges = []
    original_store = graphs._stored_by_bucket
    monkeypatch.setattr(
        graphs,
        "_stored_by_bucket",
        lambda edges: stored_edges.append(original_store(edges)) or stored_edges[-1],
    )
    graph = plain.build_cooccurrence_graph(
        [*STAR_EDGES, *pairwise(["leaf0", *"abcdef"])]
    )
    reached = graphs.find_nearest_sources(
        create_edges_df(spark, graph),
        create_local_df(spark, [("hub",), ("alone",)], "node string"),
    )
    assert {("f", 7, "hub"), ("alone", 0, "alone")} <= set(reached.collect())
    assert [count for _, count in stored_edges][:3] == [412, 11, 5]
