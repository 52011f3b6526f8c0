"""Naive Python reference implementations for logic that cannot be expressed in SQL."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq

Graph = dict[str, Counter]


def read_table(source_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()


def get_latest_records(source_dir: str) -> list[dict]:
    """Return the latest catalog record for each track."""
    records = read_table(source_dir, "catalog_tracks")
    records.sort(
        key=lambda record: (
            record["run_date"],
            record["landed_at"],
            record["record_id"],
        )
    )
    return list(
        {
            record["id"]: record for record in records if record["id"] is not None
        }.values()
    )


def primary_artist_name(record: dict) -> str | None:
    """Return the name of a chart record's artist, or of a catalog record's first artist."""
    artist = (
        record["artist"] if "artist" in record else (record["artists"] or [None])[0]
    )
    return artist and artist["name"]


def name_key(name: str | None) -> str | None:
    return name and name.strip(" ").lower()


def fuzzy_name_key(name: str | None) -> str:
    normalized = unicodedata.normalize("NFKD", name or "").lower()
    return "".join(char for char in normalized if unicodedata.category(char)[0] in "LN")


def strip_version_suffix(title: str | None) -> str:
    return min(
        ((title or "").partition(delimiter)[0] for delimiter in (" (", " [", " - ")),
        key=len,
    )


def edit_distance(left: str, right: str) -> int:
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        current_row = [i]
        for j, right_char in enumerate(right):
            current_row.append(
                min(
                    current_row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (left_char != right_char),
                )
            )
        previous_row = current_row
    return previous_row[-1]


def build_cooccurrence_graph(groups: Iterable[Iterable[str]]) -> Graph:
    """Connect the members of each group, weighting each edge by the number of groups containing both nodes."""
    graph = defaultdict(Counter)
    for group in groups:
        for node, neighbour in permutations(set(group), 2):
            graph[node][neighbour] += 1
    return dict(graph)


def get_credited_artists(record: dict) -> list[dict]:
    return [
        artist
        for artist in record["artists"] or []
        if artist and artist["id"] is not None
    ]


def build_artist_graph(source_dir: str) -> Graph:
    return build_cooccurrence_graph(
        [artist["id"] for artist in get_credited_artists(record)]
        for record in get_latest_records(source_dir)
    )


def shortest_path_lengths(
    graph: Graph, start: str, allowed_nodes: set[str] | None = None
) -> dict[str, int]:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in graph.get(node, ()):
            if neighbour not in distances and (
                allowed_nodes is None or neighbour in allowed_nodes
            ):
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def components(graph: Graph) -> dict[str, str]:
    """Map each node to the smallest node ID in its connected component."""
    roots = {}
    for node in sorted(graph):
        if node not in roots:
            roots |= dict.fromkeys(shortest_path_lengths(graph, node), node)
    return roots


def pagerank(graph: Graph, damping: float = 0.85) -> dict[str, float]:
    """Compute the PageRank fixed point by solving a linear system."""
    if not graph:
        return {}
    weights = np.array(
        [[graph[node][other] for other in graph] for node in graph], dtype=float
    )
    coefficients = np.eye(len(graph)) - damping * weights / weights.sum(axis=0)
    return dict(
        zip(
            graph,
            np.linalg.solve(
                coefficients, np.full(len(graph), (1 - damping) / len(graph))
            ),
        )
    )


def modularity(graph: Graph, community: dict[str, str]) -> float:
    internal_weight, volume = Counter(), Counter()
    for node, edges in graph.items():
        volume[community[node]] += edges.total()
        internal_weight[community[node]] += sum(
            edges[neighbour]
            for neighbour in edges
            if community[neighbour] == community[node]
        )
    return sum(
        internal_weight[label] / volume.total() - (volume[label] / volume.total()) ** 2
        for label in volume
    )


def louvain(graph: Graph) -> dict[str, str]:
    """Detect communities: move nodes while modularity improves, contract the graph, repeat (Blondel et al., 2008)."""
    community = {node: node for node in graph}
    volume = Counter({node: edges.total() for node, edges in graph.items()})
    total_volume, moved = volume.total(), True
    while moved:
        moved = False
        for node in sorted(graph):
            previous_label, degree = community[node], graph[node].total()
            volume[previous_label] -= degree
            community_weights = Counter({previous_label: 0})
            for neighbour in sorted(graph[node].keys() - {node}):
                community_weights[community[neighbour]] += graph[node][neighbour]
            gains = {
                label: weight * total_volume - volume[label] * degree
                for label, weight in community_weights.items()
            }
            community[node] = max(gains, key=gains.get)
            volume[community[node]] += degree
            moved |= community[node] != previous_label
    contracted = defaultdict(Counter)
    for node, edges in graph.items():
        for neighbour, weight in edges.items():
            contracted[community[node]][community[neighbour]] += weight
    if len(contracted) == len(graph):
        return community
    parent_community = louvain(contracted)
    return {node: parent_community[label] for node, label in community.items()}


def area_under_roc(labeled_scores: Iterable[tuple[bool | None, float]]) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    labeled_scores = list(labeled_scores)
    positives, negatives = (
        [score for label, score in labeled_scores if label is target]
        for target in (True, False)
    )
    return float((np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2)
