"""Compare jobs that cannot be expressed in SQL with brute-force Python reference implementations."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from tests.support import plain
from tests.support.ahead import submit_selected_jobs
from tests.support.compare import assert_same_rows
from tracklake.jobs import JOBS


def check_loose_matches(rows, source):
    def get_fuzzy_key(record):
        return plain.fuzzy_name_key(
            plain.strip_version_suffix(record["name"])
        ), plain.fuzzy_name_key(plain.primary_artist_name(record))

    track_ids_by_key = defaultdict(set)
    for record in plain.read_table(source, "catalog_tracks"):
        if record["id"] is not None and all(get_fuzzy_key(record)):
            track_ids_by_key[get_fuzzy_key(record)].add(record["id"])
    expected = {
        (
            record["name"],
            plain.primary_artist_name(record),
            track_id,
            *get_fuzzy_key(record),
        )
        for record in plain.read_table(source, "chart_tracks")
        for track_id in track_ids_by_key[get_fuzzy_key(record)]
    }
    assert_same_rows(rows, expected)


def check_nearest_titles(rows, source):
    def read_song_keys(table):
        keys = {
            (
                plain.name_key(row["name"]),
                plain.name_key(plain.primary_artist_name(row)),
            )
            for row in plain.read_table(source, table)
        }
        return {key for key in keys if None not in key}

    catalog_keys = read_song_keys("catalog_tracks")
    expected = []
    for title, artist in read_song_keys("chart_tracks") - catalog_keys:
        distances = [
            (plain.edit_distance(title, catalog_title), catalog_title)
            for catalog_title, catalog_artist in catalog_keys
            if catalog_artist == artist
        ]
        if candidates := [pair for pair in distances if pair[0] <= 2]:
            distance, nearest_title = min(candidates)
            expected.append((title, artist, nearest_title, distance, len(candidates)))
    assert_same_rows(rows, expected)


def check_influence(rows, source):
    graph = plain.build_artist_graph(source)
    assert sorted((row.artist_id, row.partner_count) for row in rows) == sorted(
        (a, len(graph[a])) for a in graph
    )
    assert {row.artist_id: row.score for row in rows} == pytest.approx(
        plain.pagerank(graph), rel=1e-3
    )
    assert sum(row.score for row in rows) == pytest.approx(1 if graph else 0)


def check_distances(rows, source):
    graph = plain.build_artist_graph(source)
    chart = plain.read_table(source, "chart_tracks")
    latest_date = max((record["run_date"] for record in chart), default=None)
    chart_artist_keys = {
        plain.name_key(plain.primary_artist_name(record))
        for record in chart
        if record["run_date"] == latest_date
    } - {None}
    credited_artists = [
        artist
        for record in plain.get_latest_records(source)
        for artist in plain.get_credited_artists(record)
    ]
    distances = {artist["id"]: [] for artist in credited_artists}
    for seed_id in {
        artist["id"]
        for artist in credited_artists
        if plain.name_key(artist["name"]) in chart_artist_keys
    }:
        for artist, hops in plain.shortest_path_lengths(graph, seed_id).items():
            distances[artist].append((hops, seed_id))
    assert_same_rows(
        rows,
        [
            (artist, *min(candidates, default=(None, None)))
            for artist, candidates in distances.items()
        ],
    )


def check_communities(rows, source):
    graph = plain.build_artist_graph(source)
    assignments = {row.artist_id: row.community_id for row in rows}
    sizes = Counter(assignments.values())
    assert_same_rows(
        rows, [(a, len(graph[a]), assignments[a], sizes[assignments[a]]) for a in graph]
    )
    for community_id in sizes:
        members = {
            artist for artist in assignments if assignments[artist] == community_id
        }
        assert (
            community_id == min(members)
            and set(plain.shortest_path_lengths(graph, community_id, members))
            == members
        )
    actual_modularity = plain.modularity(graph, assignments)
    assert actual_modularity >= plain.modularity(graph, plain.components(graph)) - 1e-12
    assert actual_modularity >= plain.modularity(graph, plain.louvain(graph)) - 0.08


def check_track_estimates(rows, source):
    track_ids_by_group = defaultdict(set)
    for record in plain.read_table(source, "catalog_tracks"):
        primary_artist = (record["artists"] or [None])[0]
        if (
            record["id"] is not None
            and primary_artist
            and primary_artist["id"] is not None
        ):
            for week_start in (
                record["run_date"] - timedelta(record["run_date"].weekday()),
                None,
            ):
                track_ids_by_group[primary_artist["id"], week_start].add(record["id"])
    estimates = {(row.artist_id, row.week_start): row.track_estimate for row in rows}
    assert len(rows) == len(track_ids_by_group)
    assert estimates == pytest.approx(
        {group: len(ids) for group, ids in track_ids_by_group.items()}, rel=0.05
    )


def check_market_overlap(rows, source):
    market_tracks = defaultdict(set)
    for record in plain.read_table(source, "catalog_tracks"):
        for market in record["available_markets"] or ():
            if market is not None and record["id"] is not None:
                market_tracks[market].add(record["id"])
    exact_jaccard = {
        (a, b): len(market_tracks[a] & market_tracks[b])
        / len(market_tracks[a] | market_tracks[b])
        for a, b in combinations(sorted(market_tracks), 2)
    }
    assert len(rows) == len(exact_jaccard)
    assert {
        (row.market_a, row.market_b): row.jaccard_estimate for row in rows
    } == pytest.approx(exact_jaccard, abs=0.05)


CHECKS = {
    "artist_communities": check_communities,
    "artist_influence": check_influence,
    "artist_distance_to_chart": check_distances,
    "match_loose_names": check_loose_matches,
    "match_misspelt_titles": check_nearest_titles,
    "approx_artist_track_counts": check_track_estimates,
    "approx_market_overlap": check_market_overlap,
}


@pytest.fixture(scope="module")
def results(request, spark, each_source):
    yield from submit_selected_jobs(
        request, lambda job: JOBS[job](spark, each_source).collect()
    )


@pytest.mark.parametrize("job", CHECKS)
def test_job_matches_reference_implementation(each_source, results, job):
    CHECKS[job](results[job].result(), each_source)
