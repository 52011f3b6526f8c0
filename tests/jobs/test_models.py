"""Evaluate models on held-out data and check for data leakage."""

import math
from collections import defaultdict
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from tests.support import plain
from tests.support.ahead import submit_selected_jobs
from tracklake.jobs import JOBS
from tracklake.models import popularity, same_song
from tracklake.models.artist_likeness import (
    NUM_NEIGHBOURS,
    VECTORS_PATH,
    find_similar_artists,
    similar_artists,
)
from tracklake.models.chart_exit import train_chart_exit
from tracklake.models.forecast import forecast_day
from tracklake.models.linear import LinearModel
from tracklake.models.segments import Segmentation, track_segments
from tracklake.operators.days import collect_run_dates
from tracklake.plans.artists.profiles import artist_dimension
from tracklake.plans.views import get_latest_tracks, load_catalog, load_chart
from tracklake.sources.inputs import read_labels

# Each model's output column and its valid range.
OUTPUTS = {
    "similar_artists": ("similarity", -1.001, 1.001),
    "match_classifier": ("match_probability", 0, 1),
    "popularity_model": ("predicted_popularity", 0, 100),
    "play_forecast": ("predicted_playcount", 0, 1e30),
    "chart_exit_model": ("exit_probability", 0, 1),
    "track_segments": ("segment", 0, 7),
}


@pytest.fixture(scope="module", params=["odd", "empty"])
def unusable_source(request):
    return request.getfixturevalue(f"{request.param}_source")


@pytest.fixture(scope="module")
def results(request, spark, unusable_source):
    yield from submit_selected_jobs(
        request, lambda job: JOBS[job](spark, unusable_source).collect()
    )


@pytest.mark.parametrize("job", OUTPUTS)
def test_outputs_stay_in_range_without_usable_training_data(results, job):
    column, lower_bound, upper_bound = OUTPUTS[job]
    assert all(
        lower_bound <= row[column] <= upper_bound for row in results[job].result()
    )


def test_same_song_model(spark, large_source, lake):
    labels_df = read_labels(spark, large_source)
    feeds = load_chart(spark, large_source), load_catalog(spark, large_source)
    scored_rows = same_song.train_same_song(lake, labels_df, *feeds).collect()
    auc = plain.area_under_roc(
        (row.same_song, row.match_probability) for row in scored_rows if row.is_test
    )
    assert auc >= 0.93
    assert lake.read_json("reports/models/same_song.json")[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.005)

    flipped_labels_df = labels_df.withColumn(
        "same_song", expr("same_song != (chart_record_id % 5 = 0)")
    )
    same_song.train_same_song(lake, flipped_labels_df, *feeds)
    rescored_df = same_song.score_pairs(
        LinearModel.load(lake, same_song.MODEL_NAME),
        same_song.build_labelled_pairs(labels_df, *feeds),
    )
    expected = {row.label_id: row.match_probability for row in scored_rows}
    assert dict(
        rescored_df.select("label_id", "match_probability").collect()
    ) == pytest.approx(expected, abs=1e-6)


def test_popularity_model(spark, sample_source, lake):
    catalog_df = load_catalog(spark, sample_source)
    labelled_rows = [
        row
        for row in popularity.train_popularity(lake, catalog_df).collect()
        if row.popularity is not None
    ]
    train_mean = mean(row.popularity for row in labelled_rows if not row.is_test)
    test_rows = [row for row in labelled_rows if row.is_test]
    l2_error = math.hypot(
        *[row.predicted_popularity - row.popularity for row in test_rows]
    )
    assert l2_error <= 0.9 * math.hypot(
        *[train_mean - row.popularity for row in test_rows]
    )

    expected = {row.track_id: row.predicted_popularity for row in test_rows}
    is_held_out = col("track_id").isin(list(expected))
    perturbed_df = catalog_df.withColumn(
        "popularity", when(is_held_out, 0).otherwise(catalog_df.popularity)
    )
    popularity.train_popularity(lake, perturbed_df)
    rescored_df = popularity.predict_popularity(
        lake,
        get_latest_tracks(catalog_df, *popularity.METADATA_COLUMNS).where(is_held_out),
    )
    assert dict(
        rescored_df.select("track_id", "predicted_popularity").collect()
    ) == pytest.approx(expected, abs=1e-4)


def test_play_forecast(spark, large_source, lake):
    chart_df = load_chart(spark, large_source)
    latest_date = collect_run_dates(chart_df)[-1]
    forecasts = forecast_day(lake, chart_df, latest_date).collect()
    errors = [
        abs(row.predicted_playcount - row.actual_playcount)
        for row in forecasts
        if row.actual_playcount
    ]
    report = lake.read_json("reports/models/play_forecast.json")
    assert len(errors) >= 50 and median(errors) < report["baseline_median_error"]

    history_only_forecasts = forecast_day(
        lake, chart_df.where(col("run_date") < latest_date), latest_date
    ).collect()
    expected = {row[:2]: row.predicted_playcount for row in forecasts}
    assert {
        row[:2]: row.predicted_playcount for row in history_only_forecasts
    } == pytest.approx(expected)


def test_chart_exit_model(spark, large_source, lake):
    chart_df = load_chart(spark, large_source)
    scored_rows = train_chart_exit(lake, chart_df).collect()
    assert (
        plain.area_under_roc((row.exited, row.exit_probability) for row in scored_rows)
        >= 0.7
    )

    downsampled_df = chart_df.where(
        (col("run_date") <= scored_rows[0].cutoff_date) | (col("playcount") % 2 == 0)
    )
    expected = {row[:2]: row.exit_probability for row in scored_rows}
    actual = {
        row[:2]: row.exit_probability
        for row in train_chart_exit(lake, downsampled_df).collect()
    }
    assert actual == pytest.approx(expected, abs=1e-6)


def test_segments_are_compact_and_saved_model_reproduces_assignments(
    spark, sample_source, lake
):
    segments_df = track_segments(spark, sample_source, lake.root)
    tracks_pdf = segments_df.withColumn(
        "again", Segmentation.load(lake).segment()
    ).toPandas()
    features = np.column_stack(
        [tracks_pdf.popularity, np.log(tracks_pdf.duration_ms), tracks_pdf.country_cnt]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(tracks_pdf.segment) == set(range(8)) and tracks_pdf.again.equals(
        tracks_pdf.segment
    )

    centroids = np.array(
        [features[tracks_pdf.segment == segment].mean(axis=0) for segment in range(8)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == tracks_pdf.segment).mean() >= 0.95
    assert ((features - centroids[tracks_pdf.segment]) ** 2).sum() <= 0.4 * (
        features**2
    ).sum()


def test_similar_artists_are_nearest_neighbours_and_often_collaborators(
    spark, sample_source, lake
):
    neighbours = defaultdict(list)
    for row in (
        similar_artists(spark, sample_source, lake.root)
        .orderBy("neighbour_rank")
        .collect()
    ):
        neighbours[row.artist_id].append(row)
    vectors = dict(spark.read.parquet(lake.path(VECTORS_PATH)).collect())
    for artist, vector in vectors.items():
        similarities = sorted(
            (np.dot(vector, vectors[other]) for other in vectors if other != artist),
            reverse=True,
        )
        assert [row.similarity for row in neighbours[artist]] == pytest.approx(
            similarities[:10], abs=1e-5
        )

    artist_names = dict(
        artist_dimension(spark, sample_source)
        .select("artist_id", "artist_name")
        .collect()
    )
    assert all(
        row.neighbour_name == artist_names[row.neighbour_id]
        for rows in neighbours.values()
        for row in rows
    )

    graph = plain.build_artist_graph(sample_source)
    random_baseline = mean(
        len(collaborators) for collaborators in graph.values()
    ) / len(vectors)
    assert (
        mean(neighbours[artist][0].neighbour_id in graph[artist] for artist in graph)
        > 4 * random_baseline
    )


def test_similar_artists_predict_held_out_collaborations(spark, large_source, lake):
    records = plain.get_latest_records(large_source)
    held_out_ids = {
        record["id"]
        for record in records
        if record["record_id"] % 5 == 0 and len(plain.get_credited_artists(record)) == 2
    }
    train_graph = plain.build_cooccurrence_graph(
        [a["id"] for a in plain.get_credited_artists(record)]
        for record in records
        if record["id"] not in held_out_ids
    )
    full_graph = plain.build_artist_graph(large_source)
    held_out_edges = [
        (artist, other)
        for artist in train_graph
        for other in full_graph[artist]
        if other not in train_graph[artist]
    ]

    catalog_df = load_catalog(spark, large_source).where(
        ~col("track_id").isin(held_out_ids)
    )
    neighbours_df = find_similar_artists(
        lake, load_chart(spark, large_source), catalog_df
    ).select("artist_id", "neighbour_id")
    recall = len(set(held_out_edges) & set(neighbours_df.collect())) / len(
        held_out_edges
    )
    random_baseline = NUM_NEIGHBOURS / len(full_graph)
    assert len(held_out_edges) > 50 and recall > 10 * random_baseline
