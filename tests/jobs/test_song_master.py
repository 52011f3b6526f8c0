from statistics import mean

import pytest

from tests.support import plain
from tests.support.rows import catalog_row, chart_row, date_at
from tracklake.models.linear import LinearModel
from tracklake.models.same_song import MODEL_NAME
from tracklake.models.song_identity import (
    SongMaster,
    union_feeds,
    song_master,
    song_records,
    song_redirects,
)
from tracklake.operators.days import filter_run_dates
from tracklake.plans.views import load_catalog, load_chart

NEAR_TITLE_MODEL = LinearModel(-3.0, {"near_title": 6.0}, logistic=True)


def test_song_ids_are_stable_across_updates_and_merged_ids_redirect(
    spark, deliver, lake
):
    isrc_fields = {"external_ids": {"isrc": "XXA012400001"}}
    source = deliver(
        catalog_tracks=[
            catalog_row("t1", "Summer Rain", "Ana", **isrc_fields),
            catalog_row("t2", "Lluvia", "Ana"),
            catalog_row("t3", "Summer Rain", "Bo"),
            catalog_row("t2", "Lluvia", "Ana", on=1, **isrc_fields),
            catalog_row("t4", "Unreleased", "Ana", on=1),
        ],
        chart_tracks=[
            chart_row(title, "ANA")
            for title in (
                "summer rain",
                "Sümmer Rain (Live)",
                "Sumer Rain",
                "unreleased",
            )
        ],
    )
    records_df = union_feeds(load_chart(spark, source), load_catalog(spark, source))

    def update_and_resolve(day_offset: int) -> dict:
        master = SongMaster(lake)
        master.update(
            filter_run_dates(records_df, [date_at(day_offset)]), NEAR_TITLE_MODEL
        )
        return {
            (row.track_name, row.artist_name): (row.song_id, row.link)
            for row in master.resolve(records_df).collect()
        }

    first_run = update_and_resolve(0)
    (rain_id, _), (lluvia_id, _), (cover_id, _) = (
        first_run["Summer Rain", "Ana"],
        first_run["Lluvia", "Ana"],
        first_run["Summer Rain", "Bo"],
    )
    unreleased_id, link_type = first_run["unreleased", "ANA"]
    assert (
        len({rain_id, lluvia_id, cover_id, unreleased_id}) == 4
        and link_type == "unmatched"
    )
    assert first_run["summer rain", "ANA"] == (rain_id, "exact")
    assert first_run["Sümmer Rain (Live)", "ANA"] == (rain_id, "loose")
    assert first_run["Sumer Rain", "ANA"] == (rain_id, "learned")

    second_run = update_and_resolve(1)
    assert (
        second_run["unreleased", "ANA"]
        == second_run["Unreleased", "Ana"]
        == (unreleased_id, "exact")
    )
    assert second_run["Summer Rain", "Bo"] == (cover_id, "exact")
    merged_id, _ = second_run["Lluvia", "Ana"]
    assert merged_id in (rain_id, lluvia_id) and second_run["Sumer Rain", "ANA"] == (
        merged_id,
        "learned",
    )
    redirects = dict(SongMaster(lake).redirects().collect())
    assert redirects[rain_id] == redirects[lluvia_id] == merged_id


def test_songs_merge_only_on_version_suffix_or_valid_isrc_and_reads_follow_redirects(
    spark, deliver, lake
):
    def build_isrc_fields(isrc: str) -> dict:
        return {"external_ids": {"isrc": isrc}}

    titles = [
        "Symphony 5 - I. Allegro",
        "Symphony 5 - II. Andante",
        "Rain",
        "Rain - Live",
        "Lluvia",
    ]
    rows = [
        catalog_row(title, title, "Ana", **build_isrc_fields(f"XXA01240000{i}"))
        for i, title in enumerate(titles, 1)
    ]
    rows += [
        catalog_row("Sun", "Sun", "Bo", **build_isrc_fields("n/a")),
        catalog_row("Sea", "Sea", "Cy", **build_isrc_fields("n/a")),
    ]
    source = deliver(
        catalog_tracks=[
            *rows,
            catalog_row(
                "Lluvia", "Lluvia", "Ana", on=1, **build_isrc_fields("XXA012400003")
            ),
        ]
    )
    NEAR_TITLE_MODEL.save(lake, MODEL_NAME)

    first_run = {
        row.track_name: row
        for row in song_master(spark, source, lake.root, [date_at(0)]).collect()
    }
    assert (
        len({row.song_id for row in first_run.values()}) == 6
        and first_run["Rain - Live"].song_id == first_run["Rain"].song_id
    )
    assert [title for title, row in first_run.items() if row.link != "exact"] == [
        "Rain - Live"
    ]

    (merged_row,) = song_master(spark, source, lake.root, [date_at(1)]).collect()
    current_rows = (
        song_records(spark, lake.root)
        .where("track_name IN ('Rain', 'Rain - Live', 'Lluvia')")
        .collect()
    )
    assert [row.song_id for row in current_rows] == [merged_row.song_id] * 4
    assert song_redirects(spark, lake.root).where("issued_id != song_id").count() >= 1
    assert LinearModel.load(lake, MODEL_NAME) == NEAR_TITLE_MODEL


def test_song_matches_agree_with_held_out_labels(spark, sample_source, lake):
    song_ids = {
        (row.feed, row.record_id): row.song_id
        for row in song_master(spark, sample_source, lake.root).collect()
    }
    outcomes = []
    for label in plain.read_table(sample_source, "match_labels"):
        chart_song_id, catalog_song_id = (
            song_ids.get((feed, label[f"{feed}_record_id"]))
            for feed in ("chart", "catalog")
        )
        if (
            label["chart_record_id"] % 5 == 0
            and label["same_song"] is not None
            and chart_song_id
            and catalog_song_id
        ):
            outcomes.append((label["same_song"], chart_song_id == catalog_song_id))
    assert (
        len(outcomes) > 50
        and mean(expected == predicted for expected, predicted in outcomes) >= 0.9
    )
    precision = mean(expected for expected, predicted in outcomes if predicted)
    assert lake.read_json("reports/models/song_master.json")[
        "precision"
    ] == pytest.approx(precision)


def test_each_edge_case_record_appears_exactly_once(spark, odd_source):
    source_keys = {
        (feed, record["record_id"])
        for feed in ("chart", "catalog")
        for record in plain.read_table(odd_source, f"{feed}_tracks")
    }
    assert sorted(
        song_master(spark, odd_source).select("feed", "record_id").collect()
    ) == sorted(source_keys)
