"""Hand-computed test cases for jobs otherwise checked only against reference SQL, which could share a logic error."""

import math
from statistics import correlation

from tests.support.compare import assert_same_rows
from tests.support.rows import catalog_row, chart_row, date_at
from tracklake.jobs import JOBS


def totals(
    title: str, playcounts_by_day: dict[int, int | str], artist: str = "x"
) -> list[dict]:
    return [
        chart_row(title, artist, str(playcount), on=day)
        for day, playcount in playcounts_by_day.items()
    ]


def assert_job_output(
    spark, job: str, source: str, expected: list[tuple], *ignored_columns: str
) -> None:
    result_df = JOBS[job](spark, source).drop(*ignored_columns)
    bigint_casts = {
        name: result_df[name].cast("bigint")
        for name, dtype in result_df.dtypes
        if dtype.startswith("decimal")
    }
    assert_same_rows(result_df.withColumns(bigint_casts).collect(), expected)


def test_chart_movers_compare_with_previous_chart_across_missing_day(spark, deliver):
    chart = (
        totals("a", {0: 9, 2: 1, 3: 5})
        + totals("b", {0: 5, 2: 7, 3: 5})
        + totals("c", {0: 5, 2: "n/a", 3: 1})
    )
    expected = [
        *[
            (date_at(0), "a", 1, None, "new"),
            (date_at(0), "b", 2, None, "new"),
            (date_at(0), "c", 2, None, "new"),
        ],
        *[
            (date_at(2), "a", 2, 1, "down"),
            (date_at(2), "b", 1, 2, "up"),
            (date_at(2), "c", None, 2, "exit"),
        ],
        *[
            (date_at(3), "a", 1, 2, "up"),
            (date_at(3), "b", 1, 1, "same"),
            (date_at(3), "c", 3, None, "reentry"),
        ],
    ]
    assert_job_output(
        spark,
        "chart_movers",
        deliver(chart_tracks=chart + totals(" A", {0: 2})),
        expected,
        "artist_key",
    )


def test_chart_run_spans_missing_chart_but_ends_when_song_is_absent(spark, deliver):
    chart = totals("a", {0: 1, 2: "n/a", 4: 1, 5: 1}) + [chart_row(None, "x", on=3)]
    expected = [
        ("a", "x", 1, date_at(0), date_at(2), 2, False),
        ("a", "x", 2, date_at(4), date_at(5), 2, True),
    ]
    assert_job_output(spark, "chart_runs", deliver(chart_tracks=chart), expected)


def test_spike_must_exceed_three_times_median_of_at_least_three_prior_gains(
    spark, deliver
):
    series = {
        "spike": [0, 10, 30, 60, 100, 176],
        "just three times": [0, 10, 20, 30, 60],
        "too new": [0, 1, 2, 99],
    }
    chart = [
        row
        for title, counts in series.items()
        for row in totals(title, dict(enumerate(counts)))
    ]
    assert_job_output(
        spark,
        "play_spikes",
        deliver(chart_tracks=chart),
        [("spike", "x", date_at(5), 76, 25.0, 4, 3.04)],
    )


def test_weekly_trending_sums_consecutive_day_gains_and_skips_negative_deltas(
    spark, deliver
):
    chart = totals("a", {5: 0, 6: 10, 7: 40, 8: 35, 9: 45, 11: 999}) + totals(
        "b", {7: 0, 8: 40}
    )
    expected = [
        (date_at(0), "a", 10, 1, 1, None),
        (date_at(7), "a", 40, 2, 1, 2.0),
        (date_at(7), "b", 40, 1, 1, None),
    ]
    assert_job_output(
        spark, "weekly_trending", deliver(chart_tracks=chart), expected, "artist_key"
    )


def test_play_concentration_when_one_artist_has_half_of_plays(spark, deliver):
    chart = [row for i in range(11) for row in totals("a", {0: 1}, f"small {i}")]
    chart += (
        totals("a", {0: 5, 1: 0}, "big")
        + totals("b", {0: 6}, "big")
        + totals("b", {0: 2}, "big")
    )
    expected = [
        (date_at(0), 12, 22, 20 / 22, 11 * 10 / (12 * 22)),
        (date_at(1), 1, 0, None, None),
    ]
    assert_job_output(
        spark, "play_concentration", deliver(chart_tracks=chart), expected
    )


def test_feed_agreement_uses_average_rank_for_ties(spark, deliver):
    songs = {"a": (0, 10), "b": (9, 30), "c": (99, 30)}
    chart = [
        row
        for title, (plays, _) in songs.items()
        for row in totals(title, {0: plays, 1: 7})
    ]
    catalog = [
        catalog_row(name, name, "x", on=day, popularity=songs[name][1])
        for name in songs
        for day in (0, 1)
    ]
    pearson = correlation([0, math.log(10), math.log(100)], [10, 30, 30])
    expected = [(date_at(0), 3, pearson, math.sqrt(3) / 2), (date_at(1), 3, None, None)]
    assert_job_output(
        spark,
        "feed_agreement",
        deliver(chart_tracks=chart, catalog_tracks=catalog),
        expected,
    )


def test_null_market_list_is_ignored_and_empty_list_removes_all_markets(spark, deliver):
    markets_by_day = {
        0: ["US", "DE"],
        1: None,
        2: ["DE", None, "us", "DE", "US"],
        5: [],
    }
    catalog = [
        catalog_row("t", "a", on=day, available_markets=markets)
        for day, markets in markets_by_day.items()
    ]
    expected = [
        (date_at(2), "us", date_at(0), "added"),
        *[(date_at(5), code, date_at(2), "removed") for code in ("DE", "US", "us")],
    ]
    assert_job_output(
        spark, "market_changes", deliver(catalog_tracks=catalog), expected, "track_id"
    )


def test_release_rollup_distinguishes_null_year_from_subtotal(spark, deliver):
    def make_track(track_id: str, release_date: str, day: int, **fields) -> dict:
        album = {
            "id": release_date,
            "release_date": release_date,
            "album_type": "single",
        }
        return catalog_row(track_id, "a", on=day, album=album, **fields)

    catalog = [
        make_track("t1", "1980", 0),
        make_track(
            "t1", "1999-13", 1, popularity=10, duration_ms=90_000, explicit=True
        ),
    ]
    catalog.append(make_track("t2", "0000", 0, popularity=30, explicit=False))
    known_year_metrics = (1, 1, 10.0, 1.5, 1.0)
    null_year_metrics = (1, 1, 30.0, None, 0.0)
    total_metrics = (2, 2, 20.0, 1.5, 0.5)
    expected = [
        *[
            ("year_type", 1999, "single", *known_year_metrics),
            ("year_type", None, "single", *null_year_metrics),
        ],
        *[
            ("year", 1999, None, *known_year_metrics),
            ("year", None, None, *null_year_metrics),
        ],
        *[
            ("type", None, "single", *total_metrics),
            ("all", None, None, *total_metrics),
        ],
    ]
    assert_job_output(
        spark, "release_rollup", deliver(catalog_tracks=catalog), expected
    )
