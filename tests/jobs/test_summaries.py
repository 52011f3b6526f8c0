"""Test sketch estimates at cardinalities too high for the sketches to be exact."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.support.rows import catalog_row, date_at
from tracklake.plans.summaries.sketches import (
    approx_artist_track_counts,
    estimate_artist_tracks,
    estimate_market_overlap,
    build_daily_artist_sketches,
)


def test_artist_sketches_have_bounded_size_and_error(spark):
    artist_tracks_df = spark.range(400_000).selectExpr(
        f"date_add(DATE '{date_at(0)}', int(id DIV 50000)) AS run_date",
        "'a' AS artist_id",
        "string(id % 120000) AS track_id",
    )
    sketches_df = build_daily_artist_sketches(artist_tracks_df)
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 17_000
    estimates = dict(
        estimate_artist_tracks(sketches_df)
        .select("week_start", "track_estimate")
        .collect()
    )
    assert estimates == pytest.approx(
        {date_at(0): 120_000, date_at(7): 50_000, None: 120_000}, rel=0.05
    )


def test_estimates_for_earlier_dates_use_stored_sketches(
    spark, deliver, empty_source, lake
):
    source = deliver(
        catalog_tracks=[
            catalog_row("t1", "Rain", "Ana"),
            catalog_row("t2", "Sun", "Ana", on=1),
        ]
    )
    approx_artist_track_counts(spark, source, lake.root)
    estimates_df = approx_artist_track_counts(
        spark, empty_source, lake.root, [date_at(2)]
    )
    assert set(estimates_df.collect()) == {("ANA", date_at(0), 2), ("ANA", None, 2)}


def test_estimates_overlap_of_large_and_small_markets(spark):
    markets_expr = "array('AA', if(id % 2 = 0, 'BB', NULL), if(id % 3 = 0, 'CC', NULL), if(id = 1, 'DD', NULL))"
    tracks_df = spark.range(120_000).selectExpr(
        "string(id) AS track_id", f"{markets_expr} AS available_markets"
    )
    estimates = {
        market_a + market_b: jaccard
        for market_a, market_b, jaccard in estimate_market_overlap(tracks_df).collect()
    }
    exact = {
        "AABB": 1 / 2,
        "AACC": 1 / 3,
        "BBCC": 1 / 4,
        "AADD": 0,
        "BBDD": 0,
        "CCDD": 0,
    }
    assert estimates == pytest.approx(exact, abs=0.025)
