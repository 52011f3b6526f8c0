"""Cardinality and overlap of track sets, estimated from mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    xxhash64,
)

from tracklake.functions.dates import week_start
from tracklake.operators.days import filter_run_dates
from tracklake.operators.lineage import materialize
from tracklake.plans.views import load_catalog
from tracklake.sources.lake import Lake, TableSpec

ARTIST_SKETCHES = TableSpec(
    "usage/catalog/artist_track_sketches", "artist_id string, sketch binary"
)

# 2^14 registers: a standard error of 0.8% in at most 16 KB, and a few bytes for an artist with few tracks.
ARTIST_SKETCH_BITS = 14
# 2^13 sampled tracks per market: a standard error of at most 0.006 on any Jaccard index.
MARKET_SKETCH_BITS = 13
MARKET_BLOCKS = 8


def build_daily_artist_sketches(catalog: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of track IDs per day and primary artist."""
    valid_tracks = catalog.where("track_id IS NOT NULL AND artist_id IS NOT NULL")
    # Hash the IDs first because sketches ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("track_id"), ARTIST_SKETCH_BITS)
    return valid_tracks.groupBy("run_date", "artist_id").agg(sketch.alias("sketch"))


def estimate_artist_tracks(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate each artist's distinct tracks per week and overall (null ``week_start``)."""
    return (
        sketches.withColumn("week_start", week_start("run_date"))
        .groupingSets(
            [["artist_id", "week_start"], ["artist_id"]], "artist_id", "week_start"
        )
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("track_estimate"))
    )


def estimate_market_overlap(catalog: DataFrame) -> DataFrame:
    """Estimate the Jaccard index of the track sets of each market pair, using one theta sketch per market.

    Tracks are sketched per distinct market list (low cardinality), and those sketches are then merged
    per market. The self-join is on sketches, never tracks. It produces one row per market pair and is
    salted with a block number to spread the work across several tasks.
    """
    sketches = materialize(
        catalog.where("track_id IS NOT NULL")
        .groupBy("available_markets")
        .agg(theta_sketch_agg(xxhash64("track_id"), MARKET_SKETCH_BITS).alias("sketch"))
        .select(explode("available_markets").alias("market"), "sketch")
        .where("market IS NOT NULL")
        .groupBy("market")
        .agg(theta_union_agg("sketch", MARKET_SKETCH_BITS).alias("sketch"))
    )
    left = sketches.selectExpr(
        "market AS market_a",
        "sketch AS a",
        f"explode(sequence(1, {MARKET_BLOCKS})) AS block",
    )
    block_expr = f"pmod(hash(market), {MARKET_BLOCKS}) + 1 AS block"
    right = sketches.selectExpr("market AS market_b", "sketch AS b", block_expr)
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    # A union sized to hold both inputs has the same sampling rate as the intersection, so the rates cancel.
    union_size = theta_sketch_estimate(theta_union("a", "b", MARKET_SKETCH_BITS + 2))
    pairs = left.join(right, "block").where("market_a < market_b")
    return pairs.select(
        "market_a",
        "market_b",
        (intersection_size / union_size).alias("jaccard_estimate"),
    )


def approx_artist_track_counts(
    spark: SparkSession,
    source: str,
    lake_root: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Store a sketch per artist and day, and merge them to estimate distinct tracks over longer periods.

    Only the given days of the source are read. Returns one row per artist and week, plus a row with a null
    week covering all stored days. Estimates are typically within 1%.
    """
    table = Lake.at(spark, lake_root).table(ARTIST_SKETCHES)
    table.replace_days(
        build_daily_artist_sketches(
            filter_run_dates(load_catalog(spark, source), days)
        ),
        days or (),
    )
    return estimate_artist_tracks(table.read())


def approx_market_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Estimate catalog overlap between markets to identify those that can be treated alike.

    Returns one row per market pair, with the estimated Jaccard index of the tracks ever available in
    each.
    """
    return estimate_market_overlap(load_catalog(spark, source))
