"""Cross-input consistency checks: chart against catalog durations, and match labels against their records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from tracklake.operators.joins import lookup_join
from tracklake.plans.views import (
    SONG_DAY_KEYS,
    load_catalog,
    load_chart,
    filter_valid_songs,
)
from tracklake.sources.inputs import read_labels

DURATION_TOLERANCE_MS = 3000
PAIR_KEYS = ("chart_record_id", "catalog_record_id")


def check_duration_units(chart: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count, per day, the songs whose chart duration matches the catalog when read as seconds and as milliseconds.

    The chart does not specify its unit, and the formatted table stores the value unscaled as
    ``duration_ms``. ``likely_unit`` is the unit that matches a majority of songs, or null if neither does.
    """

    def count_within_tolerance(ms_per_unit: int) -> Column:
        duration_ms = col("stated").cast("double") * ms_per_unit
        return count_if(
            (duration_ms + DURATION_TOLERANCE_MS >= col("shortest"))
            & (duration_ms - DURATION_TOLERANCE_MS <= col("longest"))
        )

    chart_grouped, catalog_grouped = (
        filter_valid_songs(df).where("duration_ms > 0").groupBy(*SONG_DAY_KEYS)
        for df in (chart, catalog)
    )
    chart_durations = chart_grouped.agg(F.max("duration_ms").alias("stated"))
    catalog_ranges = catalog_grouped.agg(
        F.min("duration_ms").alias("shortest"), F.max("duration_ms").alias("longest")
    )
    unit_expr = """CASE WHEN 2 * fit_as_seconds > song_count THEN 'seconds'
        WHEN 2 * fit_as_milliseconds > song_count THEN 'milliseconds' END"""
    return (
        chart_durations.join(catalog_ranges, list(SONG_DAY_KEYS))
        .groupBy("run_date")
        .agg(
            count("*").alias("song_count"),
            count_within_tolerance(1000).alias("fit_as_seconds"),
            count_within_tolerance(1).alias("fit_as_milliseconds"),
        )
        .withColumn("likely_unit", expr(unit_expr))
    )


def validate_labelled_pairs(
    labels: DataFrame, chart: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each labelled pair with its vote counts and a ``status`` indicating if it is usable for training."""
    pairs = labels.groupBy(*PAIR_KEYS).agg(
        count("*").alias("label_count"),
        count_if("same_song").alias("same_votes"),
        count_if(~col("same_song")).alias("different_votes"),
    )
    joined = pairs
    for records, join_key in zip((chart, catalog), PAIR_KEYS):
        existing_ids = records.selectExpr(
            f"record_id AS {join_key}", f"true AS has_{join_key}"
        ).distinct()
        joined = lookup_join(joined, existing_ids, [join_key], "left")
    status_expr = """CASE WHEN has_chart_record_id IS NULL OR has_catalog_record_id IS NULL THEN 'unknown_record'
        WHEN same_votes > 0 AND different_votes > 0 THEN 'disputed'
        WHEN same_votes + different_votes = 0 THEN 'undecided' ELSE 'settled' END"""
    return joined.selectExpr(*pairs.columns, f"{status_expr} AS status")


def chart_duration_units(spark: SparkSession, source: str) -> DataFrame:
    """Infer the chart's duration unit for each day from the matched songs.

    Returns one row per day on which at least one song has a duration in both feeds.
    """
    return check_duration_units(load_chart(spark, source), load_catalog(spark, source))


def match_label_audit(spark: SparkSession, source: str) -> DataFrame:
    """Flag pairs whose labels conflict, are undecided or reference a missing record.

    Returns one row per pair. Pairs that are not ``settled`` should be reviewed before the next
    training run.
    """
    return validate_labelled_pairs(
        read_labels(spark, source),
        load_chart(spark, source),
        load_catalog(spark, source),
    )
