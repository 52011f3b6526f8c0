"""Chart reach: the number of charts a song appears on and its best position.

The formatted table has no chart name or position, so both are read from the API responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, from_json, struct

from tracklake.functions.names import name_key
from tracklake.operators.lineage import materialize
from tracklake.plans.ingest.chart_landing import (
    select_latest_valid_responses,
    extract_chart_entries,
)
from tracklake.plans.views import SONG_DAY_KEYS, filter_valid_songs
from tracklake.sources.feeds import CHART
from tracklake.sources.inputs import read_responses


def summarise_chart_positions(responses: DataFrame) -> DataFrame:
    """Return the chart count, best position and best chart per day and song. Ties are broken by chart name."""
    entries = (
        extract_chart_entries(
            responses, materialize(select_latest_valid_responses(responses))
        )
        .withColumn(
            "entry", from_json("record", "name string, artist struct<name: string>")
        )
        .withColumns(
            {
                "track_key": name_key("entry.name"),
                "artist_key": name_key("entry.artist.name"),
            }
        )
    )
    return (
        filter_valid_songs(entries)
        .groupBy(*SONG_DAY_KEYS, "chart_name")
        .agg(F.min("item_no").alias("place"))
        .groupBy(*SONG_DAY_KEYS)
        .agg(
            count("*").alias("chart_count"),
            F.min(struct("place", "chart_name")).alias("best"),
        )
        .selectExpr(
            *SONG_DAY_KEYS,
            "chart_count",
            "best.place AS best_place",
            "best.chart_name AS best_chart",
        )
    )


def song_chart_reach(spark: SparkSession, source: str) -> DataFrame:
    """Count the charts each song appears on, to distinguish widespread hits from local ones.

    Returns one row per day and song, with its best position on any chart.
    """
    return summarise_chart_positions(read_responses(spark, source, CHART))
