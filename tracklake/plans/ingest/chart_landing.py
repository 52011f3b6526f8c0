"""Chart feed ingestion: land one response per chart and day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when

from tracklake.functions.json_values import to_json_line
from tracklake.operators.concurrent import run_concurrently
from tracklake.operators.days import filter_run_dates, collect_run_dates
from tracklake.operators.documents import explode_json_entries
from tracklake.operators.lineage import materialize
from tracklake.plans.ingest.responses import is_valid_response, with_response_bodies
from tracklake.plans.tables import RAW_TABLES
from tracklake.sources.feeds import CHART
from tracklake.sources.inputs import read_responses
from tracklake.sources.lake import Lake

REQUEST_KEYS = ("run_date", "chart_name")
ENTRIES_PATH = ("tracks", "track")


def select_latest_valid_responses(responses: DataFrame) -> DataFrame:
    """Return the ``attempt`` and ``response_id`` of each request's latest valid response, or nulls if it has none."""
    latest_valid = F.max(when(is_valid_response(), struct("attempt", "response_id")))
    requests = responses.groupBy(*REQUEST_KEYS).agg(
        latest_valid.alias("answer"), F.max("attempt").alias("attempts")
    )
    return requests.select(*REQUEST_KEYS, "attempts", "answer.*")


def extract_chart_entries(responses: DataFrame, selected: DataFrame) -> DataFrame:
    """Explode the selected responses into one raw ``line`` per chart entry.

    The feed sends a single-entry chart as an object rather than an array.
    """
    entries = explode_json_entries(
        with_response_bodies(selected, responses),
        "body",
        [*REQUEST_KEYS, "attempt"],
        ENTRIES_PATH,
        lone_object=True,
    )
    return entries.withColumn(
        "line", to_json_line("record", "chart_name", "attempt", "item_no")
    )


def land_chart_days(
    lake: Lake, responses: DataFrame, days: Sequence[date]
) -> dict[date, int]:
    """Land chart entries for ``days``, report requests with no valid response, and return record counts per day."""
    responses = filter_run_dates(responses, days)
    requests = materialize(select_latest_valid_responses(responses))
    failed_requests = requests.where("response_id IS NULL").select(
        *REQUEST_KEYS, "attempts"
    )
    record_counts, _ = run_concurrently(
        lake.spark,
        lambda: lake.table(RAW_TABLES[CHART]).replace_days(
            extract_chart_entries(responses, requests), days
        ),
        lambda: lake.report("unanswered_chart_requests", failed_requests, days),
    )
    return record_counts


def land_chart(
    spark: SparkSession,
    source: str,
    lake_root: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Write the entries from logged chart responses to the raw layer.

    Only the latest valid response per chart and day is used. Entries are stored in full so downstream
    steps can be rerun without calling the feed again. Returns one row per stored entry; charts with no
    valid response are listed under ``reports/``.
    """
    lake = Lake.at(spark, lake_root)
    responses = read_responses(spark, source, CHART)
    days = days or collect_run_dates(responses)
    land_chart_days(lake, responses, days)
    schema = "chart_name string, item_no int, record struct<name string, artist struct<name string>, playcount string>"
    landed = lake.table(RAW_TABLES[CHART].parsed(schema)).read(days)
    return landed.selectExpr(
        *REQUEST_KEYS,
        "item_no",
        "record.name AS track_name",
        "record.artist.name AS artist_name",
        "record.playcount",
    )
