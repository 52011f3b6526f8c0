"""Streaming job that formats catalog records as they land."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from tracklake.plans.tables import FORMATTED_TABLES
from tracklake.plans.views import flatten_catalog_records
from tracklake.sources.feeds import CATALOG
from tracklake.sources.lake import Lake
from tracklake.streaming.runtime import BATCH, record_stream, start_batches

LIVE_CATALOG = replace(
    FORMATTED_TABLES[CATALOG].with_columns("record_id bigint"),
    folder=f"formatted/live/{CATALOG.folder}",
    split_by=BATCH,
)


def start_formatting(
    lake: Lake, records_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append catalog records to the live formatted table, dropping duplicates however late they arrive."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        lake.table(LIVE_CATALOG).replace_parts(
            batch_df.withColumn("batch", lit(batch_id))
        )

    formatted_df = flatten_catalog_records(records_df).withColumn(
        "ingestion_time_utc", current_timestamp()
    )
    deduplicated_df = formatted_df.select(
        "run_date", *LIVE_CATALOG.names
    ).dropDuplicates(["record_id"])
    return start_batches(
        deduplicated_df, lake, "format_catalog", write_batch, trigger_interval
    )


def stream_format_catalog(
    spark: SparkSession, source: str, lake_root: str | None = None
) -> DataFrame:
    """Deduplicate catalog records as they land and append them to a live formatted table.

    Processes the records added since the last call; late records go to their own run date partition.
    Returns one row per stored record.
    """
    lake = Lake.at(spark, lake_root)
    start_formatting(lake, record_stream(lake, source, CATALOG)).awaitTermination()
    track_columns = (
        "track_id",
        "track_name",
        "artist_id",
        "artist_name",
        "album_id",
        "popularity",
        "cover_image",
    )
    return (
        lake.table(LIVE_CATALOG).read().select("record_id", "run_date", *track_columns)
    )
