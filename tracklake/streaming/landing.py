"""Streaming job that lands each catalog search as soon as all its pages have arrived.

The state store keeps a few bytes of metadata per valid response, including the log file that holds its body.
Each micro-batch re-evaluates the searches with new responses and writes the complete ones to a partition keyed
by the batch timestamp. If such a search has already landed, the earlier batch's partition is rewritten without
it. Only these partitions and the log files that contain required pages are read.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    current_timestamp,
    inline,
    lit,
    sort_array,
    struct,
    unix_millis,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tracklake.operators.latest import latest_per_key
from tracklake.operators.lineage import materialize, materialize_measured
from tracklake.plans.ingest.catalog_landing import (
    SEARCH_KEYS,
    extract_catalog_items,
    deduplicate_responses,
    select_final_fetches,
    compute_fetch_progress,
    validate_responses,
    filter_required_pages,
)
from tracklake.plans.tables import RAW_TABLES
from tracklake.sources.feeds import CATALOG
from tracklake.sources.lake import Lake, TableSpec
from tracklake.streaming.runtime import (
    BATCH,
    read_files,
    response_stream,
    start_batches,
)

LIVE_RAW = replace(
    RAW_TABLES[CATALOG], folder=f"raw/live/{CATALOG.folder}", split_by=BATCH
)
_DECISIONS = TableSpec(
    "streams/land_catalog/decisions",
    "search_term string, attempt int, reported_total bigint, page_count bigint, is_complete boolean",
    split_by=BATCH,
)
_PAGES = TableSpec(
    "streams/land_catalog/pages",
    """search_term string, attempt int, page_offset int, page_limit int, response_id bigint,
    is_good boolean, file string""",
    split_by=BATCH,
)
# Tombstones for the searches in each batch that a later batch has re-evaluated.
_SUPERSEDED = TableSpec(
    "streams/land_catalog/overruled", "search_term string", split_by=BATCH
)


def start_landing(
    lake: Lake, responses_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Land searches from a Parquet file stream of responses, which may be out of order, duplicated or days late.

    The source files must not be moved or deleted while their searches can still receive responses.
    """

    def land_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if partitions := _write_fetch_decisions(lake, materialize(batch_df)):
            _write_partitions(lake, partitions)

    valid_df = validate_responses(
        responses_df.withColumn("file", col("_metadata.file_path")), "file"
    ).where("is_good")
    deduplicated_df = valid_df.dropDuplicates(["response_id"]).withColumn(
        "batch", unix_millis(current_timestamp())
    )
    searches_df = deduplicated_df.groupBy(*SEARCH_KEYS).agg(
        collect_list(struct(*valid_df.drop(*SEARCH_KEYS).columns)).alias("replies"),
        sort_array(collect_set("batch"), asc=False).alias("batches"),
    )
    return start_batches(
        searches_df, lake, "land_catalog", land_batch, trigger_interval
    )


def _write_fetch_decisions(
    lake: Lake, searches_df: DataFrame
) -> list[tuple[date, int]]:
    """Persist the selected fetch and required pages for each search, and return the partitions to write."""
    current_partitions = (
        searches_df.selectExpr("run_date", "batches[0]").distinct().collect()
    )
    if not current_partitions:
        return []
    batch_col = lit(current_partitions[0][1])
    responses_df = materialize(
        deduplicate_responses(searches_df.select(*SEARCH_KEYS, inline("replies")))
    )
    decisions_table = lake.table(_DECISIONS)
    decisions_table.replace_parts(
        select_final_fetches(compute_fetch_progress(responses_df)).withColumn(
            "batch", batch_col
        )
    )
    lake.table(_PAGES).replace_parts(
        filter_required_pages(
            responses_df, decisions_table.read_parts(current_partitions), "file"
        )
    )

    previous_keys_df = searches_df.selectExpr(
        *SEARCH_KEYS, "get(batches, 1) AS batch"
    ).dropna()
    previous_decisions_df = decisions_table.read_parts(
        previous_keys_df.select("run_date", "batch").distinct().collect()
    )
    superseded_df = previous_decisions_df.where("is_complete").join(
        previous_keys_df, previous_keys_df.columns, "left_semi"
    )
    return current_partitions + lake.table(_SUPERSEDED).add_to_parts(superseded_df)


def _write_partitions(lake: Lake, partitions: list[tuple[date, int]]) -> None:
    """Rebuild the given raw partitions from the fetch decisions that have not been superseded."""
    decisions_df, pages_df, superseded_df = (
        lake.table(spec).read_parts(partitions)
        for spec in (_DECISIONS, _PAGES, _SUPERSEDED)
    )
    fetches_df, pages_df = (
        df.join(superseded_df, superseded_df.columns, "left_anti")
        for df in (decisions_df, pages_df)
    )
    pages_df, metrics = materialize_measured(pages_df, files=collect_set("file"))
    responses_df = read_files(lake.spark, metrics["files"], CATALOG.response_columns)
    lake.table(LIVE_RAW).replace_parts(
        extract_catalog_items(responses_df, pages_df, fetches_df), partitions
    )


def get_landed_searches(lake: Lake) -> DataFrame:
    """Return each landed search with its attempt, reported total, page count and stored record count."""
    fetches_df = latest_per_key(
        lake.table(_DECISIONS).read(), SEARCH_KEYS, ["batch"]
    ).where("is_complete")
    item_counts_df = (
        lake.table(LIVE_RAW.parsed("search_term string"))
        .read()
        .groupBy(*SEARCH_KEYS)
        .count()
    )
    return fetches_df.join(item_counts_df, list(SEARCH_KEYS), "left").select(
        *SEARCH_KEYS,
        "attempt",
        "reported_total",
        "page_count",
        zeroifnull("count").alias("item_count"),
    )


def stream_land_catalog(
    spark: SparkSession, source: str, lake_root: str | None = None
) -> DataFrame:
    """Land each catalog search as soon as all its pages are logged.

    Processes the responses added since the last call. A complete attempt with a higher number replaces
    the one already landed. Returns one row per landed search.
    """
    lake = Lake.at(spark, lake_root)
    start_landing(lake, response_stream(lake, source, CATALOG)).awaitTermination()
    return get_landed_searches(lake)
