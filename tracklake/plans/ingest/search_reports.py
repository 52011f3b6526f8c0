"""Catalog search reports: missing pages, pagination drift and yield per search term."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, zeroifnull

from tracklake.functions.json_values import read_at
from tracklake.operators.documents import explode_json_entries
from tracklake.operators.joins import with_group_stats
from tracklake.operators.lineage import materialize, materialize_measured
from tracklake.plans.ingest.catalog_landing import (
    FETCH_KEYS,
    ITEMS_PATH,
    PAGE_LIMIT,
    PROBE_LIMIT,
    REQUEST_KEYS,
    SEARCH_KEYS,
    TOTAL_PATH,
    resolve_searches,
    extract_catalog_items,
    deduplicate_responses,
    compute_fetch_progress,
    validate_responses,
    get_landing_pages,
)
from tracklake.sources.feeds import CATALOG
from tracklake.sources.inputs import read_responses
from tracklake.sources.lake import Lake

log = logging.getLogger(__name__)

PAGES_PER_BLOCK = 10_000
# Offsets are 32-bit, which limits how many pages can be requested or listed.
ADDRESSABLE_PAGES = (2**31 - 1) // PAGE_LIMIT + 1


def find_missing_requests(lake: Lake, responses: DataFrame) -> DataFrame:
    """Return the required requests of each fetch that have no valid response.

    ``reason`` is either ``failed`` or ``not_requested``; ``recovered`` indicates whether another
    attempt at the same search completed.
    """
    response_metadata = materialize(
        deduplicate_responses(validate_responses(responses))
    )
    exceeds_max_pages = col("page_count") > ADDRESSABLE_PAGES
    progress, metrics = materialize_measured(
        compute_fetch_progress(response_metadata), endless=count_if(exceeds_max_pages)
    )
    if metrics["endless"]:
        lake.report("unaddressable_catalog_fetches", progress.where(exceeds_max_pages))
        log.warning(
            "%d fetches need pages that no offset can name; see %s",
            metrics["endless"],
            lake.path("reports"),
        )
    fetches = with_group_stats(progress, SEARCH_KEYS, recovered=bool_or("is_complete"))
    expected_requests = _generate_expected_requests(fetches.where("NOT is_complete"))
    return (
        expected_requests.join(
            response_metadata.select(*REQUEST_KEYS, "is_good"),
            list(REQUEST_KEYS),
            "left",
        )
        .where("is_good IS NOT TRUE")
        .selectExpr(
            *REQUEST_KEYS,
            "if(is_good IS NULL, 'not_requested', 'failed') AS reason",
            "recovered",
        )
    )


def _generate_expected_requests(fetches: DataFrame) -> DataFrame:
    """Generate each fetch's page requests, or just its probe request if it has no valid probe response.

    Pages are generated in blocks to distribute the work across tasks.
    """
    last_page_expr = f"greatest(least(page_count, {ADDRESSABLE_PAGES}) - 1, 0)"
    blocks = fetches.selectExpr(
        "*", f"explode(sequence(0L, {last_page_expr}, {PAGES_PER_BLOCK}L)) AS block"
    )
    return (
        blocks.repartition(*FETCH_KEYS, "block")
        .selectExpr(
            "*",
            f"explode(sequence(block, least(block + {PAGES_PER_BLOCK - 1}, {last_page_expr}))) AS page_no",
        )
        .selectExpr(
            *FETCH_KEYS,
            f"int(page_no * {PAGE_LIMIT}) AS page_offset",
            f"if(reported_total IS NULL, {PROBE_LIMIT}, {PAGE_LIMIT}) AS page_limit",
            "recovered",
        )
    )


def summarise_search_results(responses: DataFrame) -> DataFrame:
    """Count each landed search's items, distinct tracks, and tracks that no other search returned that day."""
    response_metadata, fetches = resolve_searches(responses)
    items = extract_catalog_items(responses, response_metadata, fetches).withColumn(
        "track_id", read_at("record", ["id"], "string")
    )
    search_tracks = materialize(
        items.groupBy(*SEARCH_KEYS, "track_id").agg(count("*").alias("items"))
    )
    exclusive_tracks = (
        search_tracks.where("track_id IS NOT NULL")
        .groupBy("run_date", "track_id")
        .agg(F.min("search_term").alias("search_term"), count("*").alias("finders"))
        .where("finders = 1")
    )
    return (
        fetches.where("is_complete")
        .select(*SEARCH_KEYS, "reported_total")
        .unionByName(search_tracks, allowMissingColumns=True)
        .unionByName(
            exclusive_tracks.select(*SEARCH_KEYS, "finders"), allowMissingColumns=True
        )
        .groupBy(*SEARCH_KEYS)
        .agg(
            F.max("reported_total").alias("reported_total"),
            zeroifnull(F.sum("items")).alias("item_count"),
            count("track_id").alias("track_count"),
            count("finders").alias("exclusive_tracks"),
        )
    )


def detect_pagination_drift(responses: DataFrame) -> DataFrame:
    """Return the range of reported totals and the number of tracks repeated across pages per landed search.

    Searches without pages are omitted. Offset pagination assumes a stable result set. If ``has_shifted``
    is true, tracks may have been duplicated or skipped even though every page request succeeded.
    """
    pages = get_landing_pages(responses, *resolve_searches(responses)).withColumn(
        "total", read_at("body", TOTAL_PATH, "bigint")
    )
    search_cols = (*SEARCH_KEYS, "reported_total", "page_count")
    page_cols = [*search_cols, "page_offset", "total"]
    return (
        explode_json_entries(pages, "body", page_cols, ITEMS_PATH)
        .unionByName(pages.select(*page_cols), allowMissingColumns=True)
        .groupBy(*search_cols, read_at("record", ["id"], "string").alias("track_id"))
        .agg(
            expr("min(least(total, reported_total))").alias("least_total"),
            expr("max(greatest(total, reported_total))").alias("greatest_total"),
            expr("min(page_offset) < max(page_offset)").alias("is_repeated"),
        )
        .groupBy(*search_cols)
        .agg(
            F.min("least_total").alias("least_total"),
            F.max("greatest_total").alias("greatest_total"),
            expr("count_if(is_repeated AND track_id IS NOT NULL)").alias(
                "repeated_tracks"
            ),
        )
        .withColumn(
            "has_shifted", expr("least_total < greatest_total OR repeated_tracks > 0")
        )
    )


def catalog_page_gaps(
    spark: SparkSession, source: str, lake_root: str | None = None
) -> DataFrame:
    """List the missing probes and pages of incomplete catalog fetches.

    Returns one row per required request with no valid response. Only requests not ``recovered`` by
    another attempt represent data loss. If a fetch needs offsets beyond 32 bits, only its addressable
    pages are listed and the fetch is reported under ``reports/``.
    """
    return find_missing_requests(
        Lake.at(spark, lake_root), read_responses(spark, source, CATALOG)
    )


def catalog_paging_drift(spark: SparkSession, source: str) -> DataFrame:
    """Detect landed searches whose results changed during pagination.

    Returns one row per landed search with at least one page. A search flagged ``has_shifted`` may be
    missing tracks even though it is marked complete.
    """
    return detect_pagination_drift(read_responses(spark, source, CATALOG))


def search_term_yield(spark: SparkSession, source: str) -> DataFrame:
    """Measure the yield of each catalog search so that redundant search terms can be dropped.

    Returns one row per day and landed search. If ``exclusive_tracks`` is 0, all of the search's tracks
    were also returned by other searches.
    """
    return summarise_search_results(read_responses(spark, source, CATALOG))
