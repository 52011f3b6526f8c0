"""Catalog feed ingestion: land a paginated search only once all its required pages are available.

A fetch is one attempt at a search on a given day. It sends a single-item probe request to get the
total, then requests full pages at every offset below half of that total.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tracklake.functions.json_values import read_at, to_json_line
from tracklake.operators.concurrent import run_concurrently
from tracklake.operators.days import filter_run_dates, collect_run_dates
from tracklake.operators.documents import explode_json_entries
from tracklake.operators.joins import lookup_join, with_group_stats
from tracklake.operators.latest import latest_per_key
from tracklake.operators.lineage import materialize
from tracklake.plans.ingest.responses import is_valid_response, with_response_bodies
from tracklake.plans.tables import RAW_TABLES
from tracklake.sources.feeds import CATALOG
from tracklake.sources.inputs import read_responses
from tracklake.sources.lake import Lake

SEARCH_KEYS = ("run_date", "search_term")
FETCH_KEYS = (*SEARCH_KEYS, "attempt")
REQUEST_KEYS = (*FETCH_KEYS, "page_offset", "page_limit")
ITEMS_PATH = ("tracks", "items")
TOTAL_PATH = ("tracks", "total")

# The fetcher's pagination settings: probe size, page size, and the divisor for the share of the total to fetch.
PROBE_LIMIT = 1
PAGE_LIMIT = 50
COVERAGE_DIVISOR = 2

_IS_PROBE = f"page_offset = 0 AND page_limit = {PROBE_LIMIT}"
_IS_PAGE = (
    f"page_limit = {PAGE_LIMIT} AND page_offset >= 0 AND page_offset % {PAGE_LIMIT} = 0"
)
_IS_REQUIRED_PAGE = (
    f"is_good AND {_IS_PAGE} AND page_offset DIV {PAGE_LIMIT} < page_count"
)


def validate_responses(responses: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each response's request keys, ``response_id``, ``is_good`` flag and, for probes, ``total``.

    A missing or non-integer total defaults to 0. A total that overflows 64 bits is clamped to the
    maximum bigint, so its fetch can never be complete.
    """
    is_overflow = (
        read_at("body", TOTAL_PATH, "string").rlike(r"\A\d+\z")
        & read_at("body", TOTAL_PATH, "double").isNotNull()
    )
    parsed_total = coalesce(
        read_at("body", TOTAL_PATH, "bigint"), when(is_overflow, 2**63 - 1), lit(0)
    )
    total = when(expr(_IS_PROBE), parsed_total)
    return responses.select(
        *REQUEST_KEYS,
        "response_id",
        is_valid_response().alias("is_good"),
        total.alias("total"),
        *extra_cols,
    )


def deduplicate_responses(validated: DataFrame) -> DataFrame:
    """Keep the latest valid response per request, falling back to the latest failed one."""
    return latest_per_key(validated, REQUEST_KEYS, ("is_good", "response_id"))


def compute_fetch_progress(response_metadata: DataFrame) -> DataFrame:
    """Return one row per fetch with its ``reported_total``, required ``page_count`` and ``is_complete`` flag.

    A fetch without a valid probe response has a null total and a page count of 0.
    """
    required_items_expr = f"greatest(reported_total DIV {COVERAGE_DIVISOR}, 0)"
    return (
        with_group_stats(
            response_metadata,
            FETCH_KEYS,
            reported_total=F.max(when(col("is_good"), col("total"))),
        )
        .withColumn(
            "page_count",
            expr(f"({required_items_expr} + {PAGE_LIMIT - 1}) DIV {PAGE_LIMIT}"),
        )
        .groupBy(*FETCH_KEYS, "reported_total", "page_count")
        .agg(
            expr(
                f"reported_total IS NOT NULL AND count_if({_IS_REQUIRED_PAGE}) = page_count"
            ).alias("is_complete")
        )
    )


def select_final_fetches(progress: DataFrame) -> DataFrame:
    """Select the latest complete attempt per search, or the latest attempt if none is complete."""
    return latest_per_key(progress, SEARCH_KEYS, ("is_complete", "attempt"))


def filter_required_pages(
    response_metadata: DataFrame, fetches: DataFrame, *extra_cols: str
) -> DataFrame:
    """Filter deduplicated responses to the required pages of complete ``fetches``."""
    pages = response_metadata.select(
        *REQUEST_KEYS, "response_id", "is_good", *extra_cols
    )
    return lookup_join(pages, fetches.where("is_complete"), FETCH_KEYS).where(
        _IS_REQUIRED_PAGE
    )


def get_landing_pages(
    responses: DataFrame, response_metadata: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Return the required pages of complete ``fetches``, each with its response ``body``."""
    return with_response_bodies(
        filter_required_pages(response_metadata, fetches), responses.where(_IS_PAGE)
    )


def extract_catalog_items(
    responses: DataFrame, response_metadata: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Explode the required pages of complete ``fetches`` into items with a JSON ``record`` and a raw ``line``."""
    pages = get_landing_pages(responses, response_metadata, fetches)
    items = explode_json_entries(
        pages, "body", [*fetches.columns, "page_offset"], ITEMS_PATH
    )
    return items.withColumn(
        "line",
        to_json_line("record", "search_term", "attempt", "page_offset", "item_no"),
    )


def resolve_searches(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated response metadata and the final fetch per search, both materialized."""
    response_metadata = materialize(
        deduplicate_responses(validate_responses(responses))
    )
    return response_metadata, materialize(
        select_final_fetches(compute_fetch_progress(response_metadata))
    )


def land_catalog_days(
    lake: Lake, responses: DataFrame, days: Sequence[date]
) -> dict[date, int]:
    """Land complete searches for ``days``, report incomplete ones, and return record counts per day."""
    responses = filter_run_dates(responses, days)
    response_metadata, fetches = resolve_searches(responses)
    incomplete = fetches.where("NOT is_complete").drop("is_complete")
    record_counts, _ = run_concurrently(
        lake.spark,
        lambda: lake.table(RAW_TABLES[CATALOG]).replace_days(
            extract_catalog_items(responses, response_metadata, fetches), days
        ),
        lambda: lake.report("incomplete_catalog_searches", incomplete, days),
    )
    return record_counts


def land_catalog(
    spark: SparkSession,
    source: str,
    lake_root: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Write the items from complete catalog searches to the raw layer.

    Only the latest complete attempt of each search is written, because a partial result would look like
    tracks had been withdrawn. Returns one row per stored item; searches that never completed are listed
    under ``reports/``.
    """
    lake = Lake.at(spark, lake_root)
    responses = read_responses(spark, source, CATALOG)
    days = days or collect_run_dates(responses)
    land_catalog_days(lake, responses, days)
    schema = "search_term string, page_offset int, item_no int, attempt int, record struct<id string, name string>"
    landed = lake.table(RAW_TABLES[CATALOG].parsed(schema)).read(days)
    return landed.selectExpr(
        "* EXCEPT (record)", "record.id AS track_id", "record.name AS track_name"
    )
