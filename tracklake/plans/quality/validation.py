"""Row-level validation that splits each feed into accepted and quarantined records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    expr,
    find_in_set,
    forall,
    get,
    length,
    lit,
    when,
)

from tracklake.functions.dates import partial_date
from tracklake.functions.measures import whole_number
from tracklake.functions.names import is_blank
from tracklake.operators.days import filter_run_dates, collect_run_dates
from tracklake.sources.feeds import CATALOG, CHART, Feed
from tracklake.sources.inputs import read_records
from tracklake.sources.lake import Lake, TableSpec

VALIDATION_STATUSES = ("accepted", "quarantined")


def get_chart_rules() -> dict[str, Column]:
    """Return the rules a chart record must pass for matching and scoring, keyed by failure name."""
    count_rules = {
        f"bad_{field}": whole_number(col(field)) >= 0
        for field in ("playcount", "listeners", "duration")
    }
    return {
        "no_track_name": ~is_blank("name"),
        "no_artist_name": ~is_blank("artist.name"),
        **count_rules,
    }


def get_catalog_rules() -> dict[str, Column]:
    """Return the rules that enforce the documented catalog record format, keyed by failure name."""
    first_artist = get("artists", 0)
    release_date = col("album.release_date")
    expected_length = expr(
        "decode(album.release_date_precision, 'year', 4, 'month', 7, 'day', 10)"
    )
    return {
        "no_track_id": ~is_blank("id"),
        "no_track_name": ~is_blank("name"),
        "no_artist": ~is_blank(first_artist["id"]) & ~is_blank(first_artist["name"]),
        "bad_popularity": col("popularity").between(0, 100),
        "bad_duration": col("duration_ms") >= 1,
        "bad_markets": forall(
            "available_markets", lambda market: market.rlike(r"\A[A-Z]{2}\z")
        ),
        "bad_release_date": partial_date(release_date).isNotNull()
        & (length(release_date) == expected_length),
    }


def with_validation_results(records: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Add ``problems`` (comma-separated failed rules) and ``verdict``. A rule that evaluates to null fails."""
    failures = [
        when(condition, None).otherwise(name) for name, condition in rules.items()
    ]
    validated = records.withColumn("problems", concat_ws(",", *failures))
    return validated.withColumn(
        "verdict",
        when(col("problems") == "", VALIDATION_STATUSES[0]).otherwise(
            VALIDATION_STATUSES[1]
        ),
    )


def validate_records(
    lake: Lake,
    feed: Feed,
    records: DataFrame,
    rules: dict[str, Column],
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Write records unchanged, partitioned by day and ``verdict``, and report failure counts per day and rule.

    Accepted and quarantined records are written in a single pass. Returns each record's stored validation result.
    """
    days = days or collect_run_dates(records)
    schema = f"{records.drop('run_date').schema.toDDL()}, problems string"
    table = lake.table(
        TableSpec(f"validated/{feed.folder}", schema, split_by="verdict string")
    )
    validated = with_validation_results(filter_run_dates(records, days), rules)
    table.replace_parts(validated, product(days, VALIDATION_STATUSES))

    stored = table.read(days)
    failure_counts = [
        count_if(find_in_set(lit(name), "problems") > 0).alias(name) for name in rules
    ]
    status_counts = [
        count_if(col("verdict") == status).alias(status)
        for status in VALIDATION_STATUSES
    ]
    lake.report(
        f"{feed.name}_checks",
        stored.groupBy("run_date").agg(*status_counts, *failure_counts),
        days,
    )
    return stored.selectExpr(
        "record_id", "run_date", "problems = '' AS is_valid", "problems"
    )


def validate_chart(
    spark: SparkSession,
    source: str,
    lake_root: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Quarantine chart records with a missing name or an invalid count.

    Records are stored unchanged as accepted or quarantined, and failures are counted per day and rule.
    Returns one row per record, with its failed rules listed in ``problems``.
    """
    records = read_records(spark, source, CHART)
    return validate_records(
        Lake.at(spark, lake_root), CHART, records, get_chart_rules(), days
    )


def validate_catalog(
    spark: SparkSession,
    source: str,
    lake_root: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Quarantine catalog records with out-of-range values or invalid IDs, names, markets or dates.

    Records are stored unchanged as accepted or quarantined, and failures are counted per day and rule.
    Returns one row per record, with its failed rules listed in ``problems``.
    """
    records = read_records(spark, source, CATALOG)
    return validate_records(
        Lake.at(spark, lake_root), CATALOG, records, get_catalog_rules(), days
    )
