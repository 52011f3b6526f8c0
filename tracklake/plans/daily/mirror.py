"""Mirror reconciliation: detect and repair usage table partitions that have drifted from the primary."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tracklake.operators.concurrent import run_concurrently
from tracklake.plans.daily.search_export import export_index
from tracklake.plans.tables import ARTIST_INDEX, HOT_TRACKS_INDEX, SEARCH_INDEXES
from tracklake.sources.copying import copy_date_partitions
from tracklake.sources.lake import Lake
from tracklake.sources.small_tables import create_local_df

# Maps each usage table name to the search index it populates.
MIRRORED_TABLES = {"artist_track_counts": ARTIST_INDEX, "hot_tracks": HOT_TRACKS_INDEX}
_REPORT_COLUMNS = """table_name string, run_date date, lake_rows bigint, missing_rows bigint, extra_rows bigint,
    repaired boolean, mirror_rows bigint"""


def count_row_differences(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Count the primary's ``rows`` and the replica's ``missing`` and ``extra`` rows per day, including duplicates.

    Both sides are counted in one aggregation, so each task shuffles a row only once, however often it is duplicated.
    """
    compare_columns = primary.drop("processed_at_utc").columns
    signed_rows = primary.select(*compare_columns, lit(1).alias("sign")).union(
        replica.select(*compare_columns, lit(-1))
    )
    net_counts = signed_rows.groupBy(*compare_columns).agg(
        expr("count_if(sign > 0) AS rows"), F.sum("sign").alias("balance")
    )
    return net_counts.groupBy("run_date").agg(
        F.sum("rows").alias("rows"),
        expr("sum(greatest(balance, 0)) AS missing"),
        expr("sum(greatest(-balance, 0)) AS extra"),
    )


def repair_table(
    lake: Lake, mirror: Lake, name: str, days: Sequence[date] | None
) -> list[tuple]:
    """Repair one mirrored table and report per day. The export runs first so drift is still detectable after a crash."""
    primary, replica = (
        location.table(SEARCH_INDEXES[MIRRORED_TABLES[name]])
        for location in (lake, mirror)
    )
    days = primary.days() if days is None else days
    diffs = {
        day: counts
        for day, *counts in count_row_differences(
            primary.read(days), replica.read_written(days)
        ).collect()
    }
    stale_days = [day for day, (_, missing, extra) in diffs.items() if missing or extra]
    if stale_days:
        export_index(lake, MIRRORED_TABLES[name], stale_days)
        copy_date_partitions(primary, replica, stale_days)
    replica_counts = dict(
        replica.read_written(days).groupBy("run_date").count().collect()
    )
    return [
        (
            name,
            day,
            *diffs.get(day, (0, 0, 0)),
            day in stale_days,
            replica_counts.get(day, 0),
        )
        for day in days
    ]


def repair_mirror(
    spark: SparkSession,
    lake_root: str,
    mirror_root: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Reconcile both usage tables with the mirror, re-exporting and re-copying the partitions that differ.

    The comparison ignores row order, file layout and processing timestamps. The primary tables are never
    modified. Returns one row per table and day, with the differences found.
    """
    lake = Lake.at(spark, lake_root)
    repairs = [
        partial(repair_table, lake, lake.mirror(mirror_root), name, days)
        for name in MIRRORED_TABLES
    ]
    return create_local_df(
        spark,
        [row for report in run_concurrently(spark, *repairs) for row in report],
        _REPORT_COLUMNS,
    )
