"""Schema drift detection: profile the fields and JSON types in the feeds, regardless of their declared schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, count_if

from tracklake.operators.documents import explode_json_entries
from tracklake.operators.lineage import materialize, materialize_measured
from tracklake.plans.ingest.raw_files import (
    UPLOAD_ORDER,
    get_latest_uploads,
    with_feed_and_run_date,
)
from tracklake.session import allow_duplicate_json_keys
from tracklake.sources.inputs import read_uploads

# The declared schemas are five levels deep. Deeper nesting takes extra passes of this many levels each.
LEVELS_PER_PASS = 6

_FILE_KEYS = ("upload_id", "feed", "run_date")
_FIELD_KEYS = ("feed", "run_date", "field_path", "json_type")
_JSON_TYPE_EXPR = """CASE left(schema_of_variant(value), 2) WHEN 'OB' THEN 'object' WHEN 'AR' THEN 'array'
    WHEN 'ST' THEN 'string' WHEN 'BO' THEN 'boolean' WHEN 'VO' THEN 'null' ELSE 'number' END"""


def count_fields(files: DataFrame) -> DataFrame:
    """Count values at every nesting level of the usable files' records by upload, field path and JSON type.

    Records are flattened level by level within their input partition. Only the counts are shuffled.
    """
    allow_duplicate_json_keys(files.sparkSession)
    records = explode_json_entries(files, "file_text", _FILE_KEYS).where(
        "startswith(record, '{')"
    )
    pending = records.selectExpr(
        *_FILE_KEYS, "string(NULL) AS field_path", "parse_json(record) AS parent"
    )
    count_dfs = []
    while True:
        exploded = reduce(
            _explode_level,
            range(LEVELS_PER_PASS),
            pending.withColumn("passed", array()),
        )
        field_counts = (
            exploded.selectExpr(
                *_FILE_KEYS, "parent IS NOT NULL AS goes_on", "inline(passed)"
            )
            .groupBy(*_FILE_KEYS, "field_path", "json_type")
            .agg(count("*").alias("value_count"), bool_or("goes_on").alias("goes_on"))
        )
        materialized, metrics = materialize_measured(
            field_counts, unfinished=count_if("goes_on")
        )
        count_dfs.append(materialized)
        if not metrics["unfinished"]:
            return reduce(DataFrame.union, count_dfs).drop("goes_on")
        pending = materialize(exploded.where("parent IS NOT NULL").drop("passed"))


def _explode_level(rows: DataFrame, _level: int) -> DataFrame:
    """Explode each ``parent`` into one row per child.

    Only the first child inherits the ancestor fields in ``passed``, so each is counted once.
    """
    children = rows.lateralJoin(
        rows.sparkSession.tvf.variant_explode_outer(col("parent").outer())
    )
    path_expr = "CASE WHEN key IS NULL THEN field_path || '[]' ELSE concat_ws('.', field_path, key) END"
    fields = children.selectExpr(
        "* EXCEPT (field_path)",
        f"{path_expr} AS field_path",
        f"{_JSON_TYPE_EXPR} AS json_type",
    )
    field_expr = "array(struct(field_path, json_type))"
    return fields.selectExpr(
        *_FILE_KEYS,
        "field_path",
        "if(json_type IN ('object', 'array'), value, NULL) AS parent",
        f"CASE WHEN pos IS NULL THEN passed WHEN pos = 0 THEN concat(passed, {field_expr}) ELSE {field_expr} END AS passed",
    )


def build_field_history(uploads: DataFrame) -> DataFrame:
    """Return field counts for the latest uploads, with the first and last date each field and type was seen."""
    files = with_feed_and_run_date(uploads).where("run_date IS NOT NULL")
    latest_counts = count_fields(files).join(
        get_latest_uploads(files.select("file_path", *UPLOAD_ORDER)),
        "upload_id",
        "semi",
    )
    field_window = Window.partitionBy("feed", "field_path", "json_type")
    return (
        latest_counts.groupBy(*_FIELD_KEYS)
        .agg(F.sum("value_count").alias("value_count"))
        .withColumns(
            {
                "first_seen": F.min("run_date").over(field_window),
                "last_seen": F.max("run_date").over(field_window),
            }
        )
    )


def raw_schema_drift(spark: SparkSession, source: str) -> DataFrame:
    """Count raw feed values by field and JSON type to detect schema drift.

    Returns one row per feed, day, field path (e.g. ``album.images[].url``) and type. A ``first_seen`` or
    ``last_seen`` inside the archive's date range indicates that a field was added, removed or changed type.
    """
    return build_field_history(read_uploads(spark, source))
