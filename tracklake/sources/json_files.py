"""Reader for date-partitioned JSON files in any of the supported layouts.

A file is either a single JSON array, optionally pretty-printed, or JSON Lines. A line may also be an envelope
that a landing job wrapped around the record. JSON Lines files are splittable; each array is read by one task.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    trim,
    when,
)

from tracklake.functions.dates import partial_date
from tracklake.functions.json_values import is_json_object
from tracklake.operators.documents import explode_json_entries, with_entry_count

# Matches a file directly under a date directory such as "run_date=2025-02-17" or "20250217".
_DATED_PATH_PATTERN = r"\A.*/(?:run_date=)?(\d{4})-?(\d\d)-?(\d\d)/[^/]+\z"
_LANDED_LINE_PATTERN = (
    r'\A\{"(?:chart_name|search_term)":"(?:[^"\\]|\\.)*+"(?:,"\w+":-?\d+)++,"record":'
)
_JSON_WHITESPACE = " \t\r\n"


class DatedJson(NamedTuple):
    """Valid records (``run_date`` and a JSON ``line`` with a ``record`` field) and malformed input (``text``)."""

    lines: DataFrame
    unreadable: DataFrame


def read_dated_json(spark: SparkSession, folder: str) -> DatedJson:
    """Read the JSON files in the date partitions under ``folder``. A malformed array is rejected as a whole."""

    def read_text(whole_files: bool) -> DataFrame:
        df = spark.read.text(folder, wholetext=whole_files, recursiveFileLookup=True)
        path = col("_metadata.file_path")
        run_date = partial_date(regexp_replace(path, _DATED_PATH_PATTERN, "$1-$2-$3"))
        columns = [
            run_date.alias("run_date"),
            path.alias("file"),
            trim("value", lit(_JSON_WHITESPACE)).alias("text"),
        ]
        return df.select(*columns, "_metadata.file_block_start").where(
            "text != '' AND run_date IS NOT NULL"
        )

    first_splits_df = (
        read_text(False)
        .where("file_block_start = 0")
        .withColumn("place", monotonically_increasing_id())
    )
    formats_df = first_splits_df.groupBy("file").agg(
        min_by(col("text").startswith("["), "place").alias("is_array")
    )
    # The driver already holds all these paths, and filtering on them lets Spark prune files without opening them.
    is_array = col("file").isin(
        [row.file for row in formats_df.where("is_array").collect()]
    )

    arrays_df = read_text(True).where(is_array)
    lines_df = read_text(False).where(~is_array)
    is_record = coalesce(is_json_object("text"), lit(False)) | (col("text") == "null")
    records_df = (
        lines_df.where(is_record)
        .select("run_date", "text")
        .union(
            explode_json_entries(arrays_df, "text", ["run_date"]).select(
                "run_date", "record"
            )
        )
    )
    line = when(col("text").rlike(_LANDED_LINE_PATTERN), col("text")).otherwise(
        format_string('{"record":%s}', "text")
    )
    malformed_arrays_df = (
        with_entry_count(arrays_df, "text").where("entries IS NULL").drop("entries")
    )
    malformed_df = (
        lines_df.where(~is_record).union(malformed_arrays_df).drop("file_block_start")
    )
    return DatedJson(records_df.select("run_date", line.alias("line")), malformed_df)
