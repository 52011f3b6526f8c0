"""Response log helpers shared by both feeds.

Ingestion takes two passes. The first reduces each response to a few bytes of validation metadata,
which is used to select responses. The second joins in the selected bodies, so they are shuffled only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tracklake.functions.json_values import is_json_object

MIN_ERROR_STATUS = 400


def is_valid_response() -> Column:
    """Return whether a response has a non-error HTTP status and its entire body is a JSON object. Never null."""
    return coalesce(
        (col("http_status") < MIN_ERROR_STATUS) & is_json_object("body"), lit(False)
    )


def with_response_bodies(selected: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each ``selected`` row to its response ``body`` and deduplicate on ``response_id``.

    The shuffle hash join builds on the small ``selected`` side and streams the bodies, so only matching
    bodies are sorted.
    """
    bodies = responses.where(col("http_status") < MIN_ERROR_STATUS).select(
        "response_id", "body"
    )
    return bodies.join(selected.hint("shuffle_hash"), "response_id").dropDuplicates(
        ["response_id"]
    )
