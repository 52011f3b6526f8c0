"""Helpers for the feeds' array columns, which may be null, be empty, or contain nulls and duplicates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    arrays_zip,
    get,
    lit,
    when,
)


def first_where(entries: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element that matches the predicate, or null if none does."""
    return get(F.filter(entries, predicate), 0)


def distinct_entries(entries: Column | str) -> Column:
    """Remove nulls and duplicates from an array."""
    return array_except(entries, array(lit(None).cast("string")))


def tallest_image(images: Column) -> Column:
    """Return the ``(height, url)`` of the tallest image, or null. Ties are broken by the greatest URL."""
    tallest = array_max(
        arrays_zip(images["height"].alias("height"), images["url"].alias("url"))
    )
    return when(tallest["height"].isNotNull(), tallest)
