"""Deduplicate to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key, preserving nulls in its other columns.

    Uses an aggregate rather than a window, so each task shuffles one row per key regardless of the
    number of duplicates. All columns of ``df`` are shuffled, so select the required ones first.
    """
    value_columns_sql = ", ".join(
        f"`{name}`" for name in df.columns if name not in keys
    )
    latest_record = expr(
        f"max_by(struct({value_columns_sql}), struct({', '.join(order)}))"
    )
    return (
        df.groupBy(*keys)
        .agg(latest_record.alias("winner"))
        .selectExpr(*keys, "winner.*")
    )
