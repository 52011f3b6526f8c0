"""Distributed sorting and ranking within groups too large for one task, such as a whole day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, spark_partition_id, when

from tracklake.operators.joins import deterministic_salt
from tracklake.operators.lineage import materialize

TOP_K_SHARDS = 256


def partition_by_range(df: DataFrame, *order: Column | str) -> DataFrame:
    """Range-partition by ``order``, using a salt to split large groups of ties across partitions."""
    return (
        df.withColumn("_spread", deterministic_salt(df))
        .repartitionByRange(*order, "_spread")
        .drop("_spread")
    )


def top_k(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in ``rank_col``.

    Each task emits its local top ``k``, and each shard of tasks emits the top ``k`` of those, so the
    final stage processes at most ``k * TOP_K_SHARDS`` rows per group regardless of group size.
    """

    def filter_top_k(candidates_df: DataFrame, *partition_keys: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order)
        )
        return candidates_df.withColumn(rank_col, row_number).where(
            f"{rank_col} <= {k}"
        )

    sharded_df = df.withColumn("_shard", spark_partition_id() % TOP_K_SHARDS)
    return filter_top_k(
        filter_top_k(sharded_df, *group_keys, "_shard").drop("_shard", rank_col),
        *group_keys,
    )


def with_rank_stats(
    df: DataFrame, period_col: str, value_col: str, weight: str = "1L"
) -> DataFrame:
    """Add rank statistics for ``value_col`` within each calendar period in ``period_col``.

    ``above`` is the total weight of rows with a greater value, ``tied`` that of rows with the same
    value (including the current row), and ``total`` that of the period. Without a ``weight``
    expression these are row counts. Null values are not ranked.

    Rows are range-partitioned and ranked within each partition. Only a partition's minimum and maximum
    can also occur in another, so each partition is split into three buckets: those two values and
    everything between. Bucket weights are summed across partitions and their running totals joined back.
    There are at most three buckets per partition and period, which bounds the broadcast size.
    """
    bucket_keys = [period_col, "_floor", "_between"]
    weight_sum = F.sum(expr(weight))
    partition_window = Window.partitionBy(period_col, "_slice")
    bucket_window = Window.partitionBy("_slice", *bucket_keys).orderBy(desc(value_col))
    ties_window = bucket_window.rangeBetween(Window.currentRow, Window.currentRow)
    min_value = F.min(value_col).over(partition_window)
    max_value = F.max(value_col).over(partition_window)
    is_between = (col(value_col) > min_value) & (col(value_col) < max_value)
    local_ranks_df = materialize(
        partition_by_range(df, period_col, value_col)
        .withColumn("_slice", spark_partition_id())
        .withColumns(
            {
                "_between": is_between,
                "_floor": when(is_between, min_value).otherwise(col(value_col)),
            }
        )
        .withColumns(
            {
                "_through": weight_sum.over(bucket_window),
                "_tied": weight_sum.over(ties_window),
            }
        )
    )

    period_window = Window.partitionBy(period_col)
    running_total_window = period_window.orderBy(desc("_floor"), desc("_between"))
    bucket_totals_df = (
        local_ranks_df.where("_floor IS NOT NULL")
        .groupBy(*bucket_keys)
        .agg(weight_sum.alias("_size"))
        .withColumn("_before", F.sum("_size").over(running_total_window) - col("_size"))
        .withColumn("total", F.sum("_size").over(period_window))
    )
    return local_ranks_df.join(
        broadcast(bucket_totals_df), bucket_keys, "left"
    ).selectExpr(
        *df.columns,
        "_before + _through - _tied AS above",
        "if(_between, _tied, _size) AS tied",
        "total",
    )


def with_rank(
    df: DataFrame, period_col: str, value_col: str, rank_col: str
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows in the same period with a greater ``value_col``."""
    return with_rank_stats(df, period_col, value_col).selectExpr(
        *df.columns, f"above + 1 AS {rank_col}"
    )
