"""Skew-resistant equi-joins that distribute hot keys across tasks without dropping rows.

* :func:`lookup_join` performs a many-to-one join.
* :func:`salted_lookup_join` does the same for known skew, without relying on adaptive query execution (AQE).
* :func:`with_group_stats` joins rows to their group's aggregates.
* :func:`fan_out_join` performs a many-to-many join whose output can be much larger than both inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tracklake.operators.lineage import materialize_measured
from tracklake.sources.small_tables import create_local_df

PAIRS_PER_CELL = 20_000
CELLS_PER_TASK = 500
MAX_JOIN_TASKS = 100_000
MIN_SALTS = 64
# Each grid takes 16 bytes. Broadcast up to this many; above that, use a regular join.
MAX_BROADCAST_GRIDS = 1_000_000


def deterministic_salt(rows: DataFrame) -> Column:
    """Return a salt that distributes rows, including exact duplicates in different partitions.

    Unlike a random salt, it is stable across task retries.
    """
    return xxhash64(spark_partition_id(), *rows.columns)


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, allowing AQE to split skewed partitions.

    AQE splits a skewed partition only if both sides come directly from a shuffle and nothing relies
    on the join's partitioning. That fails whenever an adjacent step groups by the same keys.
    Adding the key hash to the join keys gives the join its own partitioning.
    """
    key_hash = xxhash64(*keys)
    joined_df = rows.withColumn("_hash", key_hash).join(
        lookup_df.withColumn("_hash", key_hash), ["_hash", *keys], how
    )
    return joined_df.drop("_hash")


def salted_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left :func:`lookup_join`, salting hot keys (including null) across tasks.

    A key gets one salt for every half of an average task's rows that it holds. The number of salted keys is thus
    below twice the task count, which bounds the data collected and broadcast. The key columns are read twice.
    """
    salt_budget = 2 * _get_shuffle_partitions(rows)
    key_hash = xxhash64(*keys)
    key_counts_df = rows.groupBy(key_hash.alias("_hash")).count()
    salt_count = ceil(
        col("count") * salt_budget / key_counts_df.select(F.sum("count")).scalar()
    ).cast("int")
    hot_keys = (
        key_counts_df.select("_hash", salt_count.alias("_salts"))
        .where("_salts > 1")
        .collect()
    )
    hot_keys_df = broadcast(
        create_local_df(rows.sparkSession, hot_keys, "_hash bigint, _salts int")
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_counts_df = (
            df.withColumn("_hash", key_hash)
            .join(hot_keys_df, "_hash", "left")
            .fillna(1, "_salts")
        )
        return with_counts_df.select(*df.columns, salt.alias("_salt"))

    row_salt = pmod(deterministic_salt(rows), "_salts").cast("int")
    all_salts = expr("explode(sequence(0, _salts - 1))")
    return (
        with_salt(rows, row_salt)
        .join(with_salt(lookup_df, all_salts), [*keys, "_salt"], how)
        .drop("_salt")
    )


def with_group_stats(
    rows: DataFrame, keys: Sequence[str], **stats: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without shuffling a whole group to one task.

    There are at least as many salts as tasks, and a group's aggregates are replicated only to the salts that occur
    in it. Keys must not be null. ``rows`` is read twice, so it should be materialized first.
    """
    salted_df = rows.withColumn(
        "_salt",
        pmod(F.hash(*rows.columns), lit(max(_get_shuffle_partitions(rows), MIN_SALTS))),
    )
    named_stats = [stat.alias(name) for name, stat in stats.items()]
    stats_df = salted_df.groupBy(*keys).agg(
        collect_set("_salt").alias("_salts"), *named_stats
    )
    replicated_stats_df = stats_df.withColumn("_salt", explode("_salts")).drop("_salts")
    return salted_df.join(replicated_stats_df, [*keys, "_salt"]).drop("_salt")


def fan_out_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    pairs_per_cell: int = PAIRS_PER_CELL,
) -> DataFrame:
    """Perform an inner join that distributes each hot key's output pairs across tasks.

    AQE sees only a join's input size, so it misses keys whose small inputs produce a large output.
    This join first counts rows per key, reading only the key columns. Each hot key's pairs are then
    partitioned into a grid of cells: a left row is replicated across one grid row and a right row
    across one grid column, so each pair is produced exactly once. Other keys use a single cell.
    """
    metric_exprs = {"keys": count("*"), "cells": expr("sum(bigint(_lines) * _columns)")}
    grids_df, metrics = materialize_measured(
        _plan_hot_key_grids(left_df, right_df, keys, pairs_per_cell), **metric_exprs
    )
    # Set the partition count explicitly, or AQE would coalesce the partitions because their input is small.
    partition_count = max(
        _get_shuffle_partitions(left_df),
        min((metrics["cells"] or 0) // CELLS_PER_TASK, MAX_JOIN_TASKS),
    )
    join_keys = [*keys, "_line", "_column"]

    def partition_by_cell(
        rows: DataFrame, salted_axis: str, replicated_axis: str
    ) -> DataFrame:
        row_salt = coalesce(
            pmod(deterministic_salt(rows), f"{salted_axis}s").cast("int"), lit(0)
        )
        all_salts = sequence(lit(0), coalesce(col(f"{replicated_axis}s") - 1, lit(0)))
        hashed_df = rows.withColumn("_hash", xxhash64(*keys))
        if metrics["keys"] <= MAX_BROADCAST_GRIDS:
            with_grid_df = hashed_df.join(broadcast(grids_df), "_hash", "left")
        else:
            with_grid_df = salted_lookup_join(hashed_df, grids_df, ["_hash"], "left")
        return with_grid_df.select(
            *rows.columns,
            row_salt.alias(salted_axis),
            explode(all_salts).alias(replicated_axis),
        ).repartition(partition_count, *join_keys)

    return (
        partition_by_cell(left_df, "_line", "_column")
        .join(partition_by_cell(right_df, "_column", "_line"), join_keys)
        .drop("_line", "_column")
    )


def _plan_hot_key_grids(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], pairs_per_cell: int
) -> DataFrame:
    """Return the hash of each key exceeding ``pairs_per_cell``, with the grid shape that minimizes row replication."""
    key_hash = xxhash64(*keys).alias("hash")
    combined_df = left_df.select(key_hash, lit(True).alias("is_left")).union(
        right_df.select(key_hash, lit(False))
    )
    key_counts_df = combined_df.groupBy("hash").agg(
        expr("double(greatest(count_if(is_left), 1))").alias("left_rows"),
        expr("double(greatest(count_if(NOT is_left), 1))").alias("right_rows"),
    )
    return (
        key_counts_df.withColumn(
            "cells", expr(f"ceil(left_rows * right_rows / {pairs_per_cell})")
        )
        .where("cells > 1")
        .withColumn(
            "lines",
            expr("int(least(cells, ceil(sqrt(cells * left_rows / right_rows))))"),
        )
        .selectExpr(
            "hash AS _hash", "lines AS _lines", "int(ceil(cells / lines)) AS _columns"
        )
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
