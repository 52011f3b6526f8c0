from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from tracklake.operators import joins
from tracklake.operators.joins import (
    fan_out_join,
    lookup_join,
    salted_lookup_join,
    with_group_stats,
)


@pytest.fixture(autouse=True)
def shuffled_joins(configure):
    """Disable automatic broadcast joins and partition coalescing so small tables are planned like large ones."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def create_skewed_df(spark, num_rows: int, value_col: str):
    """Create a DataFrame where a third of the rows have key 0, a few have a null key, and the rest span 40 keys."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 != 1 THEN id % 40 + 1 END AS key"
    )
    return spark.range(0, num_rows, 1, 8).selectExpr(key_expr, f"id AS {value_col}")


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("pairs_per_cell", [1, 50, 10**9])
def test_fan_out_join_emits_each_pair_once(spark, pairs_per_cell):
    left = create_skewed_df(spark, 150, "a")
    right = create_skewed_df(spark, 120, "b")
    left = left.union(left.where("a < 10"))
    assert Counter(
        fan_out_join(left, right, ["key"], pairs_per_cell).collect()
    ) == Counter(left.join(right, "key").collect())


def test_fan_out_join_preserves_rows_when_hot_keys_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_GRIDS", 2)
    left = create_skewed_df(spark, 150, "a")
    right = create_skewed_df(spark, 120, "b")
    assert Counter(fan_out_join(left, right, ["key"], 2).collect()) == Counter(
        left.join(right, "key").collect()
    )


def test_fan_out_join_spreads_hot_key_across_partitions(spark):
    left = create_skewed_df(spark, 600, "a")
    right = create_skewed_df(spark, 600, "b")
    assert max_partition_fraction(left.join(right, "key")) > 0.9
    assert (
        max_partition_fraction(fan_out_join(left, right, ["key"], pairs_per_cell=200))
        < 0.25
    )


def test_group_stats_match_window_aggregate_without_partition_skew(spark):
    df = create_skewed_df(spark, 3000, "value").dropna()
    stats = with_group_stats(df, ["key"], total=F.sum("value"))
    assert Counter(stats.collect()) == Counter(
        df.selectExpr("*", "sum(value) OVER (PARTITION BY key)").collect()
    )
    assert max_partition_fraction(stats.where("key = 0")) < 0.3


def test_lookup_join_to_aggregate_lets_aqe_split_skewed_partition(spark, configure):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    df = create_skewed_df(spark, 60_000, "value")
    joined = lookup_join(df, df.groupBy("key").count(), ["key"], "left")
    assert joined.count() == 60_000
    assert max_partition_fraction(joined) < 0.25


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_join_spreads_hot_and_null_keys_without_aqe_skew_join(
    spark, configure, how
):
    configure("spark.sql.adaptive.skewJoin.enabled", False)
    df = create_skewed_df(spark, 6000, "value").withColumn(
        "key", expr("if(value % 3 = 1, NULL, key)")
    )
    lookup_df = spark.range(30).selectExpr("id AS key", "id * 2 AS found")
    joined = salted_lookup_join(df, lookup_df, ["key"], how)
    assert Counter(joined.collect()) == Counter(
        df.join(lookup_df, "key", how).collect()
    )
    assert max_partition_fraction(joined) < 0.3


def test_group_stats_salt_count_scales_with_shuffle_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", 300)
    stats = with_group_stats(
        spark.range(5000).selectExpr("0 AS key", "id"), ["key"], size=count("*")
    )
    assert (
        len(
            set(
                stats.withColumn("task", spark_partition_id())
                .toArrow()["task"]
                .to_pylist()
            )
        )
        > 128
    )
