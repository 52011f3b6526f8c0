from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tests.support.rows import date_at
from tracklake.operators.days import compare_consecutive_snapshots
from tracklake.operators.latest import latest_per_key
from tracklake.operators.ranking import partition_by_range, top_k, with_rank_stats
from tracklake.sources.small_tables import create_local_df


@pytest.fixture
def scores(spark, configure):
    """Scores for two periods with a third of the values tied, so ties and periods span multiple partitions."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    choice = Random(1).choice
    rows = [
        (
            row_id,
            choice([1, 1, 2]),
            choice([None, *[50] * 50, *range(100)]),
            choice([1, 5]),
        )
        for row_id in range(600)
    ]
    return create_local_df(
        spark, rows, "id int, period int, value int, weight bigint"
    ).repartition(5, "id")


def test_rank_stats_sum_higher_tied_and_total_weights(scores):
    ranked = with_rank_stats(scores, "period", "value", "weight").collect()
    assert sorted(row.id for row in ranked) == list(range(600))
    for row in ranked:
        if row.value is None:
            assert row.above is None
            continue
        period_rows = [
            other
            for other in ranked
            if other.period == row.period and other.value is not None
        ]
        assert row.above == sum(
            other.weight for other in period_rows if other.value > row.value
        )
        assert row.tied == sum(
            other.weight for other in period_rows if other.value == row.value
        )
        assert row.total == sum(other.weight for other in period_rows)


def test_partition_by_range_splits_skewed_value_across_partitions(scores):
    rows = (
        partition_by_range(scores, "value")
        .select("value", spark_partition_id())
        .collect()
    )
    assert len({partition_id for value, partition_id in rows if value == 50}) >= 3


def test_top_k_matches_row_number_window(scores):
    ranked_df = scores.selectExpr(
        "*", "row_number() OVER (PARTITION BY period ORDER BY value DESC, id) AS place"
    )
    top_df = top_k(scores, ["period"], [desc("value"), "id"], 7, "place")
    assert Counter(top_df.collect()) == Counter(ranked_df.where("place <= 7").collect())


def test_latest_per_key_preserves_nulls(spark):
    df = create_local_df(
        spark,
        [("a", 1, "x"), ("a", 2, None), (None, 1, "y")],
        "key string, time int, value string",
    )
    assert set(latest_per_key(df, ["key"], ["time"]).collect()) == {
        ("a", 2, None),
        (None, 1, "y"),
    }


def test_snapshot_comparison_tracks_null_key_across_gap(spark):
    rows = [(date_at(0), None, 1), (date_at(2), None, 2), (date_at(5), None, 3)]
    df = create_local_df(spark, rows, "run_date date, key int, n int")
    compared_df = compare_consecutive_snapshots(
        df, ["key"], [date_at(0), date_at(2), date_at(3), date_at(4), date_at(5)]
    )
    assert compared_df.selectExpr("run_date", "old.n", "new.n", "seen_before").orderBy(
        "run_date"
    ).collect() == [
        (date_at(0), None, 1, False),
        (date_at(2), 1, 2, True),
        (date_at(3), 2, None, True),
        (date_at(5), None, 3, True),
    ]
