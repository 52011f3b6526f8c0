"""Check the physical plan properties that jobs need to scale to a large data lake."""

import re
from unittest.mock import Mock

import pytest

from tests.support.rows import date_at
from tracklake.jobs import JOBS
from tracklake.plans.daily.formatting import format_both_feeds
from tracklake.plans.daily.usage import score_hot_tracks
from tracklake.plans.ingest import schema_drift
from tracklake.plans.ingest.responses import with_response_bodies
from tracklake.plans.tables import FORMATTED_TABLES
from tracklake.sources.feeds import CHART, FEEDS
from tracklake.sources.inputs import read_all_feeds, read_responses


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_score_hot_tracks_prunes_partitions_and_columns_and_pushes_down_filters(
    spark, odd_source, lake, plan_of
):
    format_both_feeds(lake, read_all_feeds(spark, odd_source), [date_at(0), date_at(1)])
    scored_df = score_hot_tracks(
        *[lake.table(FORMATTED_TABLES[feed]).read([date_at(1)]) for feed in FEEDS]
    )
    plan = plan_of(scored_df)
    assert {
        file.split("/")[-2] for file in scored_df.inputFiles() if lake.root in file
    } == {f"run_date={date_at(1)}"}
    assert (
        plan.count("PushedFilters: [IsNotNull(track_key), IsNotNull(artist_key)]") == 2
    )
    assert "cover_image" not in plan and "album" not in plan


def test_scan_prunes_unused_nested_fields(spark, odd_source, plan_of):
    (schema,) = re.findall(
        r"ReadSchema: (.*)", plan_of(JOBS["track_artists"](spark, odd_source))
    )
    assert (
        schema
        == "struct<record_id:bigint,run_date:date,artists:array<struct<id:string,name:string>>,id:string>"
    )


def test_top_chart_applies_window_group_limit_before_shuffle(
    spark, odd_source, plan_of
):
    operators = re.findall(
        r"^\(\d+\) (\w+)", plan_of(JOBS["top_chart"](spark, odd_source)), re.MULTILINE
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize("job", ["hot_songs_as_of", "unmatched_chart_songs"])
def test_joins_avoid_forced_broadcasts_and_python_udfs(spark, odd_source, plan_of, job):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|Python",
        plan_of(JOBS[job](spark, odd_source)),
    )


@pytest.mark.parametrize("job", ["joined_tracks", "match_any_artist"])
def test_many_to_many_joins_broadcast_only_salt_grid_sizes(
    spark, odd_source, plan_of, job
):
    plan = plan_of(JOBS[job](spark, odd_source))
    assert not re.search("Cartesian|SinglePartition|Python", plan)
    broadcast_inputs = re.findall(
        r"\) BroadcastExchange\nInput \[\d+\]: (.*)", re.sub(r"#\w+", "", plan)
    )
    assert set(broadcast_inputs) == {"[_hash, _lines, _columns]"}


def test_response_bodies_are_not_sorted_before_join(spark, odd_source, plan_of):
    responses_df = read_responses(spark, odd_source, CHART)
    plan = plan_of(
        with_response_bodies(responses_df.select("response_id"), responses_df)
    )
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert (
        operators.index("ShuffledHashJoin") < operators.index("Sort")
        and operators.count("Exchange") == 2
    )


def test_schema_drift_traverses_fields_in_jvm_and_shuffles_only_counts(
    spark, odd_source, plan_of, monkeypatch
):
    monkeypatch.setattr(
        schema_drift,
        "materialize_measured",
        materialize_spy := Mock(wraps=schema_drift.materialize_measured),
    )
    JOBS["raw_schema_drift"](spark, odd_source)
    plan = plan_of(materialize_spy.call_args_list[0].args[0])
    (shuffle_input,) = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert plan.count(
        "variant_explode"
    ) >= schema_drift.LEVELS_PER_PASS and not re.search("text|record", shuffle_input)
