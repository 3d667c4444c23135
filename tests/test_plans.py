"""Tests that physical query plans scale to large inputs."""

import re

import pytest

from matchcast.catalog import JOBS
from matchcast.operators import ranks
from matchcast.plans import datasets
from matchcast.sources.inputs import Inputs
from tests.support import count_jobs, get_query_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample, capsys):
    plan = get_query_plan(JOBS["team_stats"](spark, sample), capsys)
    assert "GreaterThanOrEqual(date,2000-01-01)" in plan
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<date:date,home_team:string,away_team:string,home_score:int,away_score:int>"
    ]
    assert len(re.findall(r"\) Exchange", plan)) == 1


def test_matches_are_not_shuffled_when_rankings_are_broadcast(spark, sample, capsys):
    plan = get_query_plan(JOBS["asof_rank"](spark, sample), capsys)
    assert not re.search(r"\) (Exchange|Window|Sort)\b", plan)


def test_hot_keys_for_both_sides_are_detected_in_one_pass(
    spark, awkward, as_on_a_cluster
):
    inputs = Inputs(spark, awkward)
    matches_df = inputs.matches()
    history = datasets.rank_history(inputs)
    home_only_jobs = count_jobs(
        spark, lambda: history.attach(matches_df, "home_team", "date", "match_id", {})
    )
    both_sides_jobs = count_jobs(
        spark, lambda: ranks.with_match_day_ranks(matches_df, history)
    )
    assert 0 < both_sides_jobs == home_only_jobs <= 3


@pytest.mark.parametrize(
    "name", ["biggest_upsets", "recent_form", "possible_pairings_forecast"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample, capsys, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_query_plan(JOBS[name](spark, sample), capsys),
    )


@pytest.mark.parametrize(
    "name",
    [
        "asof_rank",
        "join_team_stats",
        "pre_match_team_stats",
        "recent_form",
        "rank_history_until",
        "league_leaderboard",
        "team_name_suggestions",
        "holdout_split",
    ],
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(
    spark, awkward, as_on_a_cluster, capsys, name
):
    plan = get_query_plan(JOBS[name](spark, awkward), capsys)
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|Python", plan)
