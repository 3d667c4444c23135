"""Tests for the shuffle and broadcast volume of jobs. All data is synthetic."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from matchcast import catalog
from matchcast.models import ratings
from matchcast.operators import graph, joins
from matchcast.plans import datasets
from matchcast.sources.inputs import Inputs
from tests import support
from tests.support import (
    NAME_BYTES,
    day,
    make_long_names,
    rows_of,
    measure_shuffle_bytes,
    write_tables,
)

NUM_MATCHES = 2_000
NAMES = make_long_names(2 * NUM_MATCHES)
TOTAL_NAME_BYTES = len(NAMES) * NAME_BYTES


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    """Write many matches between distinct teams, one result correction and a one-row ranking CSV."""
    result = (day("2020-01-01"), "Fen", "Gorm", 1, 0, False)
    matches = [
        (i, result[0], *NAMES[2 * i : 2 * i + 2], 1, 0, False)
        for i in range(NUM_MATCHES)
    ]
    rankings_csv = f"country_full,rank_date,rank\n{NAMES[0]},2019-06-01,3"
    return write_tables(
        tmp_path_factory.mktemp("history"),
        match_results=matches,
        team_rankings=[(1, NAMES[0], day("2019-01-01"), 9)],
        result_feed=[(1, 7, datetime(2020, 1, 2), False, *result)],
        csv_files=[(1, "ranks.csv", "rankings", rankings_csv)],
    )


def measure_job_shuffle_bytes(spark, job_name, input_dir):
    return measure_shuffle_bytes(
        spark, lambda: catalog.JOBS[job_name](spark, input_dir).collect()
    )


def test_pre_match_stats_use_one_shuffle_per_side(
    spark, history, as_on_a_cluster, capsys
):
    with support.session_settings(spark, {joins.ROWS_PER_SALT_SETTING: "1000"}):
        plan = support.get_query_plan(
            catalog.JOBS["pre_match_team_stats"](spark, history), capsys
        )
    assert len(re.findall(r"\) Exchange", plan)) == 2


def test_yearly_ratings_respect_cumulative_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    matches = [
        (year, day(f"{year}-05-01"), "Fen", "Gorm", 1, 0) for year in range(2010, 2018)
    ]
    input_dir = write_tables(tmp_path, match_results=matches)
    original_elo_step = ratings._elo_step
    broadcast_flags = []

    def capture_broadcast_flag(table, pairings):
        broadcast_flags.append(table.fits_broadcast)
        return original_elo_step(table, pairings)

    monkeypatch.setattr(ratings, "_elo_step", capture_broadcast_flag)
    with support.session_settings(spark, {joins.BROADCAST_SETTING: "150"}):
        assert catalog.JOBS["yearly_elo_ratings"](spark, input_dir).count() == 16
    assert broadcast_flags == [True] + [False] * 7


def test_merging_small_feed_does_not_shuffle_history(spark, history):
    assert (
        measure_job_shuffle_bytes(spark, "merge_result_feed", history)
        < TOTAL_NAME_BYTES / 10
    )


@pytest.mark.parametrize("how", ["left", "full"])
@pytest.mark.parametrize("words", [4, 2**20])
def test_sparse_join_matches_regular_join(spark, monkeypatch, how, words):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", words)
    left_df = spark.range(900).selectExpr("int(nullif(id % 400, 7)) key", "id")
    right_df = spark.range(90).selectExpr("nullif(id % 80 * 7, 14) key", "id value")
    joined_df = joins.sparse_join(left_df, right_df, ["key"], how)
    assert rows_of(joined_df) == rows_of(left_df.join(right_df, "key", how))


def test_each_sparse_join_branch_scans_input_once(spark, history, capsys):
    left_df = Inputs(spark, history).matches()
    right_df = spark.range(7, 8).toDF("match_id")
    include_condition = F.nullif("match_id", F.lit(5)) < 2
    joined_df = joins.sparse_join(
        left_df, right_df, ["match_id"], also=include_condition
    )
    bypassed_df = joined_df.filter(F.col(joins.BYPASSED))
    candidates_df = joined_df.filter(~F.col(joins.BYPASSED))
    assert rows_of(candidates_df, "match_id") == [(0,), (1,), (7,)]
    assert bypassed_df.count() == NUM_MATCHES - 3
    for branch_df in (bypassed_df, candidates_df):
        assert (
            len(
                re.findall(
                    r"\) Scan parquet", support.get_query_plan(branch_df, capsys)
                )
            )
            == 1
        )


def test_graph_with_many_iterations_does_not_reshuffle_edges(spark):
    edges_df = spark.range(400).selectExpr(
        "id div 20 team", "id % 20 opponent", "id weight"
    )
    with (
        support.session_settings(spark, {joins.BROADCAST_SETTING: "2000"}),
        graph.TeamGraph(edges_df, steps=40) as team_graph,
    ):
        ones_df = team_graph.teams.select("team", F.lit(1).alias("one"))
        sums_df = team_graph.gather(ones_df, F.sum(F.col("weight") * F.col("one")))
        plan = sums_df._jdf.queryExecution().executedPlan().toString()
        assert rows_of(sums_df) == rows_of(team_graph.teams, "team", "weight")
    assert re.search(r"ShuffledHashJoin.*\n.*InMemoryTableScan", plan)


def test_consolidation_shuffles_each_name_once(spark, history):
    assert (
        measure_job_shuffle_bytes(spark, "consolidate_match_history", history)
        < 1.5 * TOTAL_NAME_BYTES
    )


def test_consolidation_materializes_matches_only_once(spark, history):
    job = catalog.JOBS["consolidate_match_history"]
    assert (
        support.count_intermediate_rows(spark, lambda: job(spark, history))
        < 1.1 * NUM_MATCHES
    )


def test_rank_history_shuffles_rankings_once(spark, tmp_path):
    ranking_rows = [(i, name, day("2019-01-01"), 5) for i, name in enumerate(NAMES)]
    inputs = Inputs(spark, write_tables(tmp_path, team_rankings=ranking_rows))
    assert (
        measure_shuffle_bytes(spark, lambda: datasets.rank_history(inputs))
        < 1.5 * TOTAL_NAME_BYTES
    )


def test_margin_ratings_aggregate_team_pairs_only_once(spark, history, capsys):
    equations_df = ratings._normal_equations(
        Inputs(spark, history).matches(), day("2024-06-01")
    )
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*), \d+\)", support.get_query_plan(equations_df, capsys)
    )
    assert sorted(keys.count("#") for keys in shuffle_keys) == [1, 2]


def test_small_backfill_does_not_shuffle_unaffected_ranks(spark, history):
    assert (
        measure_job_shuffle_bytes(spark, "backfill_match_ranks", history)
        < TOTAL_NAME_BYTES / 10
    )
