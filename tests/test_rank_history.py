"""Tests for building the rank history and joining matches to it. All data is synthetic."""

import random
from datetime import datetime, timedelta

from matchcast.operators import joins, ranks
from matchcast.plans import datasets, workflows
from matchcast.settings import DEFAULT_AS_OF
from matchcast.sources.inputs import Inputs
from tests.support import (
    day,
    make_dataframe,
    get_query_plan,
    rows_of,
    session_settings,
    write_tables,
)

TEAMS = ["Fen", "Gorm", "Hale", None]
DAYS = [day("2020-01-01") + timedelta(days) for days in range(30)]


def test_lookup_matches_published_ranks_with_ties_and_nulls(spark, either_route):
    rng = random.Random(0)
    ranking_rows = [
        (
            row_id,
            rng.choice(TEAMS),
            rng.choice([*DAYS[2::2], None]),
            rng.choice([1, 2, 3, None]),
        )
        for row_id in rng.sample(range(-200, 200), 200)
    ]
    null_id_rows = [(None, "Fen", rank_date, 9) for rank_date in DAYS[10:14]]
    rankings_df = make_dataframe(
        spark, "team_rankings", ranking_rows + ranking_rows[:20] + null_id_rows
    )
    pairings = [
        (match_date, team, rng.choice(TEAMS))
        for match_date in [*DAYS, None]
        for team in TEAMS
    ]
    matches_df = make_dataframe(
        spark, "match_results", [(n, *pairing) for n, pairing in enumerate(pairings)]
    )
    with session_settings(spark, {joins.ROWS_PER_SALT_SETTING: "100000"}):
        lookup = ranks.build_rank_history_lookup(rankings_df)
    published_history = ranks.rank_history(ranks.publications(rankings_df))
    expected = rows_of(ranks.with_match_day_ranks(matches_df, published_history))
    assert rows_of(ranks.with_match_day_ranks(matches_df, lookup)) == expected


def test_rankings_are_grouped_by_team_name_only(spark, monkeypatch, capsys):
    original_materialize = joins.materialize_measured
    plans = []

    def capture_plan(df, **metrics):
        plans.append(get_query_plan(df, capsys))
        return original_materialize(df, **metrics)

    monkeypatch.setattr(joins, "materialize_measured", capture_plan)
    ranks.build_rank_history_lookup(
        make_dataframe(spark, "team_rankings", [(1, "Fen", DAYS[0], 4)])
    )
    grouping_keys = [line for line in plans[0].splitlines() if line.startswith("Keys")]
    assert grouping_keys and not any("rank_date" in keys for keys in grouping_keys)


def test_hot_key_detection_source_does_not_affect_ranks(
    spark, awkward, as_on_a_cluster
):
    inputs = Inputs(spark, awkward)
    matches_df = inputs.matches()
    history = datasets.rank_history(inputs)
    no_hot_keys_df = ranks.with_match_day_ranks(
        matches_df, history, teams_like=matches_df.limit(0)
    )
    assert rows_of(no_hot_keys_df) == rows_of(
        ranks.with_match_day_ranks(matches_df, history)
    )


def test_retraining_salts_hot_keys_without_materializing_history(
    spark, tmp_path, as_on_a_cluster, monkeypatch, capsys
):
    result = (DAYS[5], "Fen", "Gorm", 1, 0, False)
    sent_at = datetime(2020, 2, 1)
    input_dir = write_tables(
        tmp_path,
        match_results=[(-1, *result)],
        result_feed=[(i, i, sent_at, False, *result) for i in range(1_000)],
        team_rankings=[(1, "Fen", DAYS[0], 4), (2, "Gorm", DAYS[0], 7)],
    )
    original_materialize = workflows.materialize
    plans = []

    def capture_plan(df):
        plans.append(get_query_plan(df, capsys))
        return original_materialize(df)

    monkeypatch.setattr(workflows, "materialize", capture_plan)
    train_df, _ = workflows._split_train_validation(
        Inputs(spark, input_dir), DEFAULT_AS_OF
    )
    assert rows_of(train_df, *ranks.MATCH_DAY_RANK_COLUMNS) == [(4, 7)] * 1_001
    assert [joins.SALT in plan for plan in plans] == [True]
