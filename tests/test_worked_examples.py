"""Hand-computed results for seven matches, to catch bugs shared by a job and its reference SQL."""

import math

import pytest
from pyspark.sql import functions as F

from matchcast.functions.scores import round_score
from matchcast.operators.predictions import paginate
from matchcast.plans import rankings, records, steps, training_tables
from tests.support import assert_same_rows, day, rows_of, write_tables

MATCHES = [
    (1, day("1999-12-31"), "A", "B", 9, 0, False),
    (2, day("2000-01-01"), "A", "B", 2, 0, False),
    (3, day("2020-06-01"), "A", "C", 1, 1, True),
    (4, day("2020-05-31"), "B", "A", 3, 1, False),
    (5, day("2023-06-02"), "B", "D", 0, 2, False),
    (6, day("2024-06-01"), "E", "A", 1, 0, False),
    (7, day("2021-01-01"), "C", "B", 0, 1, None),
]
RANKINGS = [
    (1, "A", day("1999-01-01"), 10),
    (2, "A", day("2020-06-01"), 5),
    (3, "A", day("2030-01-01"), 1),
    (4, "B", day("2000-01-01"), 20),
    (5, "C", day("2019-01-01"), 30),
    (6, "C", day("2019-01-01"), 31),
    (7, "C", day("2022-01-01"), None),
    (8, "d", day("2019-01-01"), 40),
]
FIXTURES = [(1, "A", "B"), (2, "A", "B"), (3, "C", "D"), (4, "Z", "A"), (5, "A", "Z")]
TEAM_A_STATS = (1.5, 0.5, 1.0, 2, 0.5, 2.0, 1.5, 2)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("worked")
    return write_tables(
        input_dir, match_results=MATCHES, team_rankings=RANKINGS, fixtures=FIXTURES
    )


def test_away_goal_difference_is_also_home_minus_away(spark, tables):
    assert rows_of(records.team_stats(spark, tables)) == [
        ("A", *TEAM_A_STATS),
        ("B", 1.5, 1.5, 0.0, 2, 0.5, 1.0, 0.5, 2),
        ("C", 0.0, 1.0, -1.0, 1, 1.0, 1.0, 0.0, 1),
        ("D", 0.0, 0.0, 0.0, 0, 2.0, 0.0, -2.0, 1),
        ("E", 1.0, 0.0, 1.0, 1, 0.0, 0.0, 0.0, 0),
    ]


def test_match_with_null_scores_is_counted_but_excluded_from_means(spark, tmp_path):
    unscored_match = (8, day("2022-01-01"), "A", "B", None, None, False)
    stats_df = records.team_stats(
        spark, write_tables(tmp_path, match_results=[*MATCHES, unscored_match])
    )
    assert rows_of(stats_df)[0][:5] == ("A", 1.5, 0.5, 1.0, 3)


def test_asof_rank_includes_match_date_and_is_case_sensitive(spark, tables):
    ranked_df = rankings.asof_rank(spark, tables)
    assert rows_of(ranked_df, "match_id", "home_team_rank", "away_team_rank") == [
        (1, 10, None),
        (2, 10, 20),
        (3, 5, 30),
        (4, 20, 10),
        (5, 20, None),
        (6, None, 5),
        (7, 30, 20),
    ]


def test_boosted_features_use_future_ranks_ignore_case_and_default_to_200(
    spark, tables
):
    features_df = training_tables.boosted_features(spark, tables)
    expected = [
        (2, 1, 20, 8918),
        (3, 1, 200, 1461),
        (4, 20, 1, 1462),
        (5, 20, 40, 365),
        (6, 200, 1, 0),
        (7, 200, 20, 1247),
    ]
    assert_same_rows(
        rows_of(
            features_df,
            "match_id",
            "home_fifa_rank",
            "away_fifa_rank",
            "days_since",
            "weight",
        ),
        [(*row, math.exp(-row[-1] / 365)) for row in expected],
    )


def test_fixture_features_include_only_home_team_stats(spark, tables):
    features = rows_of(training_tables.boosted_fixture_features(spark, tables))
    assert features[0] == (1, *TEAM_A_STATS, 1, 20)
    assert features[3] == (4, *[None] * 8, 200, 1)
    assert features[4] == (5, *TEAM_A_STATS, 1, 200)


def test_neural_features_drop_unranked_matches_and_treat_unknown_venues_as_neutral(
    spark, tables
):
    assert rows_of(training_tables.neural_features(spark, tables)) == [
        (2, 10, 20, 8918, 1, 2, 0),
        (3, 5, 30, 1461, 0, 1, 1),
        (4, 20, 10, 1462, 1, 3, 1),
        (7, 30, 20, 1247, 0, 0, 1),
    ]


@pytest.mark.parametrize(
    ("as_of", "rank_of_a", "rank_of_c"),
    [("2024-06-01", 5, None), ("2020-05-31", 10, 30)],
)
def test_fixtures_use_ranks_as_of_given_date(
    spark, tables, as_of, rank_of_a, rank_of_c
):
    ranked_df = rankings.rank_on_date(spark, tables, day(as_of))
    assert rows_of(
        ranked_df, "fixture_id", "home_team_rank", "away_team_rank", "scorable"
    ) == [
        (1, rank_of_a, 20, True),
        (2, rank_of_a, 20, True),
        (3, rank_of_c, None, False),
        (4, None, rank_of_a, False),
        (5, rank_of_a, None, False),
    ]


def test_time_decay_weight_exceeds_one_after_as_of_date(spark, tables):
    weights = dict(steps.time_weight(spark, tables, day("2023-06-02")).collect())
    assert (weights[5], weights[6]) == (1.0, pytest.approx(math.e))


def test_scores_are_rounded_half_to_even_without_clipping_at_zero(spark):
    rounded = [round_score(F.lit(raw)) for raw in (0.5, 1.5, 2.5, -0.5, -0.6)]
    assert tuple(spark.range(1).select(rounded).first()) == (0, 2, 2, 0, -1)


def test_first_page_holds_35_lines_and_later_pages_37(spark):
    predictions_df = spark.range(1, 111).selectExpr(
        "id AS fixture_id",
        "'A' AS home_team",
        "'B%s' AS away_team",
        "2 AS predicted_home_score",
        "-1 AS predicted_away_score",
    )
    report = {row.fixture_id: row for row in paginate(predictions_df).collect()}
    positions = [(report[n].page, report[n].line_no) for n in (1, 35, 36, 72, 73, 110)]
    assert positions == [(1, 1), (1, 35), (2, 1), (2, 37), (3, 1), (4, 1)]
    assert report[1].line == "A vs B%s - 2 : -1"
