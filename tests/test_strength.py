"""Check team ratings and connected components against single-machine reference results."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise

import numpy as np
import pytest

from matchcast.plans import strength
from matchcast.settings import DEFAULT_AS_OF
from tests.awkward import generate_edge_case_tables
from tests.support import assert_same_rows, write_tables

MATCHES = generate_edge_case_tables()["match_results"]
PLAYED_MATCHES = [
    (match_date, home, away, home_score, away_score, neutral)
    for _, match_date, home, away, home_score, away_score, neutral, _ in MATCHES
    if None not in (match_date, home, away, home_score, away_score)
    and home != away
    and match_date.year >= 2000
]
TEAM_MATCH_ROWS = [
    row
    for match_date, home, away, home_score, away_score, _ in PLAYED_MATCHES
    for row in [
        (match_date.year, home, away, home_score, away_score),
        (match_date.year, away, home, away_score, home_score),
    ]
]


def test_margin_ratings_match_ridge_regression_solution(spark, awkward, either_route):
    past_matches = [match for match in PLAYED_MATCHES if match[0] <= DEFAULT_AS_OF]
    match_counts = Counter(team for match in past_matches for team in match[1:3])
    teams = list(match_counts)
    design_matrix = np.zeros((len(past_matches), len(teams) + 1))
    for row, (_, home, away, _, _, neutral) in zip(
        design_matrix, past_matches, strict=True
    ):
        row[[teams.index(home), teams.index(away), -1]] = 1, -1, neutral is False
    weighted_transpose = design_matrix.T * [
        math.exp((match[0] - DEFAULT_AS_OF).days / 365) for match in past_matches
    ]
    margins = [match[3] - match[4] for match in past_matches]
    coefficients = np.linalg.solve(
        weighted_transpose @ design_matrix + np.eye(len(teams) + 1),
        weighted_transpose @ margins,
    )

    ratings = strength.schedule_adjusted_ratings(spark, awkward).collect()
    assert {row.team: row.matches for row in ratings} == match_counts
    for row in ratings:
        assert row.rating == pytest.approx(
            100 + coefficients[teams.index(row.team)], abs=1e-3
        )


def test_attack_and_defence_match_twenty_alternating_iterations(
    spark, awkward, either_route
):
    match_counts = Counter(row[1] for row in TEAM_MATCH_ROWS if min(row[3:]) >= 0)
    valid_rows = [row[1:] for row in TEAM_MATCH_ROWS if min(row[3:]) >= 0]
    mean_goals = sum(row[2] for row in valid_rows) / len(valid_rows)

    def estimate_strengths(goals_index, opponent_strengths):
        return {
            team: (1 + sum(row[goals_index] for row in valid_rows if row[0] == team))
            / (
                1
                + mean_goals
                * sum(
                    opponent_strengths[row[1]] for row in valid_rows if row[0] == team
                )
            )
            for team in match_counts
        }

    defence = dict.fromkeys(match_counts, 1.0)
    for _ in range(20):
        attack = estimate_strengths(2, defence)
        defence = estimate_strengths(3, attack)
    assert_same_rows(
        strength.attack_defence_strengths(spark, awkward).collect(),
        [
            (team, match_counts[team], attack[team], defence[team])
            for team in match_counts
        ],
    )


def test_elo_updates_use_start_of_year_ratings(spark, awkward, either_route):
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for year in sorted({row[0] for row in TEAM_MATCH_ROWS}):
        residuals_by_team = defaultdict(list)
        for _, team, opponent, scored, conceded in (
            row for row in TEAM_MATCH_ROWS if row[0] == year
        ):
            expected_score = 1 / (1 + 10 ** ((ratings[opponent] - ratings[team]) / 400))
            residuals_by_team[team].append(
                (scored > conceded) + (scored == conceded) / 2 - expected_score
            )
        for team, residuals in residuals_by_team.items():
            ratings[team] += min(20, 400 / len(residuals)) * sum(residuals)
            expected.append((team, year, len(residuals), ratings[team]))
    assert_same_rows(strength.yearly_elo_ratings(spark, awkward).collect(), expected)


def test_team_groups_are_connected_components_regardless_of_path_length(
    spark, tmp_path, either_route
):
    names = [f"Team {number}" for number in range(300)]
    random.Random(5).shuffle(names)
    chain = names[:200]
    star = names[200:298]
    pair = names[298:]
    edges = [*pairwise(chain), *[(star[0], leaf) for leaf in star[1:]], pair, pair]
    matches = [(date(2010, 1, 1), *edge, 1, 1) for edge in edges] + [
        (date(1999, 12, 31), chain[0], star[0], 1, 1),
        (date(2010, 1, 1), chain[0], pair[0], None, 1),
        (None, star[0], pair[0], 1, 1),
        (date(2010, 1, 1), "Alone", "Alone", 1, 1),
        (date(2010, 1, 1), "Alone", None, 1, 1),
    ]
    input_dir = write_tables(
        tmp_path, match_results=[(i, *match) for i, match in enumerate(matches)]
    )
    assert_same_rows(
        strength.comparable_team_groups(spark, input_dir).collect(),
        [
            (team, min(group), len(group))
            for group in (chain, star, pair)
            for team in group
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        strength.schedule_adjusted_ratings,
        strength.attack_defence_strengths,
        strength.yearly_elo_ratings,
        strength.comparable_team_groups,
    ],
)
def test_returns_no_rows_without_played_matches(spark, tmp_path, job):
    assert (
        job(spark, write_tables(tmp_path, match_results=[(1, None, "A", "B")])).count()
        == 0
    )
