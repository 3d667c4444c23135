"""Tests that compare sketches, bootstrap intervals and linear models with exact computations."""

import math
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from matchcast.models.linear import outcome_chances
from matchcast.plans import datasets_sql
from matchcast.plans.baselines import outcome_calibration, outcome_probabilities
from matchcast.plans.diagnostics import approx_feature_quantiles
from matchcast.plans.evaluation import error_confidence_intervals
from matchcast.plans.rankings import estimate_missing_ranks
from matchcast.plans.records import approx_distinct_opponents
from matchcast.plans.records_sql import EXACT_DISTINCT_OPPONENTS
from matchcast.plans.training_tables_sql import NEURAL_FEATURES
from tests.league import generate_league_tables
from tests.support import assert_same_rows, run_sql, write_tables


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def enumerate_outcome_probabilities(home_mean, away_mean):
    goals = np.arange(400)
    log_factorials = np.array([math.lgamma(count + 1) for count in goals])
    home_pmf, away_pmf = (
        np.exp(goals * np.log(m) - m - log_factorials) for m in (home_mean, away_mean)
    )
    joint_pmf = np.outer(home_pmf, away_pmf)
    return np.tril(joint_pmf, -1).sum(), joint_pmf.trace(), np.triu(joint_pmf, 1).sum()


def test_approx_distinct_opponents_is_close_to_exact_count(spark, folder):
    exact = {
        row[:3]: row[3] for row in run_sql(folder, EXACT_DISTINCT_OPPONENTS).fetchall()
    }
    estimated = {
        row[:3]: row[3] for row in approx_distinct_opponents(spark, folder).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=1)


def test_approx_quantiles_are_within_relative_rank_error(spark, folder):
    _, home, away, days, *_ = np.array(run_sql(folder, NEURAL_FEATURES).fetchall()).T
    values = dict(
        home_team_rank=home, away_team_rank=away, rank_gap=away - home, days_since=days
    )
    quantiles = approx_feature_quantiles(spark, folder).collect()
    assert len({row[:2] for row in quantiles}) == 28
    for feature, percentile, match_count, value in quantiles:
        assert match_count == len(days) and value in values[feature]
        assert (values[feature] < value).sum() <= (
            percentile / 100 + 0.001
        ) * match_count + 1
        assert (values[feature] <= value).sum() >= (
            percentile / 100 - 0.001
        ) * match_count - 1


def test_approx_quantiles_are_empty_for_empty_input(spark, tmp_path):
    input_dir = write_tables(tmp_path, match_results=[], team_rankings=[])
    assert approx_feature_quantiles(spark, input_dir).count() == 0


@pytest.mark.parametrize("tables", ["sample", "league"])
def test_bootstrap_interval_is_close_to_normal_approximation(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    predictions_sql = datasets_sql.with_network_predictions(
        datasets_sql.ranked_matches()
    )
    intervals = error_confidence_intervals(spark, input_dir).collect()
    assert sorted(row.side for row in intervals) == ["away", "home"]
    for side, match_count, mse, lower, upper in intervals:
        sql = f"SELECT pow(raw_{side} - {side}_score, 2) FROM {predictions_sql}"
        squared_errors = np.array(run_sql(input_dir, sql).fetchall())
        std_error = squared_errors.std() / math.sqrt(len(squared_errors))
        assert (match_count, mse) == (
            len(squared_errors),
            pytest.approx(squared_errors.mean()),
        )
        assert (lower, upper) == pytest.approx(
            (mse - 1.96 * std_error, mse + 1.96 * std_error), abs=std_error
        )


def test_goal_rates_maximize_poisson_likelihood(spark, folder):
    sql = f"SELECT * FROM ({NEURAL_FEATURES}) WHERE least(home_score, away_score) >= 0"
    history = np.array(run_sql(folder, sql).fetchall(), dtype=float)
    history[:, 0] = 1
    design_matrix = history[:, :5]

    def fit_poisson_newton(goals):
        coefs = np.array([math.log(goals.mean()), 0, 0, 0, 0])
        for _ in range(30):
            rates = np.exp(design_matrix @ coefs)
            coefs += np.linalg.solve(
                design_matrix.T * rates @ design_matrix,
                design_matrix.T @ (goals - rates),
            )
        return coefs

    coefs_by_side = np.array(
        [fit_poisson_newton(history[:, 5]), fit_poisson_newton(history[:, 6])]
    )
    sql = f"SELECT fixture_id, home_team_rank, away_team_rank FROM {datasets_sql.SCORABLE_FIXTURES}"
    expected = [
        (fixture_id, *means, *enumerate_outcome_probabilities(*means))
        for fixture_id, home_rank, away_rank in run_sql(folder, sql).fetchall()
        for means in [np.exp(coefs_by_side @ [1, home_rank, away_rank, 0, 1])]
    ]
    assert_same_rows(
        outcome_probabilities(spark, folder).collect(), expected, tolerance=1e-8
    )


def test_probabilities_are_calibrated_for_poisson_goals(spark, league):
    bins = outcome_calibration(spark, league).toPandas()
    sql = f"SELECT * FROM ({NEURAL_FEATURES}) WHERE least(home_score, away_score) >= 0"
    holdout_count = math.ceil(len(run_sql(league, sql).fetchall()) / 5)
    assert bins.groupby("outcome").matches.sum().tolist() == [holdout_count] * 3
    assert bins.matches @ bins.observed_share == pytest.approx(holdout_count)
    assert (100 * bins.mean_chance - bins.percent_from).between(0, 10).all()
    std_error = np.sqrt(bins.mean_chance * (1 - bins.mean_chance) / bins.matches)
    assert ((bins.observed_share - bins.mean_chance).abs() < 4 * std_error).all()


def test_outcome_probabilities_are_accurate_for_extreme_means(spark):
    means = [(1e-9, 1e-9), (0.2, 150.0), (150.0, 0.2), (120.0, 125.0), (1.4, 1.4)]
    means_df = spark.createDataFrame(means, "home double, away double")
    actual_df = means_df.withColumn("p", outcome_chances("home", "away")).select(
        "home", "away", "p.*"
    )
    assert_same_rows(
        actual_df.collect(),
        [(*pair, *enumerate_outcome_probabilities(*pair)) for pair in means],
    )


def test_estimated_ranks_match_least_squares_fit(spark, tmp_path):
    matches = generate_league_tables()["match_results"]
    ranks = {f"Team {number}": 5 * number - 14 for number in range(3, 33)}
    rankings = [(name.upper(), date(2030, 1, 1), rank) for name, rank in ranks.items()]
    rankings += [("Team 0", date(2020, 1, 1), 1), ("team 0", date(2021, 1, 1), None)]
    goals = defaultdict(lambda: ([], []))
    for _, match_date, home, away, home_score, away_score, _ in matches:
        if None not in (match_date, home_score, away_score) and match_date.year >= 2000:
            goals[home][0].append((home_score, away_score))
            goals[away][1].append((away_score, home_score))
    features = {
        team: [1, *np.mean(home_goals, axis=0), *np.mean(away_goals, axis=0)]
        for team, (home_goals, away_goals) in goals.items()
        if min(len(home_goals), len(away_goals)) >= 5
    }
    coefs = np.linalg.lstsq([features[team] for team in ranks], list(ranks.values()))[0]
    expected = [
        (team, sum(map(len, goals[team])), max(1.0, coefs @ features[team]))
        for team in features.keys() - ranks.keys()
    ]
    ranking_rows = [(i, *ranking) for i, ranking in enumerate(rankings)]
    input_dir = write_tables(
        tmp_path, match_results=matches, team_rankings=ranking_rows
    )
    assert_same_rows(estimate_missing_ranks(spark, input_dir).collect(), expected)


@pytest.mark.parametrize("ranked_teams", [0, 1, 4])
def test_estimated_ranks_are_null_when_fit_is_underdetermined(
    spark, tmp_path, ranked_teams
):
    tables = generate_league_tables()
    del tables["team_rankings"][ranked_teams:]
    input_dir = write_tables(tmp_path, **tables)
    estimates = [
        row.estimated_rank for row in estimate_missing_ranks(spark, input_dir).collect()
    ]
    assert estimates == [None] * (40 - ranked_teams)
