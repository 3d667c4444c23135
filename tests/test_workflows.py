"""Test the recurring workflows and the tournament forecast with synthetic teams and files."""

import itertools
from datetime import datetime

import numpy as np
import pytest

from matchcast.models import tournament
from matchcast.models.network_training import NetworkSettings
from matchcast.models.networks import list_saved_versions
from matchcast.plans import serving, tournaments, workflows
from matchcast.sources.inputs import Inputs
from tests.league import generate_league_tables
from tests.support import day, read_text, rows_of, write_tables

FAST_SETTINGS = NetworkSettings(max_epochs=5)
REPORT_HEADER = "Predikerte resultater for kommende kamper\n" + "-" * 80

# These weights predict that each team's score equals its opponent's rank.
RANK_AS_GOALS_WEIGHTS = [
    (1, 1, "home", 0, 1, 0, 0, 0, 1),
    (2, 1, "away", 1, 0, 0, 0, 0, 1),
]


def read(spark, output_dir, table_name, *columns):
    return rows_of(spark.read.parquet(f"{output_dir}/{table_name}"), *columns)


def test_history_source_precedence_is_feed_then_stored_then_file(spark, tmp_path):
    first_date = day("2024-01-01")
    second_date = day("2024-01-02")
    sent_at = datetime(2024, 2, 1)
    csv_lines = [
        "date,home_team,away_team,home_score,away_score,neutral",
        "2024-01-02,B,A,0,3,true",
        "2024-01-03,C,D,1,1,",
        "2024-01-03,C,D,2,1,true",
        "2024-06-02,C,D,0,0,true",
        "2024-13-01,C,D,0,0,true",
    ]
    input_dir = write_tables(
        tmp_path / "input",
        match_results=[
            (1, first_date, "A", "B", 1, 0, False),
            (2, first_date, "B", "A", 9, 9, False),
            (3, second_date, "A", "B", 7, 7, False),
            (4, second_date, "A", "B", 3, 0, None),
            (5, second_date, "A", "A", 1, -1, False),
        ],
        result_feed=[
            (1, 2, sent_at, False, first_date, "B", "A", 1, 0, True),
            (2, 3, sent_at, True),
        ],
        csv_files=[(8, "late.csv", "results", "\n".join(csv_lines))],
    )
    assert rows_of(
        workflows.consolidate_match_history(spark, input_dir, str(tmp_path))
    ) == [
        (first_date, "B", "A", 1, 0, True, "feed", 2, True),
        (second_date, "A", "B", 3, 0, None, "stored", 2, False),
        (day("2024-01-03"), "C", "D", 1, 1, None, "file", 2, True),
    ]
    assert read(
        spark, tmp_path, "quarantined_listings", "source", "line_no", "problems"
    ) == [
        ("file", 5, ["future_result"]),
        ("stored", None, ["same_team", "negative_score"]),
    ]
    reloaded_df = Inputs(spark, str(tmp_path)).matches()
    assert rows_of(reloaded_df, "match_id", "home_team") == [
        (-1, "C"),
        (2, "B"),
        (4, "A"),
    ]


def test_history_handles_nulls_duplicates_and_negative_ids(
    spark, tmp_path, either_route
):
    match_date = day("2024-01-01")
    sent_at = datetime(2024, 2, 1)
    duplicated_rows = [
        (1, match_date, "A", "B", 1, 0),
        (2, match_date, "C", None, 1, 0),
        (3, match_date, "E", "F", 1, 0),
    ]
    csv_lines = [f"{match_date},{teams},0,0,true" for teams in ("K,L", "B,A", "M,N")]
    header = "date,home_team,away_team,home_score,away_score,neutral"
    input_dir = write_tables(
        tmp_path / "input",
        match_results=[
            *duplicated_rows * 2,
            (-2, match_date, "G", "H", 1, 0),
            (4,),
            (5, None, "I", "J", 1, 0),
            (6, match_date, "O", "P", 1, 0),
        ],
        result_feed=[
            (1, 3, sent_at, False, match_date, "E", "F", 2, 0),
            (2, 5, sent_at, False, match_date, "I", "J", 1, 0),
            (3, 6, sent_at, False, match_date, "O", "P", None, 0),
        ],
        csv_files=[
            (1, "late.csv", "results", "\n".join([header, *csv_lines])),
            (2, "", "results"),
        ],
    )
    history_df = workflows.consolidate_match_history(spark, input_dir, str(tmp_path))
    assert rows_of(history_df, "home_team", "source", "listings", "disputed") == [
        ("A", "stored", 3, True),
        ("E", "feed", 2, False),
        ("G", "stored", 1, False),
        ("I", "feed", 1, False),
        ("K", "file", 1, False),
        ("M", "file", 1, False),
    ]
    assert read(
        spark, tmp_path, "quarantined_listings", "match_id", "source", "problems"
    ) == [
        (2, "stored", ["no_team"]),
        (2, "stored", ["no_team"]),
        (4, "stored", ["no_date", "no_team", "no_score"]),
        (6, "feed", ["no_score"]),
    ]
    match_ids = dict(
        rows_of(Inputs(spark, str(tmp_path)).matches(), "home_team", "match_id")
    )
    assert match_ids == {"A": 1, "E": 3, "G": -2, "I": 5, "K": -1, "M": -3}


def test_forecast_uses_latest_rank_and_reflects_current_input_files(spark, tmp_path):
    today = day("2024-06-01")
    earlier_date = day("2024-01-01")
    tables = {
        "saved_networks": RANK_AS_GOALS_WEIGHTS,
        "fixtures": [(1, "A", "B"), (2, "C", "D"), (3, "C", "A")],
        "team_rankings": [(1, "A", today, 1), (2, "B", today, 1), (3, "C", today, 5)],
        "rank_snapshot": [("A", 4), ("A", 3), ("C", None)],
    }
    tables["team_rankings"].append((4, "D", earlier_date, 6))
    csv_text = f"country_full,rank_date,rank\nA,{today},2\nB,{today},7\nB,{today},8\n"
    csv_text += f"C,{earlier_date},9\nC,2024-06-02,9\nD,{today},NA"

    def publish(dir_name, csv_files):
        input_dir = write_tables(tmp_path / dir_name, csv_files=csv_files, **tables)
        return rows_of(
            workflows.publish_current_forecast(spark, input_dir, str(tmp_path))
        )

    pages = publish("with file", [(1, "ranks.csv", "rankings", csv_text)])
    assert pages == [(1, 2, f"{REPORT_HEADER}\nA vs B - 7 : 3\nC vs A - 3 : 5")]
    assert read_text(tmp_path / "report_text") == pages[0][2] + "\n"
    assert read(spark, tmp_path, "dropped_fixtures") == [(2, "C", "D", 5, None)]
    assert read(spark, tmp_path, "snapshot_quarantine") == [("C", None, "no_rank")]
    assert "A vs B - 1 : 3\nC vs D - 6 : 5" in publish("without", [])[0][2]


def test_better_challenger_is_promoted_once_and_used_for_report(spark, tmp_path):
    withdrawals = [(n, n, datetime(2024, 7, 1), True) for n in range(100)]
    input_dir = write_tables(
        tmp_path / "input", result_feed=withdrawals, **generate_league_tables()
    )

    def retrain():
        return rows_of(
            workflows.retrain_and_promote(
                spark, input_dir, str(tmp_path), network=FAST_SETTINGS
            )
        )

    challenger, current = comparison = retrain()
    assert (challenger[:2], current[:2]) == (("challenger", 3), ("current", 2))
    assert challenger[-1] and not current[-1]
    holdout = spark.read.parquet(str(tmp_path / "trial_predictions"))
    holdout = holdout.select(
        "match_id", "date", "home_score", "away_score", "challenger.*"
    ).toPandas()
    assert holdout.match_id.min() >= 100 and len(holdout) == challenger[3]
    assert (holdout.date.min(), holdout.date.max()) == (
        day("2023-06-02"),
        day("2024-06-01"),
    )
    assert challenger[4] == pytest.approx(
        ((holdout.raw_home - holdout.home_score) ** 2).mean()
    )
    assert sum(challenger[4:6]) < holdout.home_score.var() + holdout.away_score.var()

    assert [row[:4] + row[6:] for row in retrain()] == [
        row[:4] + row[6:] for row in comparison
    ]
    assert list_saved_versions(Inputs(spark, str(tmp_path)).networks()) == [1, 2, 3]
    predictions_df = serving.load_and_predict(spark, input_dir, model_dir=str(tmp_path))
    assert read(spark, tmp_path, "report", *predictions_df.columns) == rows_of(
        predictions_df
    )


@pytest.mark.parametrize(
    ("dates", "errors"),
    [
        (["2023-06-01", "2023-06-02"], [False, False]),
        (["2023-06-01"], [True, True]),
        (["2023-06-02"], [True, False]),
    ],
)
def test_current_model_is_retained_unless_outperformed(spark, tmp_path, dates, errors):
    input_dir = write_tables(
        tmp_path / "input",
        match_results=[
            (n, day(match_date), "A", "B", 2, 1) for n, match_date in enumerate(dates)
        ],
        team_rankings=[(1, "A", day("2020-01-01"), 1), (2, "B", day("2020-01-01"), 2)],
        saved_networks=RANK_AS_GOALS_WEIGHTS,
        result_feed=[],
        fixtures=[(1, "B", "A")],
    )
    comparison = rows_of(
        workflows.retrain_and_promote(
            spark, input_dir, str(tmp_path), network=FAST_SETTINGS
        )
    )
    assert [row[4] is None for row in comparison] == errors
    assert [(row[0], row[-1]) for row in comparison] == [
        ("challenger", False),
        ("current", True),
    ]
    assert list_saved_versions(Inputs(spark, str(tmp_path)).networks()) == [1]
    assert read_text(tmp_path / "report_text") == f"{REPORT_HEADER}\nB vs A - 1 : 2\n"


def simulate_reference_tournament(mean_goals, rng):
    """Simulate one tournament match by match and return the teams that reach each round."""
    records = {team: [0, 0, 0, -team] for team in range(24)}
    for a, b in itertools.combinations(range(24), 2):
        if a % 6 == b % 6:
            goals = {a: rng.poisson(mean_goals[a, b]), b: rng.poisson(mean_goals[b, a])}
            for team, opponent in ((a, b), (b, a)):
                margin = goals[team] - goals[opponent]
                records[team][0] += 3 if margin > 0 else margin == 0
                records[team][1] += margin
                records[team][2] += goals[team]
    standings = [
        sorted(range(group, 24, 6), key=records.get, reverse=True) for group in range(6)
    ]
    teams_by_position = [
        sorted(teams, key=records.get, reverse=True)
        for teams in zip(*standings, strict=True)
    ]
    rounds = [teams_by_position[0] + teams_by_position[1] + teams_by_position[2][:4]]
    while len(remaining := rounds[-1]) > 1:
        rounds.append([])
        for a, b in zip(
            remaining[: len(remaining) // 2], remaining[::-1], strict=False
        ):
            margin = rng.poisson(mean_goals[a, b]) - rng.poisson(mean_goals[b, a])
            rounds[-1].append(a if (margin or rng.choice([-1, 1])) > 0 else b)
    return rounds


@pytest.mark.parametrize("most_goals", [0.0, 3.0])
def test_batched_simulation_matches_reference_implementation(most_goals):
    rng = np.random.default_rng(0)
    num_simulations = 3_000
    mean_goals = rng.uniform(0, most_goals, (24, 24))
    expected = np.zeros((5, 24))
    for _ in range(num_simulations):
        for round_probs, teams in zip(
            expected, simulate_reference_tournament(mean_goals, rng), strict=True
        ):
            round_probs[teams] += 1 / num_simulations
    probs = tournament.simulate_round_counts(mean_goals, 30_000, rng) / 30_000
    assert (
        abs(probs - expected)
        <= 5 * np.sqrt(probs * (1 - probs) / num_simulations) + 1e-3
    ).all()


def test_title_odds_require_24_teams_are_deterministic_and_favour_top_seed(
    spark, tmp_path
):
    rankings = [
        (n, f"North {n}", day("2024-01-01"), 26 - n, "North") for n in range(26)
    ]
    rankings += [
        (n, f"South {n}", day("2024-01-01"), n, "South") for n in range(30, 53)
    ]
    input_dir = write_tables(
        tmp_path, team_rankings=rankings, saved_networks=RANK_AS_GOALS_WEIGHTS
    )
    odds_df, rerun_df = (
        tournaments.tournament_title_odds(spark, input_dir) for _ in range(2)
    )
    assert rows_of(odds_df) == rows_of(rerun_df)
    odds_by_seed = odds_df.toPandas().set_index("seed").sort_index()
    assert odds_by_seed.team.tolist() == [f"North {n}" for n in range(25, 1, -1)]
    assert odds_by_seed.filter(like="p_").sum().tolist() == pytest.approx(
        [16, 8, 4, 2, 1]
    )
    assert odds_by_seed.p_title.idxmax() == 1 and odds_by_seed.p_last_16[24] < 0.2
