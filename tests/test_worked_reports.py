"""Check reports, merges and streams against hand-computed results on small synthetic inputs."""

from datetime import datetime

import pytest

from matchcast.catalog import JOBS
from tests.support import assert_same_rows, day, write_tables

MAY_DATES = [None, *(day(f"2024-05-{number:02d}") for number in range(1, 32))]
EARLY_RANK_DATE = day("2020-01-01")

# These weights predict home score = away rank / 2 and away score = home rank - 2.
NETWORK_WEIGHTS = [
    (1, 1, "home", 0, 0.5, 0, 0, 0, 1),
    (2, 1, "away", 1, 0, 0, 0, 0, 1),
    (3, 1, "away", 0, 0, 0, 0, 1, -2),
]
RANKINGS = [
    (1, "A", EARLY_RANK_DATE, 3),
    (2, "B", EARLY_RANK_DATE, 5),
    (3, "C", EARLY_RANK_DATE, 1),
]


def at(day_of_may, *time):
    return datetime(2024, 5, day_of_may, *time)


# Match 1 is corrected, and its original result arrives late. Match 2 is withdrawn by a message with
# the same timestamp as its result but a higher ID. Match 3 is withdrawn and then reported again,
# and that message is delivered twice.
RESULT_FEED = [
    (2, 1, at(13), False, MAY_DATES[10], "A", "B", 2, 1, False),
    (9, 1, at(12, 23, 59), False, MAY_DATES[10], "A", "B", 0, 0, False),
    (4, 2, at(14), True),
    (3, 2, at(14), False, MAY_DATES[11], "B", "A", 1, 1, True),
    (5, 3, at(14), True),
    (6, 3, at(15), False, MAY_DATES[12], "C", "D", 0, 3, None),
    (6, 3, at(15), False, MAY_DATES[12], "C", "D", 0, 3, None),
]


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(job_name, expected, **tables):
        assert_same_rows(
            JOBS[job_name](spark, write_tables(tmp_path, **tables)).collect(), expected
        )

    return assert_job_output


def test_leaderboard_uses_latest_tip_before_match_day_and_ranks_ties_equally(check):
    tips = [
        (1, 1, 1, 1, at(9, 23, 59, 59, 999_999), 2.5, 0.6),
        (2, 1, 1, 1, at(10), 0.0, 5.0),
        (4, 1, 2, 1, at(8), 2.0, 1.0),
        (3, 1, 2, 1, at(8), 0.0, 0.0),
        (5, 1, 3, 1, at(7), 3.5, 0.0),
        (6, 1, 3, 1, at(8), float("nan"), 1.0),
        (7, 1, 4, 2, at(8), 1.0, 1.0),
        (8, 2, 1, 1, at(8), 1.5, 2.5),
    ]
    check(
        "league_leaderboard",
        [
            (1, 1, 1, 1, 1, 1),
            (1, 2, 1, 1, 1, 1),
            (1, 3, 1, 0, 1, 3),
            (2, 1, 1, 0, 0, 1),
        ],
        league_tips=tips,
        match_results=[
            (1, MAY_DATES[10], "A", "B", 2, 1),
            (2, MAY_DATES[10], "A", "C", 1, None),
        ],
    )


def test_model_is_compared_with_each_entrant_on_their_tipped_matches(check):
    # The model predicts 2:1 for A vs B: the exact score in match 1, the correct outcome in match 2.
    matches = [(1, MAY_DATES[10], "A", "B", 2, 1), (2, MAY_DATES[11], "A", "B", 4, 0)]
    tips = [
        (1, 1, 2, 1),
        (2, 1, 1, 0),
        (3, 2, 4, 0),
        (4, 1, 0, 1),
        (4, 2, 4, 0),
        (5, 3, 1, 1),
    ]
    check(
        "model_versus_entrants",
        [(7, 4, 2, 1, 1)],
        league_tips=[(n, 7, *tip[:2], at(1), *tip[2:]) for n, tip in enumerate(tips)],
        match_results=[*matches, (3, MAY_DATES[11], "A", "Unranked", 1, 1)],
        team_rankings=RANKINGS,
        saved_networks=NETWORK_WEIGHTS,
    )


def test_tip_errors_include_late_and_repeated_tips(check):
    check(
        "tip_errors",
        [(1, "home", 2, (0.25 + 6.76) / 2, 4.5, 1.5), (1, "away", 2, 0.25, 1.0, 1.0)],
        match_results=[(1, None, "A", "B", 2, 1)],
        league_tips=[
            (1, 1, 1, 1, at(1), 2.5, 0.5),
            (2, 2, 1, 1, at(30), -0.6, 1.5),
            (3, 1, 1, 1, at(1), float("inf"), 1.0),
            (4, 1, 2, 99, at(1), 1.0, 1.0),
        ],
    )


def test_recent_form_uses_previous_five_matches_excluding_same_day(check):
    same_day_matches = [
        (goals, MAY_DATES[1], "A", "B", goals, 2) for goals in range(1, 7)
    ]
    sides = [("home", "A"), ("away", "B")]
    no_history_rows = [
        (n, *side, 0, 0, 0, 0, 0, None) for n in range(1, 7) for side in sides
    ]
    check(
        "recent_form",
        [
            *no_history_rows,
            (0, "home", "B", 5, 0, 1, 10, 20, 3),
            (0, "away", "A", 5, 4, 1, 20, 10, 3),
        ],
        match_results=[
            *same_day_matches,
            (0, MAY_DATES[4], "B", "A", 0, 0),
            (9, MAY_DATES[2], "A", "A", 1, 0),
        ],
    )


def test_pre_match_stats_exclude_match_day_and_separate_home_from_away(check):
    empty_stats = (0.0, 0.0, 0.0, 0)
    check(
        "pre_match_team_stats",
        [
            (1, *empty_stats, *empty_stats),
            (2, *empty_stats, *empty_stats),
            (3, 2.0, 1.0, 2.0, 2, 1.0, 3.0, 2.0, 1),
            (4, *empty_stats, *empty_stats),
            (5, *empty_stats, 0.0, 1.0, 0.0, 1),
        ],
        match_results=[
            (0, day("1999-12-31"), "A", "B", 9, 9),
            (1, day("2000-01-01"), "A", "B", 3, 1),
            (2, day("2000-01-01"), "A", "C", 1, None),
            (3, MAY_DATES[1], "A", "B", None, None),
            (4, MAY_DATES[1], "B", "A", 0, 0),
            (5, MAY_DATES[1], None, "C", 0, 0),
        ],
    )


def test_head_to_head_is_relative_to_fixture_home_team(check):
    today = day("2024-06-01")
    check(
        "fixture_head_to_head",
        [
            (1, 3, 2, 1, 0, 6, 2, today),
            (2, 3, 0, 1, 2, 2, 6, today),
            (3, 0, 0, 0, 0, 0, 0, None),
        ],
        fixtures=[(1, "A", "B"), (2, "B", "A"), (3, "A", None)],
        match_results=[
            (1, MAY_DATES[1], "A", "B", 2, 0),
            (2, MAY_DATES[1], "B", "A", 1, 3),
            (3, today, "B", "A", 1, 1),
            (4, day("2024-06-02"), "A", "B", 0, 9),
            (5, MAY_DATES[2], "a", "B", 0, 9),
        ],
    )


def test_standings_round_half_to_even_and_rank_ties_equally(check):
    # A beats the equally ranked B and Twin 2:1 each. C, ranked 1, beats A 2:-1.
    check(
        "predicted_standings",
        [
            ("A", 3, 2, 0, 3, 4, 6, 1),
            ("C", 1, 1, 0, 2, -1, 3, 2),
            ("B", 1, 0, 0, 1, 2, 0, 3),
            ("Twin", 1, 0, 0, 1, 2, 0, 3),
        ],
        fixtures=[
            (1, "A", "B"),
            (2, "A", "Twin"),
            (3, "C", "A"),
            (4, "A", "A"),
            (5, "A", "b"),
        ],
        team_rankings=[*RANKINGS, (4, "Twin", EARLY_RANK_DATE, 5)],
        saved_networks=NETWORK_WEIGHTS,
    )


def test_pairings_use_confederation_from_as_of_ranking(check):
    check(
        "possible_pairings_forecast",
        [("East", "A", "B", 2.5, 1.0, 2, 1), ("East", "B", "A", 1.5, 3.0, 2, 3)],
        saved_networks=NETWORK_WEIGHTS,
        team_rankings=[
            (1, "A", EARLY_RANK_DATE, 3, "East"),
            (2, "B", EARLY_RANK_DATE, 9, "West"),
            (3, "B", MAY_DATES[1], 5, "East"),
            (4, "C", EARLY_RANK_DATE, 1, "East"),
            (5, "C", MAY_DATES[1], None, "East"),
            (6, "D", EARLY_RANK_DATE, 1, "West"),
            (7, "D", day("2024-06-02"), 1, "East"),
        ],
    )


def test_tie_for_last_tournament_slot_goes_to_lower_ranking_id(spark, tmp_path):
    rankings = [
        (50 - n, f"Team {n}", EARLY_RANK_DATE, min(n, 24), "East") for n in range(1, 26)
    ]
    input_dir = write_tables(
        tmp_path, team_rankings=rankings, saved_networks=NETWORK_WEIGHTS
    )
    home_teams = [
        row.home_team
        for row in JOBS["possible_pairings_forecast"](spark, input_dir).collect()
    ]
    assert (
        len(home_teams) == 24 * 23
        and "Team 25" in home_teams
        and "Team 24" not in home_teams
    )


def test_detects_duplicate_matches_with_home_and_away_swapped(check):
    check(
        "repeated_matches",
        [
            (MAY_DATES[1], "Z", "a", 3, 2, 1, True),
            (MAY_DATES[2], "A", "B", 2, 5, 2, False),
        ],
        match_results=[
            (3, MAY_DATES[1], "a", "Z", 2, 1),
            (2, MAY_DATES[1], "Z", "a", 1, 2),
            (4, MAY_DATES[1], "Z", "a", None, 7),
            (1, MAY_DATES[1], "A", "Z", 2, 1),
            (5, MAY_DATES[2], "B", "A", 2, 1),
            (6, MAY_DATES[2], "B", "A", 1, 2),
            (7, None, "B", "A", 1, 2),
            (8, None, "B", "A", 1, 2),
        ],
    )


def test_rank_gap_buckets_round_down_and_lower_scoreline_breaks_ties(check):
    results = [
        ("A", "B", 2, 0, False),
        ("A", "B", 1, 3, False),
        ("A", "B", 1, 1, False),
    ]
    results += [("B", "A", 4, 0, True), ("B", "A", 4, 0, None), ("A", "C", 0, 0, True)]
    check(
        "rank_gap_outcomes",
        [
            (0, 1, 3, 1, 1, 1, 1, 1),
            (-10, 0, 3, 2, 1, 0, 4, 0),
            (10, 1, 1, 0, 0, 1, 0, 1),
        ],
        match_results=[
            *((n, MAY_DATES[1], *result) for n, result in enumerate(results)),
            (9, MAY_DATES[2], "A", "B", 0, 1, False),
        ],
        team_rankings=[*RANKINGS, (4, "B", MAY_DATES[2], 13)],
    )


def test_ranking_conflicts_use_null_safe_comparison(check):
    team_ranks = [
        ("A", None),
        ("A", 4),
        ("B", None),
        ("B", None),
        ("C", 7),
        ("C", 7),
        ("c", 1),
    ]
    check(
        "ranking_conflicts",
        [
            ("A", MAY_DATES[1], 2, 0, None, 4, 4, True),
            ("B", MAY_DATES[1], 2, 2, None, None, None, False),
            ("C", MAY_DATES[1], 2, 4, 7, 7, 7, False),
        ],
        team_rankings=[
            (n, name, MAY_DATES[1], rank) for n, (name, rank) in enumerate(team_ranks)
        ],
    )


NAME_VARIANT_RANKINGS = [
    (2, "Ås", MAY_DATES[2], 8),
    (1, "Ås", MAY_DATES[2], 6),
    (3, "ÅS", day("2042-01-01"), 2),
    (4, "ås ", MAY_DATES[1], 1),
    (5, "ås ", MAY_DATES[3], None),
    (6, "Undated", None, 1),
]


def test_latest_rank_flags_case_insensitive_name_collisions(check):
    expected = [("Ås", "ås", MAY_DATES[2], 6, 2), ("ÅS", "ås", day("2042-01-01"), 2, 2)]
    check(
        "latest_rank",
        [*expected, ("ås ", "ås ", MAY_DATES[3], None, 1)],
        team_rankings=NAME_VARIANT_RANKINGS,
    )


def test_stream_latest_rank_groups_names_case_insensitively(check):
    expected = [
        ("ås", day("2042-01-01"), 2, MAY_DATES[2], 6, 4),
        ("ås ", MAY_DATES[3], None, MAY_DATES[1], 1, None),
    ]
    check("stream_latest_rank", expected, team_rankings=NAME_VARIANT_RANKINGS)


STORED_RESULTS = [
    (1, MAY_DATES[1], "A", "B", 5, 5, True, "Cup"),
    (2, MAY_DATES[2], "B", "A", 7, 7, True, "Cup"),
    (4, MAY_DATES[4], "A", "D", 4, None, None, "League"),
]


def test_feed_merge_applies_updates_deletes_and_inserts(check):
    check(
        "merge_result_feed",
        [
            (1, MAY_DATES[10], "A", "B", 2, 1, False, "Cup", "updated"),
            (3, MAY_DATES[12], "C", "D", 0, 3, None, None, "inserted"),
            (*STORED_RESULTS[2], "kept"),
        ],
        match_results=STORED_RESULTS,
        result_feed=RESULT_FEED,
    )


def test_snapshot_merge_upserts_only_new_or_changed_ranks(check):
    today = day("2024-06-01")
    rankings = [
        (1, "A", today, 2),
        (2, "A", today, 9),
        (3, "B", today),
        (4, "C", MAY_DATES[1], 6),
    ]
    check(
        "merge_rank_snapshot",
        [
            ("A", today, 2, "kept"),
            ("B", today, 4, "updated"),
            ("C", MAY_DATES[1], 6, "kept"),
            ("c", today, 6, "inserted"),
        ],
        team_rankings=rankings,
        rank_snapshot=[("A", 2), ("B", 5), ("B", 4), ("c", 6), ("C", None), (None, 1)],
    )


def test_stream_current_results_deduplicates_messages(check):
    expected = [
        (1, 2, MAY_DATES[10], "A", "B", 2, 1, False, 2),
        (3, 6, MAY_DATES[12], "C", "D", 0, 3, None, 2),
    ]
    check("stream_current_results", expected, result_feed=RESULT_FEED)


def test_stream_team_stats_retracts_corrected_and_withdrawn_results(check):
    empty_stats = (0.0, 0.0, 0.0, 0)
    check(
        "stream_team_stats",
        [
            ("A", 3.0, 1.0, 1.0, 2, *empty_stats),
            ("B", *empty_stats, 1.0, 2.0, 1.0, 1),
            ("C", 0.0, 3.0, -3.0, 1, *empty_stats),
            ("D", *empty_stats, 3.0, 2.0, -3.0, 2),
        ],
        match_results=STORED_RESULTS,
        result_feed=RESULT_FEED,
    )


def test_stream_neural_features_requires_current_result_and_both_ranks(check):
    check(
        "stream_neural_features",
        [(1, 3, 5, 22, 1, 2, 1)],
        result_feed=RESULT_FEED,
        team_rankings=RANKINGS,
    )


def test_stream_fixture_scoring_keeps_duplicate_pairings_and_negative_scores(check):
    check(
        "stream_fixture_scoring",
        [(n, "C", "A", 1, 1.5, -1.0, 2, -1) for n in (1, 2)],
        fixtures=[(1, "C", "A"), (2, "C", "A"), (3, "C", "a")],
        team_rankings=RANKINGS,
        saved_networks=NETWORK_WEIGHTS,
    )


def test_weekly_error_windows_start_on_monday_and_include_superseded_results(check):
    check(
        "stream_error_monitor",
        [(MAY_DATES[6], 1, 6.25, 1.0), (MAY_DATES[13], 2, 0.25, 2.0)],
        result_feed=RESULT_FEED,
        team_rankings=RANKINGS,
        saved_networks=NETWORK_WEIGHTS,
    )


def test_tips_are_settled_against_latest_feed_message(check):
    tips = [
        (1, at(10), 2, 1),
        (1, at(9), 2.5, 1.4),
        (1, at(9), 1, -1),
        (1, at(9), 0.5, 0),
    ]
    tips += [(2, at(9), 1, 1), (1, at(9), None, 1)]
    check(
        "stream_tip_settlement",
        [
            (0, 1, 2, "late"),
            (1, 1, 2, "exact"),
            (2, 1, 2, "outcome"),
            (3, 1, 2, "miss"),
        ],
        league_tips=[(n, 1, 1, *tip) for n, tip in enumerate(tips)],
        result_feed=RESULT_FEED,
    )
