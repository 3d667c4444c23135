"""Tests for fuzzy name matching and team rename detection. All names are synthetic."""

import random
from datetime import date, timedelta

from matchcast.operators.names import (
    HOT_SEGMENT_THRESHOLD,
    MAX_SHORT_NAME_LENGTH,
    find_nearest_names,
)
from matchcast.plans.diagnostics import rank_coverage
from matchcast.plans.team_names import (
    renamed_team_links,
    repair_team_names,
    team_name_suggestions,
)
from matchcast.sources.inputs import Inputs
from tests.support import assert_same_rows, rows_of, run_sql, write_tables

ALPHABET = "abAB é😀"


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (source_char != target_char),
                )
            )
    return costs[-1]


def find_nearest_brute_force(name, known_names):
    normalized = name.lower().strip(" ")
    distances = [
        (edit_distance(normalized, normalized_candidate), candidate)
        for candidate in known_names
        if abs(
            len(normalized_candidate := candidate.lower().strip(" ")) - len(normalized)
        )
        <= 2
    ]
    distance, suggestion = min(distances, default=(3, None))
    return (name, suggestion, distance) if distance <= 2 else (name, None, None)


def misspell(rng, name):
    for _ in range(rng.randint(1, 3)):
        position = rng.choice([0, len(name), rng.randint(0, len(name))])
        name = (
            name[:position]
            + rng.choice(["", *ALPHABET])
            + name[position + rng.randint(0, 1) :]
        )
    return name


def test_suggestions_match_brute_force(spark, tmp_path, either_route):
    rng = random.Random(3)
    lengths = [*range(12)] * 4 + [
        *range(MAX_SHORT_NAME_LENGTH - 3, MAX_SHORT_NAME_LENGTH + 6),
        301,
    ]
    random_names = {"".join(rng.choices(ALPHABET, k=length)) for length in lengths}
    stems = (
        "".join(rng.choices(ALPHABET, k=4)) for _ in range(3 * HOT_SEGMENT_THRESHOLD)
    )
    similar_names = {
        f"United Free Provinces of {stem} and the Outer Isles" for stem in stems
    }
    known_names = sorted(random_names | similar_names)
    misspelled_names = [misspell(rng, name) for name in known_names for _ in range(8)]
    input_dir = write_tables(
        tmp_path,
        team_rankings=list(enumerate([*known_names, known_names[0], None])),
        match_results=[
            (i, None, name, None) for i, name in enumerate(misspelled_names[::2])
        ],
        fixtures=[(i, None, name) for i, name in enumerate(misspelled_names[1::2])],
    )
    expected = [
        find_nearest_brute_force(name, known_names)
        for name in set(misspelled_names) - set(known_names)
    ]
    assert {row[2] for row in expected} == {0, 1, 2, None}
    assert_same_rows(team_name_suggestions(spark, input_dir).collect(), expected)


def test_suggestions_on_realistic_names(spark, sample):
    name_rows = run_sql(
        sample, "SELECT DISTINCT country_full FROM team_rankings"
    ).fetchall()
    known_names = [name for (name,) in name_rows if name is not None]
    suggestions = team_name_suggestions(spark, sample).collect()
    expected = [find_nearest_brute_force(row.team, known_names) for row in suggestions]
    assert_same_rows(suggestions, expected)


def test_rename_detection_excludes_false_positives(spark, tmp_path, either_route):
    team_histories = [
        ("Oldmark", "Port", 2000, 2008, "North", 1000.0),
        ("Brevia", "Port", 2008, 2016, "North", 1030.0),
        ("Kantuland", "Port", 2016, 2024, "North", 990.0),
        ("Quiet Isle", "Cove", 2000, 2010, None, None),
        ("Sunward", "Cove", 2010, 2024, None, None),
        ("Faded", "Hill", 2000, 2005, "North", 800.0),
        ("Much Later", "Hill", 2015, 2024, "North", 800.0),
        ("Weakling", "Vale", 2000, 2010, "North", 500.0),
        ("Far Stronger", "Vale", 2010, 2024, "North", 1500.0),
        ("Northerner", "Ford", 2000, 2010, "North", 900.0),
        ("Elsewhere", "Ford", 2010, 2024, "South", 900.0),
        ("Respelled", "Moor", 2000, 2010, "North", 700.0),
        ("RESPELED", "Moor", 2010, 2024, "North", 700.0),
        ("Resident", "Town", 2000, 2024, "North", 600.0),
        ("Lodger", "Town", 2010, 2024, "North", 600.0),
        ("Homeless", None, 2010, 2024, "North", 600.0),
    ]
    matches, rankings = [(None, "Oldmark", None, None, None, None, None, "Port")], []
    for name, city, start_year, end_year, confederation, points in team_histories:
        for year in range(start_year, end_year):
            for week in (5, 20, 40):
                match_date = date(year, 1, 1) + timedelta(weeks=week)
                matches.append((match_date, name, "Guest", 1, 0, False, "Cup", city))
            if confederation:
                rankings.append((name, date(year, 6, 1), 50, confederation, points))
    matches.append((date(2008, 1, 2), "Typo", "Guest", 1, 0, False, "Cup", "Port"))
    matches += [
        (date(2020, 1, 1), "Sunward", "Guest", 1, 0, False, "Cup", "Second Ground")
    ] * 50
    rankings.append(("Oldmark", date(2042, 6, 1), 50, "North", 1000.0))
    input_dir = write_tables(
        tmp_path,
        match_results=[(i, *match) for i, match in enumerate(matches)],
        team_rankings=[(i, *ranking) for i, ranking in enumerate(rankings)],
    )
    links_df = renamed_team_links(spark, input_dir)
    assert rows_of(
        links_df, "former_name", "new_name", "current_name", "confirmed_by_ranking"
    ) == [
        ("Brevia", "Kantuland", "Kantuland", True),
        ("Oldmark", "Brevia", "Kantuland", True),
        ("Quiet Isle", "Sunward", "Sunward", False),
    ]


def test_repair_canonicalizes_names_and_improves_rank_coverage(
    spark, tmp_path, either_route
):
    year_by_home_team = {
        "Oldmark": 2010,
        "oldmarc ": 2010,
        "Brevia": 2011,
        "Brevland": 2011,
        None: 2011,
    }
    matches = [
        (i, date(year, 5, 1), home_team, "Guest", 1, 0, False, "Cup", "Port")
        for i, (home_team, year) in enumerate(year_by_home_team.items())
    ]
    rankings = [("Oldmark", 2009), ("Brevia", 2012), ("Guest", 2009), (None, 2009)]
    input_dir = write_tables(
        tmp_path / "input",
        match_results=matches,
        team_rankings=[
            (i, name, date(year, 1, 1), 9) for i, (name, year) in enumerate(rankings)
        ],
        fixtures=[(1, "GUEST", "Oldmark"), (2, "Ghost", None)],
    )
    coverage_df = repair_team_names(spark, input_dir, str(tmp_path))
    assert rows_of(coverage_df) == [(2010, 2, 1, 2), (2011, 3, 0, 1)]
    repaired_inputs = Inputs(spark, str(tmp_path / "repaired"))
    assert rows_of(repaired_inputs.fixtures()) == [
        (1, "Guest", "Brevia"),
        (2, "Ghost", None),
    ]
    repaired_home_teams = [
        row[2] for row in rows_of(repaired_inputs.matches(city="string"))
    ]
    assert repaired_home_teams == ["Brevia", "Brevia", "Brevia", "Brevland", None]


def test_nearest_names_within_one_edit_match_brute_force(spark):
    rng = random.Random(4)
    lengths = [*range(12)] * 3 + [
        *range(MAX_SHORT_NAME_LENGTH - 2, MAX_SHORT_NAME_LENGTH + 4)
    ]
    known_names = sorted(
        {"".join(rng.choices(ALPHABET, k=length)) for length in lengths}
    )
    misspelled_names = sorted(
        {misspell(rng, name) for name in known_names for _ in range(8)}
    )
    nearest = [find_nearest_brute_force(name, known_names) for name in misspelled_names]
    expected = [row if row[2] in (0, 1) else (row[0], None, None) for row in nearest]
    queries_df = spark.createDataFrame(zip(misspelled_names), "team string")
    candidates_df = spark.createDataFrame(zip(known_names), "suggestion string")
    assert_same_rows(
        find_nearest_names(queries_df, candidates_df, max_edits=1).collect(), expected
    )


def test_reported_coverage_matches_repaired_tables(spark, sample, tmp_path):
    coverage_rows = repair_team_names(spark, sample, str(tmp_path)).collect()
    recomputed_df = rank_coverage(spark, str(tmp_path / "repaired"))
    coverage_after = [
        (row.year, row.matches, row.ranked_after) for row in coverage_rows
    ]
    assert sorted(coverage_after) == rows_of(
        recomputed_df, "year", "matches", "both_ranked"
    )
    assert any(row.ranked_after > row.ranked_before for row in coverage_rows)
