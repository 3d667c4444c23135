"""A small synthetic league in which better-ranked teams score more, plus some edge-case rows."""

from datetime import date, timedelta

import numpy as np

NUM_TEAMS = 40
NUM_MATCHES = 6_000


def generate_league_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = np.random.default_rng(seed)
    names = [f"Team {number}" for number in range(NUM_TEAMS)]
    matches = []
    for match_id in range(NUM_MATCHES):
        home, away = rng.choice(NUM_TEAMS, 2, replace=False)
        neutral = bool(rng.random() < 0.3)
        rank_diff = (away - home) / NUM_TEAMS
        goals = rng.poisson(
            np.exp([0.5 + rank_diff - 0.3 * neutral, 0.1 - rank_diff])
        ).tolist()
        match_date = date(2024, 7, 1) - timedelta(days=int(rng.integers(2_000)))
        matches.append(
            (match_id, match_date, names[home], names[away], *goals, neutral)
        )
    edge_case_matches = [
        (None, "Team 1", "Team 2", 1, 0, False),
        (date(2023, 1, 1), None, "Team 2", 1, 0, False),
        (date(2023, 1, 1), "Team 1", None, 1, 0, None),
        (date(2023, 1, 1), "Team 3", "Team 3", -1, 2, True),
        (date(2022, 1, 1), "Team 4", "Team 5", None, 2, False),
        (date(2022, 2, 2), "Unranked", "Team 5", 1, 2, False),
        (date(1999, 1, 1), "Bygone", "Team 5", 1, 2, False),
        (date(1960, 1, 1), "Team 6", "Team 7", 1, 2, False),
    ]
    matches += [
        (NUM_MATCHES + i, *match) for i, match in enumerate(edge_case_matches * 2)
    ]
    rankings = [(name, date(1950, 1, 1), 5 * i + 1) for i, name in enumerate(names)]
    rankings += [("Team 0", date(1950, 1, 1), 150), ("Team 1", None, 9)]
    rankings += [(None, date(2000, 1, 1), 3)]
    pairs = [tuple(rng.choice(names, 2).tolist()) for _ in range(150)]
    pairs += [*pairs[:5], (None, "Team 1"), ("Team 1", None), ("Bygone", "Team 2")]
    pairs += [("Unranked", "Team 2"), ("Team 1", "Stranger"), ("team 1", "Team 2")]
    return {
        "match_results": matches,
        "team_rankings": [(i, *ranking) for i, ranking in enumerate(rankings)],
        "fixtures": [(3 * i, *pair) for i, pair in enumerate(pairs)],
        "saved_networks": [
            (unit_id, 1 + unit_id // 20, ["home", "away"][unit_id % 2], *weights)
            for unit_id in range(40)
            for weights in [
                (rng.normal(size=6) * [0.01, 0.01, 1e-4, 0.3, 0.5, 0.2]).tolist()
            ]
        ],
    }
