"""Monte Carlo simulation of a tournament with six groups of four and a 16-team knockout stage."""

import sys

import numpy as np
from pyspark import cloudpickle

# Ship this module with the tasks, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_TEAMS = 24
NUM_GROUPS = 6
NUM_THIRD_PLACE_QUALIFIERS = 4
POINTS_PER_WIN = 3
ROUNDS = ["last_16", "quarter_final", "semi_final", "final", "title"]


def simulate_round_counts(
    goal_means: np.ndarray, num_runs: int, rng: np.random.Generator
) -> np.ndarray:
    """Count the simulation runs in which each team (column) reaches each of `ROUNDS` (row).

    Teams are indexed by seed from 0, and `goal_means[a, b]` is a's expected goals against b.
    """
    remaining = _simulate_group_stage(goal_means, num_runs, rng)
    teams_by_round = [remaining]
    while num_matches := remaining.shape[1] // 2:
        upper = remaining[:, :num_matches]
        lower = remaining[:, : num_matches - 1 : -1]
        margin = rng.poisson(goal_means[upper, lower]) - rng.poisson(
            goal_means[lower, upper]
        )
        tiebreaker = rng.random(margin.shape) - 0.5
        remaining = np.where(margin + tiebreaker >= 0, upper, lower)
        teams_by_round.append(remaining)
    return np.array(
        [np.bincount(teams.ravel(), minlength=NUM_TEAMS) for teams in teams_by_round]
    )


def _simulate_group_stage(
    goal_means: np.ndarray, num_runs: int, rng: np.random.Generator
) -> np.ndarray:
    """Return each run's group winners, runners-up and best third-placed teams, ranked within tiers."""
    groups = np.arange(NUM_TEAMS).reshape(-1, NUM_GROUPS).T
    opponent_mask = ~np.eye(groups.shape[1], dtype=bool)
    group_means = goal_means[groups[:, :, None], groups[:, None, :]] * opponent_mask
    goals = rng.poisson(group_means, (num_runs, *group_means.shape))
    margins = goals - goals.swapaxes(2, 3)
    points = (POINTS_PER_WIN * (margins > 0) + ((margins == 0) & opponent_mask)).sum(
        axis=3
    )

    # Sort keys for the standings, least significant first; smaller values rank higher.
    seeds = np.broadcast_to(groups, points.shape)
    standings = np.stack([seeds, -goals.sum(axis=3), -margins.sum(axis=3), -points])
    ranked_teams = _sort_standings(_sort_standings(standings).swapaxes(2, 3))[0]
    return ranked_teams.reshape(num_runs, NUM_TEAMS)[
        :, : 2 * NUM_GROUPS + NUM_THIRD_PLACE_QUALIFIERS
    ]


def _sort_standings(standings: np.ndarray) -> np.ndarray:
    return np.take_along_axis(standings, np.lexsort(standings)[None], axis=-1)
