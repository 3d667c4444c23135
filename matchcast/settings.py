"""Defaults shared by all jobs."""

from datetime import date

SIDES = ("home", "away")

# Default as-of date for jobs, fixed so that runs are reproducible. The CLI passes the current
# date instead.
DEFAULT_AS_OF = date(2024, 6, 1)

# Start date (inclusive) of the match history used by each model type.
TEAM_STATS_SINCE = date(2000, 1, 1)
NEURAL_SINCE = date(1970, 1, 1)
SAVED_NETWORKS_SINCE = date(1900, 1, 1)

# Rank that the boosted models impute for unranked teams.
DEFAULT_RANK = 200

# A match's weight decays by a factor of e over this many days.
DECAY_DAYS = 365

SEED = 42
