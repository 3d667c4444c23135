"""SQL equivalents of the feature tables."""

from matchcast.plans.datasets_sql import (
    AS_OF,
    HAS_SCORES,
    RECENT_MATCHES,
    ranked_matches,
    with_latest_ranks,
)
from matchcast.plans.records_sql import TEAM_STATS

_BOOSTED_FEATURE_COLUMNS = """
    stats.* EXCLUDE (team),
    coalesce(home_fifa_rank, 200) AS home_fifa_rank, coalesce(away_fifa_rank, 200) AS away_fifa_rank
"""

BOOSTED_FEATURES = f"""
SELECT match_id, {_BOOSTED_FEATURE_COLUMNS}, ({AS_OF} - date)::INT AS days_since,
       exp((date - {AS_OF}) / 365) AS weight, home_score, away_score
FROM {with_latest_ranks(RECENT_MATCHES)} JOIN ({TEAM_STATS}) stats ON team = home_team
WHERE {HAS_SCORES}
"""

BOOSTED_FIXTURE_FEATURES = f"""
SELECT fixture_id, {_BOOSTED_FEATURE_COLUMNS}
FROM {with_latest_ranks("fixtures")} LEFT JOIN ({TEAM_STATS}) stats ON team = home_team
"""

NEURAL_FEATURES = f"""
SELECT match_id, home_team_rank, away_team_rank, days_since, home_advantage, home_score, away_score
FROM {ranked_matches(1970)}
"""
