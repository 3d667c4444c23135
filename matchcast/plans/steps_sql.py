"""SQL equivalents of the individual pipeline steps."""

from matchcast.plans.datasets_sql import (
    AS_OF,
    AT_HOME,
    RECENT_MATCHES,
    SCORED_MATCHES,
    unpivot_by_side,
)
from matchcast.plans.evaluation_sql import SIDE_ERRORS
from matchcast.plans.leagues_sql import COMPLETE_TIPS
from matchcast.plans.rankings_sql import ASOF_RANK, JOIN_LATEST_RANK
from matchcast.plans.records_sql import TEAM_STATS
from matchcast.plans.serving_sql import LOAD_AND_PREDICT
from matchcast.plans.training_tables_sql import BOOSTED_FEATURES

FILTER_SINCE = f"""
SELECT match_id, date, home_team, away_team, home_score, away_score, neutral FROM {RECENT_MATCHES}
"""

GOAL_DIFFERENCE = """
SELECT match_id, home_score::BIGINT - away_score AS goal_difference FROM match_results
"""

DAYS_SINCE = f"SELECT match_id, ({AS_OF} - date)::INT AS days_since FROM match_results"

TIME_WEIGHT = (
    f"SELECT match_id, exp((date - {AS_OF}) / 365) AS weight FROM match_results"
)

HOME_ADVANTAGE = f"SELECT match_id, {AT_HOME} AS home_advantage FROM match_results"

TEAM_KEY = """
SELECT match_id, lower(home_team) AS home_key, lower(away_team) AS away_key FROM match_results
"""

RENAME_BY_SIDE = f"""
SELECT match_id, side, team, opponent, goals_for, goals_against FROM {unpivot_by_side("match_results")}
"""

FILL_MISSING_STATS = f"""
SELECT * FROM ({TEAM_STATS}) WHERE least(home_matches_played, away_matches_played) = 0
"""

FILL_MISSING_RANK = f"""
SELECT match_id, home_team, away_team, coalesce(home_fifa_rank, 200) AS home_fifa_rank,
       coalesce(away_fifa_rank, 200) AS away_fifa_rank
FROM ({JOIN_LATEST_RANK})
"""

DROP_UNRANKED = (
    f"SELECT * FROM ({ASOF_RANK}) WHERE home_team_rank + away_team_rank IS NOT NULL"
)

SELECT_FEATURES = f"SELECT * EXCLUDE (days_since, weight) FROM ({BOOSTED_FEATURES})"

SERVING_CONSTANTS = """
SELECT fixture_id, home_team, away_team, 0 AS days_since, 1 AS home_advantage FROM fixtures
"""

ROUND_SCORE = f"""
SELECT tip_id, home_tip::INT AS home_score, away_tip::INT AS away_score FROM {COMPLETE_TIPS}
"""

_OVERALL_ERRORS = f"""(
    WITH scored AS {SCORED_MATCHES}
    SELECT side, count(*) AS matches, {SIDE_ERRORS} FROM {unpivot_by_side("scored")} GROUP BY side
)"""

MSE = f"SELECT side, matches, raw_mse, rounded_mse FROM {_OVERALL_ERRORS}"

MAE = f"SELECT side, matches, rounded_mae FROM {_OVERALL_ERRORS}"

ATTACH_PREDICTIONS = f"SELECT * EXCLUDE (page, line_no, line) FROM ({LOAD_AND_PREDICT})"

SCORE_LINE = f"SELECT fixture_id, line FROM ({LOAD_AND_PREDICT})"

WRITE_PREDICTIONS = ATTACH_PREDICTIONS

WRITE_REPORT = f"SELECT page, line_no, line FROM ({LOAD_AND_PREDICT})"
