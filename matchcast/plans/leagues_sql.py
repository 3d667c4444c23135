"""Reference SQL for the prediction league reports."""

from matchcast.plans.datasets_sql import (
    HAS_SCORES,
    SCORED_MATCHES,
    unpivot_by_side,
    error_metrics,
)

COMPLETE_TIPS = """(
    SELECT *, round_even(home_goals, 0) AS home_tip, round_even(away_goals, 0) AS away_tip
    FROM league_tips WHERE isfinite(home_goals) AND isfinite(away_goals)
)"""

_LATEST_VALID_TIPS = f"""(
    SELECT league_id, entrant_id, match_id, home_tip, away_tip
    FROM {COMPLETE_TIPS} JOIN match_results USING (match_id)
    WHERE submitted_at < date AND {HAS_SCORES}
    QUALIFY row_number() OVER (
        PARTITION BY league_id, entrant_id, match_id ORDER BY submitted_at DESC, tip_id DESC) = 1
)"""


def _correct_prediction_counts(predicted_home: str, predicted_away: str) -> str:
    return f"""[
        count(*) FILTER ({predicted_home} = home_score AND {predicted_away} = away_score),
        count(*) FILTER (sign({predicted_home} - {predicted_away}) = sign(home_score - away_score))
    ]"""


TIP_ERRORS = f"""
SELECT entrant_id, side, count(*) AS tips,
       {error_metrics("goals_for", "if(side = 'home', home_goals, away_goals)")}
FROM {COMPLETE_TIPS} t JOIN {unpivot_by_side("match_results")} m USING (match_id)
WHERE {HAS_SCORES} GROUP BY entrant_id, side
"""

LEAGUE_LEADERBOARD = f"""
SELECT league_id, entrant_id, tips, hits[1] AS exact_scores, hits[2] AS right_outcomes,
       rank() OVER (PARTITION BY league_id ORDER BY hits DESC) AS position
FROM (
    SELECT league_id, entrant_id, count(*) AS tips, {_correct_prediction_counts("home_tip", "away_tip")} AS hits
    FROM {_LATEST_VALID_TIPS} JOIN match_results USING (match_id) GROUP BY league_id, entrant_id
)
"""

MODEL_VERSUS_ENTRANTS = f"""
SELECT league_id, count(*) AS entrants, count(*) FILTER (model > entrant) AS model_ahead,
       count(*) FILTER (model = entrant) AS level, count(*) FILTER (model < entrant) AS model_behind
FROM (
    SELECT league_id, {_correct_prediction_counts("home_tip", "away_tip")} AS entrant,
           {_correct_prediction_counts("predicted_home_score", "predicted_away_score")} AS model
    FROM {_LATEST_VALID_TIPS} t JOIN {SCORED_MATCHES} m USING (match_id) GROUP BY league_id, entrant_id
)
GROUP BY league_id
"""
