"""Reference SQL for evaluating the saved networks on historical matches."""

from matchcast.plans.datasets_sql import (
    SCORED_MATCHES,
    YEAR,
    unpivot_by_side,
    error_metrics,
    ranked_matches,
    with_network_predictions,
)

SIDE_ERRORS = error_metrics("goals_for", "if(side = 'home', raw_home, raw_away)")

SCORE_NEURAL = f"""
SELECT match_id, date, home_team_rank, away_team_rank, days_since, home_advantage,
       home_score, away_score, raw_home, raw_away, predicted_home_score, predicted_away_score
FROM {SCORED_MATCHES}
"""

SAVED_NETWORK_BACKTEST = f"""
WITH scored AS {with_network_predictions(ranked_matches(1900), "saved_networks")}
SELECT model_version, side, {YEAR} AS year, count(*) AS matches, {SIDE_ERRORS}
FROM {unpivot_by_side("scored")} GROUP BY ALL
"""

PREDICTED_OUTCOME_CONFUSION = f"""
SELECT ['away', 'draw', 'home'][2 + sign(predicted_home_score - predicted_away_score)]
           AS predicted_outcome,
       ['away', 'draw', 'home'][2 + sign(home_score - away_score)] AS actual_outcome,
       count(*) AS matches,
       count(*) FILTER (predicted_home_score = home_score AND predicted_away_score = away_score)
           AS exact_scores
FROM {SCORED_MATCHES} GROUP BY ALL
"""
