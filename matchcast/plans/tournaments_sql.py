"""SQL equivalent of the possible pairings forecast."""

from matchcast.plans.datasets_sql import CURRENT_RANKINGS, with_network_predictions

POSSIBLE_PAIRINGS_FORECAST = f"""
WITH entered AS (
    SELECT * FROM {CURRENT_RANKINGS} WHERE rank IS NOT NULL AND confederation IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY confederation ORDER BY rank, ranking_id) <= 24
), pairings AS (
    SELECT confederation, h.country_full AS home_team, a.country_full AS away_team,
           h.rank AS home_team_rank, a.rank AS away_team_rank, 0 AS days_since, 1 AS home_advantage
    FROM entered h JOIN entered a USING (confederation) WHERE h.country_full <> a.country_full
)
SELECT confederation, home_team, away_team, raw_home, raw_away,
       predicted_home_score, predicted_away_score
FROM {with_network_predictions("pairings")}
"""
