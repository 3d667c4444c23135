"""SQL equivalents of the venue and rank reports."""

from matchcast.plans.datasets_sql import (
    AT_HOME,
    HAS_SCORES,
    YEAR,
    unpivot_by_side,
    ranked_matches,
)

_OUTCOME_COUNTS = """
    count(*) AS matches, count(*) FILTER (home_score > away_score) AS home_wins,
    count(*) FILTER (home_score = away_score) AS draws,
    count(*) FILTER (home_score < away_score) AS away_wins
"""

HOME_ADVANTAGE_TREND = f"""
SELECT {YEAR} AS year, {AT_HOME} AS home_advantage, {_OUTCOME_COUNTS},
       avg(home_score) AS mean_home_score, avg(away_score) AS mean_away_score,
       avg(home_score - away_score) AS mean_goal_difference
FROM match_results WHERE date IS NOT NULL AND {HAS_SCORES}
GROUP BY ALL
"""

RANK_GAP_OUTCOMES = f"""
WITH banded AS (
    SELECT *, (floor((away_team_rank - home_team_rank) / 10) * 10)::INT AS gap_from
    FROM {ranked_matches()}
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY gap_from, home_advantage, home_score, away_score) AS times
    FROM banded
)
SELECT gap_from, home_advantage, {_OUTCOME_COUNTS},
       first(home_score ORDER BY times DESC, home_score, away_score) AS top_home_score,
       first(away_score ORDER BY times DESC, home_score, away_score) AS top_away_score
FROM counted GROUP BY gap_from, home_advantage
"""

BIGGEST_UPSETS = f"""
WITH wins AS (
    SELECT {YEAR} AS year, match_id, team AS winner, opponent AS loser,
           if(side = 'home', home_team_rank, away_team_rank) AS winner_rank,
           if(side = 'home', away_team_rank, home_team_rank) AS loser_rank
    FROM {unpivot_by_side(ranked_matches())} WHERE goals_for > goals_against
)
SELECT year,
       row_number() OVER (
           PARTITION BY year ORDER BY winner_rank - loser_rank DESC, match_id)::INT AS place,
       match_id, winner, loser, winner_rank, loser_rank
FROM wins WHERE winner_rank > loser_rank QUALIFY place <= 10
"""

TOURNAMENT_MARGIN_MODELS = f"""
WITH points AS (
    SELECT tournament, away_team_rank - home_team_rank AS x, home_score - away_score AS y
    FROM {ranked_matches()} WHERE tournament IS NOT NULL
), lines AS (
    SELECT tournament, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points GROUP BY tournament HAVING count(*) >= 30 AND min(x) < max(x)
)
SELECT tournament, count(*) AS matches, slope, intercept,
       avg(pow(y - intercept - slope * x, 2)) AS mse
FROM points LEFT JOIN lines USING (tournament)
GROUP BY tournament, slope, intercept
"""
